"""Synthetic text generators and single-machine reference implementations of the operators."""

import random
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ne ru sa ti vo za pe du fi go hé jü".split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def collect_by_id(df: DataFrame, value_col: str, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row[value_col] for row in df.collect()}


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_jaccard_components(
    sets: Mapping[Hashable, set], min_percent: int = 80
) -> dict:
    """Find the connected components of the Jaccard similarity graph by comparing all pairs of non-empty sets."""
    pairs = combinations((key for key in sets if sets[key]), 2)
    return reference_connected_components(
        sets,
        (
            (a, b)
            for a, b in pairs
            if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
        ),
    )
