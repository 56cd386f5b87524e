"""Separate the main content of a page from its boilerplate using a minimum cut.

A logistic classifier estimates the log odds that each text block is content, from its text and surrounding markup.
These become the terminal capacities, clipped so that two neighbours can override them. Edges connect each block to the
next block and to its next sibling with the same tag, so that a bare link between paragraphs is kept and a sentence
inside a menu is dropped with the menu. Edges that cross a markup boundary have low capacity.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from stackquarry.llm.article_region import find_article_region
from stackquarry.llm.batches import map_texts, chunk_batches
from stackquarry.llm.html_blocks import HEADING_TAGS, Element, TextBlock, parse_blocks
from stackquarry.llm.min_cut import source_side

# Block features and their prior weights, which fitting starts from and is regularized towards.
_TEXT_WEIGHTS = {
    "constant": -5.0,
    "log_length": 0.7,
    "link_share": -10.0,
    "ends_sentence": 0.5,
    "is_heading": 1.5,
    "is_paragraph": 0.5,
    "is_in_region": 5.25,
}
_MARKUP_WEIGHTS = {
    "is_in_marked_article": 2.0,
    "is_beside_marked_article": -3.0,
    "has_furniture_tag": -10.0,
    "has_furniture_name": -9.0,
    "has_furniture_hint": -1.0,
}
PRIOR_WEIGHTS = _TEXT_WEIGHTS | _MARKUP_WEIGHTS
_PARAGRAPH_TAGS = {"p", "pre", "blockquote"}
_LONG_BLOCK_CHARS = 400
_CAPACITY_PER_LOG_ODDS = 100
_MAX_CAPACITY = 350
_SIBLING_CAPACITY = 200
_COUSIN_CAPACITY = 50
_DISTANT_CAPACITY = 10


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each row's full ``html``, in page order and joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to one space. A null page or one
    without content yields an empty string, and malformed markup yields what a browser would display. An existing
    ``text`` column is replaced. All other columns and all rows, including duplicates, are preserved; empty input
    gives empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, weights) for html in _decode_html(htmls)], pa.string()
        )

    return pages.withColumn("text", map_texts("html", lambda: extract_batch, "string"))


def fit_block_weights(
    pages: DataFrame, max_pages: int = 2_000, prior_strength: float = 0.01
) -> tuple[float, ...]:
    """Fit the classifier on markup-labelled blocks, with and without markup features, so it generalizes to any page.

    Training uses the ``max_pages`` distinct pages with the smallest hashes. Their blocks are counted by feature
    vector, of which there are a few thousand. ``prior_strength`` is the per-block L2 penalty on the deviation from
    :data:`PRIOR_WEIGHTS`, which are returned unchanged if there are no training examples.
    """
    hashed = pages.select(xxhash64("html").alias("hash"), col("html").alias("text"))
    max_hash = (
        hashed.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(max_pages)
        .agg(F.max("hash"))
        .first()[0]
    )
    sample = hashed.filter(col("hash") <= lit(max_hash)).dropDuplicates(["hash"])
    examples = sample.mapInArrow(
        _extract_labelled_blocks, "features array<double>, is_content boolean"
    )
    prior = weights = np.array(list(PRIOR_WEIGHTS.values()))
    if example_counts := sorted(
        examples.groupBy("features", "is_content").count().collect()
    ):
        features, labels, counts = map(np.array, zip(*example_counts))
        sample_weights = counts / counts.sum()
        # A fixed upper bound on the Hessian guarantees that every step improves the fit (Böhning and Lindsay, 1988).
        inverse_hessian = np.linalg.inv(
            features.T * sample_weights @ features / 4
            + prior_strength * np.eye(len(prior))
        )
        for _ in range(200):
            errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
            weights = weights - inverse_hessian @ (
                features.T @ (sample_weights * errors)
                + prior_strength * (weights - prior)
            )
    return tuple(weights.tolist())


def main_text(html: str, weights: Sequence[float]) -> str:
    """Extract the main content of a single page."""
    blocks, elements = parse_blocks(html)
    features, _ = _featurize_blocks(blocks, elements)
    capacities = np.rint(features @ weights * _CAPACITY_PER_LOG_ODDS).clip(
        -_MAX_CAPACITY, _MAX_CAPACITY
    )
    context_features = features[:, len(_TEXT_WEIGHTS) - 1 : -1].tolist()
    edges = (
        (
            first,
            second,
            (
                capacity
                if context_features[first] == context_features[second]
                else _DISTANT_CAPACITY
            ),
        )
        for first, second, capacity in _smoothness_edges(blocks)
    )
    return "\n".join(
        blocks[index].text
        for index in sorted(source_side(capacities.astype(int).tolist(), edges))
    )


def _decode_html(htmls: pa.Array) -> Iterator[str]:
    return (
        html.decode(errors="replace")
        for html in htmls.cast(pa.binary()).fill_null(b"").to_pylist()
    )


def _extract_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        pages = (
            _featurize_blocks(*parse_blocks(html))
            for html in _decode_html(batch["text"])
        )
        features, labels = map(np.concatenate, zip(*pages))
        labelled = features[labels != 0]
        is_content = labels[labels != 0] > 0
        for variant in labelled, labelled * (
            np.arange(len(PRIOR_WEIGHTS)) < len(_TEXT_WEIGHTS)
        ):
            rows = pa.array(variant.tolist(), pa.list_(pa.float64()))
            yield pa.record_batch({"features": rows, "is_content": is_content})


def _featurize_blocks(
    blocks: Sequence[TextBlock], elements: Sequence[Element]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's features and markup-derived label: 1 for content, -1 for boilerplate, 0 for unlabelled."""
    region = find_article_region(blocks, elements)
    features = np.empty((len(blocks), len(PRIOR_WEIGHTS)))
    labels = np.zeros(len(blocks))
    for index, block in enumerate(blocks):
        element = block.element
        in_region = block.element in region.elements
        features[index] = (
            *(
                1,
                round(2 * math.log(min(len(block.text), _LONG_BLOCK_CHARS))) / 2,
                round(block.link_share, 1),
            ),
            *(
                block.text[-1] in ".!?。",
                element.tag in HEADING_TAGS,
                element.tag in _PARAGRAPH_TAGS,
            ),
            *(
                in_region,
                region.is_marked and in_region,
                region.is_marked and not in_region,
            ),
            *(
                element.has_furniture_tag,
                element.has_furniture_name,
                element.has_furniture_hint,
            ),
        )
        labels[index] = (
            -1 if element.is_furniture else region.is_marked * (2 * in_region - 1)
        )
    return features, labels


def _smoothness_edges(blocks: Sequence[TextBlock]) -> Iterator[tuple[int, int, int]]:
    elements = [block.element for block in blocks]
    for index, (first, second) in enumerate(pairwise(elements)):
        containers = [{element, element.box} - {None} for element in (first, second)]
        ancestors = [
            inner | {container.box for container in inner} - {None}
            for inner in containers
        ]
        if containers[0] & containers[1]:
            yield index, index + 1, _SIBLING_CAPACITY
        else:
            yield index, index + 1, (
                _COUSIN_CAPACITY if ancestors[0] & ancestors[1] else _DISTANT_CAPACITY
            )
    last_sibling_index = {}
    for index, element in enumerate(elements):
        if (
            previous := last_sibling_index.get((element.box, element.tag), index)
        ) < index - 1:
            yield previous, index, _COUSIN_CAPACITY
        last_sibling_index[element.box, element.tag] = index
