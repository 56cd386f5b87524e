"""Token statistics: frequency distributions, TF-IDF keywords and heavy hitters."""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    ln,
    posexplode,
    rint,
)

from stackquarry.functions.arrays import bind_once
from stackquarry.operators.joins import skew_join
from stackquarry.operators.ranking import top_per_group
from stackquarry.runtime.workspace import checkpoint

_BLANK_NON_IDENTIFIERS = re.sub(rb"\W", b" ", bytes(range(256)))


def token_distribution(documents: DataFrame, by: str, tokens: Column) -> DataFrame:
    """Return the count ``n``, within-key ``share`` and document frequency ``n_documents`` per key and ``token``."""
    # Emitting both the full and the distinct token array gives document frequency without ids or a second shuffle.
    token_arrays = posexplode(
        bind_once(tokens, lambda arr: array(arr, array_distinct(arr)))
    )
    exploded = documents.select(
        by, token_arrays.alias("is_distinct", "tokens")
    ).withColumn("token", explode("tokens"))
    counts = checkpoint(
        exploded.groupBy(by, "token").agg(
            count_if(col("is_distinct") == 0).alias("n"),
            F.sum("is_distinct").alias("n_documents"),
        )
    )
    totals = counts.groupBy(by).agg(F.sum("n").alias("total"))
    return (
        skew_join(counts, totals, by)
        .withColumn("share", col("n") / col("total"))
        .drop("total")
    )


def top_keywords(
    texts: DataFrame, document_col: str, tokens: Column, k: int
) -> DataFrame:
    """Return the top ``k`` tokens per document by TF-IDF ``score``, with ``rank``, ``tf`` and ``df``.

    A document may span multiple rows.
    """
    occurrences = texts.select(document_col, explode(tokens).alias("token"))
    term_freqs = checkpoint(
        occurrences.groupBy(document_col, "token").agg(count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("token").agg(count("*").alias("df"))
    n_documents = term_freqs.agg(count_distinct(document_col)).scalar()
    scored = skew_join(term_freqs, doc_freqs, "token").withColumn(
        "score", col("tf") * ln(n_documents / col("df"))
    )
    return top_per_group(
        scored, [document_col], [rint(col("score") * 1e9).desc(), "token"], k
    )


def heavy_hitters(
    df: DataFrame, by: str, code_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Find the identifiers that make up at least ``min_share`` of ``total_tokens`` for each string key.

    Each is returned as ``token`` with an ``approx_count`` that underestimates the true count by at most
    ``max_error`` of the total, so tokens within that margin of the threshold may also be included.
    Each task builds a Misra-Gries summary, and the summaries merge without additional error (Agarwal et al.,
    PODS 2012). This avoids shuffling the long tail of rare tokens.
    """
    summarise = partial(_summarise_token_counts, int(1 / max_error))
    summaries = df.select(
        col(by).alias("key"), col(code_col).cast("binary").alias("code")
    ).mapInArrow(summarise, "key string, token string, n bigint")
    counts = checkpoint(
        summaries.groupBy(col("key").alias(by), "token").agg(
            F.sum("n").alias("approx_count")
        )
    )
    totals = counts.filter(col("token").isNull()).select(
        by, col("approx_count").alias("total_tokens")
    )
    candidates = skew_join(counts.filter(col("token").isNotNull()), totals, by)
    return candidates.filter(
        col("approx_count") >= col("total_tokens") * (min_share - max_error)
    )


def _summarise_token_counts(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each key's Misra-Gries counters, plus its exact per-batch totals as rows with a null token."""
    summaries: dict[str, list[pa.Table]] = {}
    for batch in batches:
        for key in batch["key"].drop_null().unique().to_pylist():
            tokens = _split_identifiers(
                batch["code"].filter(pc.equal(batch["key"], key))
            )
            batch_counts = pa.Table.from_struct_array(
                tokens.value_counts()
            ).rename_columns(["token", "n"])
            summaries[key] = [
                _merge_counters([*summaries.get(key, []), batch_counts], capacity)
            ]
            yield pa.record_batch(
                {"key": [key], "token": pa.nulls(1, tokens.type), "n": [len(tokens)]}
            )
    for key, (counters,) in summaries.items():
        yield from counters.add_column(
            0, "key", pa.repeat(key, counters.num_rows)
        ).to_batches()


def _split_identifiers(texts: pa.Array) -> pa.Array:
    """Tokenise by replacing non-identifier bytes with spaces and splitting, several times faster than a regex."""
    normalised = (
        b" ".join(texts.drop_null().to_pylist())
        .translate(_BLANK_NON_IDENTIFIERS)
        .strip()
    )
    return pc.ascii_split_whitespace(
        pa.array([normalised or None], pa.string())
    ).flatten()


def _merge_counters(tables: list[pa.Table], capacity: int) -> pa.Table:
    merged = (
        pa.concat_tables(tables)
        .group_by("token", use_threads=False)
        .aggregate([("n", "sum")])
    )
    counts = merged["n_sum"].to_numpy()
    if len(counts) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return pa.table({"token": merged["token"], "n": counts}).filter(counts > 0)
