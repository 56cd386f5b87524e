"""Mine collocations, scoring each phrase by the minimum Dice coefficient over its two-way splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    sequence,
    size,
    split,
    struct,
)

from stackquarry.llm.phrase_counts import PhraseCounts, TilingConfig, count_phrases
from stackquarry.operators.joins import skew_join
from stackquarry.operators.ranking import top_per_group_large_k
from stackquarry.runtime.workspace import store

SCORE_SCALE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    k: int = 2_000,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` rows of :func:`score_collocations` per ``lang``.

    Adds a 1-based ``rank`` and the language's total word count ``n``. Ties are broken by higher phrase count, then
    by byte order. Input is handled as in :func:`count_phrases`: null texts are treated as empty, duplicate rows are
    each counted and other columns are ignored. Empty input and languages without frequent phrases produce no rows.
    """
    counts = count_phrases(documents, min_count, max_words, tiling)
    scored = store(score_collocations(counts, nested_percent))
    top_k = top_per_group_large_k(
        scored, ["lang"], [desc("score"), desc("a"), "phrase"], k
    )
    columns = "lang", col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    return top_k.join(counts.totals, "lang").select(*columns)


def score_collocations(counts: PhraseCounts, nested_percent: int = 80) -> DataFrame:
    """Return each frequent multi-word ``phrase`` per ``lang`` with its count ``a`` and its ``score``.

    Splitting a phrase gives two parts with counts ``l`` and ``r``, and scores ``2a / (l + r)`` in integer millionths.
    The lowest-scoring split is used, with ties going to the earliest. A phrase is dropped if it is nested in a longer
    frequent phrase that has at least ``nested_percent`` of its count.
    """
    words, n_words = col("words"), size("words")
    phrases = counts.phrases.select(
        "lang", "phrase", col("n").alias("a"), split("phrase", " ").alias("words")
    )
    splits = phrases.filter(n_words > 1).withColumn(
        "cut", explode(sequence(lit(1), n_words - 1))
    )
    for count_col, part in ("l", F.slice(words, 1, col("cut"))), (
        "r",
        F.slice(words, col("cut") + 1, n_words),
    ):
        part_counts = counts.phrases.select("lang", "phrase", "n").toDF(
            "lang", "part", count_col
        )
        splits = skew_join(
            splits.withColumn("part", array_join(part, " ")),
            part_counts,
            ["lang", "part"],
        )
    score = call_function(
        "div",
        2 * SCORE_SCALE * _widen_count("a"),
        _widen_count("l") + _widen_count("r"),
    ).alias("score")
    min_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("cut")
    )

    # Checking phrases one word longer is enough: no longer containing phrase can be more frequent.
    subphrase = explode(
        array(
            *(array_join(F.slice(words, start, n_words - 1), " ") for start in (1, 2))
        )
    )
    by_subphrase = (
        phrases.filter(n_words > 2)
        .select("lang", subphrase.alias("phrase"), "a")
        .groupBy("lang", "phrase")
    )
    candidates = min_splits.join(
        by_subphrase.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left"
    )
    is_standalone = col("longer").isNull() | (
        100 * _widen_count("longer") < nested_percent * _widen_count("a")
    )
    return candidates.filter(is_standalone).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def _widen_count(count_col: str) -> Column:
    """Cast a count to decimal so that multiplying it does not overflow."""
    return col(count_col).cast("decimal(20, 0)")
