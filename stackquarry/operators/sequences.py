"""Sequential pattern mining over per-entity event histories."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from stackquarry.operators.itemsets import MinSupport
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.workspace import checkpoint

MAX_STEPS = 3


def frequent_sequences(
    events: DataFrame, entity_col: str, min_support: MinSupport
) -> DataFrame:
    """Mine frequent sequences of two or three ``steps`` from events with ``step`` and ``time`` columns.

    An entity supports a sequence if its steps occur at strictly increasing times, not necessarily consecutively.
    ``n`` is the number of supporting entities and ``support`` is their fraction of all entities.
    """
    itemsets = (
        compact_event_histories(events, entity_col)
        .groupBy(entity_col, "time")
        .agg(collect_set("step").alias("steps"))
    )
    timelines = itemsets.groupBy(entity_col).agg(
        sort_array(collect_list(struct("time", "steps"))).alias("moments")
    )
    sequences = checkpoint(timelines.select(col("moments.steps").alias("sequence")))
    n_entities = sequences.count()
    if n_entities < min_support.min_count(n_entities):
        patterns = sequences.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        prefix_span = PrefixSpan(
            minSupport=min_support.fraction(n_entities), maxPatternLength=MAX_STEPS
        )
        patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    # Drop the single-step and simultaneous-step patterns that PrefixSpan also returns, since they have no ordering.
    steps = flatten("sequence")
    ordered_patterns = patterns.filter(
        (size("sequence") > 1) & (size("sequence") == size(steps))
    )
    return ordered_patterns.select(
        steps.alias("steps"),
        col("freq").alias("n"),
        try_divide("freq", lit(n_entities)).alias("support"),
    )


def compact_event_histories(events: DataFrame, entity_col: str) -> DataFrame:
    """Compact each history to a size bounded by its number of distinct steps, preserving sequences of up to three.

    A history containing A, B, C also matches on its first A, the earliest B after that, and its last C. Splitting it
    into segments at each step's first occurrence, it is enough to keep each step's first and last time per segment.
    """
    first_seen = events.groupBy(entity_col, "step").agg(F.min("time").alias("first"))
    boundaries = first_seen.groupBy(entity_col).agg(collect_set("first").alias("cuts"))
    segment = size(F.filter("cuts", lambda boundary: boundary < col("time"))).alias(
        "era"
    )
    grouped = (
        skew_join(events, boundaries, entity_col)
        .select(entity_col, "step", "time", segment)
        .groupBy(entity_col, "step", "era")
    )
    endpoints = grouped.agg(
        array_distinct(array(F.min("time"), F.max("time"))).alias("times")
    )
    return endpoints.select(entity_col, "step", explode("times").alias("time"))
