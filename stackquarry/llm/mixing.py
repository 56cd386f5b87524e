"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and split into equal-sized blocks.
Block positions in the mix (*seats*) are allocated by the highest quotient ``weight / (2 * seats allocated + 1)`` until
each source reaches its target. Consecutive seats form a shard, so every shard has an integer quota per source. A seeded
shuffle then selects the blocks that fill a source's seats, exhausting one epoch before the next. The source's last
block is truncated to the words still needed to reach its target.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stackquarry.functions.arrays import bind_once
from stackquarry.llm.tables import checkpoint_and_release_shuffles
from stackquarry.llm.texts import WORD_PATTERN, document_key
from stackquarry.operators.joins import skew_join
from stackquarry.operators.ranking import with_prefix_sum
from stackquarry.runtime.sizing import broadcast_if_small

BLOCK_WORDS = 2048


class MixPlan(NamedTuple):
    """Sampling plan for a data mix.

    ``documents`` has one row per input row, with ``doc_id``, ``size``, ``source_size``, the source's ``target`` and the
    number of words ``taken``. ``quotas`` has ``n_blocks`` per ``shard`` and ``source``. Each row of ``spans`` maps
    ``n_words`` of a document, from ``first_word`` in a given ``epoch``, to word ``offset`` of the block at ``seat``.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with null last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[source_index % len(cycle)])
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = BLOCK_WORDS,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the total word count of ``text``, split by the ``weight`` of each ``source``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. Each source meets its target to the nearest word, in blocks of ``block_words`` plus at most one
    shorter block. The plan is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and if a source has
    several weights the largest is used. Quotient ties go to the smaller source name. Null or empty texts have size 0.
    Rows with null or duplicate ids are each counted, long texts span multiple blocks, and other columns are ignored.
    Empty input gives an empty plan.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    rows = checkpoint_and_release_shuffles(
        documents.select(
            *_source_join_keys(), size, monotonically_increasing_id().alias("row")
        )
    )
    target_words = F.round("target").cast("bigint")
    quotas = {
        "n_wanted": target_words,
        "n_seats": _integer_divide(target_words + block_words - 1, lit(block_words)),
    }
    sources = broadcast_if_small(
        _compute_source_targets(rows, weights, fraction, max_epochs).withColumns(quotas)
    )
    n_seats, total_weight = (
        total or 0 for total in sources.agg(F.sum("n_seats"), F.sum("weight")).first()
    )

    rows = skew_join(rows, sources, "origin")
    sort_keys = [xxhash64(lit(seed), "document"), "document", "row"]
    with_offsets = with_prefix_sum(
        rows,
        "size",
        "start",
        ["origin"],
        _bucket(sort_keys[0], col("n_rows")),
        sort_keys,
    )
    spans = checkpoint_and_release_shuffles(
        _split_into_blocks(with_offsets, max_epochs, block_words)
    )
    blocks = skew_join(
        spans.filter(col("offset") == 0).select("origin", "block", "epoch"),
        sources,
        "origin",
    )
    seats = checkpoint_and_release_shuffles(
        _apportion_blocks(blocks, n_seats, total_weight)
    )
    seats = seats.withColumn("shard", floor(col("seat") / blocks_per_shard))

    sampled_blocks = _shuffle_blocks(blocks, block_words, seed).join(
        seats, ["origin", "turn"]
    )
    capped_words = least("n_words", col("room") - col("offset"))
    spans = spans.join(sampled_blocks, ["origin", "block"]).withColumn(
        "n_words", capped_words
    )
    spans = spans.filter(col("n_words") > 0).drop("block", "turn", "room")
    document_usage = rows.join(
        spans.groupBy("row").agg(F.sum("n_words").alias("taken")), "row", "left"
    ).fillna({"taken": 0})
    return MixPlan(
        document_usage.select(
            "document.doc_id", "size", "source_size", "target", "taken"
        ),
        seats.groupBy("shard", "origin.source").agg(count("*").alias("n_blocks")),
        spans,
    )


def materialize_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per span in the plan, with its document's columns and ``text`` sliced to the span.

    Sorting by ``shard``, ``seat`` and ``offset`` gives the training order. These columns and ``epoch`` overwrite input
    columns of the same name. A document's spans within one epoch concatenate to its exact text. Rows with the same id,
    text and source all take their other columns from one of those rows.
    """
    position_columns = ("shard", "seat", "offset", "epoch")
    span = struct(*position_columns, "first_word", "n_words")
    document_spans = plan.spans.groupBy("row", "document", "origin", "size").agg(
        collect_list(span).alias("spans")
    )
    # The other columns are copied to every span, so keep the full text out of their struct.
    rows = documents.select(
        *_source_join_keys(),
        "text",
        struct("*").withField("text", lit("")).alias("others"),
    )
    rows = rows.dropDuplicates(["document", "origin"]).join(
        document_spans, ["document", "origin"]
    )

    def add_span_texts(words: Column) -> Column:
        def slice_text(span: Column) -> Column:
            span_words = F.slice(
                words, (span["first_word"] + 1).cast("int"), span["n_words"].cast("int")
            )
            return coalesce(array_join(span_words, ""), col("text"))

        return transform("spans", lambda span: span.withField("text", slice_text(span)))

    is_split = exists("spans", lambda span: span["n_words"] < col("size"))
    words = when(is_split, regexp_extract_all("text", lit(r"\s*+\S++\s*+"), 0))
    row = col("others")
    for name in ("text", *position_columns):
        row = row.withField(name, col(f"span.{name}"))
    return (
        rows.select("others", explode(bind_once(words, add_span_texts)).alias("span"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _source_join_keys() -> list[Column]:
    """Return the document and source join keys. The source is wrapped in a struct to make joins null-safe."""
    return [document_key().alias("document"), struct("source").alias("origin")]


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's weighted allocation (``claim``) and its ``target``, capped at the words available."""
    weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = rows.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sources = sources.join(weights, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    # Water-filling: assume the sources exhausted first contribute their full capacity and the rest share the remainder.
    # Each split point gives a lower bound on the true words per unit of weight, and the correct split attains it.
    capacity = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    all_sources = Window.partitionBy()
    by_exhaustion = Window.orderBy(try_divide(capacity, "weight"), "origin")
    remaining_words = fraction * F.sum("source_size").over(all_sources) - (
        F.sum(capacity).over(by_exhaustion) - capacity
    )
    remaining_weight = (
        F.sum("weight").over(all_sources)
        - F.sum("weight").over(by_exhaustion)
        + col("weight")
    )
    sources = sources.withColumn(
        "claim", coalesce(try_divide(remaining_words, remaining_weight), lit(0.0))
    )
    sources = sources.withColumn(
        "claim", F.max("claim").over(all_sources) * col("weight")
    )
    return sources.withColumn("target", least("claim", capacity.cast("double")))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _bucket(hash_value: Column, n_rows: Column) -> Column:
    """Map a hash to one of about ``sqrt(n_rows)`` buckets."""
    return pmod(hash_value, ceil(sqrt(n_rows)))


def _split_into_blocks(
    documents: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Return one row per document, epoch and block that the document overlaps in that epoch."""
    documents = documents.filter((col("size") > 0) & (col("target") > 0))
    documents = documents.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    start = col("start") + col("epoch") * col("source_size")
    first_block, last_block = (
        _integer_divide(position, lit(block_words))
        for position in (start, start + col("size") - 1)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    span_end = least(start + col("size"), block_start + block_words)
    return documents.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).select(
        *("row", "document", "origin", "size", "epoch", "block"),
        (span_start - block_start).alias("offset"),
        (span_start - start).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )


def _apportion_blocks(
    blocks: DataFrame, n_seats: int, total_weight: float
) -> DataFrame:
    """Allocate a ``seat`` to each ``turn`` of a source. A source has one turn per block of its target."""
    turns = blocks.filter(col("block") < col("n_seats")).select(
        "origin", "weight", col("block").alias("turn")
    )
    inverse_quotient = (2 * col("turn") + 1) / col("weight")
    bucket = floor(inverse_quotient * (total_weight / math.sqrt(4 * n_seats + 1)))
    ranked = with_prefix_sum(
        turns.withColumn("one", lit(1)),
        "one",
        "seat",
        [],
        bucket,
        [inverse_quotient, "origin"],
    )
    return ranked.select("origin", "turn", "seat")


def _shuffle_blocks(blocks: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return each block's shuffled rank in its source (``turn``) and the target words left at that rank (``room``)."""
    shuffle_key = xxhash64(lit(seed), "origin", "block")
    source_size = col("source_size")
    # A block that crosses an epoch boundary sorts after all blocks contained in the earlier epoch.
    first_epoch, last_epoch = (
        _integer_divide(col("block") * block_words + offset, source_size)
        for offset in (0, block_words - 1)
    )
    bucket = struct(
        (first_epoch + last_epoch).alias("stage"),
        _bucket(shuffle_key, source_size / block_words).alias("lot"),
    )
    shuffled = with_prefix_sum(
        blocks.withColumn("one", lit(1)),
        "one",
        "turn",
        ["origin"],
        bucket,
        [shuffle_key, "block"],
    )
    return shuffled.select(
        "origin",
        "block",
        "turn",
        (col("n_wanted") - col("turn") * block_words).alias("room"),
    )
