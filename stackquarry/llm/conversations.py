"""Detect faults in chat transcripts and repair their structure at minimum edit cost.

The unit of work is a *segment*: a size-bounded run of consecutive turns. A typical conversation is a single segment
and needs one shuffle. A longer one is range-partitioned, sorted and split into many segments. Each segment gets a
table of transition costs between any two states of the role state machine. A shortest-path search over these small
tables picks the boundary states, and each segment is then repaired independently. Only one character per turn is
sent to Python for the search.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    get,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    try_subtract,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stackquarry.functions.arrays import bind_once
from stackquarry.functions.text import ASCII_WHITESPACE
from stackquarry.llm.batches import group_by_size
from stackquarry.llm.edit_search import (
    CLOSED,
    OPEN_STATES,
    OPENING,
    EditCosts,
    Move,
    collapse_steps,
    find_cheapest_move,
    build_steps,
)
from stackquarry.llm.tables import checkpoint_and_release_shuffles
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.sizing import broadcast_if_small

SEGMENT_BYTES = 1 << 20
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_BYTES_PER_TURN = 256
_ROLES = {"u": "user", "a": "assistant"}
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_PLAN_SCHEMA = (
    "struct<cost: bigint, edits: array<struct<edit: string, row: int, role: string>>>"
)
_TRANSITIONS_SCHEMA = "array<struct<start: int, goal: int, cost: bigint>>"
_PATH_SCHEMA = "array<struct<segment: bigint, start: int, goal: int>>"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Repair each ``conv_id`` into an optional system turn followed by user/assistant pairs, or into no turns.

    Rows are ordered by ``turn`` (nulls first), ``role`` and ``text``. Roles are identified by their first letter.
    Each row gets the first fault that applies: ``blank``, ``duplicate`` of an earlier role and text, or ``truncated``
    if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted. Ties between minimum-cost
    repairs go to the lexicographically smallest ``audit``, which has one letter per edit: Keep, Rerole, Delete, or
    Insert an empty turn.

    Returns one row per ``conv_id`` and ``segment`` with its repaired ``turns``, ``audit`` and ``cost``, plus counts of
    each fault, of ``gaps`` in the turn numbers and of ``illegal`` role transitions. ``is_whole`` is true if the
    conversation has only one segment. Segment size does not affect the repair.

    Null roles and texts are treated as empty, rows with a null id form one conversation, repeated rows count as
    duplicates, and a text is never split, however long. Other columns are ignored. Empty input produces no rows.
    """
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sizes = rows.groupBy("conversation").agg(F.sum(_turn_bytes()).alias("size"))
    long_conversations = broadcast_if_small(
        sizes.where(col("size") > segment_bytes).select("conversation")
    )
    if long_conversations.isEmpty():
        return _repair_segments(_to_single_segments(rows), costs)
    short_rows, long_rows = (
        skew_join(rows, long_conversations, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    split_segments = _with_boundary_states(
        _split_into_segments(long_rows, segment_bytes), costs
    )
    return _repair_segments(
        _to_single_segments(short_rows).unionByName(split_segments), costs
    )


def summarize_repairs(segments: DataFrame) -> DataFrame:
    """Aggregate :func:`repair_conversations` per ``conv_id`` into counts, cost, full ``audit`` and ``repaired_sha256``.

    The digest covers the ``role:text`` lines. Partial digests cannot be merged, so the segments of a long
    conversation are streamed through a single task, which holds one batch in memory at a time.
    """
    lines = array_join(
        transform("turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])),
        "\n",
    )
    digest = when(col("is_whole"), sha2(lines, 256))
    transcript = when(~col("is_whole"), lines)
    summaries = segments.withColumns(
        {"repaired_sha256": digest, "transcript": transcript.cast("binary")}
    )
    summaries = checkpoint_and_release_shuffles(summaries.drop("turns"))
    single_segment = summaries.where(col("is_whole")).select(
        "conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256"
    )
    multi_segment = (
        summaries.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return single_segment.union(
        multi_segment.mapInArrow(
            partial(_merge_segments, pa.schema(to_arrow_type(single_segment.schema))),
            single_segment.schema,
        )
    )


def _merge_segments(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_conversation(conv_id: object, segments: Iterator[dict]) -> dict:
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            totals = {name: total + segment[name] for name, total in totals.items()}
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update(separator + segment["transcript"])
                separator = b"\n"
        return {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: row["conv_id"],
    )
    for rows in group_by_size(
        (merge_conversation(*conversation) for conversation in conversations),
        lambda _: 1,
        100,
    ):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _turn_bytes() -> Column:
    return octet_length("text").cast("bigint") + _BYTES_PER_TURN


def _with_fault(row: Column, is_duplicate: Column) -> Column:
    last_byte = substring(
        rtrim(row["text"], lit(ASCII_WHITESPACE)).cast("binary"), -1, 1
    )
    is_terminated = last_byte.isin(b".", b"!", b"?")
    fault = (
        when(last_byte == b"", "blank")
        .when(is_duplicate, "duplicate")
        .when(~is_terminated, "truncated")
    )
    return row.withField("fault", fault)


def _to_single_segments(rows: DataFrame) -> DataFrame:
    """Collect each conversation into one segment that runs from the ``OPENING`` state to ``CLOSED``."""
    grouped = rows.repartition("conversation").groupBy("conversation")
    grouped = grouped.agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("rows")
    )

    def flag_faults(messages: Column) -> Column:
        return transform(
            "rows",
            lambda row, i: _with_fault(row, array_position(messages, messages[i]) <= i),
        )

    return grouped.select(
        "conversation",
        lit(0).cast("bigint").alias("segment"),
        bind_once(
            transform("rows", lambda row: row.dropFields("turn")), flag_faults
        ).alias("rows"),
        lit(None).cast("struct<turn: bigint, role: string>").alias("before"),
        lit(OPENING).alias("start"),
        lit(CLOSED).alias("goal"),
    )


def _split_into_segments(rows: DataFrame, segment_bytes: int) -> DataFrame:
    """Return the ``rows`` of each ``segment`` with their faults flagged.

    Range partitioning spreads a conversation of any size across tasks.
    """
    sort_keys = "conversation", "turn", "role"
    sorted_rows = rows.repartitionByRange(
        *sort_keys, substring("text", 1, 32)
    ).sortWithinPartitions(*sort_keys, "text")
    helper_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
        "digest": sha2("text", 256),
    }
    indexed = checkpoint_and_release_shuffles(sorted_rows.withColumns(helper_columns))
    dedup_keys = ["conversation", "role", "digest"]
    indexed = skew_join(
        indexed,
        indexed.groupBy(*dedup_keys).agg(F.min("place").alias("first")),
        dedup_keys,
    )

    cumulative_bytes = F.sum(_turn_bytes()).over(
        Window.partitionBy("conversation", "part").orderBy("place")
    )
    row = _with_fault(struct("turn", "role", "text"), col("place") > col("first"))
    grouped = indexed.withColumn(
        "piece", floor(cumulative_bytes / segment_bytes)
    ).groupBy("conversation", "part", "piece")
    segment_rows = sort_array(collect_list(struct("place", row.alias("row"))))["row"]
    return checkpoint_and_release_shuffles(
        grouped.agg(F.min("place").alias("segment"), segment_rows.alias("rows")).drop(
            "part", "piece"
        )
    )


def _with_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's preceding row as ``before``, and its ``start`` and ``goal`` states in the optimal repair."""
    last_row = element_at("rows", -1).dropFields("text", "fault")
    transitions = _apply_cached_udf(
        partial(_compute_transition_costs, costs),
        _TRANSITIONS_SCHEMA,
        _encode_turn_kinds(),
    )
    summaries = checkpoint_and_release_shuffles(
        segments.select(
            "conversation",
            "segment",
            last_row.alias("last"),
            transitions.alias("crossings"),
        )
    )
    previous_row = lag("last").over(
        Window.partitionBy("conversation").orderBy("segment")
    )
    tables = summaries.groupBy("conversation").agg(
        collect_list(struct("segment", "crossings")).alias("tables")
    )
    paths = tables.select(
        "conversation",
        inline(
            _apply_cached_udf(
                partial(_find_best_path, costs), _PATH_SCHEMA, col("tables")
            )
        ),
    )
    join_keys = ["conversation", "segment"]
    return segments.join(
        summaries.select(*join_keys, previous_row.alias("before")).join(
            paths, join_keys
        ),
        join_keys,
    )


def _compute_transition_costs(
    costs: EditCosts, kinds: str
) -> list[tuple[int, int, int]]:
    """Return a segment's repair cost for each pair of start and goal states, sorted by audit string."""
    step = collapse_steps(build_steps(kinds, costs, closes=False))
    moves = sorted(
        (move.audit, start, move.state, move.cost)
        for start in OPEN_STATES
        for move in step[start]
    )
    return [move[1:] for move in moves]


def _find_best_path(costs: EditCosts, tables: list[dict]) -> list[tuple[int, int, int]]:
    """Find the minimum-cost path through the segments' transition tables.

    Each transition's audit string is represented by a single character with the same sort order.
    """
    tables, steps = sorted(tables, key=lambda table: table["segment"]), []
    for table in tables:
        step = [[] for _ in OPEN_STATES]
        for rank, transition in enumerate(table["crossings"]):
            step[transition["start"]].append(
                Move(transition["cost"], chr(rank), transition["goal"])
            )
        steps.append(list(map(sorted, step)))
    best = find_cheapest_move(
        steps + build_steps("", costs, closes=True), OPENING, CLOSED
    )
    starts = [
        table["crossings"][ord(rank_char)]["start"]
        for table, rank_char in zip(tables, best.audit)
    ]
    return list(
        zip((table["segment"] for table in tables), starts, [*starts[1:], CLOSED])
    )


def _plan_segment_repair(
    costs: EditCosts, kinds: str, start: int, goal: int
) -> tuple[int, list[tuple]]:
    """Return a segment's repair cost and its edits as ``(edit, row index, assigned role)`` tuples."""
    best = find_cheapest_move(build_steps(kinds, costs, goal == CLOSED), start, goal)
    edits = []
    row_indices = iter(range(len(kinds)))
    for edit, next_char in zip(best.audit, best.audit[1:] + " "):
        if edit.isupper():
            edits.append(
                (
                    edit,
                    None if edit == "I" else next(row_indices),
                    _ROLES.get(next_char),
                )
            )
    return best.cost, edits


def _apply_cached_udf(
    func: Callable, return_type: str, *args: Column, n_cached: int = 0
) -> Column:
    """Apply ``func`` to each row as an Arrow UDF, with a per-task LRU cache of ``n_cached`` results."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = lru_cache(n_cached)(func) if n_cached else func
        for batch in batches:
            yield pa.array(
                list(
                    map(row_func, *(column.to_pylist() for column in batch.flatten()))
                ),
                arrow_type,
            )

    return compute.asNondeterministic()(struct(*args))


def _encode_turn_kinds() -> Column:
    def encode_turn(row: Column) -> Column:
        initial = substring(row["role"], 1, 1)
        role = when(initial.isin("s", "u", "a"), initial).otherwise("o")
        return (
            when(row["fault"].isNull(), role)
            .when(row["fault"] == "truncated", upper(role))
            .otherwise("x")
        )

    return array_join(transform("rows", encode_turn), "")


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    plan = _apply_cached_udf(
        partial(_plan_segment_repair, costs),
        _PLAN_SCHEMA,
        _encode_turn_kinds(),
        col("start"),
        col("goal"),
        n_cached=20_000,
    )
    turn_numbers = array_distinct(
        array_compact(array_append("rows.turn", col("before.turn")))
    )
    gaps = (
        try_subtract(array_max(turn_numbers), array_min(turn_numbers))
        - size(turn_numbers)
        + 1
    )

    def is_illegal_transition(row: Column, i: Column) -> Column:
        previous_role = when(i > 0, get("rows", i - 1)["role"]).otherwise(
            col("before.role")
        )
        return ~concat(
            substring(previous_role, 1, 1), substring(row["role"], 1, 1)
        ).isin(*_VALID_ROLE_TRANSITIONS)

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("rows.fault", lambda row_fault: row_fault == fault))
            .cast("bigint")
            .alias(fault)
        )

    def apply_edit(edit: Column) -> Column:
        row = get("rows", edit["row"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(
            row["turn"].alias("turn"),
            role.alias("role"),
            text.alias("text"),
            edit["edit"].alias("edit"),
        )

    return segments.withColumn("plan", plan).select(
        "conversation.conv_id",
        "segment",
        (col("before").isNull() & (col("goal") == CLOSED)).alias("is_whole"),
        coalesce(gaps, lit(0)).alias("gaps"),
        *map(count_faults, FAULTS),
        size(F.filter("rows", is_illegal_transition)).cast("bigint").alias("illegal"),
        "plan.cost",
        array_join("plan.edits.edit", "").alias("audit"),
        transform(
            F.filter("plan.edits", lambda edit: edit["edit"] != "D"), apply_edit
        ).alias("turns"),
    )
