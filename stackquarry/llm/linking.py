"""Compute connected components of verified links from similarity index buckets, without materializing candidate pairs.

Two texts are candidates if they share a key that at least one of them probes. Candidates are verified within
*tiles* (groups of texts of bounded size) in two passes:

1. Texts are grouped by ``home``, the smallest id in any of their buckets. This resolves typical near-duplicate
   clusters. An oversized group is split into overlapping tiles, which connect a dense cluster in linear time.
2. A bucket is unresolved if it spans several components and its texts have not all shared a tile. Its texts are then
   compared block by block, skipping comparisons within the bucket's main (largest) component.

When each text has only a few keys, the second pass can instead use *bucket groups*: the unresolved buckets that share
a main component. A text is then shuffled once per small group, and large groups are swept in much larger blocks.

Every candidate pair is therefore verified or known to be connected, and only links that merge components are emitted.
"""

from collections import Counter, defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations, groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_get,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from stackquarry.llm.batches import group_by_size, chunk_batches
from stackquarry.llm.overlaps import iter_similar_predecessors
from stackquarry.llm.sweeps import sweep_tile
from stackquarry.llm.tables import checkpoint_and_release_shuffles
from stackquarry.llm.texts import RaggedArray, to_sorted_sets, hash_integers
from stackquarry.llm.union_find import connected_components
from stackquarry.operators.joins import flag_matches, skew_join
from stackquarry.runtime.sizing import broadcast_if_small

BLOCK_BYTES = 1 << 19
_FETCH_BYTES = 1 << 16
_ROWS_PER_BATCH = 10_000
_SLOT_BITS = 18
_MAX_MISSES_PER_MEMBER = 4
_BYTES_PER_OUTLIER = 128
# Bucket groups larger than block_bytes / _SWEEP_FACTOR are swept in blocks of block_bytes * _SWEEP_FACTOR.
_SWEEP_FACTOR = 8
# Bit flags for a text's role in a bucket group. Two texts need no comparison if their roles share a flag.
_IN_MAIN, _PROBES_NOTHING, _N_ROLES = 1, 2, 4


class _ShingleSet(NamedTuple):
    numbers: np.ndarray
    slots: np.ndarray


def find_verified_components(
    entries: DataFrame,
    texts: DataFrame,
    shingles_of: Callable[[pa.Array], RaggedArray],
    min_percent: int,
    block_bytes: int = BLOCK_BYTES,
    find_dissimilar: Callable[[DataFrame], DataFrame] | None = None,
    hash_shingles: Callable[[pa.Array], RaggedArray] | None = None,
) -> DataFrame:
    """Return the ``component`` of each ``id`` that has a candidate with a Jaccard index of at least ``min_percent``.

    ``entries`` is a materialized table of ``key``, ``id`` and ``probes``. ``texts`` has one ``text`` per ``id``,
    and ``shingles_of`` encodes the shingles of an array of texts as integers. If an unresolved bucket has many texts,
    ``find_dissimilar`` is called for the ``id`` of pairwise dissimilar texts, which need no comparison with each other.
    If ``hash_shingles`` is given, it must return the distinct shingle hashes of an array of texts, and unresolved
    buckets are processed as bucket groups.
    """
    buckets = entries.groupBy("key").agg(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        bool_or("probes").alias("is_probed"),
    )
    buckets = buckets.filter(col("is_probed") & (col("first") < col("last"))).select(
        "key", "first"
    )
    indexed = skew_join(entries, buckets.hint("shuffle_hash"), "key").groupBy("id")
    indexed = indexed.agg(
        F.min("first").alias("home"),
        collect_set(when(col("probes"), col("key"))).alias("probed"),
        collect_set(when(~col("probes"), col("key"))).alias("unprobed"),
    )
    size = octet_length("text") + F.size("probed") + F.size("unprobed")
    members = checkpoint_and_release_shuffles(
        indexed.join(texts.select("id", "text"), "id").withColumn("size", size)
    )
    members = _with_block_count(members, "home", block_bytes)

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tiles = tiles.select("tile", "side", "id", "text", "probed", "unprobed")
        return checkpoint_and_release_shuffles(
            _in_tiles(tiles, _find_spanning_links, shingles_of, min_percent).toDF(
                "left", "right"
            )
        )

    salted_tiles = array_distinct(
        array(*(xxhash64("home", _block_number(salt)) for salt in (0, 1)))
    )
    links = verify_tiles(
        members.withColumn("tile", explode(salted_tiles)).withColumn("side", lit(0))
    )
    components = connected_components(links)

    labelled = members.drop("text").join(components, "id", "left")
    labelled = checkpoint_and_release_shuffles(
        labelled.withColumn("component", coalesce("component", "id"))
    )
    buckets = _find_unresolved_buckets(labelled)
    if (max_outliers := buckets.agg(F.max("n_strays")).first()[0]) is None:
        return components
    if find_dissimilar and max_outliers * _BYTES_PER_OUTLIER > block_bytes:
        unresolved_ids = (
            skew_join(labelled.select("id", _explode_keys()), buckets, "key")
            .select("id")
            .distinct()
        )
        labelled = _isolate_dissimilar_texts(
            labelled,
            find_dissimilar(
                checkpoint_and_release_shuffles(
                    members.select("id", "text").join(unresolved_ids, "id")
                )
            ),
        )
    if hash_shingles is None:
        assignments = _assign_unresolved_tiles(labelled, buckets, block_bytes)
        return connected_components(
            links.union(verify_tiles(skew_join(assignments, members, "id")))
        )

    small_groups, large_groups = _tile_unresolved_groups(
        labelled, buckets, members, block_bytes
    )
    sweep_links = large_groups.groupBy("tile").applyInArrow(
        lambda tile: sweep_tile(tile, shingles_of, hash_shingles, min_percent),
        "left bigint, right bigint",
    )
    return connected_components(
        links.union(verify_tiles(small_groups)).union(
            checkpoint_and_release_shuffles(sweep_links)
        )
    )


def count_links(
    members: DataFrame,
    shingles_of: Callable[[pa.Array], RaggedArray],
    min_percent: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_links`` for each ``id``: the sum of ``n_copies`` over the other similar texts in its ``component``.

    All pairs of blocks in a component are compared, so the cost is quadratic in the component size.
    """
    members = _with_block_count(
        members.withColumn("size", octet_length("text")), "component", block_bytes
    )
    assignments = members.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    tile_columns = _assign_tile(
        xxhash64("component", _block_number()), xxhash64("component", "other")
    )
    counts = _in_tiles(
        assignments.select(*tile_columns, "id", "text", "n_copies"),
        _count_tile_links,
        shingles_of,
        min_percent,
    )
    return counts.groupBy("id").agg(F.sum("value").alias("n_links"))


def _assign_tile(own: Column, other: Column) -> tuple[Column, Column]:
    """Return the ``tile`` of a block pair and the ``side`` of ``own``: 1 or 2, or 0 if the blocks are the same."""
    side = when(own < other, 1).when(own > other, 2).otherwise(0)
    return xxhash64(least(own, other), greatest(own, other)).alias("tile"), side.alias(
        "side"
    )


def _with_block_count(members: DataFrame, group: str, block_bytes: int) -> DataFrame:
    """Set ``n_blocks`` to the number of blocks needed to hold each member's group."""
    block_counts = members.groupBy(group).agg(
        ceil(F.sum("size") / block_bytes).alias("n_blocks")
    )
    oversized = broadcast_if_small(block_counts.filter(col("n_blocks") > 1))
    return skew_join(members.drop("n_blocks"), oversized, group, "left").fillna(
        {"n_blocks": 1}
    )


def _block_number(salt: int = 0) -> Column:
    return pmod(xxhash64("id", lit(salt)), col("n_blocks"))


def _explode_keys() -> Column:
    return posexplode(concat("probed", "unprobed")).alias("place", "key")


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return each unresolved ``key``, its ``main`` component and the number of texts outside it (``n_strays``)."""
    # A ``home`` group that fit in one tile is fully compared. Members of an oversized group count as uncompared.
    compared_in = (
        when(col("n_blocks") == 1, col("home"))
        .otherwise(xxhash64("id"))
        .alias("met_in")
    )
    component_stats = members.select("component", compared_in, _explode_keys()).groupBy(
        "key", "component"
    )
    component_stats = component_stats.agg(
        count("*").alias("n"), *_value_range("met_in", "met_in")
    )
    buckets = component_stats.groupBy("key").agg(
        F.max(struct("n", "component"))["component"].alias("main"),
        (F.sum("n") - F.max("n")).alias("n_strays"),
        ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
    )
    return checkpoint_and_release_shuffles(buckets.filter(col("is_open")))


def _isolate_dissimilar_texts(
    members: DataFrame, dissimilar_ids: DataFrame
) -> DataFrame:
    """Mark all keys of the dissimilar texts as unprobed and move those texts to separate ``home`` groups.

    Separating them keeps the texts they must still be compared with in few blocks.
    """
    probed = when(col("is_loner"), array()).otherwise(col("probed"))
    updates = {
        "probed": probed,
        "unprobed": array_except(concat("probed", "unprobed"), probed),
        "home": xxhash64("home", "is_loner"),
    }
    return checkpoint_and_release_shuffles(
        flag_matches(members, dissimilar_ids, "id", "is_loner").withColumns(updates)
    )


def _tile_unresolved_groups(
    labelled: DataFrame, buckets: DataFrame, members: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign texts in unresolved buckets to tiles: one per small bucket group, and one per block pair in large ones."""
    entries = labelled.select(
        "id",
        "component",
        "size",
        (F.size("probed") == 0).alias("is_passive"),
        _explode_keys(),
    )
    entries = skew_join(
        entries, buckets.select("key", "main").hint("shuffle_hash"), "key"
    )
    in_main = (col("component") == col("main")).cast("int")
    role = (_IN_MAIN * in_main + _PROBES_NOTHING * col("is_passive").cast("int")).alias(
        "role"
    )
    assignments = entries.select("main", "id", "component", "size", role).distinct()
    texts = members.select("id", col("text").cast("binary"), "probed", "unprobed")
    assignments = checkpoint_and_release_shuffles(
        assignments.hint("shuffle_hash").join(texts, "id")
    )

    role_sizes = (
        F.sum(when(col("role") == role_id, col("size")).otherwise(0))
        for role_id in range(_N_ROLES)
    )
    block_counts = array(
        *(ceil(size / (_SWEEP_FACTOR * block_bytes)) for size in role_sizes)
    ).alias("blocks_by_role")
    group_stats = assignments.groupBy("main").agg(
        block_counts, F.sum("size").alias("load")
    )
    oversized = broadcast_if_small(
        group_stats.filter(col("load") * _SWEEP_FACTOR > block_bytes)
    )
    small = skew_join(assignments, oversized, "main", "left_anti").withColumns(
        {"tile": col("main"), "side": lit(0)}
    )

    large = skew_join(assignments, oversized, "main").withColumn(
        "n_blocks", col("blocks_by_role")[col("role")]
    )
    large = large.select(
        "*", posexplode("blocks_by_role").alias("other_role", "n_others")
    )
    large = large.filter(
        (col("role").bitwiseAND(col("other_role")) == 0) & (col("n_others") > 0)
    )
    large = large.withColumn("other", explode(sequence(lit(0), col("n_others") - 1)))
    tile_columns = _assign_tile(
        xxhash64("main", "role", _block_number()),
        xxhash64("main", "other_role", "other"),
    )
    return small, large.select(
        *tile_columns, "id", "component", "text", "probed", "unprobed"
    )


def _assign_unresolved_tiles(
    members: DataFrame, buckets: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each ``id`` to the tiles that cover its remaining candidates in the unresolved buckets."""
    # A large component gets dedicated blocks, so that the few texts outside it are not scattered across them.
    group = when(col("n_blocks") > 1, xxhash64("component")).otherwise(col("home"))
    members = _with_block_count(members, "component", block_bytes).withColumn(
        "group", group
    )
    members = _with_block_count(members, "group", block_bytes).withColumn(
        "number", _block_number()
    )
    entries = members.select(
        "id",
        "component",
        "group",
        "number",
        F.size("probed").alias("n_probed"),
        _explode_keys(),
    )
    entries = skew_join(entries, buckets.hint("shuffle_hash"), "key")
    role_flags = {
        "in_main": col("component") == col("main"),
        "probes": col("place") < col("n_probed"),
    }
    cells = entries.withColumns(role_flags).groupBy(
        "key", *role_flags, "group", "number"
    )
    return _assign_candidate_tiles(
        checkpoint_and_release_shuffles(
            cells.agg(
                collect_list("id").alias("ids"), *_value_range("component", "component")
            )
        )
    )


def _value_range(low: str, high: str) -> tuple[Column, Column]:
    return F.min(low).alias("low"), F.max(high).alias("high")


def _assign_candidate_tiles(cells: DataFrame) -> DataFrame:
    """Assign texts to the tiles that pair their block with each block containing their candidates.

    A cell is the part of a bucket that falls in one block. Within each bucket, cells are joined to groups, with up
    to 64 blocks of a group packed into one bitmask.
    """
    # Replicate each cell under the roles it must be compared with, so the join never emits pairs only to discard them.
    join_keys = ["key", "in_main", "probes"]
    both_values = array(lit(False), lit(True))
    targets = cells.withColumn(
        "in_main",
        explode(when(col("in_main"), array(lit(False))).otherwise(both_values)),
    )
    targets = targets.withColumn(
        "probes", explode(when(col("probes"), both_values).otherwise(array(lit(True))))
    )
    targets = targets.groupBy(*join_keys, "group", shiftright("number", 6))
    targets = targets.agg(
        expr("bit_or(shiftleft(1L, int(number % 64)))"), *_value_range("low", "high")
    )
    matches = skew_join(
        cells,
        targets.toDF(
            *join_keys, "other_group", "word", "bits", "other_low", "other_high"
        ),
        join_keys,
    )
    matches = matches.filter(least("low", "other_low") < greatest("high", "other_high"))
    matches = matches.groupBy("group", "number", "other_group", "word")
    matches = matches.agg(
        bit_or("bits").alias("bits"),
        array_distinct(flatten(collect_list("ids"))).alias("ids"),
    )

    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: bit_get("bits", bit) == 1
    )
    own_block = xxhash64("group", "number")
    other_block = xxhash64("other_group", col("word") * 64 + col("place"))
    return matches.withColumn("place", explode(set_bits)).select(
        *_assign_tile(own_block, other_block), explode("ids").alias("id")
    )


def _in_tiles(
    visits: DataFrame,
    compare: Callable[
        [Sequence, Sequence[_ShingleSet], "_Judge"], Iterable[tuple[int, int]]
    ],
    shingles_of: Callable[[pa.Array], RaggedArray],
    min_percent: int,
) -> DataFrame:
    """Apply ``compare`` to the members and shingle sets of each ``tile``, returning ``id`` and ``value`` rows."""
    member_type = namedtuple("Member", visits.columns)

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in chunk_batches(batches):
            yield from map(
                member_type,
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch.columns
                ),
            )

    def compare_tiles(tiles: Iterator[list]) -> Iterator[tuple[int, int]]:
        judge = _Judge(min_percent)
        for chunk in group_by_size(
            tiles, lambda tile: sum(len(member.text) for member in tile), _FETCH_BYTES
        ):
            shingles, offsets = to_sorted_sets(
                shingles_of(
                    pa.array([member.text for tile in chunk for member in tile])
                )
            )
            slots = (hash_integers(shingles) >> (64 - _SLOT_BITS)).view(np.int64)
            sets = (
                _ShingleSet(shingles[start:stop], slots[start:stop])
                for start, stop in pairwise(offsets.tolist())
            )
            for tile in chunk:
                yield from compare(tile, list(islice(sets, len(tile))), judge)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            list(tile)
            for _, tile in groupby(iter_members(batches), lambda member: member.tile)
        )
        for rows in group_by_size(compare_tiles(tiles), lambda _: 1, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)], ["id", "value"]
            )

    visits = visits.withColumn("text", col("text").cast("binary")).repartition("tile")
    return visits.sortWithinPartitions("tile", "id").mapInArrow(
        process_partition, "id bigint, value bigint"
    )


class _Judge:
    """Exact Jaccard threshold check, fastest when consecutive calls use the same first set."""

    def __init__(self, min_percent: int) -> None:
        self.min_percent = min_percent
        self._marks = np.zeros(1 << _SLOT_BITS, bool)
        self._marked = np.empty(0, int)

    def are_similar(self, first: _ShingleSet, second: _ShingleSet) -> bool:
        sizes = len(first.numbers), len(second.numbers)
        min_overlap = -(-self.min_percent * sum(sizes) // (100 + self.min_percent))
        if min(sizes) < min_overlap:
            return False
        if self._marked is not first.slots:
            self._marks[self._marked] = False
            self._marks[first.slots], self._marked = True, first.slots
        # Equal shingles hash to the same slot, so this count is an upper bound on the intersection size.
        if np.count_nonzero(self._marks.take(second.slots)) < min_overlap:
            return False
        return (
            len(np.intersect1d(first.numbers, second.numbers, assume_unique=True))
            >= min_overlap
        )


def _find_spanning_links(
    tile: Sequence, sets: Sequence[_ShingleSet], judge: _Judge
) -> Iterator[tuple[int, int]]:
    """Verify each member against the earlier candidates it is not yet connected to, and yield the links found.

    In a two-block tile, only pairs across sides 1 and 2 are compared. Sets of members are stored as bitmasks.
    After many failed candidates, as happens with templated texts, all pairs in the tile are tested in bulk.
    """
    members_by_key = defaultdict(int)
    probers_by_key = defaultdict(int)
    side_masks = [0, 0, 0]
    component_masks = {}
    parents = list(range(len(tile)))
    may_be_similar = [-1] * len(tile)
    n_misses = 0

    def find_root(position: int) -> int:
        while (parent := parents[position]) != position:
            parents[position], position = parents[parent], parent
        return position

    for position, member in enumerate(tile):
        member_bit = 1 << position
        root = position
        candidates = 0
        for key in member.probed.tolist():
            candidates |= members_by_key[key]
            members_by_key[key] |= member_bit
            probers_by_key[key] |= member_bit
        for key in member.unprobed.tolist():
            candidates |= probers_by_key[key]
            members_by_key[key] |= member_bit
        if member.side:
            side_masks[member.side] |= member_bit
            candidates &= ~side_masks[member.side]
        component_masks[root] = member_bit
        while (
            candidates := candidates & may_be_similar[position] & ~component_masks[root]
        ):
            other = candidates.bit_length() - 1
            candidates ^= 1 << other
            if judge.are_similar(sets[position], sets[other]):
                parents[root] = find_root(other)
                component_masks[parents[root]] |= component_masks.pop(root)
                root = parents[root]
                yield tile[other].id, member.id
            elif (n_misses := n_misses + 1) == _MAX_MISSES_PER_MEMBER * len(tile):
                may_be_similar = list(
                    iter_similar_predecessors(
                        [shingles for shingles, _ in sets], judge.min_percent
                    )
                )


def _count_tile_links(
    tile: Sequence, sets: Sequence[_ShingleSet], judge: _Judge
) -> Iterable[tuple[int, int]]:
    counts = Counter()
    for (first, first_set), (second, second_set) in combinations(zip(tile, sets), 2):
        if (not first.side or first.side != second.side) and judge.are_similar(
            first_set, second_set
        ):
            counts[first.id] += second.n_copies
            counts[second.id] += first.n_copies
    return counts.items()
