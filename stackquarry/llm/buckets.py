"""Split similarity index buckets to remove chance collisions before any text is shuffled for comparison.

Unrelated texts in the same language share buckets through its most common shingles, and the number of such pairs
grows quadratically with corpus size. A bitmap *sketch* prunes them (Sandes, Teodoro and Melo, Information Systems
2020): each shingle toggles one bit, so the Hamming distance between two sketches never exceeds the size of the
symmetric difference of their shingle sets. Similar pairs are never separated.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from stackquarry.llm.batches import (
    lengths_to_offsets,
    map_texts,
    positions_in_runs,
    run_starts,
)
from stackquarry.llm.tables import checkpoint_and_release_shuffles
from stackquarry.llm.texts import RaggedArray, concat_text_bytes, hash_integers
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.sizing import broadcast_if_small

MAX_SPLIT_BUCKET_SIZE = 1 << 10
_ENTRIES_PER_SHARD = 1 << 15
_CHUNK_BYTES = 1 << 17
_BITS_PER_DIFFERENCE = 4
_MAX_SKETCH_WORDS = 1 << 9


def split_buckets(
    entries: DataFrame,
    texts: DataFrame,
    sets_of: Callable[[pa.Array], RaggedArray],
    min_percent: int,
    largest_split: int = MAX_SPLIT_BUCKET_SIZE,
) -> DataFrame:
    """Split the buckets in ``entries`` into sub-buckets and return their ``key`` and ``id`` rows.

    Two similar texts share a sub-bucket if and only if they shared a bucket. ``entries`` must be materialized,
    ``texts`` has one ``text`` per ``id``, and ``sets_of`` maps an array of texts to their distinct shingle hashes.
    Singleton sub-buckets are dropped. Buckets with more than ``largest_split`` entries are not split.
    """
    entries, n_shards = (
        entries.select("key", "id"),
        entries.count() // _ENTRIES_PER_SHARD + 1,
    )
    hot_keys = broadcast_if_small(
        checkpoint_and_release_shuffles(
            entries.groupBy("key").count().filter(col("count") > largest_split)
        )
    )
    splittable, oversized = (
        skew_join(entries, hot_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    sketch = map_texts(
        "text",
        lambda: partial(_build_sketches, sets_of, min_percent),
        "binary",
        _CHUNK_BYTES,
    )
    sketched = splittable.join(
        texts.select("id", sketch.alias("sketch")).hint("shuffle_hash"), "id"
    )
    shards = sketched.withColumn("shard", pmod(xxhash64("key"), lit(n_shards))).groupBy(
        "shard"
    )
    return shards.applyInArrow(
        lambda shard: _split_shard(shard, min_percent), "key bigint, id bigint"
    ).union(oversized)


def _build_sketches(
    sets_of: Callable[[pa.Array], RaggedArray], min_percent: int, texts: pa.Array
) -> pa.Array:
    """Encode each text as 64-bit words: its shingle set size, then a bitmap whose word count is a power of two."""
    shingle_sets = sets_of(texts)
    n_bits = (
        _BITS_PER_DIFFERENCE
        * 2
        * shingle_sets.lengths
        * (100 - min_percent)
        / (100 + min_percent)
    )
    widths = 1 << np.ceil(np.log2(np.clip(n_bits / 64, 1, _MAX_SKETCH_WORDS))).astype(
        np.int64
    )
    offsets = lengths_to_offsets(widths + 1)
    bit_positions = (shingle_sets.values >> 32).view(np.int64) & np.repeat(
        64 * widths - 1, shingle_sets.lengths
    )
    bit_positions += np.repeat(64 * (offsets[:-1] + 1), shingle_sets.lengths)
    words = np.packbits(
        np.bincount(bit_positions, minlength=64 * offsets[-1]).astype(np.uint8) & 1
    ).view("<u8")
    words[offsets[:-1]] = shingle_sets.lengths
    buffers = [None, pa.py_buffer((8 * offsets).astype(np.int32)), pa.py_buffer(words)]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


class _SketchComparator:
    """Compares sketches of any width. XOR-folding a sketch in half gives the same set's sketch at half the width."""

    def __init__(self, sketches: pa.Array, min_percent: int) -> None:
        data, offsets = concat_text_bytes(sketches)
        words = np.frombuffer(data, "<u8")
        starts = offsets[:-1] // 8
        self._min_percent = min_percent
        self._sizes = words[starts].astype(np.int64)
        self._widths = np.diff(offsets) // 8 - 1
        self._rows = np.empty(len(starts), np.int64)
        self._folded = {}
        matrix = np.empty((0, 2 * self._widths.max()), np.uint64)
        while width := matrix.shape[1] // 2:
            indices = np.flatnonzero(self._widths == width)
            self._rows[indices] = len(matrix) + np.arange(len(indices))
            parts = [
                matrix[:, :width] ^ matrix[:, width:],
                words[starts[indices, None] + 1 + np.arange(width)],
            ]
            matrix = self._folded[width] = np.concatenate(parts)

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self._sizes[left], self._sizes[right]
        max_distance = (
            (100 - self._min_percent)
            * (sizes[0] + sizes[1])
            // (100 + self._min_percent)
        )
        widths = np.minimum(self._widths[left], self._widths[right])
        is_candidate = np.abs(sizes[0] - sizes[1]) <= max_distance
        for width in np.flatnonzero(np.bincount(widths[is_candidate])):
            pairs = np.flatnonzero(is_candidate & (widths == width))
            matrix = self._folded[width]
            diff_bits = (
                matrix[self._rows[left[pairs]]] ^ matrix[self._rows[right[pairs]]]
            )
            is_candidate[pairs] = (
                np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
                <= max_distance[pairs]
            )
        return is_candidate


def _split_shard(entries: pa.Table, min_percent: int) -> pa.Table:
    entries = entries.sort_by([("key", "ascending"), ("id", "ascending")])
    keys = entries["key"].to_numpy()
    ids = entries["id"].to_numpy()
    roots = _find_component_roots(
        keys, _SketchComparator(entries["sketch"].combine_chunks(), min_percent)
    )
    sub_bucket_keys = hash_integers(
        hash_integers(keys) + ids[roots].view(np.uint64)
    ).view(np.int64)
    return pa.table({"key": sub_bucket_keys, "id": ids}).filter(
        np.bincount(roots)[roots] > 1
    )


def _find_component_roots(
    keys: np.ndarray, comparator: _SketchComparator
) -> np.ndarray:
    """Return, for each entry, the index of the first entry in its connected component.

    Edges are the candidate pairs within a bucket. All buckets are traversed in lockstep.
    """
    roots, unvisited, frontier = (
        np.arange(len(keys)),
        np.arange(len(keys)),
        np.empty(0, np.int64),
    )
    bucket_sizes = np.searchsorted(keys, keys, side="right") - np.searchsorted(
        keys, keys
    )
    while len(unvisited):
        bucket_starts = run_starts(keys[unvisited])
        seeds = bucket_starts[~np.isin(keys[unvisited[bucket_starts]], keys[frontier])]
        frontier, unvisited = np.sort(
            np.concatenate([frontier, unvisited[seeds]])
        ), np.delete(unvisited, seeds)
        starts, stops = (
            np.searchsorted(keys[unvisited], keys[frontier], side)
            for side in ("left", "right")
        )
        # Limit each iteration's comparisons per bucket to roughly the bucket size.
        frontier_ranks = np.arange(len(frontier)) - np.searchsorted(
            keys[frontier], keys[frontier]
        )
        should_expand = 2 * frontier_ranks * (stops - starts) < bucket_sizes[frontier]
        counts = (stops - starts)[should_expand]
        sources = np.repeat(frontier[should_expand], counts)
        positions = np.repeat(starts[should_expand], counts) + positions_in_runs(counts)
        is_candidate = comparator.may_be_similar(sources, unvisited[positions])
        roots[unvisited[positions[is_candidate]]] = roots[sources[is_candidate]]
        reached = np.flatnonzero(np.bincount(positions[is_candidate]))
        frontier, unvisited = np.concatenate(
            [frontier[~should_expand], unvisited[reached]]
        ), np.delete(unvisited, reached)
    return roots
