"""Find the few entries with colliding keys in a large index of mostly unique keys.

A similarity index has dozens of entries per text, and nearly all of them match nothing. One row per entry would be
larger than the corpus, so entries are shuffled as packed arrays, one per task chunk and key shard.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stackquarry.llm.batches import (
    group_by_size,
    positions_in_runs,
    chunk_batches,
    run_starts,
)
from stackquarry.llm.texts import concat_text_bytes, hash_integers

ENTRIES_PER_SHARD = 1 << 19
# A few entries are enough to detect a collision. The rest can bypass the key's shard, so hot keys cause no skew.
_MAX_SAMPLES_PER_KEY = 4
_CHUNK_BYTES = 1 << 17
_PACKED_TYPES = {
    "keys": np.dtype("<u4"),
    "ids": np.dtype("<i8"),
    "tags": np.dtype("<i4"),
}


class Entries(NamedTuple):
    """Index entries: uniformly hashed 64-bit ``keys``, text ``ids``, and caller-defined 32-bit ``tags``.

    An entry with a negative tag is passive: it may be omitted if it collides only with other passive entries.
    """

    keys: np.ndarray
    ids: np.ndarray
    tags: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Entries":
        return Entries(*(column[indices] for column in self))


def find_colliding_entries(
    texts: DataFrame, build_entries: Callable[[pa.RecordBatch], Entries], n_entries: int
) -> DataFrame:
    """Return the ``key``, ``id`` and ``tag`` of every entry whose key also occurs with another id.

    ``build_entries`` indexes a batch of ``id`` and ``text`` rows, and ``n_entries`` estimates the total entry count.
    There are no false negatives, but some entries are returned twice. Keys are truncated to their shard plus 32
    bits, so about one in 8,000 non-colliding entries is a false positive. Duplicate rows within a task are indexed
    once per batch.
    """
    n_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        n_entries // ENTRIES_PER_SHARD + 1,
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _coalesce_entries(
            map(
                build_entries,
                chunk_batches(map(_deduplicate_sorted_batch, batches), _CHUNK_BYTES),
            )
        ):
            keys = (entries.keys >> 32) % np.uint64(
                n_shards
            ) << 32 | entries.keys & 0xFFFFFFFF
            samples, overflow = _split_overflow_entries(
                entries._replace(keys=keys.view(np.int64))
            )
            yield _pack_entries(samples)
            yield _pack_entries(
                overflow, route=-1 - int(hash_integers(overflow.ids).sum() >> 1)
            )

    # Sort so that a retried task routes every entry the same way, regardless of input row order.
    sorted_texts = texts.sortWithinPartitions("id", *texts.drop("id").columns)
    packets = sorted_texts.mapInArrow(
        pack_partition,
        "route bigint, shard bigint, keys binary, ids binary, tags binary",
    )
    return packets.groupBy("route").applyInArrow(
        _find_route_collisions, "key bigint, id bigint, tag int"
    )


def _deduplicate_sorted_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop consecutive duplicate rows from a sorted batch."""
    is_new = np.arange(len(batch)) == 0
    for column in batch.columns:
        is_new[1:] |= (
            pc.not_equal(column[1:], column[:-1])
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
    return batch if is_new.all() else batch.filter(is_new)


def _coalesce_entries(parts: Iterable[Entries]) -> Iterator[Entries]:
    return map(
        _concatenate,
        group_by_size(parts, lambda part: len(part.keys), ENTRIES_PER_SHARD * 5 // 4),
    )


def _concatenate(parts: Iterable[Entries]) -> Entries:
    return Entries(*map(np.concatenate, zip(*parts)))


def _key_counts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.diff(run_starts(sorted_keys), append=len(sorted_keys))


def _duplicate_key_positions(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the positions of all keys that occur more than once."""
    pair_starts = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(sorted_keys), bool)
    is_duplicate[pair_starts] = is_duplicate[pair_starts + 1] = True
    return np.flatnonzero(is_duplicate)


def _split_overflow_entries(entries: Entries) -> tuple[Entries, Entries]:
    """Deduplicate entries and split them into the first few per key and the overflow, both sorted by key.

    Within a key, active entries come before passive ones.
    """
    order = np.argsort(entries.keys)
    repeated = _duplicate_key_positions(entries.keys[order])
    keys, ids, tags = entries.take(order[repeated])
    order[repeated] = order[repeated][np.lexsort((ids, -tags, keys))]

    is_duplicate = np.zeros(len(repeated), bool)
    is_duplicate[1:] = np.all(
        [column[1:] == column[:-1] for column in entries.take(order[repeated])], axis=0
    )
    distinct = repeated[~is_duplicate]
    overflow = distinct[
        positions_in_runs(_key_counts(entries.keys[order[distinct]]))
        >= _MAX_SAMPLES_PER_KEY
    ]
    return entries.take(
        np.delete(order, np.concatenate([repeated[is_duplicate], overflow]))
    ), entries.take(order[overflow])


def _pack_entries(entries: Entries, route: int | None = None) -> pa.RecordBatch:
    """Pack entries into one row per shard. ``route`` defaults to the shard; negative routes mark overflow entries."""
    starts = run_starts(entries.keys >> 32)
    shards = entries.keys[starts] >> 32
    offsets = np.append(starts, len(entries.keys)).astype(np.int32)
    columns = {
        "route": shards if route is None else np.full_like(shards, route),
        "shard": shards,
    }
    for values, (name, dtype) in zip(entries, _PACKED_TYPES.items()):
        buffers = [
            None,
            pa.py_buffer(offsets * dtype.itemsize),
            pa.py_buffer(values.astype(dtype, copy=False)),
        ]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(columns)


def _unpack_entries(packets: pa.RecordBatch) -> Entries:
    keys, ids, tags = (
        np.frombuffer(concat_text_bytes(packets[name])[0], dtype)
        for name, dtype in _PACKED_TYPES.items()
    )
    counts = pc.binary_length(packets["keys"]).to_numpy() // keys.itemsize
    return Entries(
        np.repeat(packets["shard"].to_numpy() << 32, counts) + keys, ids, tags
    )


def _find_route_collisions(
    route: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(entries: Entries) -> pa.RecordBatch:
        return pa.record_batch(list(entries), ["key", "id", "tag"])

    chunks = _coalesce_entries(map(_unpack_entries, batches))
    if route[0].as_py() < 0:
        yield from map(to_record_batch, chunks)
        return
    samples = Entries(
        np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)
    )
    for chunk in chunks:
        samples, overflow = _split_overflow_entries(_concatenate([samples, chunk]))
        yield to_record_batch(overflow)
    colliding = samples.take(_duplicate_key_positions(samples.keys))
    counts = _key_counts(colliding.keys)
    yield to_record_batch(
        colliding.take(np.repeat(colliding.tags[counts.cumsum() - counts] >= 0, counts))
    )
