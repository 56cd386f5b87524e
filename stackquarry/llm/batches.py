"""Executor-side array helpers that process data in chunks, so memory use is independent of partition size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

T = TypeVar("T")
CHUNK_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split an array into slices of about ``n_bytes``. Texts are never split, so a long one can exceed that size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_starts = run_starts((sizes.cumsum() - sizes) // n_bytes)
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks that each contain about ``n_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], n_bytes):
            yield batch[row_slice]
        # Python workers are reused across tasks, and NumPy cannot use memory retained by Arrow's allocator.
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str,
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    n_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each text to a ``return_type`` value. Each task calls ``make_mapper`` once and runs the mapper per chunk."""

    @arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in batches:
            for row_slice in slice_by_bytes(texts, n_bytes):
                yield mapper(texts[row_slice])

    # Nondeterministic so the optimizer does not copy the UDF into a filter on its result and process every text twice.
    return map_texts_udf.asNondeterministic()(text)


def group_by_size(
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into lists, yielding each as soon as its total size reaches ``limit``."""
    buffer, size = [], 0
    for item in items:
        buffer.append(item)
        size += size_of(item)
        if size >= limit:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_matching_indices(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``keys`` and ``sorted_values`` of every pair of equal values."""
    starts = np.searchsorted(sorted_values, keys)
    matched = np.flatnonzero(sorted_values.take(starts, mode="clip") == keys)
    counts = (
        np.searchsorted(sorted_values, keys[matched], side="right") - starts[matched]
    )
    return np.repeat(matched, counts), np.repeat(
        starts[matched], counts
    ) + positions_in_runs(counts)
