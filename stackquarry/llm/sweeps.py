"""Find the remaining similarity edges in a large tile with vectorized comparisons of one text against thousands."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from stackquarry.llm.batches import (
    lengths_to_offsets,
    positions_in_runs,
    run_starts,
    slice_by_bytes,
)
from stackquarry.llm.pair_tiles import index_in_sorted
from stackquarry.llm.texts import RaggedArray, to_sorted_sets

# A shingle in more than 1/N of the texts is cheaper to store as one bit per text than as a posting list.
_COMMON_FREQUENCY_DIVISOR = 16
_SAMPLE_SIZE = 128
_CHUNK_BYTES = 1 << 17


class _SetIndex:
    """An index of shingle sets, with bitsets for common shingles and posting lists for rare ones.

    A sample of the texts determines which shingles are common. Both representations give exact overlap counts.
    """

    def __init__(
        self,
        texts: pa.Array,
        hashed_sets_fn: Callable[[pa.Array], RaggedArray],
        min_percent: int,
    ) -> None:
        common_shingles = _find_common_shingles(texts, hashed_sets_fn)
        sizes = []
        n_rare = []
        rare_shingles = []
        self._bits = np.zeros((len(common_shingles) // 64 + 1, len(texts)), np.uint64)
        for rows in slice_by_bytes(texts, _CHUNK_BYTES):
            sets = hashed_sets_fn(texts[rows])
            bit_indices = index_in_sorted(common_shingles, sets.values)
            set_ids = sets.owners
            is_rare = bit_indices < 0
            cells = (bit_indices >> 6) * len(texts) + rows.start + set_ids
            np.add.at(
                self._bits.reshape(-1),
                cells[~is_rare],
                np.uint64(1) << (bit_indices[~is_rare] & 63).view(np.uint64),
            )
            sizes.append(sets.lengths)
            n_rare.append(np.bincount(set_ids[is_rare], minlength=len(sets.lengths)))
            rare_shingles.append(sets.values[is_rare])
        sizes, n_rare, rare_shingles = map(
            np.concatenate, (sizes, n_rare, rare_shingles)
        )
        self._hurdles = (min_percent * sizes).astype(
            np.int32 if sizes.max() < 2**23 else np.int64
        )
        self._min_percent = min_percent
        self._bounds = lengths_to_offsets(n_rare)
        order = np.argsort(rare_shingles).astype(np.int32)
        self._holders = np.repeat(np.arange(len(texts), dtype=np.int32), n_rare)[order]
        rare_shingles.sort()
        self._list_starts = np.append(
            run_starts(rare_shingles), len(rare_shingles)
        ).astype(np.int32)
        self._list_sizes = np.diff(self._list_starts)
        self._lists = np.empty(len(rare_shingles), np.int32)
        self._lists[order] = np.repeat(
            np.arange(len(self._list_sizes), dtype=np.int32), self._list_sizes
        )

    def similar(self, row: int, start: int, stop: int) -> np.ndarray:
        """Return the rows in ``[start, stop)`` whose Jaccard similarity to ``row`` meets the threshold."""
        popcounts = np.bitwise_count(
            self._bits[:, start:stop] & self._bits[:, row, None]
        )
        overlaps = popcounts.sum(axis=0, dtype=self._hurdles.dtype)
        posting_list_ids = self._lists[self._bounds[row] : self._bounds[row + 1]]
        posting_sizes = self._list_sizes[posting_list_ids]
        matches = self._holders[
            np.repeat(self._list_starts[posting_list_ids], posting_sizes)
            + positions_in_runs(posting_sizes)
        ]
        np.add.at(
            overlaps,
            matches[(matches >= start) & (matches < stop)] - start,
            overlaps.dtype.type(1),
        )
        thresholds = self._hurdles[start:stop] + self._hurdles[row]
        return start + np.flatnonzero(
            (100 + self._min_percent) * overlaps >= thresholds
        )


def _find_common_shingles(
    texts: pa.Array, hashed_sets_fn: Callable[[pa.Array], RaggedArray]
) -> np.ndarray:
    sample = texts.take(np.arange(0, len(texts), len(texts) // _SAMPLE_SIZE + 1))
    values = np.concatenate(
        [
            hashed_sets_fn(sample[rows]).values
            for rows in slice_by_bytes(sample, _CHUNK_BYTES)
        ]
    )
    shingles, frequencies = np.unique(values, return_counts=True)
    return shingles[
        (frequencies * _COMMON_FREQUENCY_DIVISOR > len(sample)) & (frequencies > 1)
    ]


def sweep_tile(
    tile: pa.Table,
    exact_shingles_fn: Callable[[pa.Array], RaggedArray],
    hashed_sets_fn: Callable[[pa.Array], RaggedArray],
    min_percent: int,
) -> pa.Table:
    """Return (``left``, ``right``) edges that connect all components of a tile linked by a similar candidate pair.

    If the tile has two values of ``side``, only pairs across them are compared; otherwise all pairs are. Similar pairs
    are found with the hashes from ``hashed_sets_fn``, and each edge is verified on the ids from ``exact_shingles_fn``.
    """
    tile = tile.sort_by([("side", "ascending"), ("id", "ascending")])
    texts, probed, unprobed = (
        tile[name].combine_chunks() for name in ("text", "probed", "unprobed")
    )
    sides, ids, components = (
        tile[name].to_numpy().copy() for name in ("side", "id", "component")
    )
    index = _SetIndex(texts, hashed_sets_fn, min_percent)
    n_first_side = np.count_nonzero(sides == sides[0])
    edges = []

    def has_probe_match(row: int, other: int) -> bool:
        return not set(probed[row].as_py()).isdisjoint(
            probed[other].as_py() + unprobed[other].as_py()
        )

    def are_similar(row: int, other: int) -> bool:
        shingles = to_sorted_sets(exact_shingles_fn(texts.take([row, other]))).values
        return (100 + min_percent) * np.count_nonzero(
            np.diff(np.sort(shingles)) == 0
        ) >= min_percent * len(shingles)

    if n_first_side == len(ids):
        search_ranges = ((row, 0, row) for row in range(1, n_first_side))
    elif 2 * n_first_side <= len(ids):
        search_ranges = ((row, n_first_side, len(ids)) for row in range(n_first_side))
    else:
        search_ranges = (
            (row, 0, n_first_side) for row in range(n_first_side, len(ids))
        )
    for row, start, stop in search_ranges:
        candidates = index.similar(row, start, stop)
        while len(candidates := candidates[components[candidates] != components[row]]):
            other, candidates = candidates[0], candidates[1:]
            if (
                has_probe_match(row, other) or has_probe_match(other, row)
            ) and are_similar(row, other):
                components[components == components[row]] = components[other]
                edges.append((other, row))
    return pa.table(
        list(ids[np.array(edges, np.int64).reshape(-1, 2).T]), ["left", "right"]
    )
