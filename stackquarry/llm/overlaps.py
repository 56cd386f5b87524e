"""Vectorized exact all-pairs Jaccard comparison, for groups with many pairs just below the threshold."""

from collections.abc import Iterator, Sequence

import numpy as np

from stackquarry.llm.batches import lengths_to_offsets, positions_in_runs

# An element in more than 1/N of the sets is cheaper to store as a dense matrix column than as a posting list.
_DENSE_FREQUENCY_DIVISOR = 12
_CELLS_PER_BATCH = 1 << 21


def iter_similar_predecessors(
    sets: Sequence[np.ndarray], min_percent: int
) -> Iterator[int]:
    """Yield, for each set, a bitmask of the earlier sets whose Jaccard similarity to it is at least ``min_percent``.

    Overlaps of frequent elements, such as those from a shared template, are counted by matrix multiplication.
    Overlaps of rare elements are counted through an inverted index.
    """
    sizes = np.array([len(elements) for elements in sets])
    n_sets = len(sets)
    set_ids = np.repeat(np.arange(n_sets), sizes)
    offsets = lengths_to_offsets(sizes)
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_frequent = (frequencies * _DENSE_FREQUENCY_DIVISOR > n_sets) & (frequencies > 1)
    # float32 represents integers exactly up to 2 ** 24.
    matrix = np.zeros(
        (n_sets, np.count_nonzero(is_frequent)),
        np.float32 if sizes.max() < 2**16 else np.float64,
    )
    matrix[
        set_ids[is_frequent[element_ids]],
        (is_frequent.cumsum() - 1)[element_ids[is_frequent[element_ids]]],
    ] = 1
    postings = set_ids[np.argsort(element_ids)]
    posting_starts = lengths_to_offsets(frequencies)
    posting_sizes = np.where(is_frequent, 0, frequencies)
    scaled_sizes = (min_percent * sizes).astype(matrix.dtype)

    batch_size = _CELLS_PER_BATCH // n_sets + 1
    for start in range(0, n_sets, batch_size):
        for row, overlaps in enumerate(
            matrix[start : start + batch_size] @ matrix[: start + batch_size].T, start
        ):
            row_elements = element_ids[offsets[row] : offsets[row + 1]]
            matches = postings[
                np.repeat(posting_starts[row_elements], posting_sizes[row_elements])
                + positions_in_runs(posting_sizes[row_elements])
            ]
            np.add.at(overlaps, matches[matches < row], overlaps.dtype.type(1))
            is_similar = (100 + min_percent) * overlaps[:row] >= scaled_sizes[
                :row
            ] + scaled_sizes[row]
            yield int.from_bytes(np.packbits(is_similar, bitorder="little"), "little")
