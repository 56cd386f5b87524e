"""128-bit SimHash fingerprints (Charikar 2002), searched by multi-index hashing (Norouzi et al. 2012).

Fingerprints are split into blocks. Any two within the Hamming radius differ by only a few bits in at least one
block, so probing the nearby values of each block finds every match.
"""

from functools import cache

import numpy as np

from stackquarry.llm.batches import find_matching_indices
from stackquarry.llm.texts import hash_integers

N_BLOCKS, BLOCK_BITS = 8, 16


def simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a fingerprint for each window of weighted shingles using prefix sums. Windows must be ascending."""
    span = slice(starts[0], stops[-1])
    bits = np.unpackbits(
        np.column_stack([hash_integers(hashes[span], salt) for salt in (1, 2)]).view(
            np.uint8
        ),
        axis=1,
    )
    prefix_sums = np.zeros((len(bits) + 1, bits.shape[1]), np.int32)
    np.cumsum(
        (2 * bits.view(np.int8) - 1) * weights[span, None].astype(np.int32),
        axis=0,
        out=prefix_sums[1:],
    )
    return np.packbits(
        prefix_sums[stops - starts[0]] > prefix_sums[starts - starts[0]], axis=1
    ).view(np.uint16)


class HammingIndex:
    """An index for exact Hamming radius search over fingerprints, stored as rows of ``N_BLOCKS`` 16-bit values."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._owners = np.argsort(fingerprints.T)
        self._values = np.sort(fingerprints.T)
        self._flips = cache(
            lambda n_bits: np.flatnonzero(
                np.bitwise_count(np.arange(1 << BLOCK_BITS)) <= n_bits
            )
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius, sorted by query."""
        blocks = range(min(N_BLOCKS, self._radius + 1))
        candidates = [
            self._near_in_block(block, queries[:, block, None]) for block in blocks
        ]
        query_rows, fingerprint_rows = np.divmod(
            np.unique(np.concatenate(candidates)), len(self._fingerprints)
        )
        is_match = (
            np.bitwise_count(
                queries[query_rows] ^ self._fingerprints[fingerprint_rows]
            ).sum(axis=1)
            <= self._radius
        )
        return query_rows[is_match], fingerprint_rows[is_match]

    def _near_in_block(self, block: int, query_values: np.ndarray) -> np.ndarray:
        # Pigeonhole principle: a pair that exceeds n_bits in every block differs by at least radius + 1 bits.
        n_bits = (self._radius - block) // N_BLOCKS
        values = self._values[block]
        if len(values) < len(flip_masks := self._flips(n_bits)):
            query_rows, entries = np.nonzero(
                np.bitwise_count(query_values ^ values) <= n_bits
            )
        else:
            probes, entries = find_matching_indices(
                values, (query_values ^ flip_masks.astype(values.dtype)).ravel()
            )
            query_rows = probes // len(flip_masks)
        return query_rows * len(self._fingerprints) + self._owners[block, entries]
