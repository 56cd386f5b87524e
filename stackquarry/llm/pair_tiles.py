"""Count pairs of frequency ranks by their address in a tiled matrix, and serialize the arrays for shuffling.

The pair matrix is split into 256 x 256 tiles. Ranking by frequency concentrates the common pairs in a few tiles,
which are counted in dense arrays. The remaining tiles are sparse and are counted as sorted coordinates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stackquarry.llm.batches import run_starts
from stackquarry.llm.texts import concat_text_bytes, hash_integers

PACKET_SCHEMA = "shard bigint, rows binary"
_SIDE_BITS = 8
_CELL_BITS = 2 * _SIDE_BITS
_SIDE, _N_CELLS = 1 << _SIDE_BITS, 1 << _CELL_BITS
_MIN_DENSE_ENTRIES = _N_CELLS // 4
_SAMPLE_STRIDE = 64


@dataclass(frozen=True)
class PairMatrix:
    """Maps rank pairs to and from tile-major addresses in an ``n_rows`` by ``n_columns`` matrix."""

    n_rows: int
    n_columns: int

    def __post_init__(self) -> None:
        if (self.n_rows + _SIDE) * (self.n_columns + _SIDE) >= 2**63:
            raise ValueError(
                f"{self.n_rows:,} by {self.n_columns:,} pairs have no 64-bit addresses."
            )

    @property
    def _tiles_per_row(self) -> int:
        return self.n_columns // _SIDE + 1

    def addresses(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        tiles = (rows >> _SIDE_BITS) * self._tiles_per_row + (columns >> _SIDE_BITS)
        return (
            tiles << _CELL_BITS | (rows & _SIDE - 1) << _SIDE_BITS | columns & _SIDE - 1
        )

    def pairs(self, addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tile_rows, tile_columns = np.divmod(
            addresses >> _CELL_BITS, self._tiles_per_row
        )
        rows, columns = np.divmod(addresses & _N_CELLS - 1, _SIDE)
        return tile_rows * _SIDE + rows, tile_columns * _SIDE + columns


def index_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array of distinct values, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    positions = np.searchsorted(sorted_values, targets)
    return np.where(
        sorted_values.take(positions, mode="clip") == targets, positions, -1
    )


def count_by_address(
    addresses: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Return one (address, count) row per distinct address. If given, ``counts`` must be positive and are summed."""
    # Sampling every 64th entry is enough to identify the dense tiles. The dense and sparse paths are both exact.
    tiles, sample_counts = np.unique_counts(addresses[::_SAMPLE_STRIDE] >> _CELL_BITS)
    dense_tiles = np.sort(tiles[sample_counts * _SAMPLE_STRIDE >= _MIN_DENSE_ENTRIES])
    slots = index_in_sorted(dense_tiles, addresses >> _CELL_BITS)
    is_dense = slots >= 0

    cells = slots[is_dense] << _CELL_BITS | addresses[is_dense] & _N_CELLS - 1
    totals = np.bincount(cells, None if counts is None else counts[is_dense]).astype(
        np.int64
    )
    nonzero_cells = np.flatnonzero(totals)
    dense = (
        dense_tiles[nonzero_cells >> _CELL_BITS] << _CELL_BITS
        | nonzero_cells & _N_CELLS - 1,
        totals[nonzero_cells],
    )
    sparse = _sorted_coordinates(
        addresses[~is_dense], None if counts is None else counts[~is_dense]
    )
    return np.concatenate([np.column_stack(dense), np.column_stack(sparse)])


def _sorted_coordinates(
    addresses: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    if counts is None or not len(addresses):
        return np.unique_counts(addresses)
    order = np.argsort(addresses)
    starts = run_starts(addresses[order])
    return addresses[order[starts]], np.add.reduceat(counts[order], starts)


def pack_rows(rows: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Hash-partition rows by the address in their first column, and serialize one packet per non-empty shard."""
    shards = (hash_integers(rows[:, 0]) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    starts = run_starts(shards[order])
    packets = [
        part.tobytes() for part in np.split(rows.take(order, axis=0), starts)[1:]
    ]
    return pa.record_batch(
        {
            "shard": shards[order[starts]].astype(np.int64),
            "rows": pa.array(packets, pa.binary()),
        }
    )


def unpack_rows(packets: pa.Array, width: int) -> np.ndarray:
    """Deserialize packets into an int64 array with ``width`` columns."""
    return np.frombuffer(
        concat_text_bytes(packets)[0] if len(packets) else b"", np.int64
    ).reshape(-1, width)
