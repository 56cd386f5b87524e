"""Vectorized character, word and shingle operations on batches of texts. Null texts are treated as empty."""

import sys
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct, xxhash64

from stackquarry.llm.batches import lengths_to_offsets, positions_in_runs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_BYTES = b" \t\n\v\f\r"
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """The concatenated ``values`` of a batch of texts. The values of text ``i`` start at ``offsets[i]``."""

    values: np.ndarray | pa.Array
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit text fingerprint. The 64-bit ``id`` alone suffices where a collision only adds a candidate."""
    return struct(xxhash64(text).alias("id"), xxhash64(lit(1), text).alias("check"))


def document_key() -> Column:
    """Return a non-null key shared by rows with the same ``doc_id`` and ``text``. It sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("version"),
    )


def hash_integers(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct integers never collide."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64((salt + 1) * int(_GOLDEN) % 2**64)
    hashes ^= hashes >> 30
    hashes *= _FIRST_MIX
    hashes ^= hashes >> 27
    hashes *= _SECOND_MIX
    hashes ^= hashes >> 31
    return hashes


def concat_text_bytes(texts: pa.Array, ending: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, appending ``ending`` to each, and return the bytes and the offset of each text."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", ending
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def code_points(texts: pa.Array, ending: str = "") -> RaggedArray:
    """Return the code points of each text with ``ending`` appended. Invalid UTF-8 is replaced with U+FFFD."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    try:
        lengths = pc.utf8_length(texts.cast(pa.string())).to_numpy() + len(ending)
    except pa.ArrowInvalid:
        return code_points(
            pa.array([text.decode(errors="replace") for text in texts.to_pylist()]),
            ending,
        )
    data, _ = concat_text_bytes(texts, ending.encode())
    return RaggedArray(
        np.frombuffer(data.decode().encode("utf-32-le"), "<u4"),
        lengths_to_offsets(lengths),
    )


class CharacterMap:
    """Vectorizes a function from characters to non-negative integers, caching its result per distinct character."""

    def __init__(self, function: Callable[[str], int]) -> None:
        self._function = function
        self._known = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, characters: np.ndarray) -> np.ndarray:
        mapped = self._known.take(characters)
        if (is_uncached := mapped < 0).any():
            for code_point in np.unique(characters[is_uncached]):
                self._known[code_point] = self._function(chr(code_point))
            mapped = self._known.take(characters)
        return mapped


def split_words(texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> RaggedArray:
    """Split texts on ASCII ``separators`` and lowercase A-Z. The words are stored as a binary array."""
    data, text_offsets = concat_text_bytes(texts, b" ")
    data = data.translate(bytes.maketrans(separators, b" " * len(separators)).lower())
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(data.translate(None, b" ")),
    ]
    return RaggedArray(
        pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        np.searchsorted(starts, text_offsets),
    )


def hash_words(words: RaggedArray) -> RaggedArray:
    """Compute a 64-bit hash of each word from :func:`split_words`, reading eight bytes at a time."""
    _, word_offsets, data = words.values.buffers()
    word_offsets = np.frombuffer(word_offsets, np.int32).astype(np.int64)
    blocks = np.ndarray(
        len(data) + 1, "<u8", data.to_pybytes() + bytes(8), strides=(1,)
    )
    n_blocks = (np.diff(word_offsets) + 7) >> 3
    starts = np.repeat(word_offsets[:-1], n_blocks) + 8 * positions_in_runs(n_blocks)
    remaining = np.repeat(word_offsets[1:], n_blocks) - starts
    hashes = hash_integers(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view(np.uint64) * _GOLDEN
    )
    return RaggedArray(
        np.diff(hashes.cumsum()[n_blocks.cumsum() - 1], prepend=np.uint64(0)),
        words.offsets,
    )


def hash_runs(characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each consecutive run of characters. Runs must be non-empty."""
    hashes = hash_integers(positions_in_runs(lengths) << 32 | characters)
    return np.diff(hashes.cumsum()[lengths.cumsum() - 1], prepend=np.uint64(0))


def hash_shingles(tokens: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` tokens, keeping their dtype. A shorter, non-empty text yields one shingle."""
    half_bits = 4 * tokens.values.itemsize
    padding, first_mix, second_mix = np.array(
        [_GOLDEN, _FIRST_MIX, _SECOND_MIX]
    ).astype(tokens.values.dtype)
    columns, is_valid, offsets = _shingle_columns(tokens.values, tokens, width, padding)
    hashes = columns[0] * first_mix
    for column in columns[1:]:
        hashes += column
        hashes *= first_mix
    hashes ^= hashes >> half_bits
    hashes *= second_mix
    hashes ^= hashes >> half_bits
    return RaggedArray(hashes[is_valid], offsets)


def encode_shingles(tokens: RaggedArray, width: int) -> RaggedArray:
    """Encode shingles as integers. A collision-free alternative to :func:`hash_shingles` for small token values."""
    base = int(tokens.values.max(initial=0)) + 2
    columns, is_valid, offsets = _shingle_columns(
        tokens.values.astype(np.int64), tokens, width, base - 1
    )
    codes, upper_bound = columns[0], base
    for column in columns[1:]:
        if upper_bound * base >= 2**63:
            codes, upper_bound = np.unique_inverse(codes).inverse_indices, len(codes)
        codes = codes * base + column
        upper_bound = upper_bound * base
    return RaggedArray(codes[is_valid], offsets)


def to_sorted_sets(array: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values of each text. The input values are sorted in place."""
    values, offsets = array
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return RaggedArray(
        values[is_first[:-1]],
        offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
    )


def _shingle_columns(
    values: np.ndarray, tokens: RaggedArray, width: int, padding: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return one array per sliding-window position, a mask of the windows within a single text, and their offsets."""
    pad_lengths = np.where(tokens.lengths > 0, np.maximum(width - tokens.lengths, 0), 0)
    if pad_lengths.any():
        values = np.insert(values, np.repeat(tokens.offsets[1:], pad_lengths), padding)
    lengths = tokens.lengths + pad_lengths
    n_windows = max(len(values) - width + 1, 0)
    counts = np.maximum(lengths - width + 1, 0)
    is_valid = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([counts, lengths - counts]).ravel(),
    )
    return (
        [values[shift : shift + n_windows] for shift in range(width)],
        is_valid[:n_windows],
        lengths_to_offsets(counts),
    )
