"""Detect benchmark contamination in documents using SimHash over item-length sliding windows.

Each document window with the same length as an item is fingerprinted from its weighted word shingles. Items of that
length within a Hamming radius are candidates, and each candidate is verified against the actual words. Windows that
provably cannot pass verification are pruned before fingerprinting. The benchmark is broadcast, so documents are
scanned without a shuffle.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from stackquarry.functions.arrays import coalesce_to_empty
from stackquarry.llm.batches import (
    find_matching_indices,
    group_by_size,
    lengths_to_offsets,
    map_texts,
    run_starts,
    slice_by_bytes,
)
from stackquarry.llm.simhash import HammingIndex, simhashes
from stackquarry.llm.tables import checkpoint_and_release_shuffles
from stackquarry.llm.texts import (
    WORD_PATTERN,
    CharacterMap,
    RaggedArray,
    fingerprint,
    hash_runs,
    hash_shingles,
)
from stackquarry.operators.joins import skew_join, union_all

# Unicode name prefixes of scripts written without spaces between words.
_UNSPACED_SCRIPTS = re.compile("CJK|HIRAGANA|KATAKANA|THAI|LAO|KHMER|MYANMAR")
_BETWEEN_WORDS, _IN_WORD, _OWN_WORD, _INVISIBLE = range(4)
_FILTER_BITS = 24
_WINDOWS_PER_BATCH = 128
_ITEM_BYTES_PER_BATCH = 1 << 17
_LEAK_FIELDS = {
    **dict.fromkeys(("item_id", "first_word", "n_words"), pa.int64()),
    "similarity": pa.float64(),
    **dict.fromkeys(("first_line", "n_lines"), pa.int32()),
}
_LEAKS_SCHEMA = """array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double,
                         first_line: int, n_lines: int>>"""


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items.

    A window matches an item if their fingerprints are within ``radius`` bits and their weighted Jaccard similarity is
    at least ``min_percent``. Shingles have ``width`` words and are weighted by letter count, so runs of short, common
    words contribute least. With the defaults, most items of 15 or more words still match after one word is changed.
    Pairs exactly at the threshold differ in 25 bits on average, and about 99% fall within the radius. The benchmark
    is broadcast in parts of ``part_bytes``, each of which requires one pass over the documents.
    """

    width: int = 2
    min_percent: int = 70
    radius: int = 35
    part_bytes: int = 16 << 20


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``leaks``: the best window and its ``similarity`` for each benchmark ``item_id`` found anywhere in ``text``.

    A window is described by ``first_word`` and ``first_line`` (both 0-based), ``n_words`` and ``n_lines``. Ties go to
    the earliest window. Words are runs of Unicode letters, digits and marks after NFKC normalization and case folding.
    In scripts without spaces, each character is a word. A document shorter than an item is treated as one window. An
    item shorter than a shingle (by default, a single word) only matches documents that contain nothing else.

    Documents and items that are null or have no words never match. Items are deduplicated and may have a null id. An
    existing ``leaks`` column is replaced. All other columns and all rows, including duplicates, are preserved, and
    empty input is supported.
    """
    sc = documents.sparkSession.sparkContext
    items = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("binary")
    ).dropna(subset="text")
    parts = group_by_size(
        items.distinct().toLocalIterator(),
        lambda item: len(item.text) + 16,
        matching.part_bytes,
    )

    def build_leaks_column(index: Broadcast) -> Column:
        return map_texts("text", lambda: make_leak_finder(index.value), _LEAKS_SCHEMA)

    if len(first_parts := list(islice(parts, 2))) < 2:
        part_leaks = [
            build_leaks_column(sc.broadcast(BenchmarkIndex(part, matching)))
            for part in first_parts
        ]
        return documents.withColumn(
            "leaks", sort_array(concat(array().cast(_LEAKS_SCHEMA), *part_leaks))
        )

    join_key = fingerprint("text").alias("key")
    part_leaks = []
    for part in chain(first_parts, parts):
        index = sc.broadcast(BenchmarkIndex(part, matching))
        part_leaks.append(
            checkpoint_and_release_shuffles(
                documents.select(
                    join_key, explode(build_leaks_column(index)).alias("leak")
                )
            )
        )
        index.destroy()
    leaks = checkpoint_and_release_shuffles(
        union_all(part_leaks)
        .groupBy("key")
        .agg(sort_array(collect_set("leak")).alias("leaks"))
    )
    joined = skew_join(
        documents.select(join_key, struct("*").alias("row")), leaks, "key", "left"
    )
    return joined.select(
        col("row").withField("leaks", coalesce_to_empty("leaks")).alias("row")
    ).select("row.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak, leaving the rest unchanged."""
    with_leaks = find_leaks(
        documents.select(struct("*").alias("row"), "text"), benchmark, matching
    )
    return with_leaks.filter(size("leaks") == 0).select("row.*")


def drop_residual_leaks(
    documents: DataFrame,
    originals: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that still contain a line of any leak found in the original with the same ``doc_id``.

    Use this after removing lines from texts, when too little of an item may remain to be detected directly. Rows with
    all leaked lines removed are kept, as are rows with a null id or text. Kept rows are unchanged.
    """
    contaminated = find_leaks(
        originals.select("doc_id", "text"), benchmark, matching
    ).filter(size("leaks") > 0)
    passages = transform(
        "leaks", lambda leak: F.slice("lines", leak["first_line"] + 1, leak["n_lines"])
    )
    lines = contaminated.withColumn("lines", split("text", "\n"))
    lines = lines.select("doc_id", explode(flatten(passages)).alias("line"))
    leaked_lines = lines.filter(col("line").rlike(r"[\p{L}\p{N}]")).groupBy("doc_id")
    leaked_lines = checkpoint_and_release_shuffles(
        leaked_lines.agg(collect_set(xxhash64("line")).alias("leaked"))
    )
    joined = skew_join(
        documents.select("doc_id", struct("*").alias("row")),
        leaked_lines,
        "doc_id",
        "left",
    )
    has_leaked_line = arrays_overlap(
        "leaked", transform(split("row.text", "\n"), lambda line: xxhash64(line))
    )
    return joined.filter(~has_leaked_line.eqNullSafe(True)).select("row.*")


def add_long_line_items(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each item's long lines as extra items, to catch documents that quote only part of an item."""
    lines = benchmark.select("item_id", explode(split("text", "\n")).alias("text"))
    is_long = regexp_count("text", lit(WORD_PATTERN)) >= min_words
    return benchmark.select("item_id", "text").union(lines.filter(is_long))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] not in "LMN":
        return _INVISIBLE if category == "Cf" else _BETWEEN_WORDS
    return (
        _OWN_WORD
        if _UNSPACED_SCRIPTS.match(unicodedata.name(character, ""))
        else _IN_WORD
    )


class _ShingledTexts:
    """A batch of normalized, tokenized texts with their ``shingles`` and shingle ``weights``."""

    def __init__(
        self, texts: pa.Array, width: int, classify_chars: CharacterMap
    ) -> None:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        )
        normalized = [
            unicodedata.normalize("NFKC", text).casefold() + " " for text in decoded
        ]
        characters = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(list(map(len, normalized)))
        char_classes = classify_chars(characters).astype(np.int8)
        if (invisible := np.flatnonzero(char_classes == _INVISIBLE)).size:
            characters = np.delete(characters, invisible)
            char_classes = np.delete(char_classes, invisible)
            offsets -= np.searchsorted(invisible, offsets)
        is_word_char = char_classes != _BETWEEN_WORDS
        continues_word = (char_classes == _IN_WORD) & (
            np.roll(char_classes, 1) == _IN_WORD
        )
        starts = np.flatnonzero(is_word_char & ~continues_word)
        ends = np.flatnonzero(is_word_char & ~np.roll(continues_word, -1)) + 1
        self._characters = characters
        self._bounds = offsets
        self._starts = starts
        self._ends = ends
        self._width = width

        self._words = RaggedArray(
            hash_runs(characters[is_word_char], ends - starts),
            np.searchsorted(starts, offsets),
        )
        self.shingles = hash_shingles(self._words, width)
        text_indices = self.shingles.owners
        letter_offsets = lengths_to_offsets(ends - starts)
        first_words = (
            np.arange(len(text_indices))
            + (self._words.offsets - self.shingles.offsets)[text_indices]
        )
        self.weights = (
            letter_offsets[
                np.minimum(first_words + width, self._words.offsets[1:][text_indices])
            ]
            - letter_offsets[first_words]
        )

    def _span(self, text: int, start: int, n_shingles: int) -> slice:
        first_word = self._words.offsets[text] + start
        return slice(
            first_word,
            min(
                first_word + n_shingles + self._width - 1, self._words.offsets[text + 1]
            ),
        )

    def bag(self, text: int, start: int, n_shingles: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        span = self._span(text, start, n_shingles)
        bag = Counter()
        word_bounds = zip(self._starts[span].tolist(), self._ends[span].tolist())
        words = [
            self._characters[word_start:word_end].tobytes()
            for word_start, word_end in word_bounds
        ]
        for shingle in zip(
            *(words[shift:] for shift in range(min(self._width, len(words))))
        ):
            bag[shingle] += sum(map(len, shingle))
        return bag

    def extent(self, text: int, start: int, n_shingles: int) -> tuple[int, int, int]:
        """Return a window's word count, first line index and line count."""
        span = self._span(text, start, n_shingles)
        prefix = self._characters[self._bounds[text] : self._starts[span.start]]
        window = self._characters[self._starts[span.start] : self._ends[span.stop - 1]]
        return (
            span.stop - span.start,
            np.count_nonzero(prefix == ord("\n")),
            np.count_nonzero(window == ord("\n")) + 1,
        )


class BenchmarkIndex:
    """An index of benchmark items with their ``lengths`` in shingles and ``fingerprints``, built once and broadcast.

    An item's *anchors* are its rarest shingles across the indexed items. Their total weight is twice the weight that
    a match may be missing, so every match contains at least half of them by weight. Phrases shared by many items are
    not anchors, so they add no matching cost.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, bytes]], matching: MatchConfig
    ) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.matching = matching
        self.texts = pa.array([text for _, text in items], pa.binary())
        hashes, weights, self.lengths, self.fingerprints = map(
            np.concatenate, zip(*self._read_items())
        )

        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), self.lengths)
        offsets = lengths_to_offsets(self.lengths)
        _, shingle_ids, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        order = np.lexsort([-weights, frequencies[shingle_ids], item_indices])
        hashes, weights, cum_weights = (
            hashes[order],
            weights[order],
            lengths_to_offsets(weights[order]),
        )
        max_missing_weight = (
            np.diff(cum_weights[offsets]) * (100 - matching.min_percent) // 100
        )
        anchors = np.flatnonzero(
            cum_weights[:-1] - cum_weights[offsets][item_indices]
            <= 2 * max_missing_weight[item_indices]
        )
        anchors = anchors[np.argsort(hashes[anchors])]
        self._anchors = hashes[anchors]
        self._owners = item_indices[anchors]
        self._weights = weights[anchors].astype(np.int32)
        self._needed = (
            np.bincount(self._owners, self._weights, len(items)).astype(np.int64)
            - max_missing_weight
        )
        self._filter = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
        np.bitwise_or.at(self._filter, *_filter_bit_positions(self._anchors))

    def _read_items(self) -> Iterator[tuple[np.ndarray, ...]]:
        classify_chars = CharacterMap(_classify_character)
        for batch_slice in slice_by_bytes(self.texts, _ITEM_BYTES_PER_BATCH):
            items = _ShingledTexts(
                self.texts[batch_slice], self.matching.width, classify_chars
            )
            (hashes, offsets), weights = items.shingles, items.weights
            yield hashes, weights, np.diff(offsets), simhashes(
                hashes, weights, offsets[:-1], offsets[1:]
            )

    def promising_windows(
        self, shingles: RaggedArray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Return candidate windows as ``(text index, item length, sorted window starts)`` tuples.

        A window is a candidate if it contains enough anchor weight for some item of that length.
        """
        byte_indices, bit_masks = _filter_bit_positions(shingles.values)
        filter_hits = np.flatnonzero(self._filter.take(byte_indices) & bit_masks)
        hit_indices, anchor_indices = find_matching_indices(
            self._anchors, shingles.values[filter_hits]
        )
        order = np.argsort(self._owners[anchor_indices], kind="stable")
        positions = filter_hits[hit_indices[order]]
        anchor_indices = anchor_indices[order]
        items = self._owners[anchor_indices]
        cum_weights = lengths_to_offsets(self._weights[anchor_indices])
        # Starting from each anchor hit, find the first hit at which the cumulative weight reaches the item's threshold.
        last_hit = (
            np.minimum(
                np.searchsorted(cum_weights, cum_weights[:-1] + self._needed[items]),
                len(positions),
            )
            - 1
        )
        meets_threshold = (items[last_hit] == items) & (
            cum_weights[last_hit + 1] - cum_weights[:-1] >= self._needed[items]
        )
        text_indices = np.searchsorted(shingles.offsets, positions, side="right") - 1
        lengths = self.lengths[items]
        window_sizes = np.minimum(lengths, shingles.lengths[text_indices])
        min_starts = np.maximum(
            positions[last_hit] - window_sizes + 1, shingles.offsets[text_indices]
        )
        max_starts = np.minimum(
            positions, shingles.offsets[text_indices + 1] - window_sizes
        )

        starts_by_key = defaultdict(set)
        start_ranges = np.column_stack([text_indices, lengths, min_starts, max_starts])[
            meets_threshold & (min_starts <= max_starts)
        ]
        for text, length, min_start, max_start in start_ranges.tolist():
            starts_by_key[text, length].update(range(min_start, max_start + 1))
        return (
            (*key, np.array(sorted(starts))) for key, starts in starts_by_key.items()
        )


def _filter_bit_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 64 - _FILTER_BITS + 3).view(np.int64), np.uint8(1) << (
        hashes.astype(np.uint8) & 7
    )


def make_leak_finder(index: BenchmarkIndex) -> Callable[[pa.Array], pa.Array]:
    """Return a function that finds leaks of the indexed items in each text of a batch."""
    matching = index.matching
    classify_chars = CharacterMap(_classify_character)

    @cache
    def get_index_for_length(length: int) -> tuple[np.ndarray, HammingIndex]:
        item_indices = np.flatnonzero(index.lengths == length)
        return item_indices, HammingIndex(
            index.fingerprints[item_indices], matching.radius
        )

    @lru_cache(4_096)
    def get_item_bag(item: int) -> Counter:
        return _ShingledTexts(
            index.texts[item : item + 1], matching.width, classify_chars
        ).bag(0, 0, index.lengths[item])

    def verify_candidates(
        texts: _ShingledTexts, text: int, length: int, starts: np.ndarray
    ) -> Iterator[tuple]:
        (item_indices, hamming_index), (hashes, offsets), best_matches = (
            get_index_for_length(length),
            texts.shingles,
            {},
        )
        window_size = min(length, offsets[text + 1] - offsets[text])
        for batch_starts in np.split(
            starts, run_starts((starts - starts[0]) // _WINDOWS_PER_BATCH)
        )[1:]:
            window_indices, neighbors = hamming_index.search(
                simhashes(
                    hashes, texts.weights, batch_starts, batch_starts + window_size
                )
            )
            for start, item in zip(
                (batch_starts[window_indices] - offsets[text]).tolist(),
                item_indices[neighbors].tolist(),
            ):
                window_bag = texts.bag(text, start, window_size)
                intersection = (window_bag & get_item_bag(item)).total()
                union = window_bag.total() + get_item_bag(item).total() - intersection
                if (
                    100 * intersection >= matching.min_percent * union
                    and intersection / union > best_matches.get(item, (0,))[0]
                ):
                    best_matches[item] = intersection / union, start
        for item, (similarity, start) in best_matches.items():
            n_words, *line_span = texts.extent(text, start, window_size)
            yield index.ids[item], start, n_words, similarity, *line_span

    def find_batch_leaks(batch: pa.Array) -> pa.Array:
        texts = _ShingledTexts(batch, matching.width, classify_chars)
        leaks = [set() for _ in range(len(batch))]
        for text, length, starts in index.promising_windows(texts.shingles):
            leaks[text].update(verify_candidates(texts, text, length, starts))
        return pa.array(map(list, leaks), pa.list_(pa.struct(_LEAK_FIELDS)))

    return find_batch_leaks
