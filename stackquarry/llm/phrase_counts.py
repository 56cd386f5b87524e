"""Exact counts of all frequent phrases (n-grams) in a corpus, using direct addressing.

Frequent words are encoded as their frequency ranks, and each position becomes a *window*: the rank of the prefix
starting there, followed by the ranks of the next words. The first two ranks of each window are counted as a cell of
a tiled matrix. Frequent pairs are then ranked and replace their two ranks, all other windows are dropped, and the
step repeats for phrases one word longer. A phrase cannot be more frequent than any bigram it contains, so a window
is also truncated at any later bigram that is known to be infrequent.

Only a fixed number of the most frequent words and pairs is broadcast. These cover all the hot keys, so the rest can
be looked up with a shuffle that is not skewed. A Bloom filter drops most windows with infrequent pairs beforehand.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    instr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    substr,
    substring_index,
)

from stackquarry.llm.batches import group_by_size, chunk_batches
from stackquarry.llm.pair_tiles import (
    PACKET_SCHEMA,
    PairMatrix,
    pack_rows,
    index_in_sorted,
    count_by_address,
    unpack_rows,
)
from stackquarry.llm.tables import (
    MAX_BLOOM_FILTER_WORDS,
    checkpoint_and_release_shuffles,
)
from stackquarry.llm.texts import concat_text_bytes, hash_integers, split_words
from stackquarry.operators.joins import skew_join, union_all
from stackquarry.operators.ranking import with_row_number

UNKNOWN_LANGUAGE = "und"
# Phrases never span these punctuation marks or line breaks.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_DELIMITERS_TO_PERIODS = bytes.maketrans(
    PHRASE_DELIMITERS, b"." * len(PHRASE_DELIMITERS)
)
_NO_WORD = -1
_TEXT_CHUNK_BYTES = 2 << 20
_WORDS_PER_FLUSH = 600_000
_WINDOWS_PER_PACKET = 256


@dataclass(frozen=True)
class TilingConfig:
    """Memory limits, which do not affect the resulting counts.

    The ranks of at most ``n_cached_words`` words and ``n_cached_pairs`` pairs are broadcast, and each task counts
    about ``load`` windows at a time.
    """

    n_cached_words: int = 250_000
    n_cached_pairs: int = 250_000
    load: int = 1_000_000


class PhraseCounts(NamedTuple):
    """Counts ``n`` of each frequent ``phrase`` by ``lang`` (``phrases``) and of all words by ``lang`` (``totals``)."""

    phrases: DataFrame
    totals: DataFrame


class _RankedTable(NamedTuple):
    """A table of ``size`` rows, where ``id`` is the row number in descending order of the count ``n``."""

    table: DataFrame
    size: int


class _WindowSource(NamedTuple):
    """A table, a reader that decodes it into window arrays of ``width`` columns, and an upper bound on their rows."""

    table: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
    width: int
    at_most: int


def count_phrases(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    tiling: TilingConfig = TilingConfig(),
) -> PhraseCounts:
    """Count, per ``lang``, each phrase of 1 to ``max_words`` words that occurs at least ``min_count`` times.

    Each full ``text`` is split at :data:`PHRASE_DELIMITERS` and then tokenized on spaces and tabs, with A-Z
    lowercased. Occurrences may overlap, and duplicate rows are each counted. A null text is treated as empty, a null
    language as ``und``, and other columns are ignored. If the input has no words, both tables are empty.
    """
    texts = documents.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    counts = checkpoint_and_release_shuffles(
        texts.mapInArrow(_count_words, "key binary, n bigint")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    key = col("key").cast("string")
    lang = substr(key, instr(key, " ") + 1).alias("lang")
    word = substring_index(key, " ", 1)
    words, n_occurrences = _rank_by_count(counts.filter(col("n") >= min_count), "key")
    last_words = words.table.select(col("id").alias("right"), word.alias("word"))

    ranked = words
    levels = [words.table.select("id", lang, word.alias("phrase"), "n")]
    windows = _build_word_windows(texts, words, max_words, n_occurrences, tiling)
    while windows.width > 1 and ranked.size:
        matrix = PairMatrix(ranked.size, words.size)
        ranked, n_occurrences = _rank_by_count(
            checkpoint_and_release_shuffles(
                _frequent_pairs(windows, matrix, min_count, tiling)
            ),
            "address",
        )
        prefixes = levels[-1].select(col("id").alias("left"), "lang", "phrase")
        decoded = skew_join(
            skew_join(ranked.table, prefixes, "left"), last_words, "right"
        )
        levels.append(
            checkpoint_and_release_shuffles(
                decoded.select(
                    "id", "lang", concat_ws(" ", "phrase", "word").alias("phrase"), "n"
                )
            )
        )
        if windows.width == 2:
            break
        windows = _advance(
            windows,
            matrix,
            ranked,
            n_occurrences,
            tiling,
            of_words=windows.width == max_words,
        )
    return PhraseCounts(
        union_all(levels).drop("id"), counts.groupBy(lang).agg(F.sum("n").alias("n"))
    )


def _rank_by_count(counts: DataFrame, key: str) -> tuple[_RankedTable, int]:
    size, n_occurrences = counts.agg(count("*"), F.sum("n")).first()
    return (
        _RankedTable(with_row_number(counts, [desc("n"), key], "id"), size),
        n_occurrences or 0,
    )


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """Return dictionary-encoded tokens and their ``word lang`` keys. Phrase delimiters have a null key."""
    tokens, keys, n_keys = [], [], 0
    for lang in batch["lang"].unique():
        data, _ = concat_text_bytes(
            batch["text"].filter(pc.equal(batch["lang"], lang)), b"."
        )
        words = split_words(
            pa.array([data.translate(_DELIMITERS_TO_PERIODS).replace(b".", b" . ")])
        ).values.dictionary_encode()
        vocabulary = pc.if_else(
            pc.equal(words.dictionary, b"."), None, words.dictionary
        )
        keys.append(
            pc.binary_join_element_wise(vocabulary, lang.cast(pa.binary()), b" ")
        )
        tokens.append(words.indices.to_numpy() + n_keys)
        n_keys += len(vocabulary)
    return np.concatenate(tokens), pa.concat_arrays(keys)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        tokens, keys = _tokenize(batch)
        return pa.table({"key": keys, "n": np.bincount(tokens)}).drop_null()

    for tables in group_by_size(
        map(count_batch, chunk_batches(batches, _TEXT_CHUNK_BYTES)),
        len,
        _WORDS_PER_FLUSH,
    ):
        totals = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


def _build_word_windows(
    texts: DataFrame,
    words: _RankedTable,
    width: int,
    n_occurrences: int,
    tiling: TilingConfig,
) -> _WindowSource:
    """Build the windows of word ranks, directly from the texts if all frequent words fit in the broadcast."""
    cached_words = (
        words.table.filter(col("id") < tiling.n_cached_words)
        .select("id", "key")
        .toArrow()
        .sort_by("id")
    )
    broadcast_words = texts.sparkSession.sparkContext.broadcast(
        cached_words["key"].combine_chunks().cast(pa.binary())
    )
    if words.size <= tiling.n_cached_words:
        return _WindowSource(
            texts,
            partial(_read_text_windows, broadcast_words, width),
            width,
            n_occurrences,
        )

    blocks = texts.mapInArrow(
        partial(_encode_rank_blocks, broadcast_words, width),
        "ranks binary, rare array<binary>",
    )
    blocks = checkpoint_and_release_shuffles(
        blocks.withColumn("block", monotonically_increasing_id())
    )
    rare_ranks = skew_join(
        blocks.select("block", posexplode("rare").alias("slot", "key")),
        words.table,
        "key",
    )
    rare_ranks = rare_ranks.groupBy("block").agg(
        collect_list(struct("slot", "id")).alias("found")
    )
    blocks = blocks.select("block", "ranks", F.size("rare").alias("n_rare")).join(
        rare_ranks, "block", "left"
    )
    return _WindowSource(
        checkpoint_and_release_shuffles(blocks),
        partial(_read_block_windows, width),
        width,
        n_occurrences,
    )


def _sliding_windows(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the windows that start with two frequent words. Ranks after an infrequent word are never read."""
    windows = np.lib.stride_tricks.sliding_window_view(ranks, width)
    return windows[(windows[:, 0] != _NO_WORD) & (windows[:, 1] != _NO_WORD)]


def _read_text_windows(
    commonest: Broadcast, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for tokens, keys in map(_tokenize, chunk_batches(batches, _TEXT_CHUNK_BYTES)):
        ranks = (
            pc.index_in(keys, commonest.value)
            .fill_null(_NO_WORD)
            .to_numpy()
            .take(tokens)
        )
        yield _sliding_windows(np.append(ranks, np.full(width - 1, _NO_WORD)), width)


def _encode_rank_blocks(
    commonest: Broadcast, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts as overlapping blocks of ranks, with -2, -3, ... as placeholders for the block's ``rare`` words."""
    for tokens, keys in map(_tokenize, chunk_batches(batches, _TEXT_CHUNK_BYTES)):
        key_ranks = (
            pc.index_in(keys, commonest.value)
            .fill_null(_NO_WORD)
            .to_numpy()
            .astype(np.int64)
        )
        is_rare = (key_ranks == _NO_WORD) & keys.is_valid().to_numpy(
            zero_copy_only=False
        )
        tokens = np.pad(tokens, (0, width - 1), "edge")
        blocks = []
        step = 4 * _WINDOWS_PER_PACKET
        for start in range(0, len(tokens) - width + 1, step):
            block = tokens[start : start + step + width - 1]
            ranks, (rare_tokens, slots) = key_ranks[block], np.unique_inverse(
                block[is_rare[block]]
            )
            ranks[is_rare[block]] = _NO_WORD - 1 - slots
            blocks.append(
                {"ranks": ranks.tobytes(), "rare": keys.take(rare_tokens).to_pylist()}
            )
        yield pa.RecordBatch.from_pylist(
            blocks, pa.schema({"ranks": pa.binary(), "rare": pa.list_(pa.binary())})
        )


def _read_block_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    def decode_block(
        ranks: pa.Scalar, n_rare: pa.Scalar, matches: pa.Scalar
    ) -> np.ndarray:
        ranks = np.frombuffer(ranks.as_buffer(), np.int64).copy()
        rare_ranks = np.full(n_rare.as_py(), _NO_WORD)
        if matches.is_valid:
            rare_ranks[matches.values.field("slot").to_numpy()] = matches.values.field(
                "id"
            ).to_numpy()
        ranks[ranks < _NO_WORD] = rare_ranks[_NO_WORD - 1 - ranks[ranks < _NO_WORD]]
        return _sliding_windows(ranks, width)

    for batch in batches:
        blocks = map(decode_block, batch["ranks"], batch["n_rare"], batch["found"])
        yield from map(
            np.concatenate, group_by_size(blocks, len, _TEXT_CHUNK_BYTES // 8)
        )


def _frequent_pairs(
    windows: _WindowSource, matrix: PairMatrix, min_count: int, tiling: TilingConfig
) -> DataFrame:
    """Count the leading pair of each window, and return the pairs that occur at least ``min_count`` times.

    Counts are pre-aggregated on the map side, so even a hot pair shuffles only one count per chunk of windows.
    """
    read_windows = windows.read
    n_shards = windows.at_most // tiling.load + 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        addresses = (
            matrix.addresses(rows[:, 0], rows[:, 1]) for rows in read_windows(batches)
        )
        for chunk in group_by_size(addresses, len, tiling.load):
            yield pack_rows(count_by_address(np.concatenate(chunk)), n_shards)

    def merge_counts(packets: pa.Table) -> pa.Table:
        totals = count_by_address(*unpack_rows(packets["rows"].combine_chunks(), 2).T)
        addresses, counts = totals[totals[:, 1] >= min_count].T
        return pa.table(
            [addresses, *matrix.pairs(addresses), counts],
            ["address", "left", "right", "n"],
        )

    shards = windows.table.mapInArrow(count_pairs, PACKET_SCHEMA).groupBy("shard")
    return shards.applyInArrow(
        merge_counts, "address bigint, left bigint, right bigint, n bigint"
    )


def _advance(
    windows: _WindowSource,
    matrix: PairMatrix,
    pairs: _RankedTable,
    n_occurrences: int,
    tiling: TilingConfig,
    of_words: bool,
) -> _WindowSource:
    """Replace the first two ranks of each window with their pair's rank, if the pair is frequent and a word follows.

    Other windows are dropped. If ``of_words`` is set, the pairs are word bigrams and are also used to truncate each
    window at the first bigram known to be infrequent.
    """
    read_windows = windows.read
    width = windows.width - 1
    n_shards = windows.at_most // tiling.load + 1
    is_cached = col("id") < tiling.n_cached_pairs
    cached_pairs = (
        pairs.table.filter(is_cached)
        .select("address", "id")
        .toArrow()
        .sort_by("address")
    )
    broadcast_pairs = pairs.table.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in cached_pairs.columns]
    )
    bloom_filter = pairs.table.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(pairs)
    )

    def may_be_frequent(rows: np.ndarray, start: int) -> np.ndarray:
        slots, bits = _bloom_filter_bits(
            matrix.addresses(rows[:, start], rows[:, start + 1]),
            len(bloom_filter.value),
        )
        return bloom_filter.value.take(slots) & bits == bits

    def resolve_cached_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in read_windows(batches):
            rows = rows[rows[:, 2] != _NO_WORD]
            rows = rows[may_be_frequent(rows, 0)]
            if of_words:
                rows = rows[may_be_frequent(rows, 1)]
                for start in range(2, width):
                    rows[~may_be_frequent(rows, start), start + 1 :] = _NO_WORD
            rows[:, 1] = matrix.addresses(rows[:, 0], rows[:, 1])
            matched, unmatched = _look_up_ranks(rows[:, 1:], *broadcast_pairs.value)
            yield from (_serialize_windows(matched), pack_rows(unmatched, n_shards))

    def pack_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_rows(np.column_stack(batch.columns), n_shards) for batch in batches
        )

    def resolve_rare_pairs(
        window_packets: pa.Table, rank_packets: pa.Table
    ) -> pa.Table:
        ranks = unpack_rows(rank_packets["rows"].combine_chunks(), 2)
        matched, _ = _look_up_ranks(
            unpack_rows(window_packets["rows"].combine_chunks(), width),
            *ranks[np.argsort(ranks[:, 0])].T.copy(),
        )
        return pa.table(_serialize_windows(matched))

    packets = checkpoint_and_release_shuffles(
        windows.table.mapInArrow(resolve_cached_pairs, PACKET_SCHEMA)
    )
    resolved = packets.filter(col("shard").isNull())
    if pairs.size > tiling.n_cached_pairs:
        rare_ranks = (
            pairs.table.filter(~is_cached)
            .select("address", "id")
            .mapInArrow(pack_ranks, PACKET_SCHEMA)
            .groupBy("shard")
        )
        unresolved = packets.filter(col("shard").isNotNull()).groupBy("shard")
        resolved = resolved.union(
            checkpoint_and_release_shuffles(
                unresolved.cogroup(rare_ranks).applyInArrow(
                    resolve_rare_pairs, PACKET_SCHEMA
                )
            )
        )
    return _WindowSource(
        resolved, partial(_deserialize_windows, width), width, n_occurrences
    )


def _build_bloom_filter(pairs: _RankedTable) -> np.ndarray:
    """Build a Bloom filter of the frequent pairs. Its size is capped, so false positives increase past the cap."""
    bloom_filter = np.zeros(min(pairs.size // 4 + 1, MAX_BLOOM_FILTER_WORDS), np.int64)
    compute_bits = partial(_bloom_filter_bits, n_slots=len(bloom_filter))

    def hash_addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                list(compute_bits(batch["address"].to_numpy())), ["slot", "bits"]
            )
            for batch in batches
        )

    bitmasks = pairs.table.select("address").mapInArrow(
        hash_addresses, "slot bigint, bits bigint"
    )
    slots, bits = (
        column.to_numpy()
        for column in bitmasks.groupBy("slot").agg(bit_or("bits")).toArrow().columns
    )
    bloom_filter[slots] = bits
    return bloom_filter


def _bloom_filter_bits(
    addresses: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash_integers(addresses, salt=1).view(np.int64)
    return (hashes >> 18) % n_slots, 1 << (hashes & 63) | 1 << (
        hashes >> 6 & 63
    ) | 1 << (hashes >> 12 & 63)


def _look_up_ranks(
    rows: np.ndarray, addresses: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each row's first column in the sorted ``addresses``.

    Return the matched rows, with the address replaced by its rank, and the unmatched rows.
    """
    positions = index_in_sorted(addresses, rows[:, 0])
    matched = rows[positions >= 0]
    matched[:, 0] = ranks[positions[positions >= 0]]
    return matched, rows[positions < 0]


def _serialize_windows(rows: np.ndarray) -> pa.RecordBatch:
    """Serialize windows into packets with a null shard, a few kilobytes each because Spark reads thousands at once."""
    packets = [
        rows[start : start + _WINDOWS_PER_PACKET].tobytes()
        for start in range(0, len(rows), _WINDOWS_PER_PACKET)
    ]
    return pa.record_batch(
        {
            "shard": pa.nulls(len(packets), pa.int64()),
            "rows": pa.array(packets, pa.binary()),
        }
    )


def _deserialize_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            yield unpack_rows(batch["rows"][start : start + 1024], width)
