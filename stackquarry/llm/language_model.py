"""Document scoring with a recurrent language model trained on the full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The network predicts a shortlist
of the most frequent words directly. For any other word it predicts a spelling group, within which the word is
weighted by its exact corpus count plus one, and all unknown words share a count of one. The word counts remain in a
distributed table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    rpad,
    substring,
    xxhash64,
)

from stackquarry.llm.batches import (
    group_by_size,
    lengths_to_offsets,
    chunk_batches,
    run_starts,
)
from stackquarry.llm.gru import Network, Trainer
from stackquarry.llm.tables import checkpoint_and_release_shuffles
from stackquarry.llm.texts import RaggedArray, concat_text_bytes, split_words
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.workspace import new_scratch_path

N_SPELLING_GROUPS = 251
_COUNT_CHUNK_BYTES = 2 << 20
_SCORE_CHUNK_BYTES = 8 << 20
_WORDS_PER_FLUSH = 600_000
_MIN_ROUNDS = 4
_WEIGHTS_PER_SLICE = 512


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``words`` and their ``counts``. The first entry is the empty word, used as the end token.

    ``symbols`` maps the first ``n_listed`` words (the shortlist), followed by the spelling groups, to network symbol
    IDs. ``group_totals`` holds the smoothed count of each group.
    """

    words: pa.Array
    counts: np.ndarray
    n_listed: int
    symbols: np.ndarray
    group_totals: np.ndarray

    @property
    def end(self) -> int:
        return int(self.symbols[0])

    def slots_of(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each word's index into ``symbols``, and the words that are not in the shortlist."""
        slots = (
            pc.index_in(words, self.words[: self.n_listed])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        unlisted = words.filter(slots < 0)
        buffer, starts = concat_text_bytes(unlisted, b"\0")
        word_bytes = np.frombuffer(buffer, np.uint8)
        first_bytes = (
            256 * word_bytes[starts[:-1]].astype(np.int32) + word_bytes[starts[:-1] + 1]
        )
        slots[slots < 0] = self.n_listed + first_bytes % N_SPELLING_GROUPS
        return slots, unlisted

    def to_symbols(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert word slots to network symbol IDs, appending the end symbol to each document."""
        return np.insert(self.symbols.take(slots), offsets[1:], self.end)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its corpus ``counts`` (``word``, ``n``): ``n_tokens`` in total, ``n_types`` distinct."""

    network: Network
    vocabulary: Vocabulary
    counts: DataFrame
    n_tokens: int
    n_types: int


def train_language_model(
    documents: DataFrame,
    width: int = 16,
    window: int = 16,
    n_listed: int = 4096 - N_SPELLING_GROUPS,
    n_cached: int = 250_000,
    learning_rate: float = 0.02,
    shard_tokens: int = 1 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in ``text`` and train a network with ``width`` hidden units on them for one epoch.

    Rows are hash-partitioned by text and ``doc_id`` into shards of about ``shard_tokens`` tokens. Shards are grouped
    into rounds, whose number grows logarithmically with the shard count. In each round, every shard trains a replica
    and the replicas are averaged, weighted by token count. ``learning_rate`` decays linearly across rounds. The model
    therefore depends only on the rows and the seed, not on file layout or core count.

    The counts of the ``n_cached`` most frequent words are sent to every task, which reduces shuffling without
    affecting scores. A null text contributes only an end token, and duplicate rows are counted each time. Empty input
    returns an untrained model.
    """
    texts = documents.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word binary, n bigint")
    counts = checkpoint_and_release_shuffles(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    groups = counts.groupBy(_spelling_group(), floor(8 * log2("n")))
    groups = groups.agg(
        F.sum("n").alias("n"), count("*").alias("n_types"), F.min("n").alias("least")
    ).toArrow()
    vocabulary, frequencies = _build_vocabulary(
        counts, groups, n_listed, max(n_cached, n_listed)
    )

    n_tokens, n_types = (
        int(groups[name].to_numpy().sum()) for name in ("n", "n_types")
    )
    n_rounds = max(_MIN_ROUNDS, (n_tokens // shard_tokens).bit_length())
    n_shards = n_tokens // (shard_tokens * n_rounds) + 1
    sharded = _shard_training_data(
        documents, _trim_vocabulary(vocabulary), n_rounds, n_shards, seed
    )

    network = Network.from_frequencies(frequencies, width, seed)
    for round_index in range(n_rounds):
        shards = sharded.filter(col("round") == round_index).repartitionById(
            n_shards, "shard"
        )
        new_trainer = partial(
            Trainer,
            network,
            vocabulary.end,
            window,
            learning_rate * (1 - round_index / n_rounds),
        )
        train = partial(_train_replicas, new_trainer, shard_tokens)
        schema = "start bigint, n_tokens bigint, weights binary"
        replicas = shards.sortWithinPartitions("shard", "lot").mapInArrow(train, schema)
        if slices := sorted(
            replicas.groupBy("start")
            .applyInArrow(_average_weights, "start bigint, weights binary")
            .collect()
        ):
            network = network.with_weights(
                np.concatenate([np.frombuffer(part, np.float32) for _, part in slices])
            )
    return LanguageModel(network, vocabulary, counts, n_tokens, n_types)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

    ``score`` is the model's log probability of the full, untruncated text, and ``base_score`` is a unigram baseline
    with add-one smoothing. A null text is scored as an empty string. Rows with null or duplicate IDs are scored
    normally, and other columns are ignored.
    """
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, rare array<binary>"
    rows = documents.select(col("doc_id").cast("bigint"), "text")
    scored = rows.mapInArrow(
        partial(_score_batches, model.network, model.vocabulary), schema
    )
    scored = checkpoint_and_release_shuffles(
        scored.withColumn("row", monotonically_increasing_id())
    )

    rare_counts = skew_join(
        scored.select("row", explode("rare").alias("word")),
        model.counts.hint("shuffle_hash"),
        "word",
    )
    rare_counts = rare_counts.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
    )
    log_total = math.log10(model.n_tokens + model.n_types + 1)
    return (
        scored.drop("rare")
        .join(rare_counts, "row", "left")
        .fillna(0, ["n_rare", "log_rare"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("n_rare")).alias("n_known"),
            (col("log_counts") + col("log_rare") - col("n_tokens") * log_total).alias(
                "base_score"
            ),
            (col("score") + col("log_rare")).alias("score"),
        )
    )


def _spelling_group() -> Column:
    """Compute the spelling group of ``word`` from its first two bytes. Must match :meth:`Vocabulary.slots_of`."""
    first_bytes = conv(rpad(F.hex(substring("word", 1, 2)), 4, "0"), 16, 10).cast("int")
    return (first_bytes % N_SPELLING_GROUPS).alias("group")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        word_counts = pa.table(
            pc.value_counts(split_words(batch["text"]).values).flatten(), ["word", "n"]
        )
        return pa.concat_tables(
            [word_counts, pa.table({"word": [b""], "n": [len(batch)]})]
        )

    for tables in group_by_size(
        map(count_batch, chunk_batches(batches, _COUNT_CHUNK_BYTES)),
        len,
        _WORDS_PER_FLUSH,
    ):
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


def _build_vocabulary(
    counts: DataFrame, groups: pa.Table, n_listed: int, n_cached: int
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary and smoothed symbol counts. ``groups`` aggregates words by spelling group and frequency."""
    # Filter by a minimum count first, or every partition would send its local top-k to the task that merges them.
    histogram = groups.sort_by([("least", "descending")])
    min_count = int(
        histogram["least"]
        .to_numpy()[histogram["n_types"].to_numpy().cumsum() >= n_cached]
        .max(initial=0)
    )
    is_word = length("word") > 0
    by_frequency = counts.filter((col("n") >= min_count) | ~is_word).orderBy(
        is_word, desc("n"), "word"
    )
    cached = (
        by_frequency.limit(n_cached).select("word", "n", _spelling_group()).toArrow()
    )
    totals = np.ones(N_SPELLING_GROUPS, np.int64)
    np.add.at(
        totals,
        groups["group"].to_numpy(),
        groups["n"].to_numpy() + groups["n_types"].to_numpy(),
    )
    shortlist = cached[:n_listed]
    np.subtract.at(totals, shortlist["group"].to_numpy(), shortlist["n"].to_numpy() + 1)
    if not len(cached):
        cached = shortlist = pa.table({"word": [b""], "n": [0]})

    frequencies = np.concatenate([shortlist["n"].to_numpy() + 1, totals])
    order = np.argsort(-frequencies, kind="stable")
    words = cached["word"].combine_chunks().cast(pa.binary())
    symbols = np.argsort(order).astype(np.int32)
    return (
        Vocabulary(words, cached["n"].to_numpy(), len(shortlist), symbols, totals),
        frequencies[order],
    )


def _trim_vocabulary(vocabulary: Vocabulary) -> Vocabulary:
    """Trim the vocabulary to the shortlist, since training does not need the other cached words."""
    n = vocabulary.n_listed
    return replace(
        vocabulary,
        words=vocabulary.words.take(np.arange(n)),
        counts=vocabulary.counts[:n],
    )


def _shard_training_data(
    documents: DataFrame,
    vocabulary: Vocabulary,
    n_rounds: int,
    n_shards: int,
    seed: int,
) -> DataFrame:
    """Materialize each row's ``symbols``, ``shard`` and ``lot`` (row hash) as Parquet, partitioned by ``round``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = split_words(batch["text"])
            symbols = vocabulary.to_symbols(
                vocabulary.slots_of(words.values)[0], words.offsets
            ).astype(np.uint16)
            rows = np.split(symbols, (words.lengths + 1).cumsum()[:-1])
            yield pa.record_batch(
                {"lot": batch["lot"], "symbols": [row.tobytes() for row in rows]}
            )

    if len(vocabulary.symbols) > 1 << 16:
        raise ValueError(
            "The network takes at most 65,536 listed words and spelling groups."
        )
    hashed = documents.select(
        xxhash64(lit(seed), "doc_id", "text").alias("lot"), "text"
    )
    partition_columns = {
        "shard": pmod(F.hash("lot"), lit(n_shards)),
        "round": pmod("lot", lit(n_rounds)),
    }
    sharded = hashed.mapInArrow(encode, "lot bigint, symbols binary").withColumns(
        partition_columns
    )
    path = new_scratch_path(documents.sparkSession, "symbols")
    sharded.write.partitionBy("round").parquet(path)
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def _train_replicas(
    new_trainer: Callable[[], Trainer],
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train one replica per shard and yield its weights in slices, so that no task has to average full replicas."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["symbols"].to_pylist())
    )
    for _, shard in groupby(rows, lambda row: row[0]):
        trainer, n_tokens, documents = (
            new_trainer(),
            0,
            (np.frombuffer(symbols, np.uint16) for _, symbols in shard),
        )
        for chunk in group_by_size(documents, len, 2 * shard_tokens):
            trainer.learn(np.concatenate(chunk, dtype=np.int32))
            n_tokens += sum(map(len, chunk))
        starts = np.arange(0, len(trainer.network.weights), _WEIGHTS_PER_SLICE)
        slices = [
            part.tobytes() for part in np.split(trainer.network.weights, starts[1:])
        ]
        yield pa.record_batch(
            {
                "start": starts,
                "n_tokens": np.full(len(starts), n_tokens),
                "weights": slices,
            }
        )


def _average_weights(
    key: tuple[pa.Scalar, ...], copies: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weighted_sum = n_tokens = 0
    for batch in copies:
        weights = np.frombuffer(
            concat_text_bytes(batch["weights"])[0], np.float32
        ).reshape(len(batch), -1)
        weighted_sum = weighted_sum + batch["n_tokens"].to_numpy() @ weights
        n_tokens = n_tokens + batch["n_tokens"].to_numpy().sum()
    yield pa.record_batch(
        {
            "start": [key[0].as_py()],
            "weights": [(weighted_sum / n_tokens).astype(np.float32).tobytes()],
        }
    )


def _score_batches(
    network: Network, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores using the cached counts, and list the ``rare`` words whose counts are joined later."""
    for batch in chunk_batches(batches, 8 * _SCORE_CHUNK_BYTES):
        # Bucket documents by length, since a chunk takes as many time steps as its longest document.
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        order = np.argsort(sizes)
        for row_indices in np.split(
            order,
            run_starts(lengths_to_offsets(sizes[order])[:-1] // _SCORE_CHUNK_BYTES),
        )[1:]:
            columns, symbols = _compute_count_terms(vocabulary, batch.take(row_indices))
            columns["score"] += network.log_likelihoods(
                symbols, vocabulary.end
            ) / math.log(10)
            yield pa.record_batch(columns)


def _compute_count_terms(
    vocabulary: Vocabulary, batch: pa.RecordBatch
) -> tuple[dict, RaggedArray]:
    """Return the count-based output columns for each document, and the input symbols for the network."""
    tokenized_chunks = (split_words(chunk["text"]) for chunk in chunk_batches([batch]))
    slots, unlisted, lengths = zip(
        *(
            (*vocabulary.slots_of(words.values), words.lengths)
            for words in tokenized_chunks
        )
    )
    slots = np.concatenate(slots)
    unlisted = pa.concat_arrays(unlisted)
    lengths = np.concatenate(lengths)
    offsets = lengths_to_offsets(lengths)
    unlisted_positions = np.flatnonzero(slots >= vocabulary.n_listed)
    ranks = pc.index_in(unlisted, vocabulary.words).fill_null(-1).to_numpy()
    unlisted_offsets = np.searchsorted(unlisted_positions, offsets)
    rare_offsets = np.searchsorted(unlisted_positions[ranks < 0], offsets)

    def sum_per_document(
        lookup: np.ndarray, indices: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [
                lookup.take(indices[start:stop]).sum()
                for start, stop in pairwise(bounds.tolist())
            ]
        )

    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)
    listed_sums = (
        sum_per_document(
            np.pad(log_counts[: vocabulary.n_listed], (0, N_SPELLING_GROUPS)),
            slots,
            offsets,
        )
        + log_counts[0]
    )
    unlisted_sums = sum_per_document(log_counts, ranks, unlisted_offsets)
    group_sums = sum_per_document(
        np.log10(vocabulary.group_totals),
        slots[unlisted_positions] - vocabulary.n_listed,
        unlisted_offsets,
    )
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": lengths + 1,
        "n_known": lengths - np.diff(rare_offsets) + (vocabulary.counts[0] > 0),
        "log_counts": listed_sums + unlisted_sums,
        "score": unlisted_sums - group_sums,
        "rare": pa.ListArray.from_arrays(rare_offsets, unlisted.filter(ranks < 0)),
    }
    return columns, RaggedArray(
        vocabulary.to_symbols(slots, offsets), lengths_to_offsets(lengths + 1)
    )
