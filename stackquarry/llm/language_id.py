"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., VarDial 2016).

A word seen in any language's training data is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its known character n-grams, at the longest length with a match. A fixed penalty applies
when a language lacks a word or n-gram. The model is fitted on a bounded sample and broadcast, so inference requires
no shuffle.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from stackquarry.functions.arrays import nested_literal
from stackquarry.llm.batches import (
    CHUNK_BYTES,
    find_matching_indices,
    lengths_to_offsets,
    map_texts,
    positions_in_runs,
    chunk_batches,
    run_starts,
)
from stackquarry.llm.texts import (
    CharacterMap,
    RaggedArray,
    code_points,
    hash_runs,
    hash_shingles,
    hash_integers,
)
from stackquarry.runtime.sizing import collect_bounded

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 2_000
_LEVELS_PER_DOUBLING = 16
_WHOLE_WORD = 0
# Pseudocount for features missing from a language, relative to the largest language sample.
_SMOOTHING_COUNT = 0.1
_SCORING_MEMORY_BUDGET = 32 << 20
_PREDICTION_SCHEMA = "struct<lang: string, score: double>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Word and n-gram features of ``languages``, with one entry per observed (feature, language) pair.

    ``features`` holds sorted 64-bit hashes, ``owners`` the corresponding language indices, and ``gains`` the log
    frequencies relative to the missing-feature penalty.
    """

    languages: list[str]
    max_gram: int
    features: np.ndarray
    owners: np.ndarray
    gains: np.ndarray


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``tokens`` indexes the distinct words' ``hashes`` and padded ``spellings``."""

    tokens: RaggedArray
    hashes: np.ndarray
    spellings: RaggedArray


def fit_language_profiles(
    documents: DataFrame, sample_bytes: int = 16 << 20, max_gram: int = 5
) -> LanguageProfiles:
    """Fit word and character n-gram frequencies for each ``lang``, with n-grams of up to ``max_gram`` characters.

    The ``sample_bytes`` budget is split equally across languages. Distinct texts are sampled whole in hash order, in
    increments of about 4%, until each language's quota is met. This bounds the model size and makes it independent of
    partitioning. Rows with a null language or no letters are skipped, texts are deduplicated and other columns are
    ignored. If there is no usable training data, the model has no languages.
    """
    labelled = documents.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    # Each level holds about 4% as many texts as all lower levels combined, regardless of corpus size.
    level = floor(_LEVELS_PER_DOUBLING * log2(shiftrightunsigned("hash", 1) + 1.0))
    labelled = labelled.select(
        "lang", "text", xxhash64("text").alias("hash")
    ).withColumn("level", level)
    languages, max_levels = _compute_sampling_levels(labelled, sample_bytes)
    is_sampled = (
        col("level") <= nested_literal(max_levels, "map<string, bigint>")[col("lang")]
    )
    sample = labelled.filter(is_sampled).dropDuplicates(["lang", "hash"])
    schema = "feature bigint, owner smallint, length tinyint, n bigint"
    feature_counts = sample.mapInArrow(
        partial(_count_features, languages, max_gram), schema
    )
    feature_counts = (
        feature_counts.groupBy("feature", "owner", "length")
        .agg(F.sum("n").cast("float"))
        .toArrow()
    )

    features, lang_ids, lengths, counts = (
        column.to_numpy() for column in feature_counts.columns
    )
    totals = np.zeros((max_gram + 1, len(languages)))
    np.add.at(totals, (lengths, lang_ids), counts)
    gains = np.log(
        counts
        / totals[lengths, lang_ids]
        * totals.max(axis=1, initial=0)[lengths]
        / _SMOOTHING_COUNT
    )
    order = np.lexsort([lang_ids, features.view(np.uint64)])
    entries = (
        features.view(np.uint64)[order],
        lang_ids[order],
        gains[order].astype(np.float32),
    )
    return LanguageProfiles(languages if len(order) else [], max_gram, *entries)


def _compute_sampling_levels(
    labelled: DataFrame, sample_bytes: int
) -> tuple[list[str], dict[str, int]]:
    """Return the languages by descending text count, and the ``level`` at which each reaches its byte quota."""
    texts = labelled.groupBy("lang", "level", "hash").agg(
        F.max(octet_length("text")).alias("size")
    )
    levels = texts.groupBy("lang", "level").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    histogram = sort_array(collect_list(struct("level", "size"))).alias("levels")
    rows = collect_bounded(
        levels.groupBy("lang").agg(histogram, F.sum("n").alias("n")),
        MAX_LANGUAGES,
        "languages",
    )

    def find_max_level(row: Row) -> int:
        level_ids, sizes = zip(*row.levels)
        return level_ids[
            np.searchsorted(np.cumsum(sizes[:-1]), sample_bytes / len(rows))
        ]

    rows.sort(key=lambda row: (-row.n, row.lang))
    return [row.lang for row in rows], {row.lang: find_max_level(row) for row in rows}


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, with a confidence ``score`` from 0 to 1.

    Words are lowercased runs of Unicode letters and marks. The score is a softmax over the summed word scores, which
    are divided by the square root of the scored word count because words are not independent. Ties (e.g. when no
    letter was seen in training) are broken by descending training text count, then by language name.

    Null texts, texts without letters, and all texts under a model with no languages get ``und`` and 0. Existing
    ``lang_pred`` and ``score`` columns are overwritten. All other columns and all rows, including duplicates, are
    preserved. Empty input returns an empty result.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)
    n_bytes = min(
        2 * CHUNK_BYTES, _SCORING_MEMORY_BUDGET // (len(profiles.languages) + 1)
    )
    prediction = map_texts(
        "text",
        lambda: make_language_predictor(broadcast_profiles.value),
        _PREDICTION_SCHEMA,
        n_bytes,
    )
    predictions = documents.select(struct("*").alias("row"), prediction.alias("found"))
    row = (
        col("row")
        .withField("lang_pred", col("found.lang"))
        .withField("score", col("found.score"))
    )
    return predictions.select(row.alias("row")).select("row.*")


def make_language_predictor(
    profiles: LanguageProfiles,
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that predicts a language and a confidence score for each text."""
    char_map = CharacterMap(_folded)
    labels = pa.array([*profiles.languages, UNDETERMINED_LANGUAGE])

    def predict(texts: pa.Array) -> pa.Array:
        lang_ids = np.full(len(texts), len(profiles.languages))
        scores = np.zeros(len(texts))
        if profiles.languages:
            words, has_letter = _tokenize_texts(texts, char_map)
            gains, is_scored = _score_words(words, profiles)
            tokens = words.tokens.values
            text_ids = words.tokens.owners
            sums = np.array(
                [
                    np.bincount(text_ids, lang_gains[tokens], len(texts))
                    for lang_gains in gains
                ]
            )
            logits = sums / np.sqrt(
                np.maximum(np.bincount(text_ids, is_scored[tokens], len(texts)), 1)
            )
            lang_ids[has_letter] = logits.argmax(axis=0)[has_letter]
            scores[has_letter] = (
                1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)[has_letter]
            )
        return pa.StructArray.from_arrays(
            [labels.take(lang_ids), pa.array(scores)], ["lang", "score"]
        )

    return predict


def _folded(character: str) -> int:
    """Encode a letter or mark as twice its lowercase code point, plus 1 for a letter. Return 0 for anything else."""
    category = unicodedata.category(character)[0]
    return 2 * ord(character.lower()[0]) + (category == "L") if category in "LM" else 0


def _tokenize_texts(
    texts: pa.Array, char_map: CharacterMap
) -> tuple[_TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and a mask of the texts that contain a letter."""
    points, offsets = code_points(texts, " ")
    characters = char_map(points)
    is_word_char = characters > 0
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes, tokens = np.unique(
        hash_runs(characters[is_word_char], lengths), return_inverse=True
    )
    representatives = np.empty(len(hashes), np.int64)
    representatives[tokens] = np.arange(len(tokens))
    # Each text ends in a space, so every word is padded with 0 on both sides, even the first (index -1 wraps around).
    padded_lengths = lengths[representatives] + 2
    spellings = characters[
        np.repeat(starts[representatives] - 1, padded_lengths)
        + positions_in_runs(padded_lengths)
    ].astype(np.uint64)
    words = _TokenizedTexts(
        RaggedArray(tokens, np.searchsorted(starts, offsets)),
        hashes,
        RaggedArray(spellings, lengths_to_offsets(padded_lengths)),
    )
    return words, np.bitwise_or.reduceat(characters, offsets[:-1]) % 2 == 1


def _hash_ngrams(
    spellings: RaggedArray, word_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the selected words' n-grams of size ``length``, and the word index of each n-gram."""
    word_ids = word_ids[spellings.lengths[word_ids] >= length]
    sizes = spellings.lengths[word_ids]
    characters = spellings.values[
        np.repeat(spellings.offsets[word_ids], sizes) + positions_in_runs(sizes)
    ]
    ngrams = hash_shingles(
        RaggedArray(hash_integers(characters, salt=length), lengths_to_offsets(sizes)),
        length,
    )
    # Drop padding-only unigrams, which carry no information about the word.
    is_informative = characters > 0 if length == 1 else slice(None)
    return ngrams.values[is_informative], word_ids[ngrams.owners[is_informative]]


def _count_features(
    languages: list[str], max_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    char_map = CharacterMap(_folded)
    for batch in chunk_batches(batches, 4 * CHUNK_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            words, _ = _tokenize_texts(
                batch["text"].filter(pc.equal(batch["lang"], lang)), char_map
            )
            word_counts = np.bincount(words.tokens.values)
            all_word_ids = np.arange(len(words.hashes))
            for length in range(_WHOLE_WORD, max_gram + 1):
                hashes, word_ids = (
                    _hash_ngrams(words.spellings, all_word_ids, length)
                    if length
                    else (words.hashes, all_word_ids)
                )
                features, feature_ids = np.unique_inverse(hashes)
                columns = {
                    "feature": features.view(np.int64),
                    "owner": np.full(len(features), languages.index(lang), np.int16),
                    "length": np.full(len(features), length, np.int8),
                    "n": np.bincount(feature_ids, word_counts[word_ids]).astype(
                        np.int64
                    ),
                }
                yield pa.record_batch(columns)


def _score_words(
    words: _TokenizedTexts, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-word matrix of scores relative to the penalty, and a mask of words with a known feature."""
    n_words = len(words.hashes)
    gains = np.zeros((len(profiles.languages), n_words))
    n_known = np.zeros(n_words, np.int64)
    for length in (_WHOLE_WORD, *range(profiles.max_gram, 0, -1)):
        unscored_ids = np.flatnonzero(n_known == 0)
        hashes, word_ids = (
            _hash_ngrams(words.spellings, unscored_ids, length)
            if length
            else (words.hashes, unscored_ids)
        )
        hash_indices, entry_indices = find_matching_indices(profiles.features, hashes)
        flat_indices = (
            profiles.owners[entry_indices].astype(np.int64) * n_words
            + word_ids[hash_indices]
        )
        np.add.at(
            gains.ravel(), flat_indices, profiles.gains[entry_indices].astype(float)
        )
        n_known += np.bincount(
            word_ids[hash_indices[run_starts(hash_indices)]], minlength=n_words
        )
    return gains / np.maximum(n_known, 1), n_known > 0
