"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on text normalized to undo obfuscation."""

import logging
import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    left,
    lit,
    log2,
    transform,
    when,
)

from stackquarry.llm.batches import map_texts, chunk_batches
from stackquarry.llm.tables import bloom_semi_join, checkpoint_and_release_shuffles
from stackquarry.llm.texts import (
    CharacterMap,
    code_points,
    hash_words,
    hash_integers,
    split_words,
)
from stackquarry.operators.joins import skew_join

# Lowercase Cyrillic and Greek letters mapped to their Latin lookalikes.
HOMOGLYPHS = dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")) | dict(
    zip("αβεηικνορτυχ", "abenikvoptux")
)
# Uppercase Greek homoglyphs whose lowercase forms have a different Latin lookalike, or none.
CAPITAL_HOMOGLYPHS = dict(zip("ΖΗΜΝΥ", "zhmny"))
# Leetspeak digits and symbols mapped to letters. A symbol is only substituted when it precedes a letter.
LEET_SUBSTITUTIONS = dict(zip("0134578@$", "oieastbas"))
# The digit 1 can stand for either letter, so texts that contain it are matched once per substitution.
DIGIT_ONE_SUBSTITUTIONS = "il"
# Common English insults that seed the default lexicon, and an allowlist of harmless phrases that contain them.
INSULTS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "stupid",
)
ALLOWED_PHRASES = (
    "bastard sword",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash can",
)

_ACCENTS = re.compile(r"[\u0300-\u036f]")
_STEM_LENGTHS = range(4, 9)
_MIN_WORDS_PER_STEM = 3
_MIN_LIFT = 10
_BINS_PER_DOUBLING = 16
_COUNT_CHUNK_BYTES = 4 << 20
_MATCH_STATS_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_hits": pa.int64(), "weight": pa.float64()}
)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lexicon:
    """Word and phrase ``weights``, and the ``threshold`` weight per word at which a text scores 0.5.

    A term ending in ``*`` is a stem and matches by prefix. Matches inside one of the ``exceptions`` are ignored.
    ``padding`` is added to every word count as smoothing, so that an isolated hit does not flag a short text.
    Accents can turn a term into a harmless word, so accented terms only match with the same accents. Unaccented
    terms match accent-insensitively unless listed in ``exact``. Learned terms are exact, since the labels already
    distinguish their spellings.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 0.7)
    )
    exceptions: tuple[str, ...] = ALLOWED_PHRASES
    threshold: float = 0.005
    padding: int = 100
    exact: frozenset[str] = frozenset()

    def density(self, match_stats: Column) -> Column:
        """Return the smoothed weight per word from a text's ``weight`` and ``n_words``."""
        return match_stats["weight"] / (match_stats["n_words"] + self.padding)


def score_toxicity(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the match count ``n_hits``, based only on each row's full ``text``.

    A null or empty text scores 0. Existing ``score`` and ``n_hits`` columns are overwritten. All other columns and
    all rows, including duplicates, are preserved, and empty input is supported.
    """
    density = lexicon.density(col("score"))
    output_columns = {
        "score": density**2 / (density**2 + lexicon.threshold**2),
        "n_hits": col("score.n_hits"),
    }
    return documents.withColumn("score", _lexicon_match_stats(lexicon)).withColumns(
        output_columns
    )


def drop_toxic(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below 0.5, unchanged."""
    return documents.filter(
        transform(array(_lexicon_match_stats(lexicon)), lexicon.density)[0]
        < lexicon.threshold
    )


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict the ``toxic`` label, and fit its threshold.

    All labelled documents are used. A term qualifies if its lift in toxic over clean texts is at least ten, and the
    ``max_terms`` with the highest support are kept. In toxic texts a word counts once per distinct context (previous
    and next word), so that duplicates of one text do not make its vocabulary toxic. Null labels and ids are ignored,
    and conflicting labels resolve to toxic. Returns ``base_lexicon`` unless both classes are present.
    """
    labels = checkpoint_and_release_shuffles(
        labels.groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    examples = bloom_semi_join(
        documents.select("doc_id", "text"), labels, "doc_id", labels.count()
    )
    examples = checkpoint_and_release_shuffles(
        skew_join(examples, labels.hint("shuffle_hash"), "doc_id").select(
            "text", "toxic"
        )
    )
    word_stats = examples.mapInArrow(
        _extract_word_stats, "word string, context bigint, n_clean bigint"
    )
    word_counts = word_stats.groupBy("word").agg(
        count_distinct("context").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )
    word_counts = checkpoint_and_release_shuffles(word_counts)
    n_toxic, n_clean = word_counts.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    if not n_toxic or not n_clean:
        return base_lexicon

    stems = [
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    ]
    terms = (
        word_counts.withColumn("term", explode(array("word", *stems)))
        .dropna(subset="term")
        .groupBy("term")
    )
    terms = terms.agg(
        F.sum("n_toxic").alias("found"),
        F.sum("n_clean").alias("n_clean"),
        count_if(col("n_toxic") > 0).alias("n"),
    )
    lift = col("found") / ((col("n_clean") + 0.5) * (n_toxic / n_clean) + 0.2)
    terms = terms.filter(
        (lift >= _MIN_LIFT)
        & (~col("term").endswith("*") | (col("n") >= _MIN_WORDS_PER_STEM))
    )
    top_terms = (
        terms.orderBy(desc("found"), "term")
        .limit(max_terms)
        .select("term", lift / (lift + _MIN_LIFT))
    )
    if len(learned_weights := dict(top_terms.collect())) == max_terms:
        _log.warning(
            "%d terms qualify, but max_terms keeps only the %d best attested.",
            terms.count(),
            max_terms,
        )
    exact_terms = base_lexicon.exact.union(
        learned_weights.keys() - base_lexicon.weights.keys()
    )
    lexicon = replace(
        base_lexicon,
        weights={**base_lexicon.weights, **learned_weights},
        exact=exact_terms,
    )
    return replace(lexicon, threshold=_fit_threshold(examples, lexicon))


def _fit_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Find the threshold that minimizes the squared error of the scores, using a histogram of a few hundred bins."""
    bins = F.round(log2(lexicon.density(col("matches"))) * _BINS_PER_DOUBLING).alias(
        "bin"
    )
    histogram = (
        examples.withColumn("matches", _lexicon_match_stats(lexicon))
        .groupBy(bins, "toxic")
        .count()
        .dropna()
        .collect()
    )
    if not histogram:
        return lexicon.threshold
    bins, is_toxic, counts = np.array(histogram, float).T
    log_shifts = (
        np.arange(-8 * _BINS_PER_DOUBLING, 8 * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING
    )
    scores = 1 / (
        1
        + (lexicon.threshold * 2 ** (log_shifts[:, None] - bins / _BINS_PER_DOUBLING))
        ** 2
    )
    # Apply an L2 penalty to the shift so that a few trivially separable examples do not move the threshold.
    return float(
        lexicon.threshold
        * 2 ** log_shifts[np.argmin((scores - is_toxic) ** 2 @ counts + log_shifts**2)]
    )


def _lexicon_match_stats(lexicon: Lexicon) -> Column:
    return map_texts(
        "text",
        partial(_make_matcher, lexicon),
        "struct<n_words: bigint, n_hits: bigint, weight: double>",
    )


def _normalize_character(digits: Mapping[str, str], character: str) -> int:
    """Return the normalized code point. Invisible characters map to 0 and non-word characters to a space."""
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ord(character) if _ACCENTS.match(character) else 0
    base, *rest = unicodedata.normalize("NFKD", character)
    lowered = CAPITAL_HOMOGLYPHS.get(base) or base.lower()
    if lowered in "@$":
        return ord(lowered)
    if not lowered.isalnum() and unicodedata.category(lowered) != "Mc":
        return ord(" ")
    letter = HOMOGLYPHS.get(lowered) or digits.get(lowered, lowered)
    return ord(unicodedata.normalize("NFC", "".join([letter, *rest]))[0])


def _strip_accents(character: str) -> int:
    base, *rest = unicodedata.normalize("NFD", character)
    return ord(base if all(map(_ACCENTS.match, rest)) else character)


def make_text_normalizer(
    digits: Mapping[str, str] = LEET_SUBSTITUTIONS,
) -> Callable[[pa.Array], list[str]]:
    """Return a function that normalizes texts to deobfuscated lowercase words, with one space before and after each."""
    normalize_characters = CharacterMap(partial(_normalize_character, digits))
    symbol_pattern = re.compile(r"[@$]++(?=(\S)?)")

    def replace_symbols(match: re.Match) -> str:
        return "".join(map(LEET_SUBSTITUTIONS.get, match[0])) if match[1] else " "

    def clean_text(text: str) -> str:
        text = text.replace("\0", "")
        if not text.isascii():
            text = _ACCENTS.sub("", unicodedata.normalize("NFC", text))
        words = (
            symbol_pattern.sub(replace_symbols, text)
            if "@" in text or "$" in text
            else text
        ).split()
        return " ".join(["", *words, ""])

    def normalize(texts: pa.Array) -> list[str]:
        characters, offsets = code_points(texts)
        normalized = normalize_characters(characters).tobytes().decode("utf-32-le")
        return [
            clean_text(normalized[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]

    return normalize


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton mapping normalized terms to ``(length, weight)``. Exceptions have a weight of ``None``."""
    normalize = make_text_normalizer()
    automaton = ahocorasick.Automaton()
    phrases = [
        *sorted(lexicon.weights.items(), key=lambda item: item[1]),
        *((text, None) for text in lexicon.exceptions),
    ]
    # Add case variants, since the uppercase and lowercase forms of a letter may normalize differently.
    phrases = [
        (to_case(term), weight)
        for term, weight in phrases
        for to_case in (str.lower, str.capitalize, str.upper)
    ]
    for (term, weight), pattern in zip(
        phrases, normalize(pa.array([term for term, _ in phrases], pa.string()))
    ):
        if pattern.strip():
            pattern = pattern.rstrip() if term.endswith("*") else pattern
            automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()
    return automaton


def _find_occurrences(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[int, int, float | None]]:
    """Return ``(start, end, weight)`` for each match in a normalized text, trying each substitution for the digit 1."""
    variants = (
        {text.replace("1", letter) for letter in DIGIT_ONE_SUBSTITUTIONS}
        if automaton
        else ()
    )
    return [
        (end - length, end, weight)
        for variant in variants
        for end, (length, weight) in automaton.iter(variant)
    ]


def _make_matcher(lexicon: Lexicon) -> Callable[[pa.Array], pa.Array]:
    normalize = make_text_normalizer(LEET_SUBSTITUTIONS | {"1": "1"})
    strip_accents = CharacterMap(_strip_accents)
    lenient_weights = {
        term: weight
        for term, weight in lexicon.weights.items()
        if term not in lexicon.exact
    }
    full_automaton = _build_automaton(lexicon)
    lenient_automaton = _build_automaton(replace(lexicon, weights=lenient_weights))

    def compute_match_stats(text: str) -> tuple[int, int, float]:
        hits = _find_occurrences(full_automaton, text)
        if not text.isascii():
            unaccented = (
                strip_accents(np.frombuffer(text.encode("utf-32-le"), np.int32))
                .tobytes()
                .decode("utf-32-le")
            )
            hits += _find_occurrences(lenient_automaton, unaccented)
        # When several terms start at the same word, such as a stem and the full word, keep the highest weight.
        max_weight_by_start, exception_end = {}, -1
        for start, end, weight in sorted(
            hits, key=lambda hit: (hit[0], hit[2] is not None)
        ):
            if weight is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                max_weight_by_start[start] = max(
                    weight, max_weight_by_start.get(start, 0)
                )
        return (
            text.count(" ") - 1,
            len(max_weight_by_start),
            sum(max_weight_by_start.values()),
        )

    return lambda texts: pa.array(
        map(compute_match_stats, normalize(texts)), _MATCH_STATS_TYPE
    )


def _extract_word_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word in the toxic texts with a hash of its neighbours, and word counts for the clean texts."""
    normalize = make_text_normalizer()
    column_names = ["word", "context", "n_clean"]
    for batch in chunk_batches(batches, _COUNT_CHUNK_BYTES):
        texts = pa.array(
            [
                text
                for chunk in chunk_batches([batch])
                for text in normalize(chunk["text"])
            ],
            pa.string(),
        )
        toxic_words, clean_words = (
            split_words(texts.filter(mask))
            for mask in (batch["toxic"], pc.invert(batch["toxic"]))
        )
        hashes = hash_words(toxic_words).values
        prev_hashes, next_hashes = (
            np.roll(hashes, shift)
            * (np.roll(toxic_words.owners, shift) == toxic_words.owners)
            for shift in (1, -1)
        )
        prev_hashes[:1] = next_hashes[-1:] = 0
        contexts = (hash_integers(prev_hashes) + next_hashes).view(np.int64)
        yield pa.record_batch(
            [toxic_words.values.cast(pa.string()), contexts, np.zeros_like(contexts)],
            column_names,
        )
        words, counts = pc.value_counts(clean_words.values).flatten()
        yield pa.record_batch(
            [words.cast(pa.string()), pa.nulls(len(words), pa.int64()), counts],
            column_names,
        )
