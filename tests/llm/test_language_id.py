"""Test language identification against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import pytest
import regex

from stackquarry.llm.language_id import fit_language_profiles, identify_languages
from tests.llm.corpora import make_documents_df

SYLLABLES = {
    "aa": "ka lo mi ne ru sa".split(),
    "bb": "ka ti vö za pe SCH".split(),
    "cc": "да не ка ло कि".split(),
}


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice([" ", ", ", "-", " 12 ", "\n"]) for word in words)


def tokenize_words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def extract_ngram_features(word: str, length: int) -> list[str]:
    ngrams = (
        f" {word} "[start : start + length] for start in range(len(word) + 3 - length)
    )
    return [ngram for ngram in ngrams if ngram != " "] if length else [word]


def reference_predictions(training: list[tuple], texts: list[str]) -> list[tuple]:
    n_texts = Counter(lang for lang, _ in set(training))
    languages = sorted(n_texts, key=lambda lang: (-n_texts[lang], lang))
    counts = [{lang: Counter() for lang in languages} for _ in range(6)]
    for lang, text in set(training):
        for length in range(6):
            counts[length][lang].update(
                feature
                for word in tokenize_words(text)
                for feature in extract_ngram_features(word, length)
            )
    totals = [{lang: level[lang].total() for lang in languages} for level in counts]

    def score_word(word: str) -> list[float] | None:
        for length in (0, 5, 4, 3, 2, 1):
            level, unseen_prob = counts[length], 0.1 / max(totals[length].values())
            if known_features := [
                feature
                for feature in extract_ngram_features(word, length)
                if any(feature in lang_counts for lang_counts in level.values())
            ]:
                probs = [
                    [
                        level[lang][feature] / totals[length][lang] or unseen_prob
                        for feature in known_features
                    ]
                    for lang in languages
                ]
                return [
                    sum(map(math.log, lang_probs)) / len(known_features)
                    for lang_probs in probs
                ]
        return None

    def predict(text: str) -> tuple[str, float]:
        word_scores = list(filter(None, map(score_word, tokenize_words(text)))) or [
            [0] * len(languages)
        ]
        logits = [
            sum(lang_scores) / math.sqrt(len(word_scores))
            for lang_scores in zip(*word_scores)
        ]
        return languages[logits.index(max(logits))], 1 / sum(
            math.exp(logit - max(logits)) for logit in logits
        )

    return list(map(predict, texts))


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(0)
    return [
        (lang, generate_text(rng, lang, 15))
        for lang in ["bb"] * 9 + ["aa"] * 6 + ["cc"] * 3
    ]


def make_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lang string, text string")


def test_predictions_match_reference(spark, training):
    rng = random.Random(1)
    texts = [
        generate_text(rng, lang, n_words)
        for lang in SYLLABLES
        for n_words in (1, 1, 1, 2, 3, 8, 40)
    ]
    texts += ["ka", "KAXQ", "qöq", "xyxy", "漢字", "ka да", "lo" * 5_000]
    profiles = fit_language_profiles(
        make_labelled_df(
            spark, [*training, *training[:4], (None, "qöq"), ("dd", None), ("dd", "12")]
        )
    )
    actual = (
        identify_languages(make_documents_df(spark, texts), profiles)
        .orderBy("doc_id")
        .collect()
    )
    expected_languages, expected_scores = zip(*reference_predictions(training, texts))
    assert tuple(row.lang_pred for row in actual) == expected_languages
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-5)
    assert (actual[-3].lang_pred, actual[-3].score) == ("bb", pytest.approx(1 / 3))


def test_handles_edge_case_texts_and_column_name_collisions(spark, training):
    long_suffix = generate_text(random.Random(2), "cc", 400_000)
    texts = [
        None,
        "",
        "12 + 3 😀",
        "\N{COMBINING ACUTE ACCENT}",
        f"{training[0][1]} {long_suffix}",
        "да",
        "да",
    ]
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "'x' AS score", "1 AS lang_pred", "2 AS row", "3 AS found"
    )
    actual = (
        identify_languages(
            documents_df, fit_language_profiles(make_labelled_df(spark, training))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, round(row.score)) for row in actual] == [("und", 0)] * 4 + [
        ("cc", 1)
    ] * 3
    assert {(row.row, row.found) for row in actual} == {(2, 3)}


def test_sampling_limits_model_size_and_keeps_rare_languages(spark):
    rng = random.Random(3)
    rows = [(lang, generate_text(rng, lang, 20)) for lang in ["aa"] * 2_000 + ["cc"]]
    sampled, repartitioned, full = (
        fit_language_profiles(
            make_labelled_df(spark, rows).repartition(n_partitions), sample_bytes
        )
        for n_partitions, sample_bytes in ((1, 2_000), (7, 2_000), (1, 1 << 20))
    )
    assert sampled.languages == ["aa", "cc"] and set(sampled.owners) == {0, 1}
    assert len(sampled.features) < len(full.features) / 3
    assert (sampled.features.tolist(), sampled.gains.tolist()) == (
        repartitioned.features.tolist(),
        repartitioned.gains.tolist(),
    )


def test_handles_empty_training_set_and_empty_input(spark):
    profiles = fit_language_profiles(make_labelled_df(spark, []))
    assert identify_languages(
        make_documents_df(spark, ["word"]), profiles
    ).collect() == [(0, "word", "und", 0)]
    assert identify_languages(make_documents_df(spark, []), profiles).collect() == []
