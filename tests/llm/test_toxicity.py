"""Tests for text normalization, lexicon exceptions and held-out accuracy. Toxic and obfuscated examples are synthetic."""

import random
import unicodedata
from fnmatch import fnmatchcase

import pyarrow as pa
import pytest

from stackquarry.llm.toxicity import (
    Lexicon,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
    make_text_normalizer,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    collect_by_id,
    generate_words,
)


def test_normalizes_obfuscated_spellings():
    texts = [
        "You 1D10T!",
        "іdіοt",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "lo$er$$$ b@d",
        "Café",
        "",
        None,
    ]
    expected = [
        " you idiot ",
        " idiot ",
        " idiot ",
        " idiot ",
        " loser bad ",
        " café ",
        " ",
        " ",
    ]
    assert make_text_normalizer()(pa.array(texts)) == expected


def test_nfc_and_nfd_accents_normalize_identically():
    spellings = [unicodedata.normalize(form, "Ídïôt İ ёж") for form in ("NFC", "NFD")]
    assert make_text_normalizer()(pa.array(spellings)) == [" ídïôt i ëж "] * 2


def test_normalizes_every_character_and_keeps_hangul_syllables_distinct():
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cs", "Cn")
    ]
    assert max(map(len, make_text_normalizer()(pa.array(characters)))) == len(" a ")
    assert make_text_normalizer()(pa.array(["바보 바다"])) == [" 바보 바다 "]


def test_matches_ambiguous_homoglyphs(spark):
    lexicon = Lexicon(
        {"loser": 1.0, "moron": 1.0, "idiot": 1.0, "ηλίθιος": 1.0}, ("sore loser",)
    )
    texts = [
        "1oser 1d1ot",
        "ΜΟRΟΝ",
        "ídíót",
        "ΗΛΊΘΙΟΣ Ηλίθιος ηλίθιος",
        "sore 1oser",
        "ioser 11 ldlot ΗΛΙΘΙΟΣ",
    ]
    assert list(
        collect_by_id(
            score_toxicity(make_documents_df(spark, texts), lexicon), "n_hits"
        ).values()
    ) == [2, 1, 1, 3, 0, 0]


def test_accent_distinguishes_learned_term_from_benign_word(spark):
    rng = random.Random(1)
    texts = [
        " ".join([*generate_words(rng, 30), "grña" if doc_id % 4 else "grna"])
        for doc_id in range(80)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)],
        "doc_id bigint, toxic int",
    )
    lexicon = fit_lexicon(make_documents_df(spark, texts), labels_df)
    scored_df = score_toxicity(
        make_documents_df(spark, ["grna", "grña", "grn\u0303a", "stúpid"]), lexicon
    )
    assert list(collect_by_id(scored_df, "n_hits").values()) == [1, 0, 0, 1]


def test_terms_match_whole_words_or_stems_outside_exceptions(spark):
    lexicon = Lexicon(
        {"scum": 1.0, "go away": 0.5, "vil*": 0.25, "vile": 0.5},
        ("pond scum",),
        threshold=0.02,
        padding=25,
    )
    texts = [
        "scum, scum",
        "scumble",
        "Pond  scum is scum",
        "go\naway",
        "vile villain",
        "a " * 100_000 + "5cum",
        "",
        None,
    ]
    scored_df = score_toxicity(make_documents_df(spark, texts), lexicon)
    assert list(collect_by_id(scored_df, "n_hits").values()) == [2, 0, 1, 1, 2, 1, 0, 0]
    densities = [2 / 27, 0, 1 / 29, 0.5 / 27, 0.75 / 27, 1 / 100_026, 0, 0]
    assert list(collect_by_id(scored_df, "score").values()) == pytest.approx(
        [d**2 / (d**2 + 0.02**2) for d in densities]
    )


def test_automaton_matches_brute_force_term_search(spark):
    rng = random.Random(2)
    weights = {
        "ab": 1.0,
        "ab ba": 2.0,
        "b*": 0.5,
        "bab": 0.25,
        "a a a": 4.0,
        "a ab*": 8.0,
    }
    lexicon = Lexicon(weights, ("c ab", "bab c", "a a a a"))
    vocabulary = ["a", "ab", "abb", "b", "ba", "bab", "c"]
    texts = [rng.choices(vocabulary, k=rng.randrange(40)) for _ in range(400)]

    def find_spans(phrase: str, words: list[str]) -> list[range]:
        candidate_spans = (
            range(i, i + phrase.count(" ") + 1) for i in range(len(words))
        )
        return [
            span
            for span in candidate_spans
            if fnmatchcase(" ".join(words[span.start : span.stop]), phrase)
        ]

    def compute_reference_score(words: list[str]) -> float:
        exception_spans = [
            set(span)
            for phrase in lexicon.exceptions
            for span in find_spans(phrase, words)
        ]
        max_weight_by_start = {}
        for term in sorted(weights, key=weights.get):
            hit_spans = (
                span
                for span in find_spans(term, words)
                if not any(map(set(span).issubset, exception_spans))
            )
            max_weight_by_start |= {span.start: weights[term] for span in hit_spans}
        density = sum(max_weight_by_start.values()) / (len(words) + lexicon.padding)
        return density**2 / (density**2 + lexicon.threshold**2)

    actual = collect_by_id(
        score_toxicity(make_documents_df(spark, map(" ".join, texts)), lexicon), "score"
    )
    assert actual == pytest.approx(dict(enumerate(map(compute_reference_score, texts))))


def test_fitted_lexicon_classifies_held_out_documents(spark):
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(900):
        words, is_toxic = generate_words(rng, rng.randint(30, 300)), doc_id % 7 == 0
        words += [
            "grrx" + rng.choice(SYLLABLES)
            for _ in range(is_toxic * (2 + len(words) // 60))
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append(int(is_toxic))
    texts = texts + [texts[700]] * 400
    labels = labels + [1] * 400
    documents_df = make_documents_df(spark, texts)
    train_labels_df = spark.createDataFrame(
        [*list(enumerate(labels))[200:], (None, 1), (300, None)],
        "doc_id bigint, toxic int",
    )
    scores = collect_by_id(
        score_toxicity(documents_df, fit_lexicon(documents_df, train_labels_df)),
        "score",
    )
    assert [int(scores[doc_id] >= 0.5) for doc_id in range(200)] == labels[:200]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, "a"),
        (1, "fine", "b"),
        (1, "fine", "b"),
        (2, "stupid idiot", "c"),
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, score string"
    )
    assert list(map(tuple, drop_toxic(documents_df).collect())) == rows[:3]
    assert [row.score > 0.5 for row in score_toxicity(documents_df).collect()] == [
        False,
        False,
        False,
        True,
    ]
    assert {
        row.score for row in score_toxicity(documents_df, Lexicon({}, ())).collect()
    } == {0}


def test_handles_empty_documents_and_labels(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        fit_lexicon(empty_df, spark.createDataFrame([], "doc_id bigint, toxic int"))
        == Lexicon()
    )
    assert score_toxicity(empty_df).collect() == []
