"""Test GRU gradients against finite differences, and the language model against token counts and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from stackquarry.llm.gru import Network
from stackquarry.llm.language_model import (
    N_SPELLING_GROUPS,
    score_documents,
    train_language_model,
)
from stackquarry.llm.texts import RaggedArray
from tests.llm.corpora import make_documents_df, collect_by_id, generate_words

END = 0


@pytest.fixture
def network() -> Network:
    untrained = Network.from_frequencies(np.arange(128, 0, -1), width=4, seed=0)
    return untrained.with_weights(
        untrained.weights
        + np.random.default_rng(0).normal(0, 0.5, len(untrained.weights))
    )


def compute_log_likelihoods(network: Network, *documents) -> np.ndarray:
    return network.log_likelihoods(
        RaggedArray(np.concatenate(documents), np.cumsum([0, *map(len, documents)])),
        END,
    )


def test_gradient_matches_finite_differences(network):
    targets = np.array([[5, 70, END, 9, END], [100, 5, 5, 64, END]]).T
    gradient, _ = network.window_gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((4, 2)), END
    )
    for direction in np.random.default_rng(1).normal(0, 1e-6, (20, len(gradient))):
        log_lik_plus, log_lik_minus = (
            compute_log_likelihoods(
                network.with_weights(network.weights + step),
                [5, 70, END],
                [9, END],
                targets[:, 1],
            ).sum()
            for step in (direction, -direction)
        )
        assert gradient @ direction == pytest.approx(
            (log_lik_minus - log_lik_plus) / 2, rel=1e-5
        )


def test_next_symbol_probabilities_sum_to_one(network):
    log_probs = [
        compute_log_likelihoods(network, [3, 90, symbol])[0]
        - compute_log_likelihoods(network, [3, 90])[0]
        for symbol in range(128)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_hidden_state_carries_through_long_document_regardless_of_batch(network):
    rng = np.random.default_rng(2)
    long_doc, *other_docs = (
        np.append(rng.integers(1, 128, length), END)
        for length in (9000, 0, 5000, 17, 12_000)
    )
    assert compute_log_likelihoods(network, *other_docs, long_doc)[-1] == pytest.approx(
        compute_log_likelihoods(network, long_doc)[0], rel=1e-12
    )


def test_counts_are_exact_on_edge_case_rows_regardless_of_cache_size(spark):
    rng = random.Random(3)
    training = [" ".join(generate_words(rng, 60)) for _ in range(40)] + [
        None,
        "",
        "KA\tÉ x",
        "KA\tÉ x",
    ]
    texts = [*training[-6:], "é unseen ka", " ".join(generate_words(rng, 20_000))]
    documents_df = spark.createDataFrame(
        [(None, text, 1) for text in texts], "doc_id bigint, text string, score int"
    )

    def tokenize(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(token for text in training for token in tokenize(text))
    expected = sorted(
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens in map(tokenize, texts)
    )
    scores = []
    for n_cached in (20, 10_000):
        model = train_language_model(
            make_documents_df(spark, training), n_listed=10, n_cached=n_cached
        )
        assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
        smoothed_total = (
            model.vocabulary.group_totals.sum()
            + (model.vocabulary.counts[:10] + 1).sum()
        )
        assert smoothed_total == counts.total() + len(counts) + N_SPELLING_GROUPS
        actual = np.array(
            sorted(row[1:] for row in score_documents(documents_df, model).collect())
        )
        assert actual[:, :3] == pytest.approx(np.array(expected))
        scores.append(actual[:, 3])
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(4)
    phrases = [generate_words(rng, 5) for _ in range(12)]
    texts = [
        [word for phrase in rng.choices(phrases, k=20) for word in phrase]
        for _ in range(301)
    ]
    model = train_language_model(make_documents_df(spark, map(" ".join, texts[1:])))
    scored_df = score_documents(
        make_documents_df(spark, map(" ".join, [texts[0], rng.sample(texts[0], 100)])),
        model,
    )
    scores = collect_by_id(scored_df, "score")
    base_scores = collect_by_id(scored_df, "base_score")
    assert base_scores[0] == pytest.approx(base_scores[1])
    assert scores[1] < base_scores[0] < 2 * scores[0] < 0


def test_scores_are_independent_of_input_partitioning(spark):
    rng = random.Random(5)
    documents_df = make_documents_df(
        spark, [" ".join(generate_words(rng, 40)) for _ in range(200)]
    )
    models = (
        train_language_model(
            documents_df.repartition(n), n_listed=50, shard_tokens=1_000
        )
        for n in (1, 4, 64)
    )
    baseline_scores, *other_scores = (
        collect_by_id(score_documents(documents_df, model), "score") for model in models
    )
    assert other_scores == [pytest.approx(baseline_scores, rel=1e-6)] * 2


def test_score_matches_token_by_token_reference_gru(spark):
    rng = random.Random(6)
    training = [generate_words(rng, 50) for _ in range(60)]
    words = [*generate_words(rng, 300), "unseen"]
    model = train_language_model(
        make_documents_df(spark, map(" ".join, training)), n_listed=40
    )
    network = model.network
    vocabulary = model.vocabulary
    counts = Counter(word for text in training for word in text)
    shortlist = [word.decode() for word in vocabulary.words[:40].to_pylist()]

    def log10_softmax(logits: np.ndarray, index: int) -> float:
        return math.log10(math.exp(logits[index]) / np.exp(logits).sum())

    state = np.zeros(network.width)
    symbol = vocabulary.end
    expected = 0
    for word in [*words, ""]:
        input_proj = np.split(
            network.from_input @ network.embedding[symbol] + network.gate_bias[:, 0], 3
        )
        state_proj = np.split(network.from_state @ state, 3)
        reset_gate, update_gate = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * state_proj[2]
        )
        group = int.from_bytes((word.encode() + b"\0")[:2]) % N_SPELLING_GROUPS
        symbol = vocabulary.symbols[
            shortlist.index(word) if word in shortlist else 40 + group
        ]
        expected += log10_softmax(network.to_class @ [*state, 1], symbol // 64)
        expected += log10_softmax(
            network.to_member[symbol // 64] @ [*state, 1], symbol % 64
        )
        expected += (
            0
            if word in shortlist
            else math.log10((counts[word] + 1) / vocabulary.group_totals[group])
        )
    (actual,) = score_documents(
        make_documents_df(spark, [" ".join(words)]), model
    ).collect()
    assert actual.score == pytest.approx(expected, rel=1e-5)


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    (row,) = score_documents(make_documents_df(spark, ["a b"]), model).collect()
    assert row[:4] == (0, 3, 0, 0.0) and -20 < row.score < 0
