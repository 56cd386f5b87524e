"""Tests for transducer-based token counting against the Hugging Face tokenizers library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stackquarry.llm import transducers
from stackquarry.llm.token_counts import (
    DEFAULT_TOKENIZER,
    compile_tokenizer,
    count_tokens,
    make_token_counter,
)

FRAGMENTS = [
    *"'stmdrvel \t\n\xa0\x85\x1c\0a1²!é語😀́",
    "'ll",
    "'re",
    " the",
    "ing",
    "<|endoftext|>",
    "<|endof",
    "---",
]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def expected(folder):
    reference_tokenizer = Tokenizer.from_file(str(folder / DEFAULT_TOKENIZER))
    return lambda texts: [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


@pytest.fixture(scope="module")
def count(folder):
    counter = make_token_counter(
        compile_tokenizer(folder / DEFAULT_TOKENIZER), chunk_length=3
    )
    return lambda texts: counter(pa.array(texts, pa.string())).to_pylist()


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_across_chunk_boundaries(count, expected, texts):
    assert count(texts) == expected(texts)


def test_counts_concatenated_tokens_and_long_runs_under_state_eviction(
    count, expected, folder, monkeypatch
):
    monkeypatch.setattr(transducers, "_MAX_STATES", 2000)
    reference_tokenizer = Tokenizer.from_file(str(folder / DEFAULT_TOKENIZER))
    rng = random.Random(0)
    texts = [
        reference_tokenizer.decode(rng.choices(range(50_000), k=20)).replace(" ", "")
        for _ in range(300)
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(3000)]
    texts += [pattern * 5001 for pattern in ("a", "=", " ", "\n", "0", "ab", "ÃÂ")]
    assert count(texts) == expected(texts)


def test_handles_edge_case_rows_and_column_name_collisions(spark, expected):
    texts = [None, "", "It's here", "It's here", "word " * 500_000]
    documents_df = spark.createDataFrame(
        [(None, text, "x") for text in texts],
        "doc_id bigint, text string, n_tokens string",
    )
    assert [row.n_tokens for row in count_tokens(documents_df).collect()] == expected(
        texts
    )
    assert count_tokens(documents_df.limit(0)).collect() == []


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="byte-level"):
        compile_tokenizer(folder / "word_bpe_49k.json")
