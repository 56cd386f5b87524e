"""Test conversation repair against an exhaustive reference implementation. All chat turns are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stackquarry.llm import edit_search
from stackquarry.llm.conversations import repair_conversations, summarize_repairs
from stackquarry.llm.edit_search import CLOSED, OPENING, EditCosts
from stackquarry.llm.tables import SCHEMAS
from tests.llm.plain_repairs import reference_repair_summary

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
EDIT_COSTS_STRATEGY = st.builds(
    EditCosts,
    st.integers(0, 4),
    st.integers(0, 6),
    st.integers(1, 5),
    st.integers(0, 5),
)
LOW_INSERT_COSTS = EditCosts(rerole=3, delete=4, insert=1, truncated=1)


def make_turn_rows(turn_codes: str) -> list[tuple]:
    texts = (
        "" if code == "x" else f"{turn}{'' if code.isupper() else '.'}"
        for turn, code in enumerate(turn_codes)
    )
    return [
        (turn, code.lower(), text)
        for turn, (code, text) in enumerate(zip(turn_codes, texts))
    ]


def generate_conversation(rng: random.Random, n_rows: int) -> list[tuple]:
    def generate_text() -> str | None:
        words = f"wörd {rng.randrange(3 * n_rows)}"
        return rng.choice(
            [f"{words}.", f"{words}? \n", f"{words}!"] * 3
            + [words, f"{words}。", " \t", None]
        )

    turn_numbers = [None, *range(-2, 2 * n_rows)]
    rows = [
        (rng.choice(turn_numbers), rng.choice(ROLES), generate_text())
        for _ in range(n_rows)
    ]
    return rows + rows[: n_rows // 5]


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


@settings(deadline=None, max_examples=300)
@given(st.text("suaoSUAOx", max_size=4), EDIT_COSTS_STRATEGY | st.just(EditCosts()))
def test_branch_and_bound_finds_minimum_cost_repair(turn_codes, costs):
    best = edit_search.branch_and_bound(
        edit_search.build_steps(turn_codes, costs, True), OPENING, CLOSED
    )
    assert (best.cost, re.sub("[ua]", "", best.audit)) == reference_repair_summary(
        make_turn_rows(turn_codes), costs, keep_best=False
    )[5:7]


@settings(deadline=None, max_examples=60)
@given(
    st.text("uauauasoUAx", min_size=17, max_size=60),
    EDIT_COSTS_STRATEGY | st.just(EditCosts()),
)
def test_chunked_search_matches_full_search_and_respects_lower_bound(turn_codes, costs):
    steps = edit_search.build_steps(turn_codes, costs, True)
    best = edit_search.find_cheapest_move(steps, OPENING, CLOSED)
    assert best == edit_search.branch_and_bound(steps, OPENING, CLOSED)
    assert (best.cost, re.sub("[ua]", "", best.audit)) == reference_repair_summary(
        make_turn_rows(turn_codes), costs
    )[5:7]
    assert edit_search.suffix_lower_bounds(steps)[0] <= best.cost


@pytest.mark.parametrize("costs", [EditCosts(), LOW_INSERT_COSTS])
@pytest.mark.parametrize("segment_bytes", [1_000, 1 << 20])
def test_summaries_match_reference_regardless_of_segment_size(
    spark, costs, segment_bytes
):
    rng = random.Random(1)
    conversations = {
        conv_id: generate_conversation(rng, 1 + conv_id % 9) for conv_id in range(120)
    }
    conversations |= {
        None: generate_conversation(rng, 5),
        -1: generate_conversation(rng, 400),
    }
    conversations[-2] = [(None, "user", "Again.")] * 30 + [
        (0, "assistant", "long " * 300_000 + ".")
    ]
    actual = summarize_repairs(
        repair_conversations(make_turns_df(spark, conversations), costs, segment_bytes)
    ).collect()
    assert len(actual) == len(conversations)
    expected = {
        conv_id: reference_repair_summary(rows, costs)
        for conv_id, rows in conversations.items()
    }
    assert {row[0]: row[1:] for row in actual} == expected


def test_long_conversation_is_split_into_segments(spark):
    rows = [
        (turn, ("user", "assistant")[turn % 2], f"Turn {turn}.")
        for turn in range(5_000)
    ]
    segments = (
        repair_conversations(make_turns_df(spark, {1: rows}), segment_bytes=30_000)
        .orderBy("segment")
        .collect()
    )
    assert max(len(segment.turns) for segment in segments) < 120
    assert [turn[:3] for segment in segments for turn in segment.turns] == rows


def test_repairs_turns_despite_column_name_collisions(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello."),
        (2, "user", "Why?"),
        (5, "user", "Why?"),
    ]
    turns_df = make_turns_df(spark, {7: rows}).selectExpr(
        "*", "1 AS rows", "2 AS segment", "3 AS cost", "4 AS conversation"
    )
    (actual,) = repair_conversations(turns_df, LOW_INSERT_COSTS).collect()
    assert (
        actual.is_whole,
        actual.gaps,
        actual.duplicate,
        actual.illegal,
        actual.cost,
    ) == (True, 2, 1, 2, 6)
    assert actual.audit == "KIKKDI"
    assert actual.turns == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (1, "assistant", "Hello.", "K"),
        (2, "user", "Why?", "K"),
        (None, "assistant", "", "I"),
    ]


def test_empty_input_returns_no_summaries(spark):
    assert (
        summarize_repairs(repair_conversations(make_turns_df(spark, {}))).collect()
        == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)
