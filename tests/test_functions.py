"""Test column expressions against plain Python. The malformed values in this module are synthetic."""

import random
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stackquarry.functions import cells, matching, numbers, paths, text
from stackquarry.plans.semantics.template_edits import template_diff
from tests.tables import read_parquet_rows

VALUE_COLUMN = "value"


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"{VALUE_COLUMN} {data_type}"
    ).coalesce(1)
    return df.select(function(col(VALUE_COLUMN))).toArrow().column(0).to_pylist()


def check(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type), strict=True))
        == expected
    )


def levenshtein(source: str, target: str) -> int:
    code_points = np.array([ord(char) for char in target], int)
    offsets = np.arange(len(target) + 1)
    costs = offsets
    for char in source:
        costs = np.concatenate(
            [
                [costs[0] + 1],
                np.minimum(costs[1:] + 1, costs[:-1] + (code_points != ord(char))),
            ]
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs[-1])


def test_decode_list_returns_items_or_null(spark):
    valid_cases = {
        "[]": [],
        " [ ] ": [],
        "['a', \"it's\", 'a']": ["a", "it's", "a"],
        r"['\'[x]\\', '\u00e9']": ["'[x]\\", "é"],
    }
    invalid_inputs = [
        None,
        "a",
        "['a'",
        "['a',]",
        "[None]",
        "[null]",
        "[1]",
        "[['a']]",
        "['a'] b",
        r"['\x41']",
        "['a' 'b']",
    ]
    check(spark, cells.decode_list, valid_cases | dict.fromkeys(invalid_inputs))


def test_decode_list_handles_very_long_lists(spark):
    items = [f"it's\\{i}" for i in range(50_000)]
    assert evaluate(spark, cells.decode_list, [repr(items), repr(items)[:-1]]) == [
        items,
        None,
    ]


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.lists(st.text()), min_size=20))
def test_list_encoding_round_trips(spark, lists):
    assert (
        evaluate(
            spark,
            lambda items: cells.decode_list(cells.encode_list(items)),
            lists,
            "array<string>",
        )
        == lists
    )


def test_parse_timestamp_returns_utc_or_null(spark):
    valid_cases = {
        "2020-02-29": datetime(2020, 2, 29, tzinfo=UTC),
        "2020-01-01 10:00:00": datetime(2020, 1, 1, 10, tzinfo=UTC),
        "2020-01-01T00:00:00.25+01:30": datetime(
            2019, 12, 31, 22, 30, 0, 250_000, tzinfo=UTC
        ),
    }
    invalid_inputs = [
        None,
        "2021-02-29",
        "2020",
        "2020-1-1",
        " 2020-01-01",
        "2020-01-01T10:00",
        "2020-01-01T25:00:00",
        "now",
    ]
    check(spark, cells.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_whole_number_preserves_precision(spark):
    expected = {
        "3.0": 3,
        "-7": -7,
        "9007199254740993.0": 9007199254740993,
        "3.5": None,
        " 3": None,
        str(2**63): None,
    }
    check(spark, cells.parse_whole_number, expected)


def test_has_items_is_false_only_for_null_and_empty_list_literal(spark):
    check(spark, cells.has_items, {None: False, "[]": False, "[ ]": True, "junk": True})


def test_rounding_matches_numpy_and_formatting_matches_python(spark):
    values = [6.25, 0.15, 2.45, 0.05, 1234.55, 99.95]
    rounded = evaluate(
        spark, lambda value: numbers.percent(value, lit(100.0), 1), values, "double"
    )
    assert rounded == np.round(np.array(values) / 100 * 100, 1).tolist()
    check(
        spark,
        numbers.format_percent,
        {value: f"{value:.1f}%" for value in values},
        "double",
    )
    check(spark, numbers.format_count, {0: "0", 1234567: "1,234,567"}, "bigint")


def test_clip_upper_preserves_nulls(spark):
    check(
        spark,
        lambda value: numbers.clip_upper(value, 5),
        {None: None, 3: 3, 9: 5},
        "int",
    )


def test_path_functions(spark):
    check(
        spark,
        paths.enclosing_prefixes,
        {"a": [""], "a/b/c": ["", "a/", "a/b/"], "/a//b": ["", "/", "/a/", "/a//"]},
    )
    check(spark, paths.directory, {"cdk.json": "", "1/é/cdk.json": "1/é"})
    check(
        spark,
        paths.extension,
        {"a.b/c": "", "a/.gitignore": "gitignore", "a.tar.GZ": "gz", "a.": ""},
    )
    check(
        spark,
        paths.is_inside,
        {".git/a": True, "a/node_modules/b": True, "a/.git": False, "a/x.git/b": False},
    )
    check(
        spark,
        paths.repository_of,
        {"012/a": 12, "12": None, "1a/b": None, "1" * 19 + "/a": None},
    )


def test_word_tokenization_is_unicode_aware(spark):
    check(
        spark,
        text.words,
        {
            "Élan_2 cafe\u0301s 基盤 ½": ["élan", "2", "cafe", "s", "基盤"],
            "": [],
            None: None,
        },
    )


@pytest.mark.parametrize("limit", [0, 3, 100])
def test_edit_distance_matches_reference_levenshtein(spark, limit):
    rng = random.Random(limit)
    pairs = [
        ["".join(rng.choices("aaé🚀\n", k=rng.randrange(9))) for _ in range(2)]
        for _ in range(1_500)
    ]
    actual = evaluate(
        spark,
        lambda pair: matching.edit_distance(pair[0], pair[1], limit),
        pairs,
        "array<string>",
    )
    assert actual == [
        distance if (distance := levenshtein(*pair)) <= limit else None
        for pair in pairs
    ]


def test_banded_edit_distance_is_exact_within_limit():
    rng = random.Random(0)
    for _ in range(2_000):
        source = "".join(rng.choices("abc", k=rng.randrange(60)))
        target = "".join(
            rng.choices([char, "", "a", char + "b"], [20, 1, 1, 1])[0]
            for char in source
        )
        limit = rng.randrange(12)
        distance = levenshtein(source, target)
        actual = matching.bounded_edit_distance(
            source, target, limit, band_step=rng.randint(1, 9)
        )
        assert actual == (distance if distance <= limit else None)


def test_find_keywords_matches_literally_and_allows_overlaps(spark):
    keywords = ["@aws-cdk/assert", "@aws-cdk", "cdk/a", "[Fact]", "a.s", "é🚀"]
    expected = {
        "🚀 @aws-cdk/assert": ["@aws-cdk", "@aws-cdk/assert", "cdk/a"],
        "[fact] é🚀": ["é🚀"],
        "": [],
        None: [],
    }
    check(spark, lambda content: matching.find_keywords(content, keywords), expected)
    check(spark, lambda content: matching.find_keywords(content, []), {"text": []})


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_template_diff_matches_brute_force(request, spark, folder):
    def compute_expected_diff(before, after):
        if before is None or after is None:
            return (None,) * 4
        old_lines, new_lines = (
            {line.strip(text.ASCII_WHITESPACE) for line in content.split("\n")} - {""}
            for content in (before, after)
        )
        distance = levenshtein(before, after)
        return (
            distance if distance <= 1_000 else None,
            len(new_lines - old_lines),
            len(old_lines - new_lines),
            len(old_lines & new_lines),
        )

    data_dir = request.getfixturevalue(folder)
    edits = read_parquet_rows(f"{data_dir}/template_edits.parquet")
    expected = {
        edit["edit_id"]: compute_expected_diff(
            edit["initial_text"], edit["expected_text"]
        )
        for edit in edits
    }
    assert {
        row[0]: row[1:] for row in template_diff(spark, data_dir).collect()
    } == expected
