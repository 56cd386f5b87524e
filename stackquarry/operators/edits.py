"""Line-level diffs between a template's text before and after an edit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_except, array_intersect, col, lit, size

from stackquarry.functions.text import distinct_lines


def with_line_changes(edits: DataFrame) -> DataFrame:
    """Add ``added``, ``removed`` and ``kept`` arrays of distinct lines, which are null if either text is missing.

    Differences in indentation, line endings, line order and duplicate lines are ignored.
    """
    lines_df = edits.withColumns(
        {
            "_before": distinct_lines("initial_text"),
            "_after": distinct_lines("expected_text"),
        }
    )
    diff_columns = {
        "added": array_except("_after", "_before"),
        "removed": array_except("_before", "_after"),
        "kept": array_intersect("_before", "_after"),
    }
    return lines_df.withColumns(diff_columns).drop("_before", "_after")


def change_kind() -> Column:
    """Classify an edit as ``addition``, ``removal``, ``modification`` or ``none``.

    Requires the columns added by :func:`with_line_changes`.
    """
    kinds = array(*map(lit, ("none", "addition", "removal", "modification")))
    return kinds[
        (size("added") > 0).cast("int") + 2 * (size("removed") > 0).cast("int")
    ]


def filter_complete_edits(edits: DataFrame) -> DataFrame:
    """Keep edits where both ``initial_text`` and ``expected_text`` are non-null."""
    return edits.filter(
        col("initial_text").isNotNull() & col("expected_text").isNotNull()
    )
