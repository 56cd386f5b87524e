"""Skew-tolerant joins and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` so that adaptive query execution (AQE) can always split skewed keys.

    Spark broadcasts ``right`` if its size is under the session's threshold. Otherwise AQE splits skewed shuffle
    partitions, but only if both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning. An aggregation on the same key, before or after the join, silently disables this optimization.
    Joining on a copy of the key forces dedicated shuffles for the join.

    Inner joins can split either side; left, semi and anti joins split ``left``.
    """
    key_aliases = {
        key: f"_other_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        _opaque_key(key) == _opaque_key(alias) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _opaque_key(key: str) -> Column:
    """Wrap the key in an identity expression that the optimizer does not simplify, even for non-nullable keys."""
    return greatest(key, key)


def flag_matches(df: DataFrame, other: DataFrame, on: str, flag: str) -> DataFrame:
    """Add a non-null boolean ``flag`` for whether the row's key is in ``other``. Duplicate keys do not add rows."""
    keys = other.select(on).distinct().withColumn(flag, lit(True))
    return skew_join(df, keys, on, "left").withColumn(flag, col(flag).isNotNull())


def find_orphans(
    df: DataFrame, key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the rows whose ``key`` is null or has no matching ``parent_key`` in ``parents``."""
    return skew_join(
        df, parents.select(col(parent_key).alias(key)).distinct(), key, "left_anti"
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a ``label`` column with the name of each row's source table."""
    return union_all(
        table.select(lit(name).alias(label), "*") for name, table in tables.items()
    )
