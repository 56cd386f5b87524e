"""Roll up child rows into per-parent lists and reconcile them with the lists stored on the parent."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from stackquarry.functions.arrays import coalesce_to_empty


def _explode_lists(df: DataFrame, key: str, lists: Mapping[str, Column]) -> DataFrame:
    """Explode to one row per ``parent``, ``list`` and ``item``. A row with no items is kept, with only its parent set."""

    def tag_items(name: str, items: Column) -> Column:
        return transform(
            coalesce_to_empty(items),
            lambda item: struct(lit(name).alias("list"), item.alias("item")),
        )

    items = concat(*(tag_items(name, items) for name, items in lists.items()))
    return df.filter(col(key).isNotNull()).select(
        col(key).alias("parent"), inline_outer(items)
    )


def _collect_sorted_items(list_name: str, condition: Column | bool = True) -> Column:
    return sort_array(
        collect_list(when((col("list") == list_name) & condition, col("item")))
    )


def roll_up_children(
    children: DataFrame, key: str, lists: Mapping[str, Column]
) -> DataFrame:
    """Return the sorted union of each named array per ``key``.

    Items are deduplicated across the cluster first, so a task receives only the items in each parent's output row.
    """
    items = _explode_lists(children, key, lists).distinct()
    return items.groupBy(col("parent").alias(key)).agg(
        *(_collect_sorted_items(name).alias(name) for name in lists)
    )


def compare_roll_up(
    parents: DataFrame,
    key: str,
    stored: Mapping[str, Column],
    children: DataFrame,
    foreign_key: str,
    rebuilt: Mapping[str, Column],
) -> DataFrame:
    """Compare the stored lists of each ``parent`` with those rebuilt from its children, as sets.

    Each list becomes a struct of three sorted arrays: ``rebuilt``, ``not_listed`` (items missing from the parent) and
    ``not_found`` (items missing from the children). Items are compared in a distributed aggregation, without a join.
    """
    parent_items = _explode_lists(parents, key, stored).withColumn(
        "is_stored", lit(True)
    )
    child_items = _explode_lists(children, foreign_key, rebuilt).withColumn(
        "is_stored", lit(False)
    )
    items = (
        parent_items.unionByName(child_items)
        .groupBy("parent", "list", "item")
        .agg(
            bool_or("is_stored").alias("listed"),
            bool_or(~col("is_stored")).alias("found"),
        )
    )
    comparisons = [
        struct(
            _collect_sorted_items(name, col("found")).alias("rebuilt"),
            _collect_sorted_items(name, ~col("listed")).alias("not_listed"),
            _collect_sorted_items(name, ~col("found")).alias("not_found"),
        ).alias(name)
        for name in stored
    ]
    compared = items.groupBy("parent").agg(
        bool_or("listed").alias("is_known"), *comparisons
    )
    return compared.filter("is_known").drop("is_known")
