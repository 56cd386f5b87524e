"""Single-pass table profiling: shape, data types, null counts, sample rows and duplicate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    bit_or,
    coalesce,
    concat,
    count,
    inline,
    lit,
    struct,
    transform,
    when,
)

from stackquarry.functions import cells
from stackquarry.functions.arrays import bind_once, nested_literal
from stackquarry.operators.ranking import sort_with_position


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _column(name: str) -> Column:
    return F.col(_quote_identifier(name))


def null_missing(table: DataFrame) -> DataFrame:
    """Replace missing-value markers in string columns, and NaN in floating-point columns, with null."""
    # Every catalog query starts here, so use SQL strings: they take one JVM call instead of one per marker.
    conditions = {
        "string": cells.is_missing_sql,
        "float": "isnan({})".format,
        "double": "isnan({})".format,
    }

    def nullify_sql(column: str, dtype: str) -> str:
        return (
            f"if({conditions[dtype](column)}, NULL, {column}) AS {column}"
            if dtype in conditions
            else column
        )

    return table.selectExpr(
        *(nullify_sql(_quote_identifier(name), dtype) for name, dtype in table.dtypes)
    )


def table_shape(table: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_cols``."""
    return table.agg(
        count("*").alias("n_rows"), lit(len(table.columns)).alias("n_cols")
    )


def _aggregate_per_column(
    table: DataFrame, aggregates: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute the aggregates for all columns in one pass and return one row per column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            *(
                expr.alias(stat_name)
                for stat_name, expr in aggregates[position].items()
            ),
        )
        for position, name in enumerate(table.columns)
    ]
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def null_counts(table: DataFrame) -> DataFrame:
    """Return ``n_missing`` and ``n_rows`` per ``column_name`` and ``position``, including columns with no nulls."""
    return _aggregate_per_column(
        table, [_null_aggregates(_column(name)) for name in table.columns]
    )


def infer_column_types(text: DataFrame) -> DataFrame:
    """Infer the narrowest ``data_type`` that fits each string column, and flag nulls in ``has_missing``.

    An all-null column is inferred as double, as in pandas. Dates and lists remain strings.
    """
    return _aggregate_per_column(
        text, [_type_aggregates(_column(name)) for name in text.columns]
    )


def column_profile(text: DataFrame) -> DataFrame:
    """Compute :func:`null_counts` and :func:`infer_column_types` in a single pass."""
    return _aggregate_per_column(
        text,
        [
            _null_aggregates(col) | _type_aggregates(col)
            for col in map(_column, text.columns)
        ],
    )


def _null_aggregates(col: Column) -> dict[str, Column]:
    return {"n_missing": count("*") - count(col), "n_rows": count("*")}


def _type_aggregates(col: Column) -> dict[str, Column]:
    integer_bit = 1
    decimal_bit = 2
    boolean_bit = 4
    other_bit = 8
    type_mask = bit_or(
        when(cells.parse_integer(col).isNotNull(), integer_bit)
        .when(cells.parse_decimal(col).isNotNull(), decimal_bit)
        .when(cells.parse_boolean(col).isNotNull(), boolean_bit)
        .when(col.isNotNull(), other_bit)
    )
    data_type = (
        when(type_mask == integer_bit, "bigint")
        .when(
            type_mask.isNull() | type_mask.isin(decimal_bit, integer_bit | decimal_bit),
            "double",
        )
        .when(type_mask == boolean_bit, "boolean")
        .otherwise("string")
    )
    return {"data_type": data_type, "has_missing": count(col) < count("*")}


def preview(table: DataFrame, n: int = 3) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, nulls last, so the sample is independent of file layout."""
    order_by = [_column(name).asc_nulls_last() for name in table.columns]
    return sort_with_position(table.orderBy(*order_by).limit(n), *order_by).select(
        "position", *map(_column, table.columns)
    )


def find_duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key_value`` with its ``n_rows``, ``n_versions`` and ``differing_columns``."""
    versions = (
        table.where(F.col(key).isNotNull())
        .groupBy(*table.columns)
        .agg(count("*").alias("_copies"))
    )
    differing_columns = [
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1), name
        )
        for name in sorted(set(table.columns) - {key})
    ]
    key_stats = versions.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.sum("_copies").alias("n_rows"),
        count("*").alias("n_versions"),
        array_compact(array(*differing_columns)).alias("differing_columns"),
    )
    return key_stats.where(F.col("n_rows") > 1)


def find_domain_violations(
    table: DataFrame,
    value_domains: Mapping[str, Sequence[str]],
    list_domains: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count the rows with a value or list item outside its column's domain, or with an unparseable list.

    Returns ``column_name``, ``problem``, ``bad_value`` and ``n_rows``.
    """

    def check_column(name: str, items: Column, domain: Sequence[str]) -> Column:
        def build_violation(kind: str, value: Column) -> Column:
            return struct(
                lit(name).alias("column_name"),
                lit(kind).alias("problem"),
                value.alias("bad_value"),
            )

        undeclared = array_except(items, nested_literal(list(domain), "array<string>"))
        violations = bind_once(
            undeclared,
            lambda values: transform(
                values, lambda x: build_violation("undeclared", x)
            ),
        )
        parse_error = array(build_violation("unreadable", F.col(name)))
        return when(
            F.col(name).isNotNull(), coalesce(violations, parse_error)
        ).otherwise(array())

    checks = [
        check_column(name, array(name), domain)
        for name, domain in value_domains.items()
    ]
    checks += [
        check_column(name, cells.decode_list(F.col(name)), domain)
        for name, domain in list_domains.items()
    ]
    all_violations = table.select(inline(concat(*checks)))
    return all_violations.groupBy("column_name", "problem", "bad_value").agg(
        count("*").alias("n_rows")
    )
