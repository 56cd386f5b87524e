"""Load the published CSV files into typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from stackquarry.operators.catalog import is_tested
from stackquarry.operators.profile import null_missing
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.csv_files import (
    MALFORMED_ROW_COLUMN,
    RANGE_BYTES,
    build_decode_expressions,
    read_cells,
)
from stackquarry.sources.schemas import (
    CATALOG_KEYS,
    TABLE_SCHEMAS,
    TYPED_CATALOG_SCHEMAS,
    Columns,
)
from stackquarry.sources.sinks import publish_result


def decode_table(raw_df: DataFrame, schema: Columns) -> DataFrame:
    """Parse raw string columns into numbers, booleans, lists and timestamps according to ``schema``.

    An unparseable value becomes null, never an empty list. The added array column ``unreadable`` records the
    ``column_name`` and ``raw_text`` of each such value.
    """
    encoded_cols = [name for name, data_type in schema.items() if data_type != "string"]
    typed_df = raw_df.withColumn("_raw", struct(*encoded_cols)).withColumns(
        build_decode_expressions(schema)
    )
    parse_errors = [
        when(
            col(name).isNull() & col("_raw")[name].isNotNull(),
            struct(lit(name).alias("column_name"), col("_raw")[name].alias("raw_text")),
        )
        for name in encoded_cols
    ]
    return typed_df.withColumn("unreadable", array_compact(array(*parse_errors))).drop(
        "_raw"
    )


def load_catalog_csv(
    spark: SparkSession, path: str, table: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return one catalog CSV file as a typed table, with a per-row error count ``n_unreadable``.

    A header mismatch fails the load. Unparseable values are instead written to the side output
    ``unreadable_cells``, as are rows with the wrong number of fields, which get a null ``column_name``.
    Programs also get ``has_tests``, which is computed before decoding so that a malformed list still counts.
    """
    schema = TYPED_CATALOG_SCHEMAS[table]
    raw_df = null_missing(read_cells(spark, path, schema, mark_ragged=True))
    if table == "programs":
        raw_df = raw_df.withColumn("has_tests", is_tested())
    return _publish_typed(raw_df, table, schema, CATALOG_KEYS[table], output_dir)


def load_file_table_csv(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Publish a CSV dump of downloaded files as the ``source_files`` table. Individual files may be of any size.

    Validation is the same as for a catalog file, but values such as ``NA`` are kept as text rather than nulled.
    """
    schema = TABLE_SCHEMAS["source_files"]
    raw_df = read_cells(spark, path, schema, mark_ragged=True, range_bytes=range_bytes)
    return _publish_typed(raw_df, "source_files", schema, "path", output_dir)


def _publish_typed(
    raw_df: DataFrame, table: str, schema: Columns, key: str, output_dir: str | None
) -> DataFrame:
    row_error = struct(
        lit(None).cast("string").alias("column_name"),
        col(MALFORMED_ROW_COLUMN).alias("raw_text"),
    )
    errors = when(isnull(MALFORMED_ROW_COLUMN), col("unreadable")).otherwise(
        concat("unreadable", array(row_error))
    )
    decoded_df = checkpoint(
        decode_table(raw_df, schema)
        .withColumn("unreadable", errors)
        .drop(MALFORMED_ROW_COLUMN)
    )
    typed_df = decoded_df.withColumn("n_unreadable", size("unreadable")).drop(
        "unreadable"
    )
    errors_df = decoded_df.select(key, inline("unreadable"))
    return publish_result(table, typed_df, output_dir, unreadable_cells=errors_df)
