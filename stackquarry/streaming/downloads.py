"""Streaming jobs that monitor downloads and their analysis. Rerun a job with the same ``output_dir`` to resume it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from stackquarry.functions.numbers import percent
from stackquarry.functions.paths import is_inside, is_project_file
from stackquarry.operators.catalog import is_tested
from stackquarry.operators.joins import flag_matches
from stackquarry.operators.profile import null_missing
from stackquarry.registry import query
from stackquarry.runtime.workspace import new_scratch_path
from stackquarry.sources.tables import read_catalog, stream_table
from stackquarry.streaming.keyed_table import KeyedTable
from stackquarry.streaming.runner import (
    materialize_stream,
    run_streams,
    build_update_writer,
)


@query
def stream_testing_adoption(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the percentage of tested programs per tool and language, counting each program once.

    Each program emits an existence fact and, if it is tested, a test fact. The two are deduplicated separately, so
    a program that is redelivered with tests increments only the tested count.
    """
    group_keys = ["solution", "language"]
    programs = null_missing(stream_table(spark, data_dir, "programs")).dropna(
        subset=["id", *group_keys]
    )
    facts = programs.select(
        *group_keys, "id", explode(array(lit(False), is_tested())).alias("is_test_fact")
    )
    counts = (
        facts.dropDuplicates()
        .groupBy(*group_keys)
        .agg(
            count_if("is_test_fact").alias("tested"),
            count_if(~col("is_test_fact")).alias("total"),
        )
    )
    return materialize_stream(
        counts.withColumn("pct_tested", percent("tested", "total")),
        group_keys,
        output_dir,
        every,
    )


@query
def stream_source_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain file, byte and project file counts per repository, regardless of how the files are batched."""
    output_dir = output_dir or new_scratch_path(spark, "stream")
    is_included = ~is_inside(col("path"))
    updates = (
        stream_table(spark, data_dir, "source_files")
        .groupBy("repository")
        .agg(
            count_if(~is_included).alias("n_excluded"),
            count_if(is_included).alias("n_files"),
            F.sum(when(is_included, col("size")).otherwise(0)).alias("total_size"),
            count_if(is_included & col("content").isNull()).alias("n_binary"),
            count_if(is_included & is_project_file(col("path"))).alias(
                "n_project_files"
            ),
        )
    )
    schema = updates.withColumn("in_catalog", lit(False)).schema
    inventory = KeyedTable(spark, f"{output_dir}/table", schema, ["repository"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        catalog = read_catalog(
            batch_df.sparkSession, data_dir, "repositories"
        ).withColumnRenamed("id", "repository")
        inventory.apply(
            flag_matches(batch_df, catalog, "repository", "in_catalog"), batch_id
        )

    run_streams(build_update_writer(updates, upsert_batch, output_dir), every=every)
    return inventory.read()
