"""Streaming job for the resource change feed. Rerun it with the same ``output_dir`` to resume."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from stackquarry.operators.resources import is_valid_change
from stackquarry.registry import query
from stackquarry.runtime.workspace import new_scratch_path
from stackquarry.sources.tables import stream_table
from stackquarry.streaming.keyed_table import KeyedTable
from stackquarry.streaming.runner import run_streams, build_update_writer


@query
def stream_resource_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each program's current resources from change events that may be duplicated or out of order.

    A removed resource is deleted from the table but kept as a tombstone in the streaming state, so a late-arriving
    older change cannot restore it. Changes with no timestamp or an unknown change type are quarantined in
    ``invalid_changes``.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    changes = stream_table(spark, data_dir, "resource_changes")
    latest_change = F.max(
        struct("committed_at", "change_id", "change_type", "resource_type")
    )
    updates = (
        changes.filter(is_valid_change())
        .dropDuplicates(["change_id"])
        .groupBy("program", "name")
        .agg(latest_change.alias("latest"), count("*").alias("n_changes"))
        .select("program", "name", "latest.*", "n_changes")
    )
    schema = updates.select(
        "program", "name", "resource_type", "change_id", "committed_at", "n_changes"
    ).schema
    table = KeyedTable(spark, f"{output_dir}/table", schema, ["program", "name"])
    apply_changes = partial(table.apply, deleted=col("change_type") == "remove")
    invalid_writer = changes.filter(~is_valid_change()).writeStream.format("parquet")
    run_streams(
        build_update_writer(updates, apply_changes, output_dir),
        invalid_writer.options(
            path=f"{output_dir}/invalid_changes",
            checkpointLocation=f"{output_dir}/invalid_progress",
        ),
        every=every,
    )
    return table.read()
