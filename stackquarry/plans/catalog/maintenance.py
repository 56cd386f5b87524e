"""Incrementally update the stored catalog from later searches and checkouts.

Both jobs read the latest snapshot in their output directory, falling back to the published catalog if there is
none, and publish a new snapshot. They are idempotent: rerunning on the same input leaves the data unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from stackquarry.functions.cells import parse_timestamp
from stackquarry.operators.joins import flag_matches, skew_join, union_all
from stackquarry.operators.listings import REPORTED_FIELDS, latest_hit
from stackquarry.operators.profile import null_missing
from stackquarry.operators.projects import detect_projects, program_metadata
from stackquarry.operators.ranking import latest_per_key
from stackquarry.registry import query
from stackquarry.runtime.workspace import checkpoint
from stackquarry.sources.rules import RuleBook, read_rules
from stackquarry.sources.sinks import publish_tables
from stackquarry.sources.snapshots import get_latest_snapshot
from stackquarry.sources.tables import (
    has_table,
    read_catalog,
    read_raw_catalog,
    read_table,
)


def upsert_search_hits(stored: DataFrame, hits: DataFrame) -> DataFrame:
    """Upsert each repository's latest search hit into ``stored`` and add an ``outcome`` column.

    ``stored`` must have unique ids and parsed timestamps. An existing row is updated only if the hit has a later
    ``updated`` timestamp. The hit then overwrites all ``REPORTED_FIELDS``, even with nulls.
    """
    latest_hits = hits.groupBy(col("repository").alias("id")).agg(
        latest_hit(*REPORTED_FIELDS).alias("hit")
    )
    hit, updated = col("hit"), col("updated")
    is_newer = hit.updated.isNotNull() & (updated.isNull() | (updated < hit.updated))
    outcome = (
        when(col("is_stored").isNull(), "inserted")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    joined = (
        stored.withColumn("is_stored", lit(True))
        .join(latest_hits, "id", "full")
        .withColumn("outcome", outcome)
    )
    fields = {
        name: when(col("outcome") == "kept", col(name)).otherwise(hit[name])
        for name in REPORTED_FIELDS
    }
    return joined.withColumns(fields).select(*stored.columns, "outcome")


@query
def upsert_repositories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert newly discovered repositories into the stored catalog and update those that have changed.

    Writes the ``repositories`` table, deduplicated by id, and quarantines rows with a null id in ``rows_without_id``.
    """
    published = read_catalog(spark, data_dir, "repositories")
    if snapshot_dir := output_dir and get_latest_snapshot(spark, output_dir):
        stored = spark.read.parquet(f"{snapshot_dir}/repositories")
    else:
        timestamps = {
            name: parse_timestamp(col(name))
            for name in ("created", "updated", "pushed")
        }
        with_id = published.filter(col("id").isNotNull()).withColumns(timestamps)
        stored = latest_per_key(with_id, ["id"], ["updated", "forks", "url"])
    merged = checkpoint(
        upsert_search_hits(stored, read_table(spark, data_dir, "search_hits"))
    )
    without_id = published.filter(col("id").isNull())
    publish_tables(
        {"repositories": merged.drop("outcome"), "rows_without_id": without_id},
        output_dir,
    )
    return merged.select("id", "url", "updated", "forks", "outcome")


def compare_with_checkout(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``status`` of every program ``id`` in the catalog or the checkout.

    A program missing from the checkout is ``removed`` only if its repository was downloaded, else ``unchecked``.
    """
    in_catalog = stored.filter(col("id").isNotNull()).select(
        "id", "repository", lit(True).alias("is_stored")
    )
    in_checkout = detect_projects(files).select(
        col("path").alias("id"), col("repository").alias("found_in")
    )
    programs = (
        union_all([in_catalog, in_checkout])
        .groupBy("id")
        .agg(
            coalesce(F.min("found_in"), F.min("repository")).alias("repository"),
            (count("is_stored") > 0).alias("is_stored"),
            (count("found_in") > 0).alias("is_found"),
        )
    )
    status = (
        when(col("is_stored") & col("is_found"), "kept")
        .when(col("is_found"), "added")
        .when(col("downloaded"), "removed")
        .otherwise("unchecked")
    )
    return flag_matches(programs, files, "repository", "downloaded").select(
        "id", "repository", status.alias("status")
    )


@query
def sync_program_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored catalog with a later checkout by inserting new programs and deleting removed ones.

    Writes the ``programs`` table. New rows are populated from their project file, and their test columns stay
    null until they are analysed.
    """
    snapshot_dir = output_dir and get_latest_snapshot(spark, output_dir)
    stored = (
        spark.read.parquet(f"{snapshot_dir}/programs")
        if snapshot_dir
        else read_raw_catalog(spark, data_dir, "programs")
    )
    files = read_table(spark, data_dir, "source_files")
    statuses = checkpoint(compare_with_checkout(null_missing(stored), files))

    def select_ids(status: str) -> DataFrame:
        return statuses.filter(col("status") == status).select("id")

    rules = (
        read_rules(spark, data_dir)
        if has_table(spark, data_dir, "scan_rules")
        else RuleBook(())
    )
    added = (
        program_metadata(files, rules).drop("problem").join(select_ids("added"), "id")
    )
    remaining = skew_join(stored, select_ids("removed"), "id", "left_anti")
    publish_tables({"programs": union_all([remaining, added])}, output_dir)
    return statuses
