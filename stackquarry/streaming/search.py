"""Streaming jobs that monitor a running code search.

Hits can be redelivered at any time and late data must always be counted, so these streams use no watermark and
keep every hit ID in state for deduplication. Rerun a job with the same ``output_dir`` to resume it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    current_timestamp,
    inline,
    lit,
    stack,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stackquarry.functions.periods import hour_start
from stackquarry.operators.joins import union_all
from stackquarry.operators.listings import latest_hit
from stackquarry.registry import query
from stackquarry.runtime.workspace import new_scratch_path
from stackquarry.sources.tables import stream_table
from stackquarry.streaming.keyed_table import KeyedTable
from stackquarry.streaming.runner import (
    materialize_stream,
    run_streams,
    build_update_writer,
)

_HOURLY_KEYS = ("listing", "hour_start")
_METRIC_COLUMNS = ("n_hits", "n_repositories", "n_new")
_HOURLY_SCHEMA = "listing string, hour_start timestamp, n_hits bigint, n_repositories bigint, n_new bigint"


def _stream_hits(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    hits = stream_table(spark, data_dir, "search_hits")
    return hits.select(
        "hit_id", "listing", "repository", "fetched_at", *extra_cols
    ).dropDuplicates(["hit_id"])


@query
def stream_discovered_repositories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one row per search and discovered repository, with attributes from the most recently fetched hit."""
    latest = latest_hit("url", "forks")
    repositories = (
        _stream_hits(spark, data_dir, "url", "forks")
        .groupBy("listing", "repository")
        .agg(
            count("*").alias("n_hits"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            latest["url"].alias("url"),
            latest["forks"].alias("forks"),
        )
    )
    return materialize_stream(
        repositories, ["listing", "repository"], output_dir, every
    )


@query
def stream_search_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of hits, repositories and new repositories per search, to decide when to stop retrying.

    A late hit can move a repository's discovery to an earlier hour. The streaming state therefore stores each hour
    in which a repository was seen, tagged with the batch timestamp, and each micro-batch corrects the hourly metrics
    using only the state of the repositories it updates.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream")
    hits = _stream_hits(spark, data_dir).withColumn("hour", hour_start("fetched_at"))
    # The stream is limited to one aggregation, so emit each hit twice: keyed by hour and keyed by repository.
    group_keys = stack(lit(2), "hour", lit(None), lit(None), "repository").alias(
        "hour_start", "repository"
    )
    # In a streaming query, current_timestamp() is the batch timestamp, which stays the same on replay.
    visit = struct("hour", current_timestamp().alias("batch")).alias("visit")
    updates = hits.select("listing", group_keys, visit).groupBy(
        *_HOURLY_KEYS, "repository"
    )
    visits = collect_set(when(col("repository").isNotNull(), col("visit"))).alias(
        "visits"
    )
    updates = updates.agg(count("*").alias("n_hits"), visits).withColumn(
        "batch", current_timestamp()
    )
    table = KeyedTable(
        spark, f"{output_dir}/table", StructType.fromDDL(_HOURLY_SCHEMA), _HOURLY_KEYS
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = union_all(
            [
                table.read(batch_id),
                _compute_hourly_deltas(batch_df).withColumn("is_changed", lit(True)),
            ]
        )
        sums = (F.sum(name).alias(name) for name in ("n_repositories", "n_new"))
        totals = metrics.groupBy(*_HOURLY_KEYS).agg(
            F.max("n_hits").alias("n_hits"),
            *sums,
            bool_or("is_changed").alias("is_changed"),
        )
        table.apply(totals.filter("is_changed"), batch_id)

    run_streams(build_update_writer(updates, upsert_batch, output_dir), every=every)
    return table.read()


def _compute_hourly_deltas(batch_df: DataFrame) -> DataFrame:
    """Derive each hour's running hit count and its ``n_repositories`` and ``n_new`` deltas from the updated state."""

    def build_metrics(
        hour: Column, n_hits: Column | int = 0, n_repositories: int = 0, n_new: int = 0
    ) -> Column:
        values = (
            lit(value).cast("bigint") for value in (n_hits, n_repositories, n_new)
        )
        return struct(
            hour.alias("hour_start"),
            *(value.alias(name) for value, name in zip(values, _METRIC_COLUMNS)),
        )

    all_hours = col("visits.hour")
    prev_hours = F.filter("visits", lambda visit: visit.batch != col("batch")).hour
    repo_deltas = transform(
        array_except(all_hours, prev_hours),
        lambda hour: build_metrics(hour, n_repositories=1),
    )
    discovery_deltas = build_metrics(array_min(prev_hours), n_new=-1), build_metrics(
        array_min(all_hours), n_new=1
    )
    hit_total = build_metrics(col("hour_start"), col("n_hits"))
    return batch_df.select(
        "listing", inline(concat(repo_deltas, array(*discovery_deltas, hit_total)))
    ).dropna()
