"""Size guards for collecting to the driver, broadcasting and repartitioning scans."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from stackquarry.runtime.workspace import checkpoint

MAX_BROADCAST_ROWS = 100_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect an inherently small DataFrame, such as a rule set. Raises ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def iter_arrow_blocks(
    df: DataFrame, key: str, rows_per_block: int
) -> Iterator[pa.Table]:
    """Yield a materialized DataFrame in blocks of up to roughly ``rows_per_block`` rows, hashed by a unique ``key``."""
    n_blocks = -(-df.count() // rows_per_block)
    for block_id in range(n_blocks):
        yield df.filter(pmod(xxhash64(key), lit(n_blocks)) == block_id).toArrow()


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Use this for tables that are usually tiny but whose size Spark cannot estimate, where it would otherwise shuffle
    the other side of the join before learning the size. Larger tables fall back to a regular shuffle join.
    """
    lookup = checkpoint(lookup)
    return broadcast(lookup) if lookup.count() <= max_rows else lookup


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan to the default parallelism before expensive per-row work.

    A scan that already has at least one partition per core is returned unchanged, so large inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
