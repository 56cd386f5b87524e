"""A merge-on-read table for streaming output, stored as Parquet snapshots of each micro-batch's changed rows."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from stackquarry.operators.joins import skew_join
from stackquarry.operators.ranking import latest_per_key
from stackquarry.runtime.filesystem import create_text_file, list_names, read_start
from stackquarry.sources.snapshots import get_latest_snapshot, publish

BATCHES_PER_MERGE = 20

_BATCH_PREFIX = "batch-"
_TABLE_METADATA_FILE = "_table.json"
_METADATA_FIELDS = (
    StructField("_batch", LongType()),
    StructField("_deleted", BooleanType()),
)


def get_batch_snapshot(spark: SparkSession, folder: str, batch: int) -> str | None:
    """Return the path of the snapshot that a batch published to the table in ``folder``, or None."""
    return get_latest_snapshot(spark, _get_batch_folder(folder, batch))


def _get_batch_folder(folder: str, batch: int) -> str:
    return f"{folder}/{_BATCH_PREFIX}{batch:09d}"


def _get_latest_batch_id(spark: SparkSession, folder: str) -> int:
    """Return the ID of the latest batch with a published snapshot, or -1 if there is none."""
    dir_names = (
        name for name in list_names(spark, folder) if name.startswith(_BATCH_PREFIX)
    )
    batch_ids = sorted(
        (int(name.removeprefix(_BATCH_PREFIX)) for name in dir_names), reverse=True
    )
    return next(
        (batch for batch in batch_ids if get_batch_snapshot(spark, folder, batch)), -1
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key that supports upserts and deletes in micro-batches.

    Each batch publishes only its changes, under its batch ID, so write cost scales with batch size and replays are
    idempotent. Compaction is tiered: by default, every 20th batch also merges the changes of the previous 19, every
    400th those of the previous 399, and so on. Write and read amplification are therefore logarithmic in the number
    of batches, and the first batch, which holds the initial backlog, is never rewritten. A batch looks up the
    snapshots it needs by batch ID, without listing the table's history.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    batches_per_merge: int = BATCHES_PER_MERGE

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "KeyedTable":
        """Open an existing table for reading, either while its stream is running or afterwards."""
        if (
            snapshot_dir := get_batch_snapshot(
                spark, folder, _get_latest_batch_id(spark, folder)
            )
        ) is None:
            raise FileNotFoundError(f"No batch has been published to {folder}.")
        schema, keys, batches_per_merge = json.loads(
            read_start(spark, f"{snapshot_dir}/{_TABLE_METADATA_FILE}")
        )
        return cls(spark, folder, StructType.fromJson(schema), keys, batches_per_merge)

    def read(
        self, before_batch: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those before ``before_batch``, optionally filtered to the keys in ``matching``."""
        snapshots = self._snapshots(before_batch)
        changes = self._read_changes(snapshots)
        if matching is not None:
            changes = skew_join(changes, matching, matching.columns, "left_semi")
        latest_rows = (
            latest_per_key(changes, self.keys, ["_batch"])
            if len(snapshots) > 1
            else changes
        )
        return latest_rows.filter(~col("_deleted")).select(*self.schema.names)

    def apply(self, rows: DataFrame, batch: int, deleted: Column | None = None) -> None:
        """Upsert ``rows`` by key, deleting the keys for which ``deleted`` is true."""
        if get_batch_snapshot(self.spark, self.folder, batch):
            # A stateful stream must still consume a replayed batch to rebuild its state.
            rows.write.format("noop").mode("append").save()
            return
        meta_cols = {
            "_batch": lit(batch).cast("bigint"),
            "_deleted": lit(False) if deleted is None else deleted,
        }
        changes = rows.withColumns(meta_cols).select(*self.schema.names, *meta_cols)
        if to_compact := self._snapshots(batch, after_batch=batch - self._span(batch)):
            changes = latest_per_key(
                changes.unionByName(self._read_changes(to_compact)),
                self.keys,
                ["_batch"],
            )
        with publish(self.spark, _get_batch_folder(self.folder, batch)) as snapshot_dir:
            changes.write.parquet(snapshot_dir)
            table_metadata = [
                self.schema.jsonValue(),
                self.keys,
                self.batches_per_merge,
            ]
            create_text_file(
                self.spark,
                f"{snapshot_dir}/{_TABLE_METADATA_FILE}",
                json.dumps(table_metadata),
            )

    def _span(self, batch: int) -> int:
        """Return the number of batches that a batch's snapshot covers, including the batch itself."""
        span = 1
        while batch and batch % (span * self.batches_per_merge) == 0:
            span *= self.batches_per_merge
        return span

    def _snapshots(self, before_batch: int | None, after_batch: int = -1) -> list[str]:
        """Return the fewest snapshots that cover the batches strictly between ``after_batch`` and ``before_batch``."""
        paths = []
        batch = (
            _get_latest_batch_id(self.spark, self.folder)
            if before_batch is None
            else before_batch - 1
        )
        while batch > after_batch:
            if (
                snapshot_dir := get_batch_snapshot(self.spark, self.folder, batch)
            ) is None:
                raise FileNotFoundError(
                    f"The snapshot of batch {batch} is missing from {self.folder}."
                )
            paths.append(snapshot_dir)
            batch -= self._span(batch)
        return paths

    def _read_changes(self, snapshots: list[str]) -> DataFrame:
        changes = self.spark.read.schema(
            StructType([*self.schema, *_METADATA_FIELDS])
        ).parquet(*snapshots)
        # limit(0) marks the relation as empty, so the optimizer can prune downstream joins and merges.
        return changes if snapshots else changes.limit(0)
