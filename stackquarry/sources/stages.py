"""Resumable multi-stage jobs."""

import json
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from stackquarry.runtime.filesystem import create_text_file, read_start
from stackquarry.sources.sinks import write_report
from stackquarry.sources.snapshots import get_latest_snapshot, publish

_STAGE_METADATA_FILE = "_stage.json"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRun:
    """A run whose stages each publish one table under ``output_dir``, with the arguments and row count as metadata."""

    spark: SparkSession
    output_dir: str
    arguments: Mapping[str, str]

    def table(self, stage: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's Parquet table, building it only if no previous run completed the stage."""
        snapshot_dir, metadata = self._finish(stage, build_fn, "parquet")
        return self.spark.read.schema(metadata["schema"]).parquet(snapshot_dir)

    def export(
        self, stage: str, build_fn: Callable[[], DataFrame], file_format: str
    ) -> str:
        """Run a stage like :meth:`table`, but in any supported format, and return the snapshot path."""
        return self._finish(stage, build_fn, file_format)[0]

    def _finish(
        self, stage: str, build_fn: Callable[[], DataFrame], file_format: str
    ) -> tuple[str, dict]:
        stage_dir = f"{self.output_dir}/{stage}"
        if snapshot_dir := get_latest_snapshot(self.spark, stage_dir):
            metadata = json.loads(
                read_start(self.spark, f"{snapshot_dir}/{_STAGE_METADATA_FILE}")
            )
            if metadata["arguments"] != dict(self.arguments):
                raise ValueError(
                    f"{stage_dir} was built with {metadata['arguments']}; choose another output folder."
                )
            _log.info(
                "Stage %s is finished already, with %d rows", stage, metadata["rows"]
            )
            return snapshot_dir, metadata

        start_time = time.monotonic()
        with publish(self.spark, stage_dir) as snapshot_dir:
            df = build_fn()
            n_rows = self._write(df, snapshot_dir, file_format)
            metadata = {
                "stage": stage,
                "arguments": dict(self.arguments),
                "rows": n_rows,
                "seconds": time.monotonic() - start_time,
                "schema": df.schema.toDDL(),
            }
            create_text_file(
                self.spark,
                f"{snapshot_dir}/{_STAGE_METADATA_FILE}",
                json.dumps(metadata, indent=2),
            )
        _log.info(
            "Stage %s with %s wrote %d rows",
            stage,
            metadata["arguments"],
            metadata["rows"],
        )
        return snapshot_dir, metadata

    def _write(self, df: DataFrame, path: str, file_format: str) -> int:
        """Write ``df`` and return its row count without recomputing it. Parquet stores the count in its footers."""
        if file_format == "parquet":
            write_report(df, path)
            return self.spark.read.schema(df.schema).parquet(path).count()
        observation = Observation()
        write_report(
            df.observe(observation, count("*").alias("rows")), path, file_format
        )
        return observation.get["rows"]
