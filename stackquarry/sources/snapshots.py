"""Atomic publishing of job output as versioned snapshots.

Each run writes to its own directory, then commits by creating an empty marker file next to it. Readers use the
latest committed snapshot, so a rerun replaces the output atomically and an interrupted run has no effect. Files are
never renamed or deleted, which also suits object stores. Only one job at a time may publish to an output directory.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stackquarry.runtime.filesystem import create_text_file, list_names
from stackquarry.runtime.workspace import new_scratch_path

_MARKER_PATTERN = re.compile(r"(?P<folder>v(?P<version>\d+)-[0-9a-f]+)\.published")
_log = logging.getLogger(__name__)


def list_published_snapshots(spark: SparkSession, output_dir: str) -> dict[int, str]:
    """Return the path of each published snapshot, keyed by version."""
    markers = filter(
        None, map(_MARKER_PATTERN.fullmatch, list_names(spark, output_dir))
    )
    return {
        int(marker["version"]): f"{output_dir}/{marker['folder']}" for marker in markers
    }


def get_latest_snapshot(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of the latest published snapshot, or None if there is none."""
    snapshots = list_published_snapshots(spark, output_dir)
    return snapshots[max(snapshots)] if snapshots else None


@contextmanager
def publish(spark: SparkSession, output_dir: str | None) -> Iterator[str]:
    """Yield a new directory to write to, and commit it as the latest snapshot if the block succeeds.

    Without ``output_dir``, the snapshot is written to a new path in the shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    version = max(list_published_snapshots(spark, output_dir), default=0) + 1
    snapshot_dir = f"{output_dir}/v{version:06d}-{uuid.uuid4().hex[:12]}"
    yield snapshot_dir
    create_text_file(spark, f"{snapshot_dir}.published")
    _log.info("Published %s", snapshot_dir)
