"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stackquarry.runtime.workspace import new_scratch_path
from stackquarry.streaming.keyed_table import KeyedTable


def build_update_writer(
    updates: DataFrame, handle_batch: Callable[[DataFrame, int], None], output_dir: str
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``handle_batch`` per micro-batch and checkpoints to ``progress``."""
    writer = updates.writeStream.outputMode("update").foreachBatch(handle_batch)
    return writer.option("checkpointLocation", f"{output_dir}/progress")


def run_streams(*writers: DataStreamWriter, every: str | None = None) -> None:
    """Process all available data and stop, or run until stopped if given a trigger interval such as ``"1 minute"``.

    If one query fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def materialize_stream(
    updates: DataFrame, keys: Sequence[str], output_dir: str | None, every: str | None
) -> DataFrame:
    """Upsert a streaming aggregate into ``<output_dir>/table`` and return the table once the query terminates."""
    output_dir = output_dir or new_scratch_path(updates.sparkSession, "stream")
    table = KeyedTable(
        updates.sparkSession, f"{output_dir}/table", updates.schema, keys
    )
    run_streams(build_update_writer(updates, table.apply, output_dir), every=every)
    return table.read()
