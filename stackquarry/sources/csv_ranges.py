"""Read multiline CSV records in parallel by splitting files into byte ranges.

A line break ends a record unless it is inside quotes, which depends on all preceding bytes. However, the quote state
transition of a byte range fits in two bits. An odd-length run of quotes at the start of a cell *flips* the state.
Anywhere else, such a run either closes a quoted cell or is a literal in an unquoted one, so it *resets* the state to
unquoted. The first pass computes these two bits for every range, a prefix scan derives the quote state at the start
of each range, and the second pass emits the records that start in each range.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from stackquarry.runtime.filesystem import resolve_arrow_path
from stackquarry.runtime.workspace import checkpoint

MAX_RECORD_BYTES = 256 << 20
HEAD_BYTES = 1 << 16
_READ_BYTES = 4 << 20
_FILES_PER_TASK = 1_000
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_RANGE_SCHEMA = "file string, size bigint, line_end binary, start bigint, stop bigint"

Batches = Iterator[pa.RecordBatch]


class _QuoteRuns(NamedTuple):
    """Offsets of the odd-length quote runs in a chunk, and whether each ``resets`` the quote state or flips it."""

    positions: np.ndarray
    resets: np.ndarray

    def states(self, is_inside: bool) -> np.ndarray:
        """Return the quote state (true if inside quotes) before the first run and after each run."""
        resets = np.concatenate([[True], self.resets])
        last_reset = np.maximum.accumulate(np.where(resets, np.arange(len(resets)), 0))
        return (
            np.arange(len(resets)) - last_reset + (is_inside & (last_reset == 0))
        ) % 2 == 1


def detect_line_ending(head: bytes) -> bytes:
    """Detect the line ending of a file's first record, which is assumed to apply to the whole file."""
    match = re.search(rb"\r\n?|\n", re.sub(rb'"[^"]*"', b"", head))
    return match[0] if match else b"\n"


def read_records(spark: SparkSession, files: list[str], range_bytes: int) -> DataFrame:
    """Read each raw ``record`` of uncompressed files, without line endings. Headers have their path in ``header_of``.

    Empty lines are skipped. A record larger than :data:`MAX_RECORD_BYTES` indicates an unclosed quote and is an error.
    """
    parallelism = spark.sparkContext.defaultParallelism
    paths = spark.createDataFrame(pa.table({"file": files})).repartition(
        len(files) // _FILES_PER_TASK + 1
    )
    metadata = checkpoint(
        paths.mapInArrow(
            _read_file_metadata, "file string, size bigint, line_end binary"
        ).filter("size > 0")
    )
    n_tasks = max(
        parallelism,
        (metadata.agg(F.sum("size")).first()[0] or 0)
        // max(range_bytes, 8 * _READ_BYTES),
    )
    start = explode(sequence(lit(0).cast("bigint"), col("size") - 1, lit(range_bytes)))
    ranges = metadata.withColumn("start", start).withColumn(
        "stop", least(col("start") + range_bytes, "size")
    )

    transitions = ranges.repartition(n_tasks).mapInArrow(
        _compute_quote_transitions, f"{_RANGE_SCHEMA}, resets boolean, flips boolean"
    )
    resolved_ranges = checkpoint(
        _resolve_quote_states(transitions).repartition(n_tasks)
    )
    return resolved_ranges.mapInArrow(_read_ranges, "header_of string, record binary")


def _resolve_quote_states(transitions: DataFrame) -> DataFrame:
    """Add ``is_inside``: a range starts inside quotes if the number of flips since the last reset is odd."""
    preceding = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flip_counts = transitions.withColumn("n_flips", count_if("flips").over(preceding))
    flips_before_reset = coalesce(
        F.max(when(col("resets"), col("n_flips"))).over(preceding), lit(0)
    )
    return flip_counts.withColumn(
        "is_inside", (col("n_flips") - flips_before_reset) % 2 == 1
    )


def _open(file: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(file)
    return filesystem.open_input_file(path)


def _read_file_metadata(batches: Batches) -> Batches:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        with _open(file) as stream:
            line_end = detect_line_ending(stream.read(HEAD_BYTES))
            yield pa.record_batch(
                {"file": [file], "size": [stream.size()], "line_end": [line_end]}
            )


def _iter_line_chunks(
    file: str, start: int, stop: int, ending: bytes
) -> Iterator[tuple[bytes, bool]]:
    """Yield chunks of complete lines from a range's first line to EOF, and whether those lines start in the range.

    Reading begins one byte early to detect a line that starts exactly at ``start``. If no line starts before ``stop``,
    the range has no lines.
    """
    with _open(file) as stream:
        position, buffer, has_started = max(start - 1, 0), [], start == 0
        if has_started and stream.read(len(_BYTE_ORDER_MARK)) == _BYTE_ORDER_MARK:
            position = len(_BYTE_ORDER_MARK)
        stream.seek(position)
        in_range = True
        while data := stream.read(min(max(stop - position, HEAD_BYTES), _READ_BYTES)):
            # The range's last line is the one that contains its last byte.
            boundary, position = data.find(
                ending, max(stop - 1 - position, 0)
            ) + 1, position + len(data)
            chunk_start = 0 if has_started else data.find(ending) + 1
            if not has_started and chunk_start == boundary and position >= stop:
                return
            has_started |= chunk_start > 0
            for chunk_end in ([boundary] if in_range and boundary else []) + [
                data.rfind(ending) + 1
            ]:
                if chunk_end > chunk_start:
                    yield b"".join([*buffer, data[chunk_start:chunk_end]]), in_range
                    buffer, chunk_start, in_range = (
                        [],
                        chunk_end,
                        in_range and not boundary,
                    )
            buffer += [data[chunk_start:]] * has_started
        if any(buffer):
            yield b"".join(buffer), in_range


def _find_quote_runs(lines: bytes, ending: bytes) -> _QuoteRuns:
    data = np.frombuffer(lines, np.uint8)
    edges = np.flatnonzero(np.diff(data == ord('"'), prepend=False, append=False))
    starts = edges[::2][(edges[1::2] - edges[::2]) % 2 == 1]
    return _QuoteRuns(
        starts,
        (starts > 0)
        & (data[starts - 1] != ord(","))
        & (data[starts - 1] != ord(ending)),
    )


def _compute_quote_transitions(batches: Batches) -> Batches:
    def compute_transition(
        file: str, size: int, line_end: bytes, start: int, stop: int
    ) -> tuple[bool, bool]:
        resets = flips = False
        # Skip the last range, since no later range depends on it. Single-range files are therefore read only once.
        for lines, in_range in (
            _iter_line_chunks(file, start, stop, line_end[-1:]) if stop < size else ()
        ):
            if not in_range:
                break
            quote_runs = _find_quote_runs(lines, line_end[-1:])
            resets = resets or bool(quote_runs.resets.any())
            flips = bool(quote_runs.states(flips)[-1])
        return resets, flips

    for batch in batches:
        resets, flips = zip(*(compute_transition(**row) for row in batch.to_pylist()))
        yield batch.append_column("resets", pa.array(resets)).append_column(
            "flips", pa.array(flips)
        )


def _iter_range_records(
    file: str, line_end: bytes, start: int, stop: int, is_inside: bool
) -> Iterator[list[bytes]]:
    """Yield the records that start in a range, reading past ``stop`` as far as needed to complete the last one."""
    ending, buffer, skip_first = line_end[-1:], [], is_inside
    for lines, in_range in _iter_line_chunks(file, start, stop, ending):
        if not in_range and (skip_first or not is_inside):
            return
        quote_runs = _find_quote_runs(lines, ending)
        states = quote_runs.states(is_inside)
        newlines = np.flatnonzero(np.frombuffer(lines, np.uint8) == ord(ending))
        ends = newlines[
            ~states[np.searchsorted(quote_runs.positions, newlines)]
        ].tolist()
        *records, remainder = (
            lines[prev_end + 1 : end]
            for prev_end, end in zip([-1, *ends], [*ends, None])
        )
        if records:
            records[0], buffer = b"".join([*buffer, records[0]]), []
            yield [
                record.removesuffix(line_end[:-1])
                for record in records[skip_first : None if in_range else 1]
            ]
            if not in_range:
                return
        is_inside, skip_first = bool(states[-1]), skip_first and not records
        buffer += [remainder] * (not skip_first)
        if sum(map(len, buffer)) > MAX_RECORD_BYTES:
            raise ValueError(
                f"A quote between the bytes {start:,} and {stop:,} of {file} is not closed."
            )
    yield [b"".join(buffer)]


def _read_ranges(batches: Batches) -> Batches:
    for row in (row for batch in batches for row in batch.to_pylist()):
        header_file = row["file"] if row["start"] == 0 else None
        for records in _iter_range_records(
            row["file"], row["line_end"], row["start"], row["stop"], row["is_inside"]
        ):
            if records := list(filter(None, records)):
                header_column = pa.array(
                    [header_file] + [None] * (len(records) - 1), pa.string()
                )
                header_file = None
                yield pa.record_batch({"header_of": header_column, "record": records})
