"""Write pages to WARC archives (ISO 28500) and read them in byte-range splits.

Each record is a separate gzip member. A task reads the records that start in its byte range: it scans for the gzip
magic bytes, validates each candidate by decoding it, and reads past the end of the range to finish its last record.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stackquarry.llm.batches import group_by_size, chunk_batches
from stackquarry.llm.tables import checkpoint_and_release_shuffles
from stackquarry.operators.joins import skew_join
from stackquarry.runtime.filesystem import resolve_arrow_path, qualify_path
from stackquarry.sources.snapshots import publish

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_ARCHIVE_SCHEMA = "path string, length bigint"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maximum size of a deflate stored block. A longer run of gzip members cannot be embedded verbatim in a payload.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def write_archives(
    pages: DataFrame,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Publish one record per row of ``page_id``, ``url`` and ``html``; return each archive's ``path`` and ``length``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record and the others become revisit records that refer to it. Rows with a null id, and all rows tied for the
    smallest id, are responses. A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``.
    Pages are never truncated or split across records. Other columns are ignored, and empty input produces no archives.

    Each task attempt writes its own files, and only files from committed attempts are listed in the snapshot's
    ``manifest``. Read archives through the manifest, since a lost executor may leave orphaned files.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("text"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = pages.where(
        (F.length("text") >= min_revisit_bytes) & col("page_id").isNotNull()
    ).groupBy("content")
    originals = originals.agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicate_groups = checkpoint_and_release_shuffles(
        originals.where(col("n") > 1).drop("n")
    )
    records = skew_join(pages, duplicate_groups.hint("shuffle_hash"), "content", "left")
    records = records.withColumn(
        "original", when(col("page_id") != col("original.page_id"), col("original"))
    )
    with publish(spark, output_dir) as folder:
        write_partition = partial(
            _write_partition,
            qualify_path(spark, f"{folder}/archives"),
            date,
            archive_bytes,
        )
        records.drop("content").mapInArrow(
            write_partition, _ARCHIVE_SCHEMA
        ).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{folder}/manifest")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of each ``.warc.gz`` file in a folder, without opening any."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path", "length")


def read_archives(
    archives: DataFrame, split_bytes: int = 32 << 20, skip_damaged: bool = False
) -> DataFrame:
    """Read the archives listed by fully qualified ``path`` and ``length`` into rows of :data:`RECORD_SCHEMA`.

    Header names are lowercased. ``payload`` is the body after ``http_headers`` for HTTP records, and the whole
    content block otherwise. An archive nested in a payload is not parsed as records. Corrupt records raise an error
    unless ``skip_damaged`` is set, in which case reading resumes at the next run of valid records.
    """
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits = archives.where(col("length") > 0).select("path", split_starts).dropna()
    read_splits = partial(_read_splits, split_bytes, skip_damaged)
    return splits.repartition(max(1, splits.count())).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Batches
) -> Batches:
    pages = (page for batch in chunk_batches(batches) for page in batch.to_pylist())
    members = (
        gzip.compress(_serialize_record(page, date), compresslevel=6, mtime=0)
        for page in pages
    )
    filesystem, base_path = resolve_arrow_path(folder)
    for first_member in members:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        length = 0
        filesystem.create_dir(base_path)
        with filesystem.open_output_stream(
            f"{base_path}/{filename}", compression=None, buffer_size=_READ_BYTES
        ) as archive:
            for member in chain([first_member], members):
                length += archive.write(member)
                if length >= archive_bytes:
                    break
        yield pa.record_batch({"path": [f"{folder}/{filename}"], "length": [length]})


def _serialize_record(page: dict, date: str) -> bytes:
    payload, original = page["text"], page["original"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def format_target_uri(row: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            row["url"] or "about:blank",
        )

    def make_record_id(row: dict) -> str:
        return (
            "<%s>"
            % uuid.uuid5(
                uuid.NAMESPACE_URL,
                f"{format_target_uri(row)} {row['page_id']} {digest}",
            ).urn
        )

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": format_target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers and body, skipping the start line."""
    header_block, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_block.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def _read_splits(split_bytes: int, skip_damaged: bool, batches: Batches) -> Batches:
    for split in (split for batch in batches for split in batch.to_pylist()):
        filesystem, path = resolve_arrow_path(split["path"])
        with filesystem.open_input_file(path) as file:
            reader = _ArchiveReader(file, split["path"])
            records = reader.records(
                split["start"], split["start"] + split_bytes, skip_damaged
            )
            for rows in group_by_size(
                records, lambda record: len(record["payload"]) + 1024, _BATCH_BYTES
            ):
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


class _ArchiveReader:
    """Reads an open archive through a read-ahead buffer to avoid one request per small record."""

    def __init__(self, file: pa.NativeFile, path: str) -> None:
        self._file = file
        self._path = path
        self._size = file.size()
        self._window, self._window_start = b"", 0

    def records(self, start: int, stop: int, skip_damaged: bool) -> Iterator[dict]:
        """Yield the records that start in the byte range ``[start, stop)``."""
        stop = min(stop, self._size)
        offset = self._find_run(start, stop) if start else 0
        if offset >= stop:
            return
        # The next split skips records that are closely followed by corruption, so validate past the split boundary.
        while offset < (stop if skip_damaged else self._size):
            if offset >= stop and self._starts_run(offset):
                return
            if offset < stop and (decoded := self._decode(offset)):
                record, offset = decoded
                yield record
            elif skip_damaged:
                offset = self._find_run(offset + 1, stop)
            else:
                raise ValueError(
                    f"{self._path} has a damaged record at or shortly after byte {offset}."
                )

    def _find_run(self, offset: int, stop: int) -> int:
        """Return the next offset that starts a run of valid records, or one at or past ``stop`` if none is in range."""
        while offset < stop:
            magic_index = self._read(offset, _INFLATE_BYTES + len(_GZIP_MAGIC)).find(
                _GZIP_MAGIC
            )
            if magic_index >= 0 and self._starts_run(offset + magic_index):
                return offset + magic_index
            offset += _INFLATE_BYTES if magic_index < 0 else magic_index + 1
        return offset

    def _starts_run(self, offset: int) -> bool:
        """Check whether valid records continue from ``offset`` to EOF, or for too long to be nested in a payload."""
        stop = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < stop:
            if not (decoded := self._decode(offset)):
                return False
            offset = decoded[1]
        return True

    def _decode(self, start: int) -> tuple[dict, int] | None:
        """Decode the gzip member at ``start`` and return its record and end offset, or ``None`` if it is invalid."""
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset, _INFLATE_BYTES)
            try:
                data += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(data[:5]):
                return None
            offset += len(compressed) - len(decompressor.unused_data)
        headers, body = _parse_headers(bytes(data))
        length = headers.get("content-length", "")
        if (
            "warc-type" not in headers
            or not length.isdecimal()
            or body[int(length) :] != _BLANK_LINE
        ):
            return None
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = (
            _parse_headers(body[: int(length)])
            if is_http
            else ({}, body[: int(length)])
        )
        values = (
            self._path,
            start,
            headers["warc-type"],
            headers,
            http_headers,
            payload,
        )
        return dict(zip(RECORD_SCHEMA.names, values)), offset

    def _read(self, offset: int, n_bytes: int) -> bytes:
        if offset < self._window_start or min(
            offset + n_bytes, self._size
        ) > self._window_start + len(self._window):
            self._window, self._window_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + n_bytes
        ]
