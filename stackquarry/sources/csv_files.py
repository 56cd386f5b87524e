"""Read and write UTF-8 CSV with a header row and doubled-quote escaping, so that any text round-trips losslessly.

Cells may contain line breaks, so Spark's built-in reader cannot split a file across tasks. Large files, and inputs
with many files, are therefore split into records by byte range first. Spark parses the cells in both cases.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import starmap
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    lower,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructType

from stackquarry.functions import cells
from stackquarry.operators.joins import union_all
from stackquarry.operators.profile import infer_column_types, null_missing
from stackquarry.runtime.filesystem import is_arrow_accessible, file_size, read_start
from stackquarry.sources.csv_ranges import HEAD_BYTES, detect_line_ending, read_records
from stackquarry.sources.schemas import Columns, to_ddl

MALFORMED_ROW_COLUMN = "_ragged_row"
RANGE_BYTES = 32 << 20

_MAX_FILES_INSPECTED = 256
_MAX_CONCURRENT_FILES = 32
# Extensions that Spark treats as compressed. These files can only be read sequentially from the start.
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_DECODERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda cell: cell,
    "bigint": cells.parse_whole_number,
    "double": cells.parse_decimal,
    "boolean": cells.parse_boolean,
    "timestamp": cells.parse_timestamp,
    "array<string>": cells.decode_list,
}


def read_cells(
    spark: SparkSession,
    path: str | list[str],
    columns: Columns | None = None,
    mark_ragged: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read CSV files or directories as string columns. Empty cells become null, and ``""`` becomes the empty string.

    If ``columns`` is given, reading fails on any file whose header differs in names or order. Rows with too few or
    too many cells are padded or truncated; ``mark_ragged`` adds their raw text in :data:`MALFORMED_ROW_COLUMN`.

    Files larger than ``range_bytes`` are split across tasks, unless they are compressed or inaccessible to Arrow.
    """
    # Spark also reads quoted empty cells as null, unless nullValue is a sentinel that never occurs in the data.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": MALFORMED_ROW_COLUMN,
    }

    def read_files(paths: str | list[str], line_sep: str | None = None) -> DataFrame:
        reader = spark.read.options(**options, enforceSchema=False)
        if columns is not None:
            reader = reader.schema(
                to_ddl(
                    dict.fromkeys(
                        [*columns, MALFORMED_ROW_COLUMN] if mark_ragged else columns,
                        "string",
                    )
                )
            )
        return reader.csv(paths, lineSep=line_sep)

    df = read_files(path)
    range_files, files_by_sep = _group_files_by_read_mode(
        spark, list(map(unquote, df.inputFiles())), range_bytes
    )
    if not range_files and not any(files_by_sep):
        return df
    dfs = [
        read_files([re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files], sep)
        for sep, files in files_by_sep.items()
    ]
    if range_files:
        dfs.append(
            _parse_records(
                read_records(spark, range_files, range_bytes), df.schema, options
            )
        )
    return union_all(dfs)


def _group_files_by_read_mode(
    spark: SparkSession, files: list[str], range_bytes: int
) -> tuple[list[str], dict[str | None, list[str]]]:
    """Return the files to read by byte range, and the remaining files grouped by the ``lineSep`` option they need."""

    def detect_line_sep(file: str) -> str | None:
        # Set CRLF explicitly: with auto-detection, Spark also normalizes CRLF inside cells to LF.
        return (
            "\r\n"
            if detect_line_ending(read_start(spark, file, HEAD_BYTES)) == b"\r\n"
            else None
        )

    range_files, files_by_sep = [
        file for file in files if not file.endswith(_COMPRESSED_EXTENSIONS)
    ], defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        if len(range_files) <= _MAX_FILES_INSPECTED:
            sizes = pool.map(partial(file_size, spark), range_files)
            range_files = [
                file
                for file, size in zip(range_files, sizes, strict=True)
                if size > range_bytes
            ]
        if range_files and not is_arrow_accessible(range_files[0]):
            range_files = []
        unsplit_files = sorted(set(files).difference(range_files))
        for file, sep in zip(
            unsplit_files, pool.map(detect_line_sep, unsplit_files), strict=True
        ):
            files_by_sep[sep].append(file)
    return range_files, files_by_sep


def _parse_records(
    records: DataFrame, schema: StructType, reader_options: dict[str, object]
) -> DataFrame:
    """Parse raw records into columns. Headers are validated against the schema (case-insensitively) and dropped."""
    names = [name for name in schema.names if name != MALFORMED_ROW_COLUMN]
    is_header = col("header_of").isNotNull()
    positional_names = [f"_{index}" for index in range(len(names))]
    options = {
        name: str(value) for name, value in reader_options.items() if name != "header"
    }
    parsed = from_csv(
        col("record").cast("string"),
        to_ddl(dict.fromkeys([*positional_names, MALFORMED_ROW_COLUMN], "string")),
        options,
    )

    def header_matches(index: int, name: str) -> Column:
        # Spark disambiguates empty and duplicate column names by appending the column index.
        actual_name = lower(
            coalesce(nullif(parsed[positional_names[index]], lit("")), lit("_c"))
        )
        return lit(name.lower()).isin(actual_name, concat(actual_name, lit(str(index))))

    is_valid_header = reduce(
        and_,
        starmap(header_matches, enumerate(names)),
        parsed[MALFORMED_ROW_COLUMN].isNull(),
    )
    header_error = raise_error(
        concat(lit("CSV header does not conform to the schema: "), "header_of")
    )
    rows = records.filter(
        when(~is_header, True).when(~is_valid_header, header_error)
    ).select(parsed.alias("cells"))
    return (
        rows.select("cells.*")
        .select(*[*positional_names, MALFORMED_ROW_COLUMN][: len(schema)])
        .toDF(*schema.names)
    )


def build_decode_expressions(columns: Columns) -> dict[str, Column]:
    """Build expressions that parse each string column into its declared type. Unparseable values become null."""
    return {
        name: _DECODERS[data_type](col(f"`{name}`"))
        for name, data_type in columns.items()
    }


def read_csv(
    spark: SparkSession, path: str | list[str], columns: Columns | None = None
) -> DataFrame:
    """Read typed CSV data with missing-value markers as null. Without ``columns``, an extra pass infers the schema."""
    raw_df = null_missing(read_cells(spark, path, columns))
    if columns is None:
        columns = {
            row.column_name: row.data_type
            for row in infer_column_types(raw_df).collect()
        }
    return raw_df.withColumns(build_decode_expressions(columns))


def write_csv(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write CSV files to a new directory, serializing booleans, arrays and timestamps in the catalog's format."""
    encoders = {BooleanType: cells.format_boolean, ArrayType: cells.encode_list}
    encoded = {
        field.name: encoders[type(field.dataType)](col(f"`{field.name}`"))
        for field in rows.schema
        if type(field.dataType) in encoders
    }
    rows.withColumns(encoded).write.save(
        path, "csv", partitionBy=partition_by, **_CSV_OPTIONS, **_TIMESTAMP_OPTIONS
    )
