"""Compare byte-range CSV reads with Python's csv reader and with Spark reading each file in a single task."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from stackquarry.plans.catalog.loading import load_file_table_csv
from stackquarry.sources import csv_files, csv_ranges
from stackquarry.sources.csv_files import MALFORMED_ROW_COLUMN, read_cells, write_csv
from stackquarry.sources.tables import read_table
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.tables import collect_sorted_tuples

COLUMNS = {"a": "string", "b": "string"}


def generate_csv_bytes(line_end: str) -> bytes:
    """Generate CSV data with fields that resemble rows, unescaped quotes, blank lines and no trailing newline."""
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    cells = [
        *filter(None, EDGE_CASE_TEXTS),
        'x",1\n"y',
        "a,b\n" * 300,
        '"' * 41,
        "\n",
        "\uffff,",
        "\x00",
    ]
    writer = csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_ALL)
    buffer.write(f"\ufeffa,b{line_end}")
    for _ in range(12):
        writer.writerows(rng.choices(cells, k=2) for _ in range(5))
        buffer.write(line_end.join(['5" disk,a"b""c', "", ',""', "plain,", ""]))
    return f'{buffer.getvalue()}last,"row"'.encode()


@settings(deadline=None, max_examples=400)
@given(st.text('"",\n\na', max_size=40), st.integers(1, 12), st.integers(1, 9))
def test_range_records_match_python_csv_reader(
    tmp_path_factory, text, range_bytes, read_bytes
):
    file = tmp_path_factory.getbasetemp() / "any.csv"
    file.write_text(text)
    records, in_quotes = [], False
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csv_ranges, "_READ_BYTES", read_bytes)
        for start in range(0, len(text), range_bytes):
            stop = min(start + range_bytes, len(text))
            byte_range = {
                "file": f"file:{file}",
                "line_end": b"\n",
                "start": start,
                "stop": stop,
            }
            records += [
                record
                for batch in csv_ranges._iter_range_records(
                    **byte_range, is_inside=in_quotes
                )
                for record in batch
            ]
            range_batch = pa.RecordBatch.from_pylist([byte_range | {"size": len(text)}])
            (transition,) = next(
                csv_ranges._compute_quote_transitions([range_batch])
            ).to_pylist()
            in_quotes = transition["flips"] != (in_quotes and not transition["resets"])
    parsed = [
        list(csv.reader(io.StringIO(record.decode()))) for record in records if record
    ]
    assert parsed == [[row] for row in csv.reader(io.StringIO(text)) if row]


@pytest.mark.parametrize(
    ("line_end", "range_bytes"), [("\n", 3), ("\n", 64), ("\r\n", 7), ("\r\n", 1_000)]
)
def test_split_read_matches_single_task_read(spark, tmp_path, line_end, range_bytes):
    (tmp_path / "a [1]%.csv").write_bytes(generate_csv_bytes(line_end))
    split_df = read_cells(spark, str(tmp_path), COLUMNS, range_bytes=range_bytes)
    rows = collect_sorted_tuples(split_df.select("*", spark_partition_id()))
    assert sorted((row[:2] for row in rows), key=repr) == collect_sorted_tuples(
        read_cells(spark, str(tmp_path), COLUMNS)
    )
    assert len(rows) == 97 and len({row[2] for row in rows}) > 1


def test_infers_columns_from_header_and_flags_malformed_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,,X,"a.b\nc"\n1,2,3,4\n')
    (tmp_path / "b.csv").write_text("A,b\n1,2,3\n4\n5,6\n")
    inferred_df = read_cells(spark, f"{tmp_path}/a.csv", range_bytes=4)
    assert (inferred_df.columns, collect_sorted_tuples(inferred_df)) == (
        ["x0", "_c1", "X2", "a.b\nc"],
        [("1", "2", "3", "4")],
    )
    flagged_df = read_cells(
        spark, f"{tmp_path}/b.csv", COLUMNS, mark_ragged=True, range_bytes=4
    )
    assert collect_sorted_tuples(flagged_df, "a", "b", MALFORMED_ROW_COLUMN) == [
        ("1", "2", "1,2,3"),
        ("4", None, "4"),
        ("5", "6", None),
    ]


@pytest.mark.parametrize("header", ["b,a", "a", "a,b,c"])
def test_header_schema_mismatch_raises(spark, tmp_path, header):
    (tmp_path / "table.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(PySparkException, match="does not conform"):
        read_cells(spark, str(tmp_path), COLUMNS, range_bytes=2).count()


def test_driver_opens_only_compressed_files_above_inspection_limit(
    spark, tmp_path, monkeypatch
):
    for index, line_end in enumerate(["\n", "\r\n", "\r"]):
        (tmp_path / f"{index}.csv").write_bytes(
            f'a,b{line_end}{index},"x\r\ny"{line_end}'.encode()
        )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b'a,b\n3,"x\r\ny"\n'))
    (tmp_path / "empty.csv").touch()
    opened_files = []
    monkeypatch.setattr(csv_files, "_MAX_FILES_INSPECTED", 2)
    monkeypatch.setattr(
        csv_files,
        "read_start",
        lambda _, file, n_bytes: opened_files.append(file) or b"",
    )
    assert collect_sorted_tuples(read_cells(spark, str(tmp_path), COLUMNS)) == [
        (str(index), "x\r\ny") for index in range(4)
    ]
    assert [file.rpartition("/")[2] for file in opened_files] == ["3.csv.gz"]


def test_unclosed_quote_raises(tmp_path, monkeypatch):
    (tmp_path / "table.csv").write_text('a,b\n1,"' + "x\n" * 100)
    monkeypatch.setattr(csv_ranges, "MAX_RECORD_BYTES", 50)
    with pytest.raises(ValueError, match="not closed"):
        list(
            csv_ranges._iter_range_records(
                f"file:{tmp_path}/table.csv", b"\n", 0, 10, False
            )
        )


def test_sample_source_files_round_trip_through_single_large_csv(
    spark, sample_dir, tmp_path
):
    files_df = read_table(spark, sample_dir, "source_files")
    write_csv(files_df.coalesce(1), str(tmp_path / "dump"))
    loaded_df = load_file_table_csv(spark, str(tmp_path / "dump"), range_bytes=50_000)
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(
        files_df.withColumn("n_unreadable", lit(0))
    )
