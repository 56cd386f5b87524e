"""Round-trip tests for WARC archives, using split sizes that do not align with record boundaries."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from stackquarry.llm.warc import list_archives, read_archives, write_archives

PAGES_SCHEMA = "page_id bigint, url string, html string, original string"


def member(payload: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Folded: a\r\n b\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, tmp_path):
    random_html = random.Random(0).randbytes(150_000).hex()
    rows = [
        (7, "http://a/x y\r\nWARC-Type: z", "é\r\n\r\nWARC/1.1"),
        (3, None, "é\r\n\r\nWARC/1.1"),
        (4, "u", None),
    ]
    rows += [
        (5, "u", ""),
        (None, "u", ""),
        (4, "u", None),
        (6, "u", random_html),
        *((n, "u", "hot") for n in range(10, 300)),
    ]
    pages_df = spark.createDataFrame([(*row, "clash") for row in rows], PAGES_SCHEMA)
    archives_df = write_archives(
        pages_df, str(tmp_path / "with space%"), archive_bytes=40_000
    )
    records = read_archives(archives_df, split_bytes=9_000).collect()

    actual_counts = Counter()
    records_by_id = {record.headers["warc-record-id"]: record for record in records}
    for record in records:
        response = (
            records_by_id[record.headers["warc-refers-to"]]
            if record.record_type == "revisit"
            else record
        )
        assert response.record_type == "response" and (
            response is record or not record.payload
        )
        assert (
            record.headers["warc-payload-digest"]
            == "sha1:"
            + base64.b32encode(hashlib.sha1(response.payload).digest()).decode()
        )
        assert record.http_headers["content-length"] == str(len(response.payload))
        actual_counts[
            record.headers.get("warc-page-id"),
            bytes(response.payload),
            record.headers.get("warc-refers-to-page-id"),
        ] += 1
    original_ids = {7: "3", 5: "4"} | dict.fromkeys(range(11, 300), "10")
    assert actual_counts == Counter(
        (page_id and str(page_id), (html or "").encode(), original_ids.get(page_id))
        for page_id, _, html in rows
    )


def test_written_archives_are_readable_with_standard_gzip(spark, tmp_path):
    rows = [
        (page_id, f"http://a/{page_id}", f"<p>é {page_id % 7}\r\n\r\n", None)
        for page_id in range(20)
    ]
    write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path))
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    payloads = []
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        length = int(
            dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])[
                b"Content-Length"
            ]
        )
        assert (
            header.startswith(b"WARC/1.") and rest[length : length + 4] == b"\r\n\r\n"
        )
        payloads.append(rest[:length].partition(b"\r\n\r\n")[2].decode())
        data = rest[length + 4 :]
    assert sorted(payloads) == [""] * 13 + [html for _, _, html, _ in rows[:7]]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages_df = spark.createDataFrame(
        [(n, "u", html, None) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
        PAGES_SCHEMA,
    )
    records = read_archives(write_archives(pages_df, min_revisit_bytes=3)).collect()
    assert [
        record.headers["warc-page-id"]
        for record in records
        if record.record_type == "revisit"
    ] == ["3"]


def test_archive_nested_in_payload_is_not_parsed_as_records(spark, tmp_path):
    rng = random.Random(1)
    nested_archive = b"".join(member(rng.randbytes(300)) for _ in range(400))
    payloads = [
        b"first",
        nested_archive,
        b"\x1f\x8b\x08" * 2000,
        *(rng.randbytes(2000) for _ in range(50)),
        nested_archive[:9000],
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(payload, level=0) for payload in payloads)
    )
    records = read_archives(
        list_archives(spark, str(tmp_path)), split_bytes=7_001
    ).collect()
    assert [
        record.payload for record in sorted(records, key=lambda record: record.offset)
    ] == payloads
    assert records[0].headers["x-folded"] == "a b"


def test_corrupt_record_raises_unless_skip_damaged_is_set(spark, tmp_path):
    # The middle record is intentionally truncated.
    (tmp_path / "a.warc.gz").write_bytes(
        member(b"first") + member(b"second")[:-9] + member(b"third")
    )
    archives_df = list_archives(spark, str(tmp_path))
    for split_bytes in (50, 10_000):
        with pytest.raises(PythonException, match="damaged record"):
            read_archives(archives_df, split_bytes).collect()
    assert [
        record.payload
        for record in read_archives(archives_df, skip_damaged=True).collect()
    ] == [b"first", b"third"]


def test_empty_input_produces_no_records(spark):
    assert (
        read_archives(write_archives(spark.createDataFrame([], PAGES_SCHEMA))).collect()
        == []
    )
