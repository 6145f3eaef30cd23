"""Test WARC format validity, payload round trips and index-based range reads."""

from __future__ import annotations

import gzip
import re
from datetime import datetime, timezone
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from popstrata.llm import warc
from popstrata.llm.jobs import archive_round_trip
from popstrata.llm.tables import SCHEMAS
from tests.building import frame, inject_task_failure
from tests.comparing import assert_same_rows
from tests.llm.texts import with_clashing_columns, write_table

# TRICKY is a synthetic payload that mimics a WARC record boundary.
SHORT = "x" * 99
LONG = "é" * 50
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://a.example/1", None),
    (2, None, ""),
    (3, "http://a.example/é ü\r\nWARC-Type: revisit", SHORT),
    (4, "", SHORT),
    (5, "http://a.example/5", TRICKY * 40_000),
    *((n, f"http://b.example/{n}", f"<p>page {n}</p>") for n in range(100, 160)),
    *[(9, "http://c.example/", LONG)] * 2,
    *((n, f"http://c.example/{n}", LONG) for n in (*range(10, 70), None)),
]


def encode_payload(html):
    return (html or "").encode()


@pytest.fixture
def index(spark, tmp_path):
    pages = inject_task_failure(
        with_clashing_columns(frame(spark, PAGES, SCHEMAS["pages"])).repartition(3)
    )
    date = datetime(2025, 1, 2, tzinfo=timezone.utc)
    return warc.write_archives(pages, str(tmp_path / "my archive"), date=date)


@pytest.fixture
def folder(tmp_path, index):
    return tmp_path / "my archive"


def test_report_describes_full_payload_of_every_page(spark, tmp_path, at_any_size):
    def build_expected_row(page_id, html):
        record_fields = (
            ("revisit", 9) if html == LONG and page_id != 9 else ("response", None)
        )
        return (
            page_id,
            len(encode_payload(html)),
            sha256(encode_payload(html)).hexdigest(),
            *record_fields,
        )

    report = archive_round_trip(spark, write_table(spark, tmp_path, "pages", PAGES))
    assert_same_rows(
        report, [build_expected_row(page_id, html) for page_id, _, html in PAGES]
    )


def test_sequential_scan_finds_indexed_records_in_order(index, folder):
    headers = []
    for (filename,) in index.select("file").distinct().collect():
        remaining, file_headers = gzip.decompress((folder / filename).read_bytes()), []
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            file_headers.append(
                dict(re.findall(r"([\w-]+): ([^\r]*)", header.decode()))
            )
            remaining = remaining[
                int(file_headers[-1]["Content-Length"]) :
            ].removeprefix(b"\r\n\r\n")
        index_rows = index.filter(F.col("file") == filename).orderBy("offset").collect()
        assert [h["WARC-Type"] for h in file_headers] == [
            "warcinfo",
            *(r.record_type for r in index_rows),
        ]
        assert (
            index_rows[-1].offset + index_rows[-1].length
            == (folder / filename).stat().st_size
        )
        headers += file_headers
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    assert {
        h["WARC-Refers-To"] for h in headers if h["WARC-Type"] == "revisit"
    } < response_ids
    assert {h["WARC-Date"] for h in headers} == {"2025-01-02T00:00:00Z"}
    assert_same_rows(index.select("page_id", "url"), [page[:2] for page in PAGES])


def test_reads_selected_records_when_all_other_bytes_are_corrupted(index, folder):
    selected_df = warc.include_revisit_targets(
        index.filter(F.col("page_id").isin(1, 5, 30, 101, 102)), index
    )
    for filename in {row.file for row in index.collect()}:
        original = (folder / filename).read_bytes()
        corrupted = bytearray(len(original))
        for row in selected_df.filter(F.col("file") == filename).collect():
            corrupted[row.offset : row.offset + row.length] = original[row.offset :][
                : row.length
            ]
        Path(folder, filename).write_bytes(corrupted)

    records = warc.resolve_revisits(warc.read_records(selected_df, str(folder)))
    expected = [
        (n, encode_payload(html))
        for n, _, html in PAGES
        if n in (1, 5, 9, 30, 101, 102)
    ]
    assert_same_rows(records.select("page_id", "payload"), expected)
    with pytest.raises(PythonException):
        warc.read_records(index, str(folder)).collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 90), (90, 300), (300, 301)]
    expected = [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]
    assert list(warc.coalesce_ranges(ranges, gap_bytes=5, range_bytes=100)) == expected
