"""Tests for fetching and landing API responses. Responses are synthetic and no port is opened."""

from __future__ import annotations

import io
from datetime import date
from email.message import Message
from unittest.mock import patch
from urllib.error import HTTPError

from pyspark.sql import functions as F

from popstrata.sources.landing import land_bodies, read_landed_files
from popstrata.sources.responses import parse_payload_rows
from popstrata.sources.service import (
    FetchPolicy,
    extract,
    http_transport,
    build_page_requests,
)
from tests.building import frame
from tests.comparing import assert_same_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
NO_BACKOFF_POLICY = FetchPolicy(connections=2, attempts=3, first_pause_seconds=0.0)
VALID_BODY = '[{"V": "1"}]'


def test_page_is_retried_until_terminal_response_or_max_attempts(spark, lake):
    responses_by_path = {
        "/1": [(200, VALID_BODY)],
        "/2": [(None, None), (429, "later"), (200, VALID_BODY)],
        "/3": [(200, VALID_BODY[:-1]), (200, "[]"), (200, VALID_BODY)],
        "/4": [(404, "no such page")],
        "/5": [(503, "busy")] * 3,
    }

    def fake_transport(page, attempt):
        return responses_by_path[page["request_path"]][attempt - 1]

    pages = build_page_requests(spark, JANUARY, "/{page}", 5)
    landed = extract(lake, pages, fake_transport, NO_BACKOFF_POLICY).read()
    expected = [
        (path, *r) for path, responses in responses_by_path.items() for r in responses
    ]
    assert_same_rows(landed.select("request_path", "http_status", "body"), expected)


def test_extract_rerun_overwrites_only_its_run_date(spark, lake):
    for run_date, page_count in [(JANUARY, 3), (FEBRUARY, 2), (JANUARY, 1)]:
        pages = build_page_requests(spark, run_date, "/{page}", page_count)
        landed = extract(
            lake, pages, lambda page, attempt: (200, VALID_BODY), NO_BACKOFF_POLICY
        ).read()
    assert_same_rows(landed.groupBy("run_date").count(), [(JANUARY, 1), (FEBRUARY, 2)])
    assert landed.agg(F.count_distinct("response_id")).first()[0] == 3


def test_transport_handles_success_http_errors_and_connection_failures(tmp_path):
    (tmp_path / "1").write_text("São", encoding="utf-8")
    send = http_transport(tmp_path.as_uri())
    assert send({"request_path": "/1"}, 1) == (200, "São")
    assert send({"request_path": "/2"}, 1) == (None, None)
    http_error = HTTPError("/1", 503, "", Message(), io.BytesIO(b"busy"))
    with patch("popstrata.sources.service.urlopen", side_effect=http_error):
        assert send({"request_path": "/1"}, 1) == (503, "busy")


def test_landing_does_not_change_body_validity(spark, lake):
    valid = ['[\r\n{"V":\n"2"}\r]', r'[{"V": "a\nb"}]']
    malformed = [
        "\N{ZERO WIDTH NO-BREAK SPACE}" + VALID_BODY,
        '[{"V": "a\nb"}]',
        f"{VALID_BODY}\n{VALID_BODY}",
        None,
    ]
    bodies = frame(
        spark, [(b, JANUARY) for b in malformed + valid], "body string, run_date date"
    )
    landed = land_bodies(bodies, lake.path("landing"))
    assert_same_rows(parse_payload_rows(landed).select("V"), [("2",), ("a\nb",)])


def test_externally_landed_files_are_read_by_run_date(spark, tmp_path):
    for run_date, body in [(JANUARY, '[\n{"V": 1},\n{"V": 2}]'), (FEBRUARY, "cut [")]:
        partition_dir = tmp_path / f"run_date={run_date}"
        partition_dir.mkdir()
        (partition_dir / "page.json").write_text(body)
    parsed_df = parse_payload_rows(
        read_landed_files(spark, str(tmp_path)), ["run_date"]
    )
    assert_same_rows(
        parsed_df.select("run_date", "V"), [(JANUARY, "1"), (JANUARY, "2")]
    )
