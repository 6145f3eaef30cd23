"""Fetch an extraction's pages from the statistics service, in parallel on the executors."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.sources.lake import Lake, Table

# Takes a page request row and the 1-based attempt number. Returns the HTTP status and body, both
# None if no response was received.
Transport = Callable[[Mapping[str, Any], int], tuple[int | None, str | None]]

RESPONSES = "landing/api_responses"

_RESPONSE_SCHEMA = "run_date date, request_path string, fetched_at timestamp, http_status int, body string"
_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "request_path": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


@dataclass(frozen=True)
class FetchPolicy:
    """Request concurrency and retry settings. The backoff delay doubles with each retry."""

    connections: int = 8
    attempts: int = 4
    first_pause_seconds: float = 1.0


def build_page_requests(
    spark: SparkSession, run_date: date, path_template: str, page_count: int
) -> DataFrame:
    """Build one request per page, filling the template's ``{page}`` with 1 to ``page_count``."""
    request_path = F.replace(
        F.lit(path_template), F.lit("{page}"), F.col("id").cast("string")
    )
    pages = spark.range(1, page_count + 1).select(F.lit(run_date), request_path)
    return pages.toDF("run_date", "request_path")


def http_transport(base_url: str, timeout_seconds: float = 60.0) -> Transport:
    """Return a transport that GETs ``base_url + request_path``. A ``file:`` URL reads a mirror."""

    def send_request(
        page: Mapping[str, Any], _attempt: int
    ) -> tuple[int | None, str | None]:
        try:
            try:
                response = urlopen(
                    base_url + page["request_path"], timeout=timeout_seconds
                )
            except HTTPError as http_error:
                response = http_error
            with response:
                body = response.read().decode(
                    response.headers.get_content_charset("utf-8"), "replace"
                )
                return response.status or HTTPStatus.OK.value, body
        except (OSError, HTTPException):
            return None, None

    return send_request


def fetch_pages(
    pages: DataFrame, transport: Transport, policy: FetchPolicy
) -> DataFrame:
    """Request each row's ``request_path`` for its ``run_date`` and return one row per attempt.

    Requests are retried on timeouts, rate limiting, server errors, or a body that is not a valid,
    non-empty JSON array. Exhausting the retries does not fail the job: the responses are kept
    for auditing. Requests are read-only, so Spark can safely retry a lost task.
    """
    delays = [0.0] + [
        policy.first_pause_seconds * 2**retry for retry in range(policy.attempts - 1)
    ]

    def is_terminal_response(status: int | None, body: str | None) -> bool:
        if status != HTTPStatus.OK:
            return status in range(400, 500) and status not in _RETRYABLE_STATUSES
        try:
            payload = json.loads(body or "")
        except ValueError:
            return False
        return isinstance(payload, list) and len(payload) > 0

    def fetch_with_retries(page: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
        for attempt, delay in enumerate(delays, start=1):
            time.sleep(delay)
            status, body = transport(page, attempt)
            now = datetime.now(timezone.utc)
            yield {**page, "fetched_at": now, "http_status": status, "body": body}
            if is_terminal_response(status, body):
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(fetch_with_retries(page)), _ARROW_RESPONSE_SCHEMA
                )

    repartitioned_df = pages.repartition(policy.connections, "run_date", "request_path")
    return repartitioned_df.mapInArrow(fetch_partition, _RESPONSE_SCHEMA)


def extract(
    lake: Lake, pages: DataFrame, transport: Transport, policy: FetchPolicy
) -> Table:
    """Fetch ``pages`` and land every raw response in the schema that Bronze ingestion expects.

    Rerunning a ``run_date`` overwrites its partition and leaves other runs unchanged.
    """
    table = lake.table(RESPONSES, partition_by="run_date")
    max_id = (
        table.read().agg(F.max("response_id")).first()[0] if table.current() else None
    )
    response_id = F.monotonically_increasing_id() + (max_id or 0) + 1
    responses = fetch_pages(pages, transport, policy)
    return table.replace_partitions(
        responses.select(response_id.alias("response_id"), "*")
    )
