"""Bronze: raw API cells stored as received, so downstream layers never need the source."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.payloads import VALUE_ONLY_SCHEMA, parse_json_objects
from popstrata.operators.lookup import lookup_join
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Labels, Lake, Table
from popstrata.sources.landing import land_bodies
from popstrata.sources.responses import (
    CELL_KEYS,
    latest_run_date,
    filter_by_run_date,
    parse_payload_rows,
    list_run_dates,
    repartition_for_parsing,
)
from popstrata.workspace import measure

BRONZE = "bronze/populacao_raw"
BRONZE_PAGES = "bronze/populacao_pages"
LANDED_BODIES = "landing/bodies"

_RECENCY_COLUMNS = ["run_date", "fetched_at", "response_id"]
_RESPONSE_KEY = ["request_path", *_RECENCY_COLUMNS]


def write_bronze(
    lake: Lake, responses: DataFrame, labels: Labels | None = None
) -> Table:
    """Overwrite Bronze with the JSON objects in ``responses``, keeping headers and duplicates."""
    return lake.table(BRONZE).overwrite(
        parse_payload_rows(responses).drop("ordinal"), labels=labels
    )


def upsert_pages(lake: Lake, responses: DataFrame) -> Table:
    """Upsert ``responses`` so that each page holds the rows of its latest valid response.

    A valid response has status 200 and a well-formed, non-empty body. Responses older than the
    stored page are skipped without parsing. The table is partitioned by ``run_date``, and only
    partitions that gain or lose a page are rewritten.
    """
    table = lake.table(BRONZE_PAGES, partition_by="run_date")
    table.ensure(parse_payload_rows(responses, _RESPONSE_KEY).schema)
    ok_responses = responses.filter(F.col("http_status") == HTTPStatus.OK.value)
    updates = measure(
        _find_newer_valid_responses(ok_responses, table.read()), listing="touched_runs"
    )
    if not updates.row_count:
        return table
    partitions = {
        day.isoformat() for run_dates in updates.listed for day in run_dates if day
    }
    unchanged = lookup_join(
        table.read(partitions=partitions), updates, ["request_path"], "anti"
    )
    new_rows = parse_payload_rows(
        lookup_join(ok_responses, updates, ["response_id"], "semi"), _RESPONSE_KEY
    )
    return table.replace_partitions(unchanged.unionByName(new_rows), partitions)


def _find_newer_valid_responses(
    ok_responses: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the latest valid ``response_id`` and the new and old run dates per page to upsert."""
    recency = F.struct(*_RECENCY_COLUMNS)
    stored_pages = stored.filter(F.col("ordinal") == 1).select(
        "request_path", recency.alias("held")
    )
    newer = lookup_join(ok_responses, stored_pages, ["request_path"]).filter(
        F.isnull("held") | (recency > F.col("held"))
    )
    is_valid = F.array_size(parse_json_objects("body", VALUE_ONLY_SCHEMA)) > 0
    return (
        repartition_for_parsing(newer)
        .select("request_path", "held", F.when(is_valid, recency).alias("offered"))
        .groupBy("request_path")
        .agg(F.max("offered").alias("offered"), F.max("held").alias("held"))
        .filter(F.isnotnull("offered"))
        .withColumn("touched_runs", F.array("offered.run_date", "held.run_date"))
        .select("request_path", "offered.response_id", "touched_runs")
    )


def bronze_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the latest extraction's JSON responses into the Bronze table.

    Returns one row per JSON object, with all values as strings. Headers and duplicate pages are
    kept; malformed bodies are skipped. Unexpected keys are stored in ``other_keys`` but not
    returned.
    """
    responses = read_input(spark, data_dir, "api_responses")
    latest_responses = filter_by_run_date(responses, latest_run_date(responses))
    return write_bronze(Lake(spark, root), latest_responses).read().select(*CELL_KEYS)


def bronze_merge_newest_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge extractions by page: retries are deduplicated and failed pages keep their prior rows.

    Returns one row per JSON object in each page's latest valid response, with its ``ordinal`` in
    the response body.
    """
    responses = read_input(spark, data_dir, "api_responses")
    lake = Lake(spark, root)
    # The result is order-independent. With the latest run first, older runs only add missing pages.
    for run in [
        filter_by_run_date(responses, day)
        for day in reversed(list_run_dates(responses))
    ] or [responses]:
        table = upsert_pages(lake, run)
    return table.read().select(
        "request_path", "ordinal", "response_id", "run_date", *CELL_KEYS
    )


def landed_json_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land all response bodies as text files partitioned by run, and parse them into Bronze rows.

    Returns one row per JSON object in each well-formed body, with its partition's ``run_date``.
    """
    responses = read_input(spark, data_dir, "api_responses")
    landed = land_bodies(responses, Lake(spark, root).path(LANDED_BODIES))
    return parse_payload_rows(landed, ["run_date"]).select("run_date", *CELL_KEYS)
