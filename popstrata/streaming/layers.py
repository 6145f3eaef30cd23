"""Append-only Bronze and Silver streams. Both are stateless and require no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from popstrata.functions.numbers import is_finite
from popstrata.plans.layers.silver import split_quarantine, union_with_verdicts
from popstrata.sources.inputs import stream_input
from popstrata.sources.lake import Lake
from popstrata.sources.responses import parse_payload_rows
from popstrata.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    append_stream,
    read_appended,
    await_streams,
)

STREAMED_BRONZE = "bronze/populacao_stream"
STREAMED_SILVER = "silver/populacao_silver_stream"
STREAMED_QUARANTINE = "silver/populacao_quarantine_stream"


def _to_bronze_rows(responses: DataFrame) -> DataFrame:
    parsed = parse_payload_rows(responses, ["response_id", "run_date"])
    lineage_columns = ["response_id", "ordinal", "run_date"]
    return parsed.select(*lineage_columns, *parsed.drop(*lineage_columns).columns)


def maintain_bronze(
    responses: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the JSON objects of each valid response to Bronze."""
    return append_stream(_to_bronze_rows(responses), lake, STREAMED_BRONZE, trigger)


def maintain_silver(
    bronze: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append valid rows to Silver and quarantine the rest. Each query has its own checkpoint."""
    accepted, rejected = split_quarantine(bronze)
    return (
        append_stream(accepted, lake, STREAMED_SILVER, trigger),
        append_stream(rejected, lake, STREAMED_QUARANTINE, trigger),
    )


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream responses into Bronze with exactly-once semantics across restarts.

    Returns one row per JSON object in each valid body, keyed by ``response_id`` and ``ordinal``.
    """
    lake = Lake(spark, root)
    responses = stream_input(spark, data_dir, "api_responses")
    await_streams(maintain_bronze(responses, lake))
    return read_appended(lake, STREAMED_BRONZE, like=_to_bronze_rows(responses)).drop(
        "other_keys"
    )


def stream_silver_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream Bronze into Silver and quarantine, then aggregate both by year and verdict.

    Uses the same validation rules as the batch quarantine, so invalid rows never fail the stream.
    """
    lake = Lake(spark, root)
    bronze = stream_input(spark, data_dir, "populacao_raw")
    await_streams(*maintain_silver(bronze, lake))
    accepted, rejected = split_quarantine(bronze)
    stored = union_with_verdicts(
        read_appended(lake, STREAMED_SILVER, like=accepted),
        read_appended(lake, STREAMED_QUARANTINE, like=rejected),
    )
    population = F.col("Populacao")
    return stored.groupBy("Ano", "verdict").agg(
        F.count("*").alias("row_count"),
        F.sum(F.when(is_finite(population), population)).alias("population_sum"),
    )
