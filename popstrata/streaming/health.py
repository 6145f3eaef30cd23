"""Health monitoring for the statistics service during an extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from popstrata.plans.audits.extractions import OUTCOMES, classify_responses
from popstrata.sources.inputs import stream_input
from popstrata.sources.lake import Lake
from popstrata.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    materialise_aggregate,
    await_streams,
)

SERVICE_HEALTH = "gold/service_health"


def maintain_service_health(
    responses: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Count responses per fetch hour. State is one row per hour, so late data is never dropped."""
    hourly_counts = (
        classify_responses(responses)
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            *[
                F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_count")
                for outcome in OUTCOMES
            ],
            F.sum(F.zeroifnull("data_rows")).alias("data_rows"),
        )
    )
    report = hourly_counts.select(
        F.col("window.start").alias("fetched_hour"), *hourly_counts.columns[1:]
    )
    return materialise_aggregate(report, lake, SERVICE_HEALTH, trigger)


def stream_service_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain hourly counts of successful, empty, malformed, HTTP error and missing responses.

    Returns one row per hour with at least one request, including the total ``data_rows`` received.
    """
    lake = Lake(spark, root)
    await_streams(
        maintain_service_health(stream_input(spark, data_dir, "api_responses"), lake)
    )
    return lake.table(SERVICE_HEALTH).read()
