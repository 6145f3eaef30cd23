"""Monitoring for the revision feed: daily volume and latency metrics, and anomaly alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from popstrata.functions.cells import is_year, extract_region_code
from popstrata.functions.numbers import parse_double, is_finite, percent
from popstrata.operators.lookup import lookup_join
from popstrata.plans.history.stores import (
    LookupBatch,
    EstimateStore,
    cluster_by_key,
    keyed_table,
)
from popstrata.plans.views import ESTIMATE_KEY
from popstrata.sources.inputs import stream_input
from popstrata.sources.lake import Lake
from popstrata.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    apply_batches,
    await_streams,
)
from popstrata.workspace import checkpoint, measure

SEEN_REVISIONS = "silver/revisions_seen"
DAILY_REVISIONS = "gold/revisions_per_day"
ALERTS = "gold/revision_alerts"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
# Alert when the absolute change exceeds the estimate divided by this value.
_ALERT_THRESHOLD_DIVISOR = 10
_ALERT_SCHEMA = (
    "revision_id bigint, Cod_UF string, Ano string, Populacao double, new_value double,"
    " change_pct double"
)


def _to_revision_events(feed: DataFrame) -> DataFrame:
    """Select the columns needed for daily metrics. Dates are UTC in any session time zone."""
    published_micros = F.unix_micros("published_at")
    day = F.date_from_unix_date(F.floor(published_micros / _MICROS_PER_DAY).cast("int"))
    return feed.select(
        "revision_id",
        day.alias("published_day"),
        F.trunc(day, "month").alias("published_month"),
        F.when(F.col("d1c") != "", extract_region_code("d1c"))
        .otherwise("unknown")
        .alias("Cod_Regiao"),
        (F.col("change_type") == "delete").alias("is_delete"),
        (F.unix_micros("received_at") - published_micros).alias("delay_micros"),
    )


def _aggregate_daily_metrics(events: DataFrame) -> DataFrame:
    return events.groupBy("published_day", "Cod_Regiao").agg(
        F.count("*").alias("revision_count"),
        F.count_if("is_delete").alias("delete_count"),
        F.count_if(F.col("delay_micros") > _MICROS_PER_DAY).alias("late_count"),
        F.floor(F.max("delay_micros") / _MICROS_PER_SECOND).alias("max_delay_seconds"),
    )


def maintain_daily_metrics(
    feed: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate revisions and recompute metrics for the publication days in each micro-batch."""
    events = _to_revision_events(feed)
    seen_table = lake.table(SEEN_REVISIONS, partition_by="published_month").ensure(
        events.schema
    )
    daily_table = lake.table(DAILY_REVISIONS).ensure(
        _aggregate_daily_metrics(events).schema
    )

    def update_metrics(batch: DataFrame) -> None:
        incoming = measure(batch.distinct(), listing="published_day")
        # Duplicates share a publication day, so only this batch's days need to be checked. The
        # table is partitioned by month with files clustered by day, so the scan can skip the rest.
        months = {day.replace(day=1).isoformat() for day in incoming.listed}
        is_affected = F.col("published_day").isin(incoming.listed)
        existing = seen_table.read(partitions=months).filter(is_affected)
        new_events = incoming.frame.join(existing, "revision_id", "anti")
        seen_table.append(new_events.hint("rebalance", "published_day"))
        recomputed = _aggregate_daily_metrics(
            seen_table.read(partitions=months).filter(is_affected)
        )
        all_days = daily_table.read().filter(~is_affected).unionByName(recomputed)
        daily_table.overwrite(all_days.hint("rebalance", "published_day"))

    return apply_batches(events, lake, DAILY_REVISIONS, update_metrics, trigger)


def maintain_alerts(
    feed: DataFrame,
    lake: Lake,
    estimates: EstimateStore,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append exactly one alert per revision that differs from its estimate by more than 10%."""
    alerts_table = keyed_table(lake, ALERTS).ensure(_ALERT_SCHEMA)
    new_values = (
        feed.filter(
            (F.col("change_type") != "delete") & F.isnotnull("d1c") & is_year("d2n")
        )
        .select("revision_id", "d1c", "d2n", parse_double("v"))
        .toDF("revision_id", *ESTIMATE_KEY, "new_value")
        .filter(is_finite(F.col("new_value")))
    )
    change = F.col("new_value") - F.col("Populacao")

    def append_alerts(batch: DataFrame) -> None:
        incoming = checkpoint(batch.distinct())
        lookup = LookupBatch(incoming.select(*ESTIMATE_KEY).distinct())
        new_alerts = (
            lookup_join(incoming, lookup.fetch(estimates.table), ESTIMATE_KEY, "inner")
            .filter(_ALERT_THRESHOLD_DIVISOR * F.abs(change) > F.col("Populacao"))
            .withColumn("change_pct", percent(change, "Populacao"))
            .join(lookup.fetch(alerts_table), "revision_id", "anti")
        )
        alerts_table.append(cluster_by_key(new_alerts, "revision_id"))

    return apply_batches(new_values, lake, ALERTS, append_alerts, trigger)


def stream_revision_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count revisions, deletes and late arrivals by publication day and region.

    Redelivered revisions are deduplicated. A revision is late if it took more than a day to
    arrive, but is still counted on its UTC publication day.
    """
    lake = Lake(spark, root)
    await_streams(
        maintain_daily_metrics(
            stream_input(spark, data_dir, "populacao_revisions"), lake
        )
    )
    return lake.table(DAILY_REVISIONS).read()


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming revision that changes an estimate by more than 10%.

    Revisions are compared with the original estimate, so arrival order does not matter.
    """
    lake = Lake(spark, root)
    feed = stream_input(spark, data_dir, "populacao_revisions")
    await_streams(maintain_alerts(feed, lake, EstimateStore(lake).ensure(data_dir)))
    return lake.table(ALERTS).read()
