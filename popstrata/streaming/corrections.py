"""Tables maintained from the correction feed: the latest revisions and derived Gold aggregates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from popstrata.operators.lookup import lookup_join
from popstrata.plans.history.revisions import merge_revisions
from popstrata.plans.history.stores import LookupBatch, CorrectionStore, EstimateStore
from popstrata.plans.views import ESTIMATE_KEY
from popstrata.sources.inputs import stream_input
from popstrata.sources.lake import Labels, Lake, Table
from popstrata.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    apply_batches,
    await_streams,
)
from popstrata.streaming.summaries import TopRanksBuffer, RegionalSums, Summary
from popstrata.workspace import MeasuredCheckpoint, measure

CORRECTIONS = "silver/populacao_corrections"
LIVE_RANKING = "gold/live_ranking"
LIVE_REGIONAL_TOTALS = "gold/live_regional_totals"


class LiveTable:
    """A Gold table over the corrected estimates, maintained incrementally via a summary table.

    Both tables are labelled with the source versions of the estimates and corrections. A batch
    updates the summary incrementally only if it was already up to date. After a mid-batch crash,
    or when the estimates change, the summary is fully recomputed to avoid double counting.
    """

    def __init__(self, lake: Lake, location: str, summary: Summary) -> None:
        self._lake = lake
        self._location = location
        self._summary = summary
        self._estimates = EstimateStore(lake)
        self._corrections = CorrectionStore(lake, f"{location}_corrections")
        self._stored = lake.table(f"{location}_summary")
        self.published = lake.table(location)

    def follow(
        self, revisions: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Refresh the table if it is stale, then start a query that applies incoming revisions."""
        self._bring_up_to_date()
        return apply_batches(revisions, self._lake, self._location, self.apply, trigger)

    def apply(self, revisions: DataFrame) -> None:
        """Apply one micro-batch of revisions."""
        was_current = self._is_current(self._stored)
        updates = merge_revisions(self._corrections, revisions)
        if was_current and updates.years:
            rescan = partial(self._corrections.applied_to, self._estimates)
            self._store(
                self._summary.updated(
                    self._stored.read(), self._changes(updates), rescan
                )
            )
        self._bring_up_to_date()

    def _changes(self, updates: LookupBatch) -> MeasuredCheckpoint:
        originals = updates.fetch(self._estimates.table).withColumnRenamed(
            "Populacao", "original"
        )
        old_value = F.when(F.isnull("beaten"), F.col("original")).otherwise(
            F.col("beaten.Populacao")
        )
        joined_df = lookup_join(updates.rows, originals, ESTIMATE_KEY).withColumn(
            "before", old_value
        )
        return measure(
            joined_df.select(*ESTIMATE_KEY, "before", "Populacao"), listing="Ano"
        )

    def _bring_up_to_date(self) -> None:
        if not self._is_current(self._stored):
            self._store(self._summary.of(self._corrections.applied_to(self._estimates)))
        if not self._is_current(self.published):
            output_df = self._summary.published(self._stored.read())
            self.published.overwrite(output_df, labels=self._state())

    def _store(self, summary_df: DataFrame) -> None:
        self._stored.overwrite(
            summary_df.hint("rebalance", "Ano"), labels=self._state()
        )

    def _state(self) -> Labels:
        sources = {
            "estimates": self._estimates.table,
            "corrections": self._corrections.table,
        }
        return {name: table.version().number for name, table in sources.items()}

    def _is_current(self, table: Table) -> bool:
        version = table.current()
        return version is not None and version.labels == self._state()


def maintain_corrections(
    revisions: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that upserts the latest revision for each territory and year."""
    merge_batch = partial(merge_revisions, CorrectionStore(lake, CORRECTIONS))
    return apply_batches(revisions, lake, CORRECTIONS, merge_batch, trigger)


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each estimate's latest correction, handling late arrivals, duplicates and deletes.

    Returns one row per territory and year whose latest published revision is not a delete.
    """
    lake = Lake(spark, root)
    await_streams(
        maintain_corrections(stream_input(spark, data_dir, "populacao_revisions"), lake)
    )
    corrections = (
        CorrectionStore(lake, CORRECTIONS).winners().filter(F.isnotnull("Populacao"))
    )
    return corrections.select(
        "Cod_UF", "Ano", "UF", "Populacao", "revision_id", "published_at"
    )


def stream_gold_ranking(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the yearly top ten as corrections arrive, including those that demote a top entry.

    Returns the stored ranking of the corrected estimates, including ties.
    """
    return _refresh_live_table(
        Lake(spark, root), data_dir, LIVE_RANKING, TopRanksBuffer()
    )


def stream_regional_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each region's yearly total and mean as corrections replace earlier values.

    Returns one row per year and region that still has estimates. The mean has two decimal places.
    """
    return _refresh_live_table(
        Lake(spark, root), data_dir, LIVE_REGIONAL_TOTALS, RegionalSums()
    )


def _refresh_live_table(
    lake: Lake, data_dir: str, location: str, summary: Summary
) -> DataFrame:
    revisions = stream_input(lake.spark, data_dir, "populacao_revisions")
    EstimateStore(lake).ensure(data_dir)
    table = LiveTable(lake, location, summary)
    await_streams(table.follow(revisions))
    return table.published.read()
