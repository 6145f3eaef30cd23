"""Apply the corrections feed to the estimates.

For each territory and year, the latest published revision takes precedence, regardless of arrival
order. Deletes are stored as tombstones (rows with a null ``Populacao``), so a late-arriving older
revision cannot restore a deleted estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import is_year
from popstrata.functions.numbers import parse_double, is_valid_amount
from popstrata.operators.lookup import lookup_join
from popstrata.operators.merge import get_latest_per_key
from popstrata.operators.ordered import build_state_periods
from popstrata.plans.history.stores import (
    RECENCY_COLUMNS,
    LookupBatch,
    CorrectionStore,
    EstimateStore,
)
from popstrata.plans.layers.gold import national_share
from popstrata.plans.views import ESTIMATE_KEY
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Lake, Table

MERGED_REVISIONS = "silver/populacao_merged_revisions"
REVISION_HISTORY = "silver/populacao_history"
YEARLY_SHARE = "gold/national_share_by_year"

_SHARE_REVISIONS = f"{YEARLY_SHARE}_corrections"


def filter_valid_revisions(feed: DataFrame) -> DataFrame:
    """Keep revisions that have a territory and year, and are deletes or have a valid amount."""
    is_delete = F.col("change_type") == "delete"
    return (
        feed.filter(F.isnotnull("d1c") & is_year("d2n"))
        .filter(is_delete | is_valid_amount(parse_double("v")))
        .withColumn("Populacao", F.when(~is_delete, parse_double("v")))
        .withColumnsRenamed({"d1c": "Cod_UF", "d2n": "Ano", "d1n": "UF"})
        .select(*ESTIMATE_KEY, "UF", "Populacao", "revision_id", "published_at")
    )


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Return the latest valid revision for each territory and year, including deletes."""
    return get_latest_per_key(
        filter_valid_revisions(feed), ESTIMATE_KEY, RECENCY_COLUMNS
    )


def merge_revisions(corrections: CorrectionStore, feed: DataFrame) -> LookupBatch:
    """Merge the valid revisions in ``feed`` and return those that became the latest for a key."""
    return corrections.record(LookupBatch(get_latest_revisions(feed)))


def _compute_yearly_shares(
    estimates: DataFrame, is_refreshed: Column | bool
) -> DataFrame:
    shares = national_share(estimates).hint("rebalance", "Ano")
    return shares.withColumn("is_refreshed", F.lit(is_refreshed))


def write_yearly_share(lake: Lake) -> Table:
    """Write all national shares, partitioned by year, applying the corrections merged so far."""
    corrections = CorrectionStore(lake, _SHARE_REVISIONS)
    revised_years = [
        year for (year,) in corrections.table.read().select("Ano").distinct().collect()
    ]
    shares = _compute_yearly_shares(
        corrections.applied_to(EstimateStore(lake)), F.col("Ano").isin(revised_years)
    )
    return lake.table(YEARLY_SHARE, partition_by="Ano").overwrite(shares)


def refresh_yearly_share(lake: Lake, feed: DataFrame) -> Table:
    """Incrementally refresh the stored shares from ``feed``, reading only the affected years."""
    table = lake.table(YEARLY_SHARE, partition_by="Ano")
    corrections = CorrectionStore(lake, _SHARE_REVISIONS)
    incoming = LookupBatch(get_latest_revisions(feed))
    if incoming.years:
        corrections.record(incoming)
        corrected = corrections.applied_to(EstimateStore(lake), incoming.years)
        table.replace_partitions(
            _compute_yearly_shares(corrected, is_refreshed=True), incoming.years
        )
    return table


def rebase_estimates(lake: Lake, data_dir: str) -> None:
    """Replace the stored estimates with those in ``data_dir``, keeping all corrections.

    The shares are rebuilt immediately, and live tables on the next run of their streams. Existing
    alerts are preserved.
    """
    EstimateStore(lake).replace(data_dir)
    if lake.table(YEARLY_SHARE).current():
        write_yearly_share(lake)


def silver_upsert_revisions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert corrections into the stored estimates, marking rows original, updated or inserted.

    Returns one row per non-deleted estimate, with the ``revision_id`` that last set it, if any. The
    first run stores the estimates; later runs raise SourceChangedError if the input's differ.
    """
    lake = Lake(spark, root)
    estimates = EstimateStore(lake).ensure(data_dir)
    corrections = CorrectionStore(lake, MERGED_REVISIONS)
    merge_revisions(corrections, read_input(spark, data_dir, "populacao_revisions"))
    latest = LookupBatch(
        corrections.winners().select(*ESTIMATE_KEY, "Populacao", "revision_id")
    )
    unchanged = lookup_join(estimates.table.read(), latest.keys, ESTIMATE_KEY, "anti")
    updated = latest.fetch(estimates.table).select(
        *ESTIMATE_KEY, F.lit("updated").alias("origin")
    )
    return (
        lookup_join(latest.rows.filter(F.isnotnull("Populacao")), updated, ESTIMATE_KEY)
        .fillna("inserted", "origin")
        .unionByName(
            unchanged.withColumn("origin", F.lit("original")), allowMissingColumns=True
        )
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply corrections to the national shares, rewriting only the affected year partitions.

    Returns one row per corrected estimate, with the same values as a full rebuild. ``is_refreshed``
    marks the rewritten years. The first run stores the uncorrected shares as a baseline; later runs
    raise SourceChangedError if the input estimates have changed.
    """
    lake = Lake(spark, root)
    EstimateStore(lake).ensure(data_dir)
    if lake.table(YEARLY_SHARE).current() is None:
        write_yearly_share(lake)
    return refresh_yearly_share(
        lake, read_input(spark, data_dir, "populacao_revisions")
    ).read()


def revision_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of corrected values for point-in-time lookups.

    Returns one row per revision that changed a value. ``valid_to`` is the publication time of the
    next change or delete, and is null while the row ``is_current``.
    """
    revisions = filter_valid_revisions(
        read_input(spark, data_dir, "populacao_revisions")
    )
    # No deduplication needed: a redelivered revision sorts next to the original and is a no-op.
    periods = build_state_periods(
        revisions.drop("UF").withColumnRenamed("published_at", "valid_from"),
        ESTIMATE_KEY,
        {"valid_from": F.asc, "revision_id": F.asc},
        state="Populacao",
        start="valid_from",
        end="valid_to",
    )
    history = periods.filter(F.isnotnull("Populacao")).select(
        "revision_id",
        *ESTIMATE_KEY,
        "Populacao",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )
    return Lake(spark, root).table(REVISION_HISTORY).overwrite(history).read()
