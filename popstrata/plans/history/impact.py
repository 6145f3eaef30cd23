"""Impact of corrections on the estimates, and point-in-time views of the corrected estimates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import extract_state_code
from popstrata.plans.history.loads import DEFAULT_AS_OF
from popstrata.plans.history.revisions import get_latest_revisions
from popstrata.plans.views import ESTIMATE_KEY, extract_estimates, read_population_cells
from popstrata.sources.inputs import read_input


def _compare_original_and_corrected(cells: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ``original`` and corrected ``Populacao`` per key, with nulls where missing."""
    originals = extract_estimates(cells, "original")
    corrected = F.when(F.isnull("revision_id"), F.col("original")).otherwise(
        F.col("Populacao")
    )
    # Both sides are already aggregated by the join keys, so the join needs no extra shuffle.
    joined = originals.join(get_latest_revisions(feed), ESTIMATE_KEY, "full")
    return joined.withColumn("Populacao", corrected)


def estimates_as_known(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconstruct the estimates as of ``moment``, using only the corrections received by then.

    Returns one row per estimate, with the ``revision_id`` that set it, if any. Corrections are
    filtered on ``received_at``, not ``published_at``.
    """
    feed = read_input(spark, data_dir, "populacao_revisions")
    received = feed.filter(F.col("received_at") <= F.lit(moment))
    snapshot = _compare_original_and_corrected(
        read_population_cells(spark, data_dir), received
    )
    return snapshot.filter(F.isnotnull("Populacao")).select(
        *ESTIMATE_KEY, "Populacao", "revision_id"
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's corrected total into original total, inserts, updates and deletes.

    Only includes the states and years in which a correction changed a value.
    """
    before = F.col("original")
    after = F.col("Populacao")
    change_conditions = {
        "inserted": before.isNull() & after.isNotNull(),
        "updated": before != after,
        "deleted": before.isNotNull() & after.isNull(),
    }
    delta = F.zeroifnull(after) - F.zeroifnull(before)
    delta_sums = [
        F.sum(F.when(condition, delta).otherwise(0)).alias(f"{change_kind}_people")
        for change_kind, condition in change_conditions.items()
    ]
    feed = read_input(spark, data_dir, "populacao_revisions")
    return (
        _compare_original_and_corrected(read_population_cells(spark, data_dir), feed)
        .groupBy("Ano", extract_state_code("Cod_UF").alias("state_code"))
        .agg(
            F.count_if(~before.eqNullSafe(after)).alias("changed_count"),
            F.zeroifnull(F.sum(before)).alias("original_sum"),
            *delta_sums,
            F.zeroifnull(F.sum(after)).alias("corrected_sum"),
        )
        .filter(F.col("changed_count") > 0)
    )
