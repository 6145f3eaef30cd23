"""Make estimates comparable over time despite territory splits, merges, recodes and transfers."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import format_year
from popstrata.operators.components import connected_components
from popstrata.operators.flows import carry_forward
from popstrata.operators.groups import with_group_stats
from popstrata.operators.lookup import lookup_join, with_join_hint
from popstrata.operators.series import sum_packed, unpack
from popstrata.plans.views import read_packed_estimates, unpack_yearly_rows
from popstrata.sources.inputs import read_input
from popstrata.workspace import checkpoint, measure

# Shares are in basis points.
_FULL_SHARE_BP = 10_000
# These change types retire the old code, so its entire population should be transferred.
_RETIRING_KINDS = ("recode", "merge", "split")


def boundary_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each boundary change, flagging those that rebasing excludes or rescales.

    ``leaving_bp`` is the old code's total outgoing share that year; it is null for excluded changes.
    """
    changes = read_input(spark, data_dir, "boundary_changes")
    required_columns = ["effective_year", "old_code", "new_code", "share_bp"]
    outgoing_bp = F.col("leaving_bp")
    valid_changes = with_group_stats(
        checkpoint(_deduplicate_valid_changes(changes)),
        ["code", "year"],
        {"leaving_bp": F.sum("share")},
    )
    retires_code = F.col("change_kind").isin(*_RETIRING_KINDS)
    finding = (
        F.when(reduce(operator.or_, map(F.isnull, required_columns)), "incomplete")
        .when(~_is_population_transfer(), "no_move")
        .when(outgoing_bp.isNull(), "repeat")
        .when(outgoing_bp > _FULL_SHARE_BP, "over_allocated")
        .when(retires_code & (outgoing_bp < _FULL_SHARE_BP), "under_allocated")
        .otherwise("ok")
    )
    joined = changes.join(
        valid_changes.select("change_id", outgoing_bp).hint("merge"),
        "change_id",
        "left",
    )
    return joined.select(
        "change_id", *required_columns, outgoing_bp, finding.alias("finding")
    )


def comparable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate estimates into minimum comparable areas, which no boundary change crosses.

    Returns one row per area and year. Each area is identified by its lowest territory code, and an
    unchanged territory forms its own area.
    """
    changes = read_input(spark, data_dir, "boundary_changes")
    areas = with_group_stats(
        connected_components(changes, "old_code", "new_code"),
        ["component"],
        {"least_code": F.min("node"), "codes": F.count("*")},
    )
    members = (
        read_packed_estimates(spark, data_dir)
        .join(
            with_join_hint(areas.withColumnRenamed("node", "Cod_UF")), "Cod_UF", "left"
        )
        .withColumn("area_code", F.coalesce("least_code", "Cod_UF"))
        .withColumn("member_count", F.coalesce("codes", F.lit(1)))
    )
    totals = sum_packed(members, ["area_code", "member_count"])
    return unpack_yearly_rows(
        totals, counts="reporting_count", values="population_sum"
    ).select("area_code", "Ano", "member_count", "reporting_count", "population_sum")


def rebase_to_current_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each year's population onto current boundaries, preserving yearly totals.

    Every change effective after an estimate's year is applied to it. Returns one row per code and
    year with a positive population, which may be fractional.
    """
    estimates = unpack(
        checkpoint(read_packed_estimates(spark, data_dir)), {"values": "amount"}
    )
    amounts = estimates.toDF("code", "origin", "amount")
    rebased = carry_forward(
        amounts,
        _compute_transfer_fractions(read_input(spark, data_dir, "boundary_changes")),
    )
    return rebased.filter(F.col("amount") > 0).select(
        F.col("code").alias("Cod_UF"),
        format_year("origin").alias("Ano"),
        F.col("amount").alias("rebased_population"),
    )


def _is_population_transfer() -> Column:
    return (F.col("old_code") != F.col("new_code")) & (F.col("share_bp") > 0)


def _deduplicate_valid_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate dated population transfers, keeping the largest share, then the lowest ID."""
    code = F.col("old_code").alias("code")
    year = F.col("effective_year").alias("year")
    selected_id = F.min(F.struct(-F.col("share_bp"), "change_id"))["change_id"]
    return (
        changes.filter(_is_population_transfer() & F.isnotnull("effective_year"))
        .groupBy(code, year, F.col("new_code").alias("to_code"))
        .agg(F.max("share_bp").alias("share"), selected_id.alias("change_id"))
    )


def _compute_transfer_fractions(changes: DataFrame) -> DataFrame:
    """Compute the transferred and retained fractions, which sum to one per code and year.

    Shares that total more than 100% are scaled down.
    """
    shares = _deduplicate_valid_changes(changes).drop("change_id")
    totals = measure(
        shares.groupBy("code", "year").agg(F.sum("share").alias("leaving"))
    )
    retained = totals.frame.filter(F.col("leaving") < _FULL_SHARE_BP).withColumns(
        {"to_code": F.col("code"), "share": _FULL_SHARE_BP - F.col("leaving")}
    )
    fraction = F.col("share") / F.greatest("leaving", F.lit(_FULL_SHARE_BP))
    transfers = lookup_join(shares, totals, ["code", "year"]).unionByName(retained)
    return transfers.select("code", "year", "to_code", fraction.alias("fraction"))
