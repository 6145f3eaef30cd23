"""Territory hierarchy traversal and population rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.numbers import percent
from popstrata.operators.groups import with_group_stats
from popstrata.operators.hierarchy import ancestor_paths, subtree_sums
from popstrata.operators.lookup import lookup_join, with_join_hint
from popstrata.operators.series import sum_packed
from popstrata.plans.views import (
    read_packed_estimates,
    read_register,
    unpack_yearly_rows,
)
from popstrata.sources.inputs import read_input
from popstrata.workspace import MeasuredCheckpoint, checkpoint


def read_packed_members(
    spark: SparkSession, data_dir: str, years: Sequence[str] | None = None
) -> DataFrame:
    """Read packed estimates for territories that have a ``parent_code`` in the register."""
    parents = read_register(spark, data_dir, "parent_code").filter(
        F.isnotnull("parent_code")
    )
    return read_packed_estimates(spark, data_dir, years).join(
        with_join_hint(parents), "Cod_UF"
    )


def territory_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each territory's ancestor path, detecting missing parents and cycles.

    Returns one row per territory, with ``code_path`` ordered from the top down. ``walk_end`` is
    'root' for a valid path, otherwise 'orphan' or 'cycle'.
    """
    territories = read_input(spark, data_dir, "territories")
    return ancestor_paths(territories, "territory_code", "parent_code").select(
        "territory_code",
        F.element_at("path", -1).alias("top_code"),
        (F.size("path") - 1).alias("depth"),
        F.array_join(F.reverse("path"), "/").alias("code_path"),
        "walk_end",
    )


def hierarchy_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up population estimates to all ancestor territories.

    Returns one row per ancestor and year. The ancestor's own estimate is excluded, even in a cycle.
    """
    register = read_register(spark, data_dir, "parent_code")
    children = register.filter(F.isnotnull("parent_code"))
    parent_codes = children.select(F.col("parent_code").alias("Cod_UF")).distinct()
    internal_nodes = checkpoint(register.join(parent_codes, "Cod_UF", "semi"))
    members = checkpoint(read_packed_members(spark, data_dir))

    def sum_by_territory(packed: DataFrame) -> DataFrame:
        return sum_packed(packed, ["Cod_UF"])

    # Most territories are leaves, so pre-aggregate them once and exclude them from the iterations.
    subtree_totals, cycles = subtree_sums(
        internal_nodes,
        "Cod_UF",
        "parent_code",
        _sum_by_parent(members),
        sum_by_territory,
    )
    totals = _unpack_yearly_totals(
        lookup_join(subtree_totals, cycles, ["Cod_UF"], "anti")
    )
    if cycles.row_count:
        acyclic_totals = lookup_join(subtree_totals, cycles, ["Cod_UF"], "anti").join(
            internal_nodes, "Cod_UF"
        )
        totals = totals.unionByName(
            _compute_cycle_totals(members, acyclic_totals, cycles)
        )
    return (
        totals.join(read_register(spark, data_dir, "level_code"), "Cod_UF")
        .withColumnRenamed("Cod_UF", "territory_code")
        .select(
            "territory_code", "Ano", "level_code", "descendant_count", "population_sum"
        )
    )


def _sum_by_parent(packed: DataFrame) -> DataFrame:
    return sum_packed(packed, ["parent_code"]).withColumnRenamed(
        "parent_code", "Cod_UF"
    )


def _unpack_yearly_totals(packed: DataFrame) -> DataFrame:
    return unpack_yearly_rows(
        packed, counts="descendant_count", values="population_sum"
    )


def _compute_cycle_totals(
    members: DataFrame, acyclic_totals: DataFrame, cycles: MeasuredCheckpoint
) -> DataFrame:
    """For each territory in a cycle, sum the other members and all subtrees attached to the cycle."""
    incoming = _sum_by_parent(lookup_join(members, cycles, ["Cod_UF"], "anti")).union(
        _sum_by_parent(acyclic_totals)
    )
    subtree_totals = _unpack_yearly_totals(
        lookup_join(incoming, cycles, ["Cod_UF"], "inner")
    ).drop("Cod_UF")
    cycle_estimates = unpack_yearly_rows(
        lookup_join(members, cycles, ["Cod_UF"], "inner"), values="own"
    )
    # Keep the largest estimate out of the sum: subtracting it later could cause catastrophic
    # cancellation, leaving only rounding error.
    group_keys = ["cycle", "Ano"]
    sort_key = F.struct("own", "Cod_UF")
    cycle_estimates = with_group_stats(
        checkpoint(cycle_estimates), group_keys, {"greatest": F.max(sort_key)}
    )
    is_max = sort_key == F.col("greatest")
    contributions = cycle_estimates.select(
        *group_keys,
        F.lit(1).alias("descendant_count"),
        F.when(~is_max, F.col("own")).alias("population_sum"),
        F.when(is_max, F.col("own")).alias("peak"),
    )
    cycle_totals = (
        contributions.unionByName(subtree_totals, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in contributions.columns[2:]
            )
        )
    )
    max_minus_own = F.col("peak") - F.zeroifnull("own")
    return (
        lookup_join(cycles.frame, cycle_totals, ["cycle"], "inner")
        .join(cycle_estimates.select("Cod_UF", "Ano", "own"), ["Cod_UF", "Ano"], "left")
        .select(
            "Cod_UF",
            "Ano",
            (F.col("descendant_count") - F.isnotnull("own").cast("int")).alias(
                "descendant_count"
            ),
            (F.col("population_sum") + max_minus_own).alias("population_sum"),
        )
        .filter(F.col("descendant_count") > 0)
    )


def share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each territory's share of its district and its difference from its siblings' mean.

    Returns one row per estimate with a parent in the register. ``gap_to_others`` is null for a
    district's only member.
    """
    members = checkpoint(read_packed_members(spark, data_dir))
    district_totals = sum_packed(members, ["parent_code"]).withColumnRenamed(
        "values", "totals"
    )
    estimates = unpack_yearly_rows(
        lookup_join(members, district_totals, ["parent_code", "decade"]),
        values="Populacao",
        counts="member_count",
        totals="parent_total",
    )
    population = F.col("Populacao")
    count = F.col("member_count")
    total = F.col("parent_total")
    return estimates.select(
        "Cod_UF", "Ano", "parent_code", population, count, total
    ).withColumns(
        {
            "parent_pct": percent(population, total),
            "gap_to_others": population - F.try_divide(total - population, count - 1),
        }
    )
