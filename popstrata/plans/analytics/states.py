"""State-level population analytics. Windows run over states or top-k rows, never all estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstrata.functions.cells import COUNTRY_CODE, extract_state_code
from popstrata.functions.numbers import percent
from popstrata.operators.groups import top_k_per_group
from popstrata.operators.lookup import lookup_join
from popstrata.plans.layers.gold import TOP_RANKS
from popstrata.plans.views import (
    read_packed_estimates,
    read_register,
    unpack_yearly_rows,
)
from popstrata.sources.inputs import read_input
from popstrata.workspace import checkpoint

_STATE_YEAR_KEY = ["Ano", "state_code"]


def _read_packed_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_packed_estimates(spark, data_dir).withColumn(
        "state_code", extract_state_code("Cod_UF")
    )


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population by state, with rank, national share and difference from regional mean.

    Returns one row per year and known state. The share, mean and difference are rounded to two
    decimals to match the Gold tables.
    """
    state_totals = (
        unpack_yearly_rows(_read_packed_with_state(spark, data_dir), values="Populacao")
        .groupBy(*_STATE_YEAR_KEY)
        .agg(F.sum("Populacao").alias("Populacao"))
        .join(read_input(spark, data_dir, "federal_units"), "state_code")
    )
    population = F.col("Populacao")
    year_window = Window.partitionBy("Ano")
    regional_mean = F.round(
        F.avg(population).over(Window.partitionBy("Ano", "region_code")), 2
    )
    return state_totals.select(
        *_STATE_YEAR_KEY,
        "state_name",
        "region_name",
        population,
        F.rank().over(year_window.orderBy(population.desc())).alias("Ranking"),
        F.round(percent(population, F.sum(population).over(year_window)), 2).alias(
            "Percentual_nacional"
        ),
        regional_mean.alias("Media_Regional_Ano"),
    ).withColumn(
        "Diferenca_da_Media", F.round(population - F.col("Media_Regional_Ano"), 2)
    )


def top_territories_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most populous territories per state and year, with their share of the state.

    Ties are kept. ``cumulative_pct`` includes all territories at least as populous as the row's.
    """
    known_states = read_input(spark, data_dir, "federal_units")
    packed = _read_packed_with_state(spark, data_dir).join(
        known_states, "state_code", "semi"
    )
    estimates = unpack_yearly_rows(checkpoint(packed), values="Populacao")
    top_territories = top_k_per_group(
        estimates, _STATE_YEAR_KEY, "Populacao", TOP_RANKS, rank="Ranking"
    )
    running_total = F.sum("tied_sum").over(
        Window.partitionBy(*_STATE_YEAR_KEY).orderBy("Ranking")
    )
    rank_totals = (
        top_territories.groupBy(*_STATE_YEAR_KEY, "Ranking")
        .agg(F.sum("Populacao").alias("tied_sum"))
        .join(
            estimates.groupBy(*_STATE_YEAR_KEY).agg(F.sum("Populacao").alias("total")),
            _STATE_YEAR_KEY,
        )
        .withColumn("cumulative_pct", percent(running_total, "total"))
    )
    return (
        lookup_join(top_territories, rank_totals, [*_STATE_YEAR_KEY, "Ranking"])
        .join(read_register(spark, data_dir, "territory_name"), "Cod_UF", "left")
        .select(
            *_STATE_YEAR_KEY,
            "Cod_UF",
            "territory_name",
            "Ranking",
            "Populacao",
            percent("Populacao", "total").alias("state_pct"),
            "cumulative_pct",
        )
    )


def population_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly estimates by state, region and country, labelling unmatched states 'unknown'.

    Returns one row per year and area, with the count, sum, mean, min and max of its estimates. All
    three levels sum to the same totals.
    """
    state_stats = (
        unpack_yearly_rows(_read_packed_with_state(spark, data_dir), values="Populacao")
        .groupBy(*_STATE_YEAR_KEY)
        .agg(
            F.count("*").alias("territories"),
            F.sum("Populacao").alias("people"),
            F.min("Populacao").alias("least"),
            F.max("Populacao").alias("greatest"),
        )
        .join(read_input(spark, data_dir, "federal_units"), "state_code", "left")
        .withColumn(
            "state_code", F.when(F.isnotnull("region_code"), F.col("state_code"))
        )
        .fillna("unknown", ["state_code", "region_code"])
    )
    grouping_sets = [["Ano", "state_code"], ["Ano", "region_code"], ["Ano"]]
    area_level = (
        F.when(F.grouping("state_code") == 0, "state")
        .when(F.grouping("region_code") == 0, "region")
        .otherwise("country")
    )
    return (
        state_stats.groupingSets(grouping_sets, "Ano", "state_code", "region_code")
        .agg(
            area_level.alias("area_level"),
            F.coalesce("state_code", "region_code", F.lit(COUNTRY_CODE)).alias(
                "area_code"
            ),
            F.sum("territories").alias("territory_count"),
            F.sum("people").alias("population_sum"),
            (F.sum("people") / F.sum("territories")).alias("population_mean"),
            F.min("least").alias("population_min"),
            F.max("greatest").alias("population_max"),
        )
        .drop("state_code", "region_code")
    )
