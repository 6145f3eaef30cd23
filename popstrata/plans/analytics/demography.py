"""Demographic metrics that combine population estimates with other datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import is_year, extract_state_code
from popstrata.functions.numbers import (
    parse_double,
    is_valid_amount,
    is_finite,
    percent,
)
from popstrata.operators.series import collect_series, explode_with_neighbours
from popstrata.plans.views import (
    ESTIMATE_KEY,
    extract_estimates,
    parse_indicator_cells,
    read_latest_load,
    read_packed_estimates,
    read_population_cells,
    with_year_label,
)
from popstrata.workspace import measure

# Source dataset for each component of population change.
COMPONENTS = {
    "births": "nascimentos",
    "deaths": "obitos",
    "net_migration": "saldo_migratorio",
}
URBAN_RATE_DATASET = "taxa_urbana"


def demographic_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly population change not explained by births, deaths and migration.

    Includes each territory and year with at least one component and estimates for both that year
    and the previous one. A missing component is null, not zero, so the residual is null too. Only
    migration can be negative; negative births or deaths are data entry errors, treated as missing.
    """
    value = F.col("Valor")
    component_aggs = [
        F.max(F.when(F.col("dataset") == dataset, value)).alias(component)
        for component, dataset in COMPONENTS.items()
    ]
    cells_df = parse_indicator_cells(
        read_latest_load(spark, data_dir, *COMPONENTS.values())
    )
    allow_negative = F.col("dataset") == COMPONENTS["net_migration"]
    is_valid = F.when(allow_negative, is_finite(value)).otherwise(
        is_valid_amount(value)
    )
    totals_df = cells_df.filter(F.isnull("Cod_Categoria") & is_year("Ano") & is_valid)
    components = measure(
        totals_df.groupBy(*ESTIMATE_KEY).agg(*component_aggs), listing="Ano"
    )
    previous_years = [f"{int(year) - 1:04d}" for year in components.listed]
    packed_df = read_packed_estimates(
        spark, data_dir, components.listed + previous_years
    )
    changes_df = explode_with_neighbours(
        collect_series(packed_df, ["Cod_UF"]), "Populacao"
    )
    yearly_df = with_year_label(
        changes_df.filter(F.col("previous_year") == F.col("year") - 1)
    )
    expected = (
        F.col("previous_value")
        + F.col("births")
        - F.col("deaths")
        + F.col("net_migration")
    )
    return (
        components.frame.join(yearly_df.hint("merge"), ESTIMATE_KEY)
        .select(*ESTIMATE_KEY, "previous_value", *COMPONENTS, "Populacao")
        .withColumn("residual", F.col("Populacao") - expected)
    )


def urban_population_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate territory urbanization rates to state level, weighted by population.

    ``covered_pct`` is the share of the state's population in territories with a rate from 0 to 100.
    """
    cells_df = read_latest_load(spark, data_dir, URBAN_RATE_DATASET).filter(
        F.isnull("d4c")
    )
    rates = measure(
        extract_estimates(cells_df.filter(parse_double("v") <= 100), "rate"),
        listing="Ano",
    )
    population = F.col("Populacao")
    urban_pop = F.sum(population * F.col("rate") / 100)
    covered_pop = F.sum(F.when(F.isnotnull("rate"), population))
    return (
        extract_estimates(read_population_cells(spark, data_dir, rates.listed))
        .join(rates.frame.hint("merge"), ESTIMATE_KEY, "left")
        .groupBy("Ano", extract_state_code("Cod_UF").alias("state_code"))
        .agg(
            urban_pop.alias("urban_people"),
            percent(urban_pop, covered_pop).alias("urban_pct"),
            percent(covered_pop, F.sum(population)).alias("covered_pct"),
        )
        .filter(F.isnotnull("urban_people"))
    )
