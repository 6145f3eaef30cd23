"""Population distribution across territories. All statistics are exact, not approximate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import extract_region_code, extract_state_code
from popstrata.functions.numbers import percent
from popstrata.operators.groups import with_group_stats
from popstrata.operators.ordered import with_rank, with_running_sums
from popstrata.plans.layers.gold import TOP_RANKS
from popstrata.plans.views import checkpointed_estimates, read_estimates
from popstrata.workspace import checkpoint


def regional_median_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's population with the regional median, which is robust to outliers.

    Returns one row per estimate. ``pct_smaller`` is the percentage of the region's territories
    with a smaller population.
    """
    region_keys = ["Ano", "Cod_Regiao"]
    estimates_df = checkpointed_estimates(spark, data_dir)
    with_region_df = estimates_df.withColumn(
        "Cod_Regiao", extract_region_code("Cod_UF")
    )
    ranked_df = checkpoint(
        with_rank(
            with_region_df,
            region_keys,
            {"Populacao": F.asc},
            rank="rank",
            totals={"size": F.lit(1)},
        )
    )
    population = F.col("Populacao")
    rank = F.col("rank")
    group_size = F.col("size")

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(rank <= position, population))

    # For an odd group size, both positions resolve to the same row.
    median = (
        get_value_at((group_size + 1) / 2) / 2 + get_value_at(group_size / 2 + 1) / 2
    )
    return with_group_stats(ranked_df, region_keys, {"regional_median": median}).select(
        "Ano",
        "Cod_UF",
        "Cod_Regiao",
        population,
        "regional_median",
        (population - F.col("regional_median")).alias("median_gap"),
        percent(rank - 1, group_size).alias("pct_smaller"),
    )


def population_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly Gini index, top-ten share and fewest territories with half the population.

    Zero-population territories are included. The metrics are null if a year's total is zero.
    """
    # Population values repeat, so sort only each year's distinct values, in descending order.
    frequency_df = checkpoint(
        read_estimates(spark, data_dir)
        .groupBy("Ano", "Populacao")
        .agg(F.count("*").alias("places"), F.sum("Populacao").alias("people"))
    )
    value = F.col("Populacao")
    frequency = F.col("places")
    population = F.col("people")
    larger_count = F.col("places_before")
    smaller_count = F.col("places_total") - larger_count - frequency
    gap_to_half = F.col("people_total") / 2 - F.col("people_before")
    is_in_top_half = (gap_to_half > 0) & (population > 0)
    top_n_count = F.least(frequency, F.greatest(TOP_RANKS - larger_count, F.lit(0)))
    total_count = F.sum(frequency)
    total_pop = F.sum(population)
    return (
        with_running_sums(
            frequency_df, ["Ano"], {"Populacao": F.desc}, ["places", "people"]
        )
        .groupBy("Ano")
        .agg(
            total_count.alias("territory_count"),
            total_pop.alias("population_sum"),
            F.try_divide(
                F.sum((smaller_count - larger_count) * population),
                total_count * total_pop,
            ).alias("gini"),
            F.max(
                F.when(
                    is_in_top_half,
                    larger_count + F.least(frequency, F.ceil(gap_to_half / value)),
                )
            ).alias("half_count"),
            percent(F.sum(top_n_count * value), total_pop).alias("top_ten_pct"),
        )
    )


def inequality_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the yearly Theil index of territory sizes into between- and within-state terms.

    The index is the population-weighted mean of ln(size) minus the log of the mean size, so only
    per-state sums are needed. Zero-population territories contribute only to the mean size.
    """
    size = F.col("Populacao")
    population = F.col("people")
    territory_count = F.col("places")
    state_totals_df = (
        read_estimates(spark, data_dir)
        .groupBy("Ano", extract_state_code("Cod_UF"))
        .agg(
            F.count("*").alias("places"),
            F.sum(size).alias("people"),
            F.sum(size * F.ln(size)).alias("log_sizes"),
        )
    )
    territory_term = F.try_divide(F.sum("log_sizes"), F.sum(population))
    state_term = F.try_divide(
        F.sum(population * F.ln(population / territory_count)), F.sum(population)
    )
    log_mean_size = F.ln(F.sum(population) / F.sum(territory_count))
    return state_totals_df.groupBy("Ano").agg(
        (territory_term - log_mean_size).alias("theil"),
        (state_term - log_mean_size).alias("between_states"),
        (territory_term - state_term).alias("within_states"),
    )
