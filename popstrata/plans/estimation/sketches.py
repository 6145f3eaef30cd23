"""Approximate aggregations using fixed-size sketches, and stratified sampling for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import is_year, extract_region_code
from popstrata.functions.numbers import is_finite
from popstrata.operators.groups import sample_per_group
from popstrata.plans.views import (
    checkpointed_estimates,
    parse_indicator_cells,
    read_estimates,
)
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Lake, Table

COVERAGE_SKETCHES = "gold/coverage_sketches"
PERCENTILES = (10, 25, 50, 75, 90, 99)

_ALL = "all"
# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_BUCKET_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# With this many counters, the frequency error is at most 0.035% of the total row count.
_MAX_TRACKED_TERRITORIES = 10_000
# Midpoint between the 0.2% share of the feed that must be reported and the 0.1% that must not.
# Fewer than a thousand territories can reach this threshold.
_HEAVY_HITTER_MIN_SHARE = 0.0015
_MAX_HEAVY_HITTERS = 1_000
# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def write_coverage_sketches(table: Table, indicators: DataFrame) -> Table:
    """Write an HLL sketch of territories per load and year, preserving sketches of other loads."""
    load_key = ["dataset", "loaded_at"]
    # Hash the code first, because the sketch ignores empty strings.
    territory_sketch = F.hll_sketch_agg(F.xxhash64("Cod_UF"), _BUCKET_BITS)
    sketches = (
        parse_indicator_cells(indicators)
        .filter(F.isnotnull("Cod_UF") & is_year("Ano") & is_finite(F.col("Valor")))
        .groupBy(*load_key, "Ano")
        .agg(F.count("*").alias("cells"), territory_sketch.alias("territories"))
    )
    if table.current():
        other_loads = table.read().join(
            indicators.select(*load_key).distinct(), load_key, "anti"
        )
        sketches = other_loads.unionByName(sketches)
    return table.overwrite(sketches)


def build_coverage_report(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches per dataset and year, per dataset, and overall."""
    grain = F.lit(["year", "dataset", "total"])[
        F.grouping("dataset") + F.grouping("Ano")
    ]
    return (
        sketches.rollup("dataset", "Ano")
        .agg(
            grain.alias("grain"),
            F.sum("cells").alias("cell_count"),
            F.hll_sketch_estimate(F.hll_union_agg("territories")).alias(
                "territory_estimate"
            ),
        )
        .fillna(_ALL, ["dataset", "Ano"])
        .select("grain", "dataset", "Ano", "cell_count", "territory_estimate")
    )


def approx_territory_coverage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct territories per dataset from HLL sketches that support incremental loads.

    ``grain`` identifies the rollup level: dataset and year, dataset, or grand total. Cell counts
    are exact, and territory counts are accurate to about one percent.
    """
    table = Lake(spark, root).table(COVERAGE_SKETCHES)
    write_coverage_sketches(table, read_input(spark, data_dir, "indicadores_raw"))
    return build_coverage_report(table.read())


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of territory population per year, by region and nationally.

    Returns one row per group and percentile in ``PERCENTILES``. Each value comes from the input
    and has a rank error of at most 0.1% of the group size.
    """
    fractions = [percentile / 100 for percentile in PERCENTILES]
    group_stats = (
        read_estimates(spark, data_dir)
        .withColumn(
            "Cod_Regiao", F.explode(F.array(extract_region_code("Cod_UF"), F.lit(_ALL)))
        )
        .groupBy("Ano", "Cod_Regiao")
        .agg(
            F.count("*").alias("territory_count"),
            F.percentile_approx("Populacao", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "quantiles"))
    return group_stats.select(
        "*", quantiles.alias("percentile", "quantile_value")
    ).select("Ano", "Cod_Regiao", "percentile", "territory_count", "quantile_value")


def approx_most_revised_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter territories in the revision feed without shuffling by territory code.

    Includes every territory with at least 0.2% of the feed's rows, and none with under 0.1%.
    """
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("d1c"), F.lit(_MAX_TRACKED_TERRITORIES)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_TRACKED_TERRITORIES)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(_MAX_HEAVY_HITTERS)
    )
    return (
        read_input(spark, data_dir, "populacao_revisions")
        .filter(F.isnotnull("d1c"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        # Merging zero sketches fails, so group by a constant to return no rows for an empty feed.
        .groupBy(F.lit(_ALL))
        .agg(top_k.alias("leaders"), F.sum("rows").alias("feed_rows"))
        .select(F.inline("leaders").alias("Cod_UF", "row_estimate"), "feed_rows")
        .filter(F.col("row_estimate") >= _HEAVY_HITTER_MIN_SHARE * F.col("feed_rows"))
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` estimates per region and year, with weights.

    The sample is for manual checks against the source. ``sample_weight`` is the number of
    estimates that each sampled row represents. Change ``seed`` to draw a different sample.
    """
    stratum_key = ["Ano", "Cod_Regiao"]
    region = extract_region_code("Cod_UF")
    estimates = checkpointed_estimates(spark, data_dir).withColumn("Cod_Regiao", region)
    stratum_sizes = estimates.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return (
        sample_per_group(estimates, stratum_key, "Cod_UF", size, seed)
        .join(stratum_sizes, stratum_key)
        .select("Ano", "Cod_UF", "Cod_Regiao", "Populacao", "stratum_size")
        .withColumn("sample_weight", weight)
    )
