"""Models fitted across territories: population regression on indicators, and growth clustering."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.operators.lookup import lookup_join
from popstrata.plans.views import (
    pivot_estimates_by_year,
    extract_estimates,
    read_latest_load,
    read_population_cells,
)
from popstrata.workspace import checkpoint, measure, side_by_side

# Births, deaths, enrolments and schools, households.
PREDICTOR_DATASETS = ("nascimentos", "obitos", "matriculas", "domicilios")
LOCALITY_LEVEL = "30"
# Rate columns for the three periods of a growth profile, and the periods' boundary years.
PROFILE_RATES = ("early_rate", "middle_rate", "late_rate")
PROFILE_YEARS = (2001, 2008, 2017, 2024)

# Larger annual rates indicate boundary changes or entry errors, and must not distort the clusters.
_MAX_ABS_RATE = 0.1
# About one initialisation in ten ends in a poor local optimum, so run several and keep the best.
_KMEANS_STARTS = 5
# Keeps the exponential of a prediction finite and positive.
_MAX_LOG_VALUE = 700.0


def _clamp(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def population_from_indicators(
    spark: SparkSession, data_dir: str, year: str = "2024"
) -> DataFrame:
    """Predict each locality's population from its births, deaths, enrolments and households.

    Fits one log-log regression per indicator and averages the predictions, weighted by inverse
    residual variance. This works with any subset of indicators and needs no imputation.
    Codes ending in 0 or 5 are held out as a test set.
    """
    indicator_key = ["dataset", "d3c"]
    cells = read_latest_load(spark, data_dir, *PREDICTOR_DATASETS)
    totals = cells.filter(F.isnull("d4c") & (F.col("nc") == LOCALITY_LEVEL))
    labels = extract_estimates(read_population_cells(spark, data_dir, [year]))
    data_split = (
        F.when(F.isnull("Populacao"), "unlabelled")
        .when(F.right("Cod_UF", F.lit(1)).isin("0", "5"), "test")
        .otherwise("train")
    )
    features = checkpoint(
        extract_estimates(totals, "value", per=indicator_key)
        .filter((F.col("Ano") == year) & (F.col("value") > 0))
        .join(labels.filter(F.col("Populacao") > 0), ["Cod_UF", "Ano"], "left")
        .withColumn("data_split", data_split)
    )

    x, y = F.ln("value"), F.ln("Populacao")
    training = features.filter(F.col("data_split") == "train")
    # Add 1 so that a sparse indicator that fits its few points by chance cannot dominate the rest.
    squared_error = F.regr_syy(y, x) * (1 - F.regr_r2(y, x)) + 1
    coefficients = training.groupBy(*indicator_key).agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("level"),
        ((F.count("*") - 2) / squared_error).alias("weight"),
    )
    weight = F.col("weight")
    weighted_mean = F.sum(weight * (F.col("level") + F.col("slope") * x)) / F.sum(
        weight
    )
    # If none of a locality's indicators has a fitted model, use the ratio pooled across indicators.
    fallback = F.avg(x) + F.zeroifnull(F.lit(training.agg(F.avg(y - x)).first()[0]))
    return (
        lookup_join(
            features,
            coefficients.dropna(subset="slope").filter(weight > 0),
            indicator_key,
        )
        .groupBy("Cod_UF", "data_split", "Populacao")
        .agg(
            F.exp(_clamp(F.coalesce(weighted_mean, fallback), _MAX_LOG_VALUE)).alias(
                "predicted"
            )
        )
    )


def compute_growth_profiles(cells: DataFrame) -> DataFrame:
    """Compute annual log growth per period for territories populated in all ``PROFILE_YEARS``."""
    populations = {year: F.col(f"y{year}") for year in PROFILE_YEARS}
    rates = [
        _clamp(
            F.ln(populations[end] / populations[start]) / (end - start), _MAX_ABS_RATE
        ).alias(name)
        for name, (start, end) in zip(
            PROFILE_RATES, pairwise(PROFILE_YEARS), strict=True
        )
    ]
    complete_series = pivot_estimates_by_year(cells, PROFILE_YEARS).dropna()
    return complete_series.filter(F.least(*populations.values()) > 0).select(
        "Cod_UF", *rates
    )


def growth_profile_clusters(
    spark: SparkSession, data_dir: str, types: int = 4
) -> DataFrame:
    """Cluster territories by their early, middle and late growth rates using k-means.

    Returns one row per territory with a positive population in all ``PROFILE_YEARS``, including its
    three rates. ``types`` is the number of clusters; cluster 0 has the lowest growth.
    """
    profiles = measure(compute_growth_profiles(read_population_cells(spark, data_dir)))
    if not profiles.row_count:
        return profiles.frame.withColumn("cluster_id", F.lit(0))
    features = profiles.frame.withColumn(
        "features", array_to_vector(F.array(*PROFILE_RATES))
    )
    estimators = [
        KMeans(k=types, seed=seed, maxIter=100, tol=1e-6)
        for seed in range(_KMEANS_STARTS)
    ]
    models = side_by_side(
        spark, [partial(estimator.fit, features) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_growth = [centroid.sum() for centroid in best_model.clusterCenters()]
    ids_by_growth = sorted(range(len(cluster_growth)), key=cluster_growth.__getitem__)
    cluster_id = (
        F.array_position(F.lit(ids_by_growth), F.col("prediction")).cast("int") - 1
    )
    return best_model.transform(features).select(
        "Cod_UF", *PROFILE_RATES, cluster_id.alias("cluster_id")
    )
