"""Population forecasts per territory. Regressions are aggregates, so all are fitted in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import format_year
from popstrata.functions.numbers import percent
from popstrata.operators.series import unpack
from popstrata.plans.analytics.trends import size_class
from popstrata.plans.views import ESTIMATE_KEY, read_packed_estimates

_TRAINING_YEARS = 10
_MIN_TRAINING_POINTS = 5
_FORECAST_YEARS = 5


def _compute_forecasts(spark: SparkSession, data_dir: str, last_year: int) -> DataFrame:
    """Return a ``forecast`` per territory and year after ``last_year``, with its trend parameters.

    ``outcome`` is the published estimate for that year, if available. It is excluded from training.
    """
    horizons = range(1, _FORECAST_YEARS + 1)
    years = [
        f"{last_year + step:04d}" for step in range(1 - _TRAINING_YEARS, horizons.stop)
    ]
    # Using years relative to last_year keeps the intercept close to the data.
    year_offset = F.col("year") - last_year
    population = F.col("Populacao")
    training_target = F.when(year_offset <= 0, F.ln(population))
    actuals = [
        F.max(F.when(year_offset == horizon, population)) for horizon in horizons
    ]
    trends = (
        unpack(read_packed_estimates(spark, data_dir, years), {"values": "Populacao"})
        .filter(population > 0)
        .groupBy("Cod_UF")
        .agg(
            F.regr_slope(training_target, year_offset).alias("slope"),
            F.regr_intercept(training_target, year_offset).alias("level"),
            F.count(training_target).cast("int").alias("point_count"),
            F.max(F.when(year_offset == 0, population)).alias("last_value"),
            F.map_from_arrays(F.lit(list(horizons)), F.array(*actuals)).alias(
                "outcomes"
            ),
        )
        .filter(
            (F.col("point_count") >= _MIN_TRAINING_POINTS) & F.isnotnull("last_value")
        )
    )
    years_ahead = F.col("years_ahead")
    return trends.select(
        "*", F.explode("outcomes").alias("years_ahead", "outcome")
    ).withColumns(
        {
            "Ano": format_year(years_ahead + last_year),
            "forecast": F.exp(F.col("level") + F.col("slope") * years_ahead),
            "growth_factor": F.exp("slope"),
        }
    )


def population_trend_forecast(
    spark: SparkSession, data_dir: str, last_year: int = 2024
) -> DataFrame:
    """Fit an exponential trend to each territory's last ten years and forecast the next five.

    A territory needs at least five positive estimates, including one for ``last_year``.
    """
    forecasts = _compute_forecasts(spark, data_dir, last_year)
    return forecasts.select(*ESTIMATE_KEY, "forecast", "growth_factor", "point_count")


def forecast_backtest(
    spark: SparkSession, data_dir: str, last_year: int = 2019
) -> DataFrame:
    """Evaluate the trend forecast on five holdout years, by size class and horizon.

    Errors are percentages of the published estimate. ``no_change_error_pct`` is the error of a
    naive baseline that carries the ``last_year`` value forward.
    """
    actual = F.col("outcome")
    forecast_error = percent(F.col("forecast") - actual, actual)
    baseline_error = percent(F.col("last_value") - actual, actual)
    return (
        _compute_forecasts(spark, data_dir, last_year)
        .filter(actual.isNotNull())
        .groupBy(size_class("last_value").alias("size_class"), "years_ahead")
        .agg(
            F.count("*").alias("territory_count"),
            F.avg(forecast_error).alias("bias_pct"),
            F.avg(F.abs(forecast_error)).alias("error_pct"),
            F.avg(F.abs(baseline_error)).alias("no_change_error_pct"),
        )
    )
