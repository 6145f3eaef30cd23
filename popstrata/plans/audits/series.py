"""Detection of gaps, outliers and level shifts in each territory's population time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import format_year
from popstrata.operators.series import unpack, collect_series, explode_with_neighbours
from popstrata.plans.views import (
    ESTIMATE_KEY,
    build_year_calendar,
    read_packed_estimates,
    read_series,
    with_year_label,
)
from popstrata.sources.inputs import read_input


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of published years missing between a territory's consecutive estimates.

    Returns one row per gap, with its first and last year. Years with no data at all are ignored.
    """
    packed = read_packed_estimates(spark, data_dir)
    calendar = build_year_calendar(unpack(packed, {}))
    gap_starts = calendar.select("year", "year_index", "next_published")
    gap_ends = calendar.select("year", "year_index", "previous_published")
    return (
        explode_with_neighbours(collect_series(packed, ["Cod_UF"]), "Populacao")
        .filter(F.col("next_year") > F.col("year") + 1)
        .join(gap_starts, "year")
        .join(gap_ends.toDF("next_year", "next_index", "last_skipped"), "next_year")
        .select(
            "Cod_UF",
            format_year("next_published").alias("first_missing"),
            format_year("last_skipped").alias("last_missing"),
            (F.col("next_index") - F.col("year_index") - 1).alias("missing_years"),
        )
        .filter(F.col("missing_years") > 0)
    )


def estimate_spikes(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find likely entry errors: estimates over ``factor`` times above or below both neighbours.

    The neighbours are the territory's previous and next estimates, so its first and last are never
    flagged. ``direction`` is 'high' or 'low'.
    """
    value = F.col("Populacao")
    previous_value = F.col("previous_value")
    next_value = F.col("next_value")
    is_high = (value > factor * previous_value) & (value > factor * next_value)
    is_low = (factor * value < previous_value) & (factor * value < next_value)
    direction = F.when(is_high, "high").otherwise("low").alias("direction")
    spikes = explode_with_neighbours(read_series(spark, data_dir), "Populacao").filter(
        is_high | is_low
    )
    return with_year_label(spikes).select(
        *ESTIMATE_KEY, value, previous_value, next_value, direction
    )


def series_breaks(spark: SparkSession, data_dir: str, factor: float = 1.2) -> DataFrame:
    """Detect level shifts in a territory's population and match them to any boundary changes.

    A break occurs when an estimate and the next are both over ``factor`` times above, or below,
    both preceding estimates. ``change_year`` is the year of the territory's first recorded boundary
    change within the shift. If it is null, either a change is unrecorded or the data is wrong.
    """
    before_cols = ("earlier_value", "previous_value")
    after_cols = ("Populacao", "next_value")
    is_upward_shift = F.least(*after_cols) > factor * F.greatest(*before_cols)
    is_downward_shift = factor * F.greatest(*after_cols) < F.least(*before_cols)
    change_years = (
        read_input(spark, data_dir, "boundary_changes")
        .select(
            F.explode(F.array("old_code", "new_code")).alias("Cod_UF"), "effective_year"
        )
        .groupBy("Cod_UF")
        .agg(F.collect_set("effective_year").alias("change_years"))
    )
    matching_change_years = F.filter(
        "change_years",
        lambda year: (year > F.col("previous_year")) & (year <= F.col("year")),
    )
    return (
        explode_with_neighbours(read_series(spark, data_dir), "Populacao", earlier=-2)
        .filter(
            F.isnotnull("earlier_value")
            & F.isnotnull("next_value")
            & (is_upward_shift | is_downward_shift)
        )
        # Both sides are already aggregated by territory, so a sort-merge join adds no shuffle.
        .join(change_years.hint("merge"), "Cod_UF", "left")
        .select(
            "Cod_UF",
            format_year("year").alias("Ano"),
            "previous_value",
            "Populacao",
            F.array_min(matching_change_years).alias("change_year"),
        )
    )
