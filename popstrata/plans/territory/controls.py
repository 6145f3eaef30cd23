"""Jobs that reconcile and adjust locality estimates against published district control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.operators.allocation import apportion, rake
from popstrata.operators.lookup import lookup_join
from popstrata.operators.series import sum_packed
from popstrata.plans.analytics.indicators import AGE_DATASET
from popstrata.plans.territory.hierarchy import read_packed_members
from popstrata.plans.views import (
    extract_estimates,
    read_latest_load,
    unpack_yearly_rows,
)
from popstrata.workspace import measure

CONTROL_DATASET = "totais_controle"

_DISTRICT_YEAR_KEY = ["parent_code", "Ano"]
# The allowed difference is the control total divided by this value.
_TOLERANCE_DIVISOR = 50
# Populations at or above this value are treated as data entry errors.
_POPULATION_UPPER_BOUND = 10**12


def _read_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = extract_estimates(
        read_latest_load(spark, data_dir, CONTROL_DATASET), "control_total"
    )
    return totals.withColumnRenamed("Cod_UF", "parent_code")


def _floor_plausible_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column) < _POPULATION_UPPER_BOUND).withColumn(
        column, F.floor(column)
    )


def _read_members(spark: SparkSession, data_dir: str, years: list[str]) -> DataFrame:
    members = unpack_yearly_rows(
        read_packed_members(spark, data_dir, years), values="Populacao"
    )
    return members.select("Cod_UF", "Ano", "parent_code", "Populacao")


def control_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each district's control total with the sum of its localities, with a 2% tolerance.

    Returns one row per control total. A positive ``difference`` means the locality sum is higher.
    """
    totals = measure(_read_control_totals(spark, data_dir), listing="Ano")
    members = read_packed_members(spark, data_dir, totals.listed)
    packed_sums = sum_packed(
        members.filter(F.col("Cod_UF") != F.col("parent_code")), ["parent_code"]
    )
    child_totals = unpack_yearly_rows(
        packed_sums, counts="child_count", values="child_sum"
    )
    # Use a sort-merge join: with one row per district and year, neither side is small or skewed.
    return (
        totals.frame.join(child_totals.hint("merge"), _DISTRICT_YEAR_KEY, "left")
        .fillna(0, ["child_count", "child_sum"])
        .withColumn("difference", F.col("child_sum") - F.col("control_total"))
        .withColumn(
            "is_within",
            _TOLERANCE_DIVISOR * F.abs("difference") <= F.col("control_total"),
        )
    )


def apportion_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale locality estimates to integers that sum exactly to their district's control total.

    Returns one row per estimate whose district has a total for that year. Uses the largest
    remainder method, breaking ties by lowest code.
    """
    integer_totals = _floor_plausible_counts(
        _read_control_totals(spark, data_dir), "control_total"
    )
    totals = measure(integer_totals, listing="Ano")
    estimates = _floor_plausible_counts(
        _read_members(spark, data_dir, totals.listed), "Populacao"
    )
    return apportion(
        lookup_join(estimates, totals, _DISTRICT_YEAR_KEY, "inner"),
        _DISTRICT_YEAR_KEY,
        weight="Populacao",
        total="control_total",
        tie_break="Cod_UF",
        result="adjusted",
    )


def age_band_raking(
    spark: SparkSession,
    data_dir: str,
    census_year: str = "2020",
    target_year: str = "2024",
    sweeps: int = 10,
) -> DataFrame:
    """Estimate each locality's population by age band for a non-census year.

    Iterative proportional fitting (raking) alternately scales census counts to the district's age
    band projections and the locality's estimate. The result matches the locality estimate exactly.
    """
    bronze = read_latest_load(spark, data_dir, AGE_DATASET).withColumnRenamed(
        "d4c", "age_band"
    )
    age_bands = extract_estimates(
        bronze.filter(F.isnotnull("age_band")), "people", per=["age_band"]
    )

    def filter_positive_for_year(df: DataFrame, year: str, column: str) -> DataFrame:
        return df.filter((F.col("Ano") == year) & (F.col(column) > 0)).drop("Ano")

    members = _read_members(spark, data_dir, [target_year])
    localities = filter_positive_for_year(members, target_year, "Populacao")
    projections = filter_positive_for_year(
        age_bands, target_year, "people"
    ).withColumnsRenamed({"Cod_UF": "parent_code", "people": "projected"})
    census = lookup_join(
        filter_positive_for_year(age_bands, census_year, "people"),
        localities,
        ["Cod_UF"],
        "inner",
    )
    fitted = rake(
        lookup_join(census, projections, ["parent_code", "age_band"], "inner"),
        block="parent_code",
        value="people",
        margins={"age_band": "projected", "Cod_UF": "Populacao"},
        sweeps=sweeps,
    )
    return fitted.select("Cod_UF", "age_band", "parent_code", "people")
