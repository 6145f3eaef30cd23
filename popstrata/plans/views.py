"""Cleaned views of the raw tables, shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import is_year, format_year, parse_year
from popstrata.functions.numbers import amount_or_null, parse_double
from popstrata.operators.lookup import lookup_join
from popstrata.operators.series import pack_max_by_decade, unpack, collect_series
from popstrata.sources.inputs import read_input
from popstrata.workspace import checkpoint

ESTIMATE_KEY = ["Cod_UF", "Ano"]

# Maximum number of datasets whose loads are selected with a pushed-down filter instead of a join.
_MAX_PUSHDOWN_LOADS = 200


def extract_estimates(
    cells: DataFrame, value_col: str = "Populacao", per: Sequence[str] = ()
) -> DataFrame:
    """Return one valid value per territory ``Cod_UF``, four-digit year ``Ano`` and ``per`` columns.

    Valid values are finite and non-negative. Duplicate keys resolve to the maximum value.
    """
    return (
        cells.filter(F.isnotnull("d1c") & is_year("d2n"))
        .withColumn(value_col, parse_double("v"))
        .groupBy(F.col("d1c").alias("Cod_UF"), F.col("d2n").alias("Ano"), *per)
        .agg(F.max(amount_or_null(value_col)).alias(value_col))
        .filter(F.isnotnull(value_col))
    )


def pivot_estimates_by_year(cells: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot ``years`` into ``y<year>`` columns, one row per territory with an estimate in any."""
    year_labels = [f"{year:04d}" for year in years]
    population = F.col("people")
    columns = [
        F.max(F.when(F.col("d2n") == year, population)).alias(f"y{year}")
        for year in year_labels
    ]
    pivoted_df = (
        cells.filter(F.isnotnull("d1c") & F.col("d2n").isin(year_labels))
        .withColumn("people", parse_double("v"))
        .withColumn("people", amount_or_null("people"))
        .groupBy(F.col("d1c").alias("Cod_UF"))
        .agg(*columns)
    )
    return pivoted_df.dropna("all", subset=pivoted_df.columns[1:])


def read_population_cells(
    spark: SparkSession, data_dir: str, years: Sequence[str] | None = None
) -> DataFrame:
    """Read the raw population cells, pushing the optional ``years`` filter down to the scan."""
    cells = read_input(spark, data_dir, "populacao_raw")
    return cells if years is None else cells.filter(F.col("d2n").isin(list(years)))


def read_packed_estimates(
    spark: SparkSession, data_dir: str, years: Sequence[str] | None = None
) -> DataFrame:
    """Read estimates as in :func:`extract_estimates`, packed by ``Cod_UF`` and decade."""
    estimates = (
        read_population_cells(spark, data_dir, years)
        .filter(F.isnotnull("d1c") & is_year("d2n"))
        .select("d1c", parse_year("d2n"), parse_double("v"))
        .toDF("Cod_UF", "year", "people")
        .withColumn("people", amount_or_null("people"))
    )
    return pack_max_by_decade(estimates, ["Cod_UF"], "people")


def read_estimates(
    spark: SparkSession, data_dir: str, years: Sequence[str] | None = None
) -> DataFrame:
    """Read estimates as ``Cod_UF``, ``Ano``, ``Populacao``, optionally filtered to ``years``."""
    return unpack_yearly_rows(
        read_packed_estimates(spark, data_dir, years), values="Populacao"
    )


def checkpointed_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_estimates`, but checkpointed in packed form for reuse within a job."""
    return unpack_yearly_rows(
        checkpoint(read_packed_estimates(spark, data_dir)), values="Populacao"
    )


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ``Cod_UF`` with the ``years`` and ``values`` of all its estimates."""
    return collect_series(read_packed_estimates(spark, data_dir), ["Cod_UF"])


def unpack_yearly_rows(packed_df: DataFrame, **array_aliases: str) -> DataFrame:
    """Unpack to one row per ``Ano``; ``array_aliases`` maps each array to its output column."""
    return with_year_label(unpack(packed_df, array_aliases))


def with_year_label(df: DataFrame) -> DataFrame:
    """Replace the numeric ``year`` column with the published string column ``Ano``."""
    return df.withColumn("year", format_year("year")).withColumnRenamed("year", "Ano")


def read_register(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``columns`` from the territory register, with its code as the join key ``Cod_UF``."""
    territories = read_input(spark, data_dir, "territories")
    return territories.select(F.col("territory_code").alias("Cod_UF"), *columns)


def read_enabled_datasets(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the datasets enabled in the catalog, one per table to publish."""
    enabled_df = read_input(spark, data_dir, "dataset_catalog").filter("is_enabled")
    return [name for (name,) in enabled_df.select("dataset").collect()]


def filter_latest_load(indicators: DataFrame) -> DataFrame:
    """Return the raw rows from each dataset's latest load."""
    latest_loads = indicators.groupBy("dataset").agg(
        F.max("loaded_at").alias("loaded_at")
    )
    return filter_by_loads(indicators, latest_loads)


def filter_by_loads(indicators: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Filter to the one load per dataset in ``loads_df``, skipping the files of other loads."""
    loads = dict(
        loads_df.select("dataset", F.unix_micros("loaded_at")).take(
            _MAX_PUSHDOWN_LOADS + 1
        )
    )
    if not 0 < len(loads) <= _MAX_PUSHDOWN_LOADS:
        return lookup_join(indicators, loads_df, ["dataset", "loaded_at"], "semi")
    timestamps = [F.timestamp_micros(F.lit(micros)) for micros in loads.values()]
    target_ts = F.map_from_arrays(F.lit(list(loads)), F.array(*timestamps))[
        F.col("dataset")
    ]
    return indicators.filter(
        F.col("loaded_at").isin(timestamps) & (F.col("loaded_at") == target_ts)
    )


def read_latest_load(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read the latest load of each of ``datasets``, pushing the dataset filter down to the scan."""
    indicators = read_input(spark, data_dir, "indicadores_raw")
    return filter_latest_load(indicators.filter(F.col("dataset").isin(*datasets)))


def parse_indicator_cells(indicators: DataFrame) -> DataFrame:
    """Rename the raw indicator columns and parse ``Valor``, which is null if not numeric."""
    return indicators.select(
        "dataset",
        "loaded_at",
        F.col("d1c").alias("Cod_UF"),
        F.col("d2n").alias("Ano"),
        F.col("d3c").alias("Cod_Variavel"),
        F.col("d4c").alias("Cod_Categoria"),
        F.col("mc").alias("Cod_Unidade_Medida"),
        F.col("nc").alias("Cod_Nivel_Territorial"),
        parse_double("v").alias("Valor"),
    )


def build_year_calendar(years_df: DataFrame) -> DataFrame:
    """List each distinct ``year`` with ``year_index``, ``previous_published``, ``next_published``.

    Years have four digits, so the calendar has at most 10,000 rows and is marked for broadcast.
    """
    index = F.col("year_index")
    calendar = (
        years_df.select("year")
        .distinct()
        .agg(F.sort_array(F.collect_list("year")).alias("years"))
        .select("years", F.posexplode("years").alias("year_index", "year"))
        .select(
            "year",
            index,
            F.get("years", index - 1).alias("previous_published"),
            F.get("years", index + 1).alias("next_published"),
        )
    )
    return F.broadcast(calendar)
