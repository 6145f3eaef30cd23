"""Silver and Gold tables for every dataset in the catalog.

Looping over datasets would scan Bronze once per dataset and underuse the cluster on small ones.
Instead, one job writes them all, each to a partition that can be read and replaced independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import extract_region_code
from popstrata.functions.numbers import is_finite, percent
from popstrata.operators.groups import with_group_stats
from popstrata.operators.ordered import with_rank
from popstrata.plans.layers.silver import INDICATOR
from popstrata.plans.views import (
    parse_indicator_cells,
    read_enabled_datasets,
    read_latest_load,
)
from popstrata.sources.lake import Lake, repartition_for_write

# Values can be compared only within one dataset, variable, unit, territorial level and year.
_SERIES_KEY = [
    "dataset",
    "Cod_Variavel",
    "Cod_Unidade_Medida",
    "Cod_Nivel_Territorial",
    "Ano",
]


class DatasetTables:
    """A layer's ``<dataset>_<layer>`` tables, partitioned by the ``<layer>_table`` column."""

    def __init__(self, lake: Lake, layer: str, folder: str = "datasets") -> None:
        self._suffix = f"_{layer}"
        self._name_column = f"{layer}_table"
        self._tables = lake.table(f"{layer}/{folder}", partition_by=self._name_column)

    def replace(self, rows: DataFrame, datasets: Sequence[str]) -> DataFrame:
        """Overwrite the tables of ``datasets`` with their ``rows``, if any; return their union."""
        output = rows.withColumn(
            self._name_column, F.concat("dataset", F.lit(self._suffix))
        )
        output = repartition_for_write(output, self._name_column, len(datasets))
        self._tables.replace_partitions(output, self._names(datasets))
        return self.read(*datasets)

    def read(self, *datasets: str) -> DataFrame:
        """Read the tables of ``datasets`` without scanning other partitions."""
        return self._tables.read(partitions=self._names(datasets))

    def folder(self, dataset: str) -> str | None:
        """Return the data directory of a dataset's table, or None if the table is empty."""
        return next(iter(self._tables.folders(self._names([dataset]))), None)

    def _names(self, datasets: Sequence[str]) -> list[str]:
        return [dataset + self._suffix for dataset in datasets]


def compute_gold_measures(silver: DataFrame) -> DataFrame:
    """Compute the rank, national share and regional gap of each territory total in its series."""
    totals = (
        silver.filter(
            F.isnull("Cod_Categoria") & F.isnotnull("Cod_UF") & F.isnotnull("Ano")
        )
        .filter(is_finite(F.col("Valor")))
        .select(*_SERIES_KEY, "Cod_UF", "Valor")
    )
    ranked = with_rank(
        totals,
        _SERIES_KEY,
        {"Valor": F.desc},
        rank="Ranking",
        totals={"series_sum": F.col("Valor")},
    ).withColumns(
        {
            "share_pct": percent("Valor", "series_sum"),
            "region": extract_region_code("Cod_UF"),
        }
    )
    return (
        with_group_stats(
            ranked, [*_SERIES_KEY, "region"], {"regional_mean": F.avg("Valor")}
        )
        .withColumn("regional_gap", F.col("Valor") - F.col("regional_mean"))
        .drop("series_sum", "region")
    )


def silver_many_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a Silver table from each enabled dataset's latest load and return their union.

    ``silver_table`` identifies each row's table. A dataset with no rows gets an empty table.
    """
    datasets = read_enabled_datasets(spark, data_dir)
    silver = INDICATOR.apply(
        read_latest_load(spark, data_dir, *datasets), keep=["dataset"]
    )
    stored = DatasetTables(Lake(spark, root), "silver").replace(silver, datasets)
    return stored.select("silver_table", *INDICATOR.columns)


def gold_many_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a Gold table with all three measures for each enabled dataset and return their union.

    Returns one row per finite territory total. Rank, share and gap are unrounded, and computed
    within the same dataset, variable, unit, territorial level and year.
    """
    datasets = read_enabled_datasets(spark, data_dir)
    gold = compute_gold_measures(
        parse_indicator_cells(read_latest_load(spark, data_dir, *datasets))
    )
    return (
        DatasetTables(Lake(spark, root), "gold")
        .replace(gold, datasets)
        .drop("gold_table")
    )
