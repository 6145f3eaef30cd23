"""Publish Gold tables from stored Silver and list their locations for downstream tools."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from popstrata.plans.layers.gold import GOLD_TABLES, GoldTable
from popstrata.plans.layers.silver import POPULATION, read_silver, silver_quarantine
from popstrata.sources.lake import Lake
from popstrata.workspace import empty_dataframe, side_by_side

# The group-level metric (if any) and the row-level metric of each Gold table.
_METRIC_COLUMNS = {
    "ranking": ("null", "Ranking"),
    "share": ("Total_Brasil", "Percentual_nacional"),
    "regional": ("Media_Regional_Ano", "Diferenca_da_Media"),
}
_LOCATION_SCHEMA = (
    "table_name string, location string, storage_format string, column_count int,"
    " row_count bigint, population_sum double"
)


def publish_gold(lake: Lake, tables: Sequence[GoldTable] = GOLD_TABLES) -> None:
    """Rebuild ``tables`` from stored Silver, raising QualityError if Silver fails the gate."""
    POPULATION.gate.check(read_silver(lake)).enforce()
    side_by_side(lake.spark, [partial(table.publish, lake) for table in tables])


def union_gold_tables(lake: Lake) -> DataFrame:
    """Union the three stored Gold tables, with ``gold_table`` identifying each row's source."""

    def read_normalised(table: GoldTable) -> DataFrame:
        group_metric, row_metric = (
            F.expr(name).cast("double") for name in _METRIC_COLUMNS[table.name]
        )
        return (
            lake.table(table.location)
            .read()
            .select(
                F.lit(table.name), "Ano", "UF", "Populacao", group_metric, row_metric
            )
            .toDF("gold_table", "Ano", "UF", "Populacao", "group_figure", "gold_figure")
        )

    return reduce(DataFrame.union, map(read_normalised, GOLD_TABLES))


def list_locations(lake: Lake) -> DataFrame:
    """List each stored Gold table's current directory, with statistics from reading it directly."""
    locations = empty_dataframe(lake.spark, StructType.fromDDL(_LOCATION_SCHEMA))
    for table in GOLD_TABLES:
        if version := lake.table(table.location).current():
            location = posixpath.join(table.location, *version.folders)
            df = lake.spark.read.load(lake.path(location), version.layout.file_format)
            metadata = [
                posixpath.basename(table.location),
                location,
                version.layout.file_format,
            ]
            stats = [F.lit(len(df.columns)), F.count("*"), F.sum("Populacao")]
            locations = locations.union(df.agg(*map(F.lit, metadata), *stats))
    return locations


def gold_from_stored_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine invalid rows, build the Gold tables from stored Silver, and return their union.

    ``gold_figure`` is a row's rank, percentage or difference from the mean, and ``group_figure`` is
    the total or mean it is compared with. Quarantined rows are excluded from both.
    """
    return union_gold_tables(_quarantine_and_publish(spark, data_dir, root))


def gold_table_locations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine invalid Silver rows, publish Gold, and list table locations for downstream tools.

    Returns one row per table. ``location`` is a plain directory, relative to the root, containing
    exactly the current rows. It changes on every publish, so consumers must look it up again.
    """
    return list_locations(_quarantine_and_publish(spark, data_dir, root))


def _quarantine_and_publish(
    spark: SparkSession, data_dir: str, root: str | None
) -> Lake:
    lake = Lake(spark, root)
    silver_quarantine(spark, data_dir, lake.root)
    publish_gold(lake)
    return lake
