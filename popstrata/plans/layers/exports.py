"""File exports for consumers outside Spark. Use ``Table.folders()`` to locate the latest export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.operators.ordered import with_global_row_number
from popstrata.plans.layers.gold import national_share
from popstrata.plans.layers.silver import POPULATION
from popstrata.plans.views import pivot_estimates_by_year, read_register
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Lake, Layout, Table

SORTED_SHARES = "exports/national_share_sorted"
WIDE_POPULATION = "exports/population_wide"

_SHARE_ORDER = {
    "Percentual_nacional": F.desc,
    "Populacao": F.desc,
    "Ano": F.asc_nulls_last,
    "Cod_UF": F.asc_nulls_last,
}
# RFC 4180-style CSV. Spark's defaults would trim names and escape quotes with a backslash.
_CSV_LAYOUT = Layout(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def gold_share_sorted_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export all national shares with row numbers, in descending order within and across files.

    Returns one row per Silver row. ``row_position`` is consecutive from 1 to support pagination.
    """
    silver = POPULATION.apply(read_input(spark, data_dir, "populacao_raw"))
    shares = national_share(silver).select(*_SHARE_ORDER)
    numbered = with_global_row_number(shares, _SHARE_ORDER, position="row_position")
    return Lake(spark, root).table(SORTED_SHARES).overwrite(numbered).read()


def population_wide_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    years: range = range(2001, 2025),
) -> DataFrame:
    """Export CSV files with one row per territory and one column per year, then read them back.

    Missing estimates are written as empty fields, not zeros. Names come from the register.
    """
    wide = pivot_estimates_by_year(read_input(spark, data_dir, "populacao_raw"), years)
    with_names = (
        wide.filter(F.col("Cod_UF") != "")
        .join(read_register(spark, data_dir, "territory_name"), "Cod_UF", "left")
        .withColumn("territory_name", F.nullif("territory_name", F.lit("")))
        .select("Cod_UF", "territory_name", *wide.columns[1:])
    )
    export = Table(spark, Lake(spark, root).path(WIDE_POPULATION), _CSV_LAYOUT)
    return export.overwrite(with_names).read()
