"""Gold: the yearly top ten, the national shares and the gaps to the regional means.

All three use Silver as is, without deduplicating rows or grouping by variable. Their jobs read the
stored Silver table and need a data directory only if that table is missing or stale.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstrata.functions.cells import extract_region_code
from popstrata.operators.groups import (
    top_k_per_group,
    with_gap_to_mean,
    with_share_of_total,
)
from popstrata.operators.ordered import SortOrder, sort_with_salting, sort_keys
from popstrata.plans.layers.silver import (
    POPULATION,
    ensure_lake_with_silver,
    read_silver,
)
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Labels, Lake, Table

TOP_RANKS = 10

_REGIONAL_ORDER = {"Ano": F.desc, "Diferenca_da_Media": F.desc}


def population_ranking(silver: DataFrame) -> DataFrame:
    """Return each year's top ten rows by population, including ties, with their ``Ranking``."""
    detail_columns = ["UF", "Populacao", "Unidade_Medida"]
    rows = silver.select("Ano", *detail_columns)
    top_ranked = top_k_per_group(rows, ["Ano"], "Populacao", TOP_RANKS, rank="Ranking")
    return top_ranked.select("Ano", "Ranking", *detail_columns)


def national_share(populations: DataFrame) -> DataFrame:
    """Add the yearly national total and each row's percentage of it."""
    return with_share_of_total(
        populations,
        ["Ano"],
        "Populacao",
        total="Total_Brasil",
        share="Percentual_nacional",
    )


def regional_gap(silver: DataFrame) -> DataFrame:
    """Add the mean population per region and year, and each row's difference from it."""
    return with_gap_to_mean(
        silver.select(
            "Ano", extract_region_code("Cod_UF").alias("Cod_Regiao"), "UF", "Populacao"
        ),
        ["Ano", "Cod_Regiao"],
        "Populacao",
        mean="Media_Regional_Ano",
        gap="Diferenca_da_Media",
    )


@dataclass(frozen=True)
class GoldTable:
    """A Gold table definition: its location, transformation from Silver and write options."""

    name: str
    location: str
    build: Callable[[DataFrame], DataFrame]
    merge_schema: bool = False
    order: SortOrder | None = None

    def publish(self, lake: Lake, labels: Labels | None = None) -> Table:
        """Rebuild the table from the lake's stored Silver table."""
        rows = self.build(read_silver(lake))
        if self.order:
            rows = sort_with_salting(rows, self.order)
        table = lake.table(self.location)
        return table.overwrite(rows, merge_schema=self.merge_schema, labels=labels)


RANKING = GoldTable("ranking", "gold/ranking_populacao_uf", population_ranking)
SHARE = GoldTable(
    "share",
    "gold/representatividade_nacional_brasil",
    national_share,
    merge_schema=True,
)
REGIONAL = GoldTable(
    "regional", "gold/populacao_vs_media_regional", regional_gap, order=_REGIONAL_ORDER
)
GOLD_TABLES = (RANKING, SHARE, REGIONAL)


def gold_population_ranking(
    spark: SparkSession, data_dir: str | None, root: str | None = None
) -> DataFrame:
    """Publish each year's ten most populous territories; ties can produce more than ten rows.

    Equal populations share a ``Ranking`` and the following ranks are skipped. Null populations
    sort last, so they appear only in years with fewer than ten non-null values.
    """
    return RANKING.publish(ensure_lake_with_silver(spark, data_dir, root)).read()


def gold_national_share(
    spark: SparkSession, data_dir: str | None, root: str | None = None
) -> DataFrame:
    """Publish each territory's percentage of the national population by year.

    Returns every Silver row with the yearly total and its percentage, rounded to two decimals.
    Schemas are merged on write, since the stored table may have legacy columns or lack these.
    """
    return SHARE.publish(ensure_lake_with_silver(spark, data_dir, root)).read()


def gold_regional_gap(
    spark: SparkSession, data_dir: str | None, root: str | None = None
) -> DataFrame:
    """Publish each territory's gap to its regional mean, sorted by year and gap, both descending.

    Returns one row per Silver row. The mean is rounded to two decimals before computing the gap.
    """
    return REGIONAL.publish(ensure_lake_with_silver(spark, data_dir, root)).read()


def gold_regional_preview(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return the first ``size`` rows of the regional table without a full sort or a write.

    Name, region and population break ties, so ``row_position`` is deterministic.
    """
    silver = POPULATION.apply(read_input(spark, data_dir, "populacao_raw"))
    tie_breakers = dict.fromkeys(["UF", "Cod_Regiao", "Populacao"], F.asc_nulls_last)
    keys = sort_keys(_REGIONAL_ORDER | tie_breakers)
    first_rows = regional_gap(silver).orderBy(*keys).limit(size)
    return first_rows.select(
        F.row_number().over(Window.orderBy(*keys)).alias("row_position"), "*"
    )
