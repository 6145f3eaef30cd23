"""Metrics computed from the latest load of each indicator dataset."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstrata.functions.cells import is_year, format_year, parse_year
from popstrata.functions.numbers import is_valid_amount, is_finite, percent
from popstrata.operators.groups import with_group_stats
from popstrata.operators.lookup import lookup_join
from popstrata.operators.ordered import with_rank
from popstrata.operators.series import with_value_as_of
from popstrata.plans.views import (
    parse_indicator_cells,
    filter_latest_load,
    read_latest_load,
    read_series,
)
from popstrata.sources.inputs import read_input
from popstrata.workspace import checkpoint

# Datasets whose counts scale with population: births, deaths, pupils and schools, households, jobs.
COUNT_DATASETS = ("nascimentos", "obitos", "matriculas", "domicilios", "empregos")
AGE_DATASET = "faixas_etarias"
# Age bands in each life stage, identified by their lower bound.
LIFE_STAGES = {"young": ("0",), "working": ("15", "30", "45"), "elderly": ("60", "75")}
# Breakdowns by age and occupation, where a small count could identify an individual.
PERSONAL_DATASETS = (AGE_DATASET, "empregos")

# Grouping key for a breakdown, whose cells differ only by category.
_BREAKDOWN_KEY = ["dataset", "Cod_UF", "Ano", "Cod_Variavel"]


def _max_value_per_key(
    cells_df: DataFrame,
    key: Sequence[str],
    keep: Sequence[str] = (),
    *,
    in_place: bool = False,
) -> DataFrame:
    """Return the maximum finite ``Valor`` per key, dropping rows with a null in any key column.

    ``keep`` columns must be functionally dependent on the key.

    Use ``in_place`` when an earlier shuffle has already co-located each key's rows. It sorts them
    once, whereas an aggregate would build its partial and final hash tables in the same task.
    """
    valid_df = cells_df.filter(reduce(operator.and_, map(F.isnotnull, key)))
    finite_value = F.when(is_finite(F.col("Valor")), F.col("Valor"))
    if in_place:
        row_number = F.row_number().over(
            Window.partitionBy(*key).orderBy(F.desc("Valor"))
        )
        ranked_df = valid_df.select(
            *key, *keep, finite_value.alias("Valor")
        ).withColumn("_place", row_number)
        max_df = ranked_df.filter(F.col("_place") == 1).drop("_place")
    else:
        max_df = valid_df.groupBy(*key, *keep).agg(F.max(finite_value).alias("Valor"))
    return max_df.filter(F.isnotnull("Valor"))


def _get_category_values(indicators_df: DataFrame) -> DataFrame:
    """Return the maximum non-negative ``Valor`` per breakdown and category."""
    max_df = _max_value_per_key(
        parse_indicator_cells(indicators_df), [*_BREAKDOWN_KEY, "Cod_Categoria"]
    )
    return max_df.filter(F.col("Valor") >= 0)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and share of each category, such as a crop, within its territory and year.

    Returns one row per category with a non-negative value in its dataset's latest load. Shares are
    relative to the sum of the categories, not the published total.
    """
    indicators_df = filter_latest_load(read_input(spark, data_dir, "indicadores_raw"))
    categories_df = _get_category_values(indicators_df)
    ranked_df = with_rank(
        categories_df,
        _BREAKDOWN_KEY,
        {"Valor": F.desc},
        rank="Ranking",
        totals={"category_total": F.col("Valor")},
        like=parse_indicator_cells(indicators_df).filter(F.isnotnull("Cod_Categoria")),
    )
    share = percent("Valor", "category_total").alias("share_pct")
    return ranked_df.select(*categories_df.columns, "category_total", "Ranking", share)


def small_cell_suppression(
    spark: SparkSession, data_dir: str, fewest: int = 10
) -> DataFrame:
    """Suppress per-category counts of people that are too small to publish.

    Returns one row per category, with its breakdown's ``category_total``. Counts above zero and
    below ``fewest`` are marked 'withheld'. They could be inferred from the total if there is only
    one, or if all are at the same limit. In that case, secondary suppression also withholds the
    smallest of the larger counts, including ties, or the total if there is no larger count. The
    output does not distinguish primary from secondary suppression.
    """
    count = F.col("Valor")
    small_cell_count = F.col("small_cells")
    small_cell_sum = F.col("small_sum")
    is_small = (count > 0) & (count < fewest)
    stats = {
        "small_cells": F.count_if(is_small),
        "small_sum": F.sum(F.when(is_small, count)),
        "cover": F.min(F.when(count >= fewest, count)),
        "total": F.sum(count),
    }
    all_at_limit = (small_cell_sum <= small_cell_count) | (
        small_cell_sum >= small_cell_count * (fewest - 1)
    )
    needs_secondary = (small_cell_count > 0) & ((small_cell_count == 1) | all_at_limit)
    is_suppressed = is_small | (needs_secondary & count.eqNullSafe(F.col("cover")))
    counts_df = checkpoint(
        _get_category_values(read_latest_load(spark, data_dir, *PERSONAL_DATASETS))
    )
    return with_group_stats(counts_df, _BREAKDOWN_KEY, stats).select(
        *_BREAKDOWN_KEY,
        "Cod_Categoria",
        F.when(~is_suppressed, count).alias("Valor"),
        F.when(is_suppressed, "withheld").otherwise("published").alias("status"),
        F.when(~needs_secondary | F.isnotnull("cover"), F.col("total")).alias(
            "category_total"
        ),
    )


def per_capita_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert counts to rates per thousand inhabitants, using the population as of each year.

    Returns one row per territory total. Years without an estimate fall back to the latest earlier
    one, and ``estimate_year`` records the year used.
    """
    key = ["Cod_UF", "year", "dataset", "Cod_Variavel"]
    totals_df = (
        parse_indicator_cells(read_latest_load(spark, data_dir, *COUNT_DATASETS))
        .filter(F.isnull("Cod_Categoria") & is_year("Ano"))
        .withColumn("year", parse_year("Ano"))
    )
    joined_df = lookup_join(
        totals_df, read_series(spark, data_dir), ["Cod_UF"], in_place=True
    )
    as_of_df = with_value_as_of(joined_df, since="since", value="Populacao")
    return _max_value_per_key(
        as_of_df, key, keep=["since", "Populacao"], in_place=True
    ).select(
        "dataset",
        "Cod_Variavel",
        "Cod_UF",
        format_year("year").alias("Ano"),
        "Valor",
        format_year("since").alias("estimate_year"),
        # Adding 0.0 normalizes -0.0 to 0.0.
        (F.col("Populacao") + 0.0).alias("Populacao"),
        F.try_divide(1000 * F.col("Valor"), "Populacao").alias("per_thousand"),
    )


def age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dependency ratio and ageing index per territory and year.

    The dependency ratio is the young and elderly per 100 people of working age. The ageing index
    is the elderly per 100 young people. A missing age band is treated as null, not zero.
    """
    age_band = F.col("Cod_Categoria")

    def sum_age_bands(bands: Sequence[str]) -> Column:
        return reduce(
            operator.add,
            [F.max(F.when(age_band == name, F.col("Valor"))) for name in bands],
        )

    all_bands = [name for bands in LIFE_STAGES.values() for name in bands]
    return (
        parse_indicator_cells(read_latest_load(spark, data_dir, AGE_DATASET))
        .filter(F.isnotnull("Cod_UF") & age_band.isin(all_bands) & is_year("Ano"))
        .filter(is_valid_amount(F.col("Valor")))
        .groupBy("Cod_UF", "Ano")
        .agg(
            *[sum_age_bands(bands).alias(stage) for stage, bands in LIFE_STAGES.items()]
        )
        .withColumns(
            {
                "dependency_ratio": percent(
                    F.col("young") + F.col("elderly"), "working"
                ),
                "ageing_index": percent("elderly", "young"),
            }
        )
    )
