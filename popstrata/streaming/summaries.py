"""Compact summaries of the estimates, maintained incrementally as revisions arrive.

Each summary can be built from all estimates, updated from ``changes``, and published as a Gold
table. A change record has a key, the old value ``before`` and the new value ``Populacao``; null
means no estimate exists. ``changes.listed`` holds the affected years.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrata.functions.cells import extract_region_code
from popstrata.operators.groups import rank_candidates, top_k_per_group
from popstrata.operators.lookup import lookup_join
from popstrata.plans.layers.gold import TOP_RANKS
from popstrata.plans.views import ESTIMATE_KEY
from popstrata.workspace import MeasuredCheckpoint, checkpoint

# Returns all estimates for the given years, with revisions applied.
Rescan = Callable[[Collection[str]], DataFrame]


class Summary(Protocol):
    def of(self, estimates: DataFrame) -> DataFrame: ...

    def updated(
        self, summary: DataFrame, changes: MeasuredCheckpoint, rescan: Rescan
    ) -> DataFrame: ...

    def published(self, summary: DataFrame) -> DataFrame: ...


class TopRanksBuffer:
    """Buffer of each year's top ``places`` ranks, used to replace rows that drop out of the top.

    It holds every estimate at or above the year's minimum buffered value. A year is rescanned only
    when revisions leave fewer than ``TOP_RANKS`` rows at or above that cutoff.
    """

    def __init__(self, places: int = 10 * TOP_RANKS) -> None:
        self._places = places

    def of(self, estimates: DataFrame) -> DataFrame:
        return top_k_per_group(
            estimates, ["Ano"], "Populacao", self._places, rank="Ranking"
        )

    def updated(
        self, summary: DataFrame, changes: MeasuredCheckpoint, rescan: Rescan
    ) -> DataFrame:
        # Safe to collect: years have four digits, so there are at most 10,000 cutoffs.
        cutoffs = dict(summary.groupBy("Ano").agg(F.min("Populacao")).collect())
        cutoff_map = F.map_from_arrays(
            F.lit(["", *cutoffs]), F.lit([0.0, *cutoffs.values()])
        )
        columns = [*ESTIMATE_KEY, "Populacao"]
        eligible = changes.frame.filter(
            F.col("Populacao") >= F.zeroifnull(cutoff_map[F.col("Ano")])
        )
        unchanged = lookup_join(summary, changes, ESTIMATE_KEY, "anti")
        candidates = checkpoint(
            unchanged.select(*columns).union(eligible.select(*columns))
        )
        counts = dict(candidates.groupBy("Ano").count().collect())
        affected_years = cutoffs.keys() & set(changes.listed)
        if rescan_years := [
            year for year in affected_years if counts.get(year, 0) < TOP_RANKS
        ]:
            return self.of(
                candidates.filter(~F.col("Ano").isin(rescan_years)).unionByName(
                    rescan(rescan_years)
                )
            )
        return rank_candidates(
            candidates, ["Ano"], "Populacao", self._places, rank="Ranking"
        )

    def published(self, summary: DataFrame) -> DataFrame:
        top_ranked = summary.filter(F.col("Ranking") <= TOP_RANKS)
        return top_ranked.select("Ano", "Cod_UF", "Ranking", "Populacao")


class RegionalSums:
    """Count and sum per region and year, using exact arithmetic to avoid floating-point drift.

    Each double is decomposed as ``units * 2**scale``, where ``units`` is an integer. Values of
    similar magnitude share a scale, and their units are added and subtracted as decimals.
    """

    def of(self, estimates: DataFrame) -> DataFrame:
        return self._added_up(self._terms(estimates, "Populacao", 1))

    def updated(
        self, summary: DataFrame, changes: MeasuredCheckpoint, rescan: Rescan
    ) -> DataFrame:
        retractions = self._terms(changes.frame, "before", -1)
        return self._added_up(
            summary.union(retractions).union(self._terms(changes.frame, "Populacao", 1))
        )

    def published(self, summary: DataFrame) -> DataFrame:
        territory_count = F.sum("territories")
        population_sum = F.sum(F.col("units").cast("double") * F.pow(2, "scale"))
        return summary.groupBy("Ano", "Cod_Regiao").agg(
            territory_count.alias("territory_count"),
            population_sum.alias("population_sum"),
            F.round(population_sum / territory_count, 2).alias("Media_Regional_Ano"),
        )

    @staticmethod
    def _terms(df: DataFrame, value_column: str, sign: int) -> DataFrame:
        # Each scale spans eight binary exponents, so any 53-bit significand fits exactly in a long.
        scale = F.greatest(F.floor(F.log2(value_column) / 8) * 8 - 54, F.lit(-1074))
        return df.filter(F.isnotnull(value_column)).select(
            "Ano",
            extract_region_code("Cod_UF").alias("Cod_Regiao"),
            scale.alias("scale"),
            F.lit(sign).alias("territories"),
            (sign * F.col(value_column) / F.pow(2, scale)).cast("long").alias("units"),
        )

    @staticmethod
    def _added_up(terms: DataFrame) -> DataFrame:
        units = F.sum(F.col("units").cast("decimal(38, 0)")).alias("units")
        return (
            terms.groupBy("Ano", "Cod_Regiao", "scale")
            .agg(F.sum("territories").alias("territories"), units)
            .filter(F.col("territories") > 0)
        )
