"""Validation of raw territory codes and names against the territory register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import COUNTRY_CODE, extract_state_code
from popstrata.functions.names import normalize_name
from popstrata.operators.fuzzy import join_within_one_edit
from popstrata.operators.lookup import lookup_join
from popstrata.plans.layers.silver import INDICATOR, POPULATION
from popstrata.plans.views import read_register
from popstrata.sources.inputs import read_input
from popstrata.workspace import checkpoint


def territory_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cell with its registered name, parent and state, and flag validation failures.

    Returns one row per data cell across all loads. ``finding`` is the first failed check, or 'ok'.
    Names must match exactly.
    """
    cell_cols = ["dataset", "loaded_at", "Cod_UF", "UF", "Ano"]
    indicators = read_input(spark, data_dir, "indicadores_raw")
    cells = INDICATOR.apply(indicators, keep=["dataset", "loaded_at"]).select(
        *cell_cols
    )
    register = read_register(spark, data_dir, "territory_name", "parent_code")
    states = read_input(spark, data_dir, "federal_units")
    finding = (
        F.when(F.isnull("Cod_UF"), "no_code")
        .when(F.col("Cod_UF") == COUNTRY_CODE, "country")
        .when(F.isnull("is_listed"), "unknown_code")
        .when(F.isnull("UF") | F.isnull("territory_name"), "no_name")
        .when(F.col("UF") != F.col("territory_name"), "name_differs")
        .otherwise("ok")
    )
    return (
        lookup_join(cells, register.withColumn("is_listed", F.lit(True)), ["Cod_UF"])
        .join(states, extract_state_code("Cod_UF") == F.col("state_code"), "left")
        .select(
            *cell_cols,
            "territory_name",
            "parent_code",
            "state_name",
            finding.alias("finding"),
        )
    )


def territory_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing territory codes by fuzzy matching names within an edit distance of one.

    A code is assigned only if the closest match is unique.
    """
    raw_names = checkpoint(
        read_input(spark, data_dir, "indicadores_raw")
        .filter(F.isnull("d1c") & F.isnotnull("d1n"))
        .groupBy(F.col("d1n").alias("raw_name"))
        .agg(F.count("*").alias("cell_count"))
        .withColumn("folded", normalize_name("raw_name"))
    )
    # Collapse duplicate names into one row with a count, so common names cannot fan out the join.
    register_names = checkpoint(
        read_input(spark, data_dir, "territories")
        .filter(F.isnotnull("territory_name"))
        .select(normalize_name("territory_name").alias("listed"), "territory_code")
        .groupBy("listed")
        .agg(F.count("*").alias("namesakes"), F.min("territory_code").alias("code"))
    )
    best_matches = (
        join_within_one_edit(
            raw_names.select("folded").distinct(), register_names.select("listed")
        )
        .join(register_names, "listed")
        .groupBy("folded", "distance")
        .agg(F.sum("namesakes").alias("matches"), F.min("code").alias("code"))
        .groupBy("folded")
        .agg(F.min(F.struct("distance", "matches", "code")).alias("closest"))
    )
    return raw_names.join(best_matches, "folded", "left").select(
        "raw_name",
        "cell_count",
        F.col("closest.distance").alias("edit_distance"),
        F.zeroifnull("closest.matches").alias("match_count"),
        F.when(F.col("closest.matches") == 1, F.col("closest.code")).alias(
            "territory_code"
        ),
    )


def territory_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find territory codes with multiple names in Silver, and the most frequent spelling of each.

    Gold tables show names without codes, so each variant appears there as a separate territory.
    """
    spelling_counts = (
        POPULATION.apply(read_input(spark, data_dir, "populacao_raw"))
        .filter(F.isnotnull("Cod_UF") & F.isnotnull("UF"))
        .groupBy("Cod_UF", "UF")
        .count()
    )
    most_frequent_name = F.min(F.struct(-F.col("count"), "UF"))["UF"]
    return (
        spelling_counts.groupBy("Cod_UF")
        .agg(
            F.count("*").alias("spelling_count"),
            most_frequent_name.alias("usual_name"),
            (F.sum("count") - F.max("count")).alias("deviating_rows"),
        )
        .filter(F.col("spelling_count") > 1)
        .join(read_register(spark, data_dir, "territory_name"), "Cod_UF", "left")
    )
