"""Data profiling for raw cells: column statistics, values lost in casting, and duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstrata.functions.cells import classify_value
from popstrata.functions.numbers import parse_double, is_finite, percent
from popstrata.operators.lookup import lookup_join
from popstrata.plans.layers.silver import POPULATION
from popstrata.plans.views import filter_latest_load
from popstrata.sources.inputs import read_input

# Raw column groups: territory; category; value; period, variable, unit and level.
_RELATED_COLUMNS = (
    ("d1c", "d1n"),
    ("d4c", "d4n"),
    ("v",),
    ("d2c", "d2n", "d3c", "d3n", "mc", "mn", "nc", "nn"),
)


def profile_columns(
    df: DataFrame, group_col: str, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute exact counts, maximum length and mode of string columns per ``group_col``.

    Each of the ``column_sets``, such as a code and its label, is pre-aggregated before unpivoting.
    Each column is scanned once, and a value is shuffled once per task regardless of its frequency.
    """
    value, frequency = F.col("value"), F.col("count")
    set_counts = [df.groupBy(group_col, *columns).count() for columns in column_sets]
    unpivoted = [
        counts.unpivot([group_col, "count"], None, "column_name", "value")
        for counts in set_counts
    ]
    value_counts = (
        reduce(DataFrame.unionByName, unpivoted)
        .groupBy(group_col, "column_name", "value")
        .agg(F.sum(frequency).alias("count"))
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return value_counts.groupBy(group_col, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of every dataset, to validate a dataset before it is enabled.

    Returns one row per dataset and column across all loads, with null, blank and distinct counts,
    maximum length and most frequent value. All statistics are exact.
    """
    indicators = read_input(spark, data_dir, "indicadores_raw")
    return profile_columns(indicators, "dataset", _RELATED_COLUMNS)


def value_marker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's numeric values, and the markers and malformed values that cast to null.

    Returns one row per dataset and ``value_kind`` across all loads, with its territory count.
    """
    kind_counts = (
        read_input(spark, data_dir, "indicadores_raw")
        .groupBy("dataset", classify_value("v").alias("value_kind"))
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("d1c").alias("territory_count"),
        )
    )
    total_cells = F.sum("cell_count").over(Window.partitionBy("dataset"))
    return kind_counts.withColumn("cell_pct", percent("cell_count", total_cells))


def leading_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dataset's leading digits to Benford's law to detect fabricated or capped values.

    Counts that span several orders of magnitude follow the law; percentages may not.
    """
    digit, digits = F.col("digit"), range(1, 10)
    digit_counts = F.array(*[F.count_if(digit == str(d)) for d in digits])
    is_finite_nonzero = is_finite(F.log10(F.abs(parse_double("v"))))
    return (
        filter_latest_load(read_input(spark, data_dir, "indicadores_raw"))
        .filter(is_finite_nonzero)
        .withColumn("digit", F.regexp_extract("v", "[1-9]", 0))
        .groupBy("dataset")
        .agg(digit_counts.alias("counts"), F.count("*").alias("cells"))
        .select("dataset", "cells", F.posexplode("counts").alias("digit", "cell_count"))
        .withColumn("digit", digit + 1)
        .select(
            "dataset",
            digit,
            "cell_count",
            percent("cell_count", "cells").alias("observed_pct"),
            (100 * F.log10(1 + 1 / digit)).alias("expected_pct"),
        )
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in Silver, which would be double-counted in Gold totals.

    Duplicates are rare, so the first pass shuffles only key hashes. Only rows with a duplicate
    hash are then parsed and compared in full.
    """
    key_cols = ["Cod_UF", "Ano", "Cod_Variavel"]
    silver = POPULATION.apply(read_input(spark, data_dir, "populacao_raw")).dropna(
        subset=key_cols
    )
    hashed = silver.withColumn("key_hash", F.xxhash64(*key_cols))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(F.col("count") > 1).select("key_hash")
    )
    finite_value = F.when(is_finite(F.col("Populacao")), F.col("Populacao"))
    return (
        lookup_join(hashed, duplicate_hashes, ["key_hash"], "semi")
        .groupBy(*key_cols, finite_value.alias("number"))
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("number").alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn("is_conflict", F.col("distinct_values") > 1)
    )
