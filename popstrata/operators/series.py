"""Yearly time series packed into one row per decade.

With one row per key and year, repeated keys dominate shuffle and checkpoint size. A *packed*
DataFrame instead has one row per key and ``decade``, with a ten-element ``values`` array that has
nulls for missing years. Data is joined, aggregated and stored in this form, and unpacked last.

Years are integers from 0 to 9999, which bounds the length of each series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_YEARS_PER_DECADE = 10


def pack_max_by_decade(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Pack the maximum ``value`` per key and ``year`` into decade arrays.

    Uses ten simple max aggregates, so partial aggregation emits one row per key and decade from
    each task, however often the key repeats.
    """
    year_offset = F.col("_slot")
    max_values = [
        F.max(F.when(year_offset == i, F.col(value))) for i in range(_YEARS_PER_DECADE)
    ]
    return (
        df.withColumn("_slot", F.col("year") % _YEARS_PER_DECADE)
        .groupBy(*keys, (F.col("year") - year_offset).alias("decade"))
        .agg(F.array(*max_values).alias("values"))
    )


def sum_packed(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``values`` by ``keys`` and year. ``counts`` holds the number of values in each sum.

    The result can be rolled up again by coarser keys.
    """
    sums = [F.sum(F.col("values")[i]) for i in range(_YEARS_PER_DECADE)]
    if "counts" in packed_df.columns:
        counts = [F.sum(F.col("counts")[i]) for i in range(_YEARS_PER_DECADE)]
    else:
        counts = [F.count(F.col("values")[i]) for i in range(_YEARS_PER_DECADE)]
    return packed_df.groupBy(*keys, "decade").agg(
        F.array(*counts).alias("counts"), F.array(*sums).alias("values")
    )


def unpack(packed_df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Explode to one row per ``year`` with a value. ``aliases`` maps arrays to output columns."""
    other_cols = [
        name for name in packed_df.columns if name not in ("decade", *aliases)
    ]
    year_offset = F.col("_slot")
    elements = [
        F.col(array_col)[year_offset].alias(name) for array_col, name in aliases.items()
    ]
    return (
        packed_df.select("*", F.posexplode_outer("values").alias("_slot", "_value"))
        .filter(F.isnotnull("_value"))
        .select(*other_cols, (F.col("decade") + year_offset).alias("year"), *elements)
    )


def collect_series(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's non-null points into ``years`` and ``values`` arrays, oldest first."""
    decade, values = F.col("decade"), F.col("values")
    years = F.transform(
        values, lambda value, offset: F.when(value.isNotNull(), decade + offset)
    )
    segment = F.struct(
        F.array_compact(years).alias("years"), F.array_compact(values).alias("values")
    )
    # A key's few decades are in different partitions, so partial aggregation would not help.
    return (
        packed_df.repartition(*keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(segment)).alias("parts"))
        .select(
            *keys,
            *[F.flatten(f"parts.{name}").alias(name) for name in ("years", "values")],
        )
    )


def explode_with_neighbours(
    series_df: DataFrame, value: str, **extra_offsets: int
) -> DataFrame:
    """Explode :func:`collect_series` output into ``year`` and ``value`` rows, without a sort.

    ``previous_year``, ``previous_value``, ``next_year`` and ``next_value`` hold the adjacent
    points, and are null at the ends of the series. ``extra_offsets`` adds more lag or lead columns
    by prefix, e.g. ``earlier=-2``.
    """
    index = F.col("_place")
    neighbour_cols = [
        F.get(f"{field}s", index + offset).alias(f"{prefix}_{field}")
        for prefix, offset in {"previous": -1, "next": 1, **extra_offsets}.items()
        for field in ("year", "value")
    ]
    keys = series_df.drop("years", "values").columns
    exploded_df = series_df.select("*", F.posexplode("values").alias("_place", value))
    return exploded_df.select(
        *keys, F.get("years", index).alias("year"), value, *neighbour_cols
    )


def with_value_as_of(df: DataFrame, *, since: str, value: str) -> DataFrame:
    """Replace each row's series arrays with the latest point in or before the row's ``year``.

    ``since`` and ``value`` name the output year and value columns. Both are null if there is no
    such point.
    """
    year = F.col("year")
    match_position = F.array_position("years", year).cast("int")
    earlier_count = F.array_size(
        F.filter("years", lambda series_year: series_year < year)
    )
    index = F.when(match_position > 0, match_position).otherwise(earlier_count) - 1
    as_of_cols = {since: F.get("years", "_place"), value: F.get("values", "_place")}
    return (
        df.withColumn("_place", index)
        .withColumns(as_of_cols)
        .drop("_place", "years", "values")
    )
