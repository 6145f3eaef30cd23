"""Parse API responses into rows, in parallel on the executors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popstrata.functions.payloads import parse_json_objects

# A cell's JSON keys: code and name of its territory, period, variable, unit and level, plus its value.
CELL_KEYS = ("D1C", "D1N", "D2C", "D2N", "D3C", "D3N", "MC", "MN", "NC", "NN", "V")
# Spark's default minimum file split size.
_MIN_TASK_BYTES = 4 << 20


def parse_payload_rows(
    responses: DataFrame,
    passthrough_cols: Sequence[str] = (),
    keys: Sequence[str] = CELL_KEYS,
) -> DataFrame:
    """Explode each valid ``body`` into one row per JSON object. Invalid bodies yield no rows.

    Each row has the response's ``passthrough_cols``, the object's 1-based ``ordinal``, a string
    column for each of ``keys``, and an ``other_keys`` map that preserves new API fields without
    a schema change. Values are not trimmed, cast or filtered.
    """
    cell = F.col("_cell")
    explode_expr = F.posexplode(parse_json_objects("body")).alias("_index", "_cell")
    exploded_df = repartition_for_parsing(responses).select(
        *passthrough_cols, explode_expr
    )
    return exploded_df.select(
        *passthrough_cols,
        (F.col("_index") + 1).alias("ordinal"),
        *[cell[key].alias(key) for key in keys],
        F.map_filter(cell, lambda key, _: ~key.isin(*keys)).alias("other_keys"),
    )


def repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition across all cores if the source table is too small to yield one task per core.

    JSON compresses so well that Spark would do all the parsing in a few tasks. Larger tables
    already have enough partitions and are not shuffled.
    """
    if responses.isStreaming:
        return responses
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    source_relation = responses._jdf.queryExecution().analyzed().collectLeaves().head()
    is_small = source_relation.stats().sizeInBytes() < parallelism * _MIN_TASK_BYTES
    return responses.repartition(parallelism) if is_small else responses


def list_run_dates(responses: DataFrame) -> list[date]:
    """Return the distinct extraction run dates, oldest first."""
    return responses.agg(F.sort_array(F.collect_set("run_date"))).first()[0]


def latest_run_date(responses: DataFrame) -> date | None:
    """Return the latest extraction run date, or None if there are no responses."""
    return responses.agg(F.max("run_date")).first()[0]


def filter_by_run_date(responses: DataFrame, run_date: date | None) -> DataFrame:
    """Return the responses from one extraction run. The filter is pushed down to the scan."""
    return responses.filter(F.col("run_date") == F.lit(run_date))
