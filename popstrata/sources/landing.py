"""The landing zone: raw response bodies as UTF-8 text files, partitioned by ``run_date``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.sources.lake import Layout, Table

_LANDING_LAYOUT = Layout("text", partition_by="run_date")
_BYTE_ORDER_MARK = "\ufeff"


def land_bodies(responses: DataFrame, path: str) -> DataFrame:
    """Write one body per line, overwriting matching run dates, and return the full landing table.

    Files hold many bodies and are splittable. Line breaks are replaced with tabs: JSON allows both
    between tokens and neither inside a string, so validity is unchanged. A leading byte order mark
    is prefixed with a tab, because the reader would otherwise strip it from a file's first line.
    """
    body, tab = F.col("body"), F.lit("\t")
    line = F.when(body.startswith(_BYTE_ORDER_MARK), F.concat(tab, body)).otherwise(
        body
    )
    for line_break in "\r\n":
        line = F.replace(line, F.lit(line_break), tab)
    lines = responses.filter(F.isnotnull("body")).select(line.alias("body"), "run_date")
    return (
        Table(responses.sparkSession, path, _LANDING_LAYOUT)
        .replace_partitions(lines)
        .read()
    )


def read_landed_files(
    spark: SparkSession, path: str, *, body_per_file: bool = True
) -> DataFrame:
    """Read ``body`` and ``run_date`` from externally landed files, one body per file or line."""
    return spark.read.schema("body string, run_date date").text(
        path, wholetext=body_per_file
    )
