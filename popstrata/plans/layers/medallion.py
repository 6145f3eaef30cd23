"""End-to-end medallion pipeline jobs that report on the tables they write."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from popstrata.functions.numbers import parse_double
from popstrata.plans.layers.bronze import BRONZE
from popstrata.plans.layers.gold import SHARE
from popstrata.plans.layers.pipeline import (
    RUN_TABLES,
    QualityGateFailedError,
    MedallionRun,
    resume_medallion,
    run_medallion,
)
from popstrata.plans.layers.publishing import union_gold_tables
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Lake
from popstrata.sources.responses import (
    latest_run_date,
    filter_by_run_date,
    list_run_dates,
)
from popstrata.workspace import empty_dataframe

RUN_LOG = "audit/medallion_runs"

_STACKED_GOLD_SCHEMA = (
    "gold_table string, Ano string, UF string, Populacao double, gold_figure double"
)
_RUN_LOG_SCHEMA = (
    "run_date date, bronze_rows bigint, silver_rows bigint, null_count bigint,"
    " negative_count bigint, outcome string, gold_run_date date, gold_share_rows bigint,"
    " gold_population double"
)


def medallion_full_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run all stages on the latest extraction and return the union of the Gold tables.

    ``gold_table`` is a row's source table, and ``gold_figure`` is its rank, percentage or difference
    from the mean. The result is empty if the quality gate fails; any other failure raises
    StageFailedError.
    """
    lake = Lake(spark, root)
    try:
        run_medallion(lake, read_input(spark, data_dir, "api_responses"))
    except QualityGateFailedError:
        return empty_dataframe(spark, StructType.fromDDL(_STACKED_GOLD_SCHEMA))
    return union_gold_tables(lake).drop("group_figure")


def medallion_halt_on_bad_extraction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process all extractions, oldest first, logging quality metrics and Gold state after each.

    A corrupt extraction fails the quality gate, so readers still see the last valid Gold tables.
    """
    lake = Lake(spark, root)
    responses = read_input(spark, data_dir, "api_responses")
    run_log = empty_dataframe(spark, StructType.fromDDL(_RUN_LOG_SCHEMA))
    for run_date in list_run_dates(responses):
        run = (
            MedallionRun.start(lake, run_date)
            .ingest(filter_by_run_date(responses, run_date))
            .refine()
        )
        with suppress(QualityGateFailedError):
            run.publish()
        # Old table versions remain readable, so all entries can be evaluated lazily at the end.
        run_log = run_log.unionByName(
            _build_run_log_entry(run), allowMissingColumns=True
        )
    return lake.table(RUN_LOG).overwrite(run_log).read()


def _build_run_log_entry(run: MedallionRun) -> DataFrame:
    """Build the log row for a run that reached the gate, omitting Gold columns until Gold exists."""
    run_columns = {
        "run_date": F.lit(run.labels["run_date"]).cast("date"),
        "silver_rows": F.lit(run.quality.row_count).cast("long"),
        "null_count": F.lit(run.quality.null_count).cast("long"),
        "negative_count": F.lit(run.quality.negative_count).cast("long"),
        "outcome": F.lit("published" if run.quality.passed else "halted"),
    }
    bronze_count = run.lake.table(BRONZE).read().agg(F.count("*").alias("bronze_rows"))
    share_table = run.lake.table(SHARE.location)
    if share_table.current() is None:
        return bronze_count.withColumns(run_columns)
    gold_stats = share_table.read().agg(
        F.lit(share_table.version().labels.get("run_date"))
        .cast("date")
        .alias("gold_run_date"),
        F.count("*").alias("gold_share_rows"),
        F.sum("Populacao").alias("gold_population"),
    )
    return gold_stats.withColumns({**run_columns, "bronze_rows": bronze_count.scalar()})


def medallion_restart_after_stop(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stop a run after Silver, resume it from the stored layers, and summarise each table by year.

    Returns one row per stored table and year. ``attempt`` is 1 for tables written before the stop
    and 2 for the rest.
    """
    lake = Lake(spark, root)
    responses = read_input(spark, data_dir, "api_responses")
    run_date = latest_run_date(responses)
    MedallionRun.start(lake, run_date).ingest(
        filter_by_run_date(responses, run_date)
    ).refine()
    with suppress(QualityGateFailedError):
        resume_medallion(lake)
    return summarise_layers(lake)


def summarise_layers(lake: Lake) -> DataFrame:
    """Return the row count, total population and attempt per table and year for the latest run."""
    run = MedallionRun.resume(lake)
    table_dfs = []
    for name, location in RUN_TABLES.items():
        attempt = run.finished_in(location)
        if attempt is None:
            continue
        df = lake.table(location).read()
        if location == BRONZE:
            df = df.withColumns({"Ano": F.col("D2N"), "Populacao": parse_double("V")})
        metadata_columns = [
            F.lit(name).alias("table_name"),
            F.lit(attempt).alias("attempt"),
        ]
        table_dfs.append(df.select(*metadata_columns, "Ano", "Populacao"))
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", "Ano")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("Populacao").alias("population_sum"),
            F.max("attempt").alias("attempt"),
        )
    )
