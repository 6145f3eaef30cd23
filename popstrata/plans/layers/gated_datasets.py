"""Run each dataset through Silver, the quality gate and Gold to publish its latest passing load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstrata.operators.lookup import lookup_join
from popstrata.operators.merge import get_latest_per_key
from popstrata.plans.history.loads import quality_gate_per_load, with_passed_flag
from popstrata.plans.layers.datasets import DatasetTables, compute_gold_measures
from popstrata.plans.layers.silver import INDICATOR
from popstrata.plans.views import filter_by_loads, read_enabled_datasets
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Lake
from popstrata.workspace import checkpoint, measure

GATED = "gated_datasets"
FAILED_LOADS = "audit/failed_loads"

_FAILURE_COLUMNS = ["dataset", "loaded_at", "null_count", "negative_count"]

_log = logging.getLogger(__name__)


def medallion_many_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish Gold tables from each enabled dataset's latest passing load and return their union.

    The measures match ``gold_many_tables``. ``is_stale`` indicates that a later load failed. Such
    datasets are logged and recorded in audit/failed_loads without blocking the others. A dataset
    with no passing load keeps its existing tables.
    """
    lake = Lake(spark, root)
    catalog = read_input(spark, data_dir, "dataset_catalog")
    enabled_datasets = read_enabled_datasets(spark, data_dir)
    is_stale = F.col("loaded_at") < F.max("loaded_at").over(
        Window.partitionBy("dataset")
    )
    loads = quality_gate_per_load(spark, data_dir).filter(
        F.col("dataset").isin(enabled_datasets)
    )
    loads = checkpoint(loads.withColumn("is_stale", is_stale))
    passed_loads = loads.filter("passed").select("dataset", "loaded_at", "is_stale")
    selected_loads = measure(
        get_latest_per_key(passed_loads, ["dataset"], ["loaded_at"]), listing="dataset"
    )

    bronze = filter_by_loads(
        read_input(spark, data_dir, "indicadores_raw"), selected_loads.frame
    )
    silver_tables, gold_tables = (
        DatasetTables(lake, layer, GATED) for layer in ("silver", "gold")
    )
    silver = silver_tables.replace(
        INDICATOR.apply(bronze, keep=_FAILURE_COLUMNS[:2]), selected_loads.listed
    )
    stored_counts = silver.groupBy(*_FAILURE_COLUMNS[:2]).agg(*INDICATOR.gate.counts())
    silver_failures = measure(
        with_passed_flag(stored_counts, catalog).filter("not passed"), listing="dataset"
    )
    failed_loads = loads.filter("not passed and not is_stale").select(*_FAILURE_COLUMNS)
    _report(lake, failed_loads.union(silver_failures.frame.select(*_FAILURE_COLUMNS)))

    valid_datasets = [
        dataset
        for dataset in selected_loads.listed
        if dataset not in silver_failures.listed
    ]
    measures = compute_gold_measures(silver_tables.read(*valid_datasets))
    gold = lookup_join(measures, selected_loads, ["dataset"]).select(
        *passed_loads.columns, *measures.columns[1:]
    )
    gold_tables.replace(gold, valid_datasets)
    return gold_tables.read(*enabled_datasets).drop("gold_table")


def _report(lake: Lake, failures: DataFrame) -> None:
    """Write ``failures`` to the audit table and log them. There are at most two per dataset."""
    for failure in lake.table(FAILED_LOADS).overwrite(failures).read().collect():
        _log.warning(
            "%s loaded at %s has %d null keys and %d negative values", *failure
        )
