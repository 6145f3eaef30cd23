"""Jobs that version, validate, diff and roll back loads. Each load is a full dataset snapshot."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstrata.functions.cells import is_data_row
from popstrata.functions.numbers import parse_double, is_finite
from popstrata.operators.lookup import lookup_join
from popstrata.operators.merge import get_latest_per_key
from popstrata.plans.layers.silver import INDICATOR
from popstrata.plans.views import parse_indicator_cells
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Lake, repartition_for_write
from popstrata.workspace import measure

LOAD_ROWS = "silver/dataset_versions"
LOAD_INDEX = "silver/dataset_version_index"
DEFAULT_AS_OF = datetime(2025, 5, 10, tzinfo=timezone.utc)

_LOAD_KEY = ["dataset", "loaded_at"]
_CELL_KEY = ["Cod_UF", "Ano", "Cod_Variavel", "Cod_Categoria"]


class LoadHistory:
    """Versioned Silver storage, with one version per load of each dataset.

    Each version is written once to its own partition. An index with one row per version, including
    empty versions, is committed after the data. Reads resolve versions through the index, so a
    rollback only updates the index and moves no data.
    """

    def __init__(self, lake: Lake) -> None:
        self._rows = lake.table(LOAD_ROWS, partition_by="load")
        self._index = lake.table(LOAD_INDEX)

    def store(self, indicators: DataFrame) -> LoadHistory:
        """Add the loads in ``indicators`` that are not stored yet."""
        loads = indicators.select(*_LOAD_KEY).distinct()
        if self._index.current():
            loads = loads.join(self._index.read(), _LOAD_KEY, "anti")
        new_loads = measure(loads.withColumn("load", _load_partition_name()))
        if new_loads.row_count or not self._index.current():
            new_rows = INDICATOR.apply(
                lookup_join(indicators, new_loads, _LOAD_KEY, "inner"), keep=["load"]
            )
            self._rows.replace_partitions(
                repartition_for_write(new_rows, "load", new_loads.row_count)
            )
            self._index.append(new_loads.frame.withColumn("is_undone", F.lit(False)))
        return self

    def versions(self) -> DataFrame:
        """List all versions with their 0-based ``version_number``, ``later_versions`` and ``is_undone``."""
        dataset_window = Window.partitionBy("dataset")
        row_number = F.row_number().over(dataset_window.orderBy("loaded_at"))
        later_versions = (F.count("*").over(dataset_window) - row_number).cast("int")
        version_columns = {
            "version_number": row_number - 1,
            "later_versions": later_versions,
        }
        return self._index.read().withColumns(version_columns)

    def current(self) -> DataFrame:
        """Read each dataset's latest version that has not been rolled back."""
        return self._newest_where(~F.col("is_undone"))

    def as_of(self, moment: datetime) -> DataFrame:
        """Read each dataset's latest version loaded at or before ``moment``."""
        return self._newest_where(F.col("loaded_at") <= F.lit(moment))

    def version(self, dataset: str, version_number: int) -> DataFrame:
        """Read a specific version of a dataset, even if it was rolled back."""
        is_requested = (F.col("dataset") == dataset) & (
            F.col("version_number") == version_number
        )
        return self._newest_where(is_requested)

    def roll_back(self, catalog: DataFrame) -> LoadHistory:
        """Roll each dataset back to its latest version that passes the quality gate.

        If no version passes, all of the dataset's versions are rolled back.
        """
        counts = self._rows.read().groupBy("load").agg(*INDICATOR.gate.counts())
        gate_results = with_passed_flag(
            self._index.read().join(counts, "load", "left").fillna(0), catalog
        )
        last_passed_at = F.max(F.when(F.col("passed"), F.col("loaded_at")))
        is_retained = F.col("loaded_at") <= last_passed_at.over(
            Window.partitionBy("dataset")
        )
        is_undone = (~is_retained.eqNullSafe(True)).alias("is_undone")
        self._index.overwrite(gate_results.select(*_LOAD_KEY, "load", is_undone))
        return self

    def _newest_where(self, condition: Column) -> DataFrame:
        """Read each dataset's latest version matching ``condition``, joined to its index row."""
        latest = get_latest_per_key(
            self.versions().filter(condition), ["dataset"], ["loaded_at"]
        )
        selected_loads = measure(latest, listing="load")
        rows = self._rows.read(partitions=selected_loads.listed)
        return lookup_join(rows, selected_loads, ["load"], "inner").drop("load")


def _load_partition_name() -> Column:
    return F.concat_ws("@", F.url_encode("dataset"), F.unix_micros("loaded_at"))


def with_passed_flag(load_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``passed`` column by checking each load against its dataset's quality rule.

    Datasets missing from the catalog do not allow negative values.
    """
    passed = INDICATOR.gate.passes(F.col("allows_negative").eqNullSafe(True))
    with_rule = load_counts.join(catalog, "dataset", "left")
    return with_rule.select(*load_counts.columns, passed.alias("passed"))


def quality_gate_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on every load of every dataset and report the change in row count.

    Returns one row per load. Negative values fail a load unless the catalog allows them.
    Unparseable values are counted but do not fail it.
    """
    cells = read_input(spark, data_dir, "indicadores_raw").withColumnsRenamed(
        INDICATOR.renames
    )
    # Exclude headers in the counts rather than with a filter, so header-only loads are reported.
    is_data = is_data_row(F.col("v"))
    unreadable_count = F.count_if(is_data & F.isnull("Valor")).alias("unreadable_count")
    load_counts = (
        cells.withColumn("Valor", parse_double("v"))
        .groupBy(*_LOAD_KEY)
        .agg(*INDICATOR.gate.counts(among=is_data), unreadable_count)
    )
    previous_count = F.lag("row_count").over(
        Window.partitionBy("dataset").orderBy("loaded_at")
    )
    return with_passed_flag(
        load_counts.withColumn("row_change", F.col("row_count") - previous_count),
        read_input(spark, data_dir, "dataset_catalog"),
    )


def silver_time_travel(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    moment: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Store every load as a version, then read all datasets as of ``moment``.

    Returns the Silver rows of each version current at that time. Datasets first loaded later are
    omitted.
    """
    history = LoadHistory(Lake(spark, root)).store(
        read_input(spark, data_dir, "indicadores_raw")
    )
    return history.as_of(moment).select(
        "dataset", "version_number", "loaded_at", *_CELL_KEY, "Valor"
    )


def silver_rollback_to_good_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store every load as a version, then roll each dataset back to its latest passing load.

    ``versions_undone`` counts the later loads that were rolled back; they remain readable.
    Datasets with no passing load are omitted.
    """
    history = LoadHistory(Lake(spark, root)).store(
        read_input(spark, data_dir, "indicadores_raw")
    )
    restored = history.roll_back(
        read_input(spark, data_dir, "dataset_catalog")
    ).current()
    versions_undone = F.col("later_versions").alias("versions_undone")
    return restored.select(*_LOAD_KEY, versions_undone, *_CELL_KEY, "Valor")


def load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that each load inserted, deleted or updated relative to the previous load.

    Each row is emitted as the new value for its own load and the old value for the next, so a
    single aggregation compares all consecutive loads without a self-join.
    """
    indicators = read_input(spark, data_dir, "indicadores_raw")
    load_window = Window.partitionBy("dataset").orderBy("loaded_at")
    loads = (
        indicators.select(*_LOAD_KEY)
        .distinct()
        .withColumns(
            {
                "new_in": F.when(
                    F.row_number().over(load_window) > 1, F.col("loaded_at")
                ),
                "old_in": F.lead("loaded_at").over(load_window),
            }
        )
    )
    is_new = F.col("is_new")
    diff_sides = F.stack(F.lit(2), "new_in", F.lit(True), "old_in", F.lit(False))
    change_kind = (
        F.when(F.bool_and(is_new), "inserted")
        .when(~F.bool_or(is_new), "deleted")
        .otherwise("updated")
    )
    return (
        lookup_join(
            parse_indicator_cells(indicators.filter(is_data_row(F.col("v")))),
            loads,
            _LOAD_KEY,
            "inner",
        )
        .select("dataset", *_CELL_KEY, "Valor", diff_sides.alias("loaded_at", "is_new"))
        .filter(F.isnotnull("loaded_at"))
        .withColumn("Valor", F.when(is_finite(F.col("Valor")), F.col("Valor")))
        .groupBy(*_LOAD_KEY, *_CELL_KEY)
        .agg(
            change_kind.alias("change_kind"),
            F.max(F.when(~is_new, F.col("Valor"))).alias("old_value"),
            F.max(F.when(is_new, F.col("Valor"))).alias("new_value"),
        )
        .filter(
            (F.col("change_kind") != "updated")
            | ~F.col("old_value").eqNullSafe(F.col("new_value"))
        )
    )
