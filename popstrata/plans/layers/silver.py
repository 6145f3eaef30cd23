"""Silver layer: drop Bronze header rows, rename columns and cast the measure to a numeric type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import is_data_row
from popstrata.functions.numbers import parse_double
from popstrata.operators.quality import ACCEPTED, QualityGate
from popstrata.sources.inputs import input_fingerprint, read_input
from popstrata.sources.lake import Labels, Lake, Table
from popstrata.workspace import side_by_side

SILVER = "silver/populacao_silver"
QUARANTINE = "silver/populacao_quarantine"


@dataclass(frozen=True)
class SilverSpec:
    """Column renames and measure name for a Bronze-to-Silver transformation."""

    renames: Mapping[str, str]
    measure: str

    @property
    def columns(self) -> list[str]:
        """The table's columns, in output order."""
        return [*self.renames.values(), self.measure]

    @property
    def gate(self) -> QualityGate:
        """The quality gate the table must pass before Gold is built from it."""
        return QualityGate(keys=("UF", "Ano"), measure=self.measure)

    def apply(self, bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Drop headers and null values, rename columns, and cast the measure (null if unparseable)."""
        renamed_columns = [
            F.col(source).alias(target) for source, target in self.renames.items()
        ]
        data_rows = bronze.filter(is_data_row(F.col("v")))
        return data_rows.select(
            *keep, *renamed_columns, parse_double("v").alias(self.measure)
        )


# API column codes mapped to Silver column names, in output order.
_SUBJECT_RENAMES = {
    "d1c": "Cod_UF",
    "d1n": "UF",
    "d2n": "Ano",
    "d3c": "Cod_Variavel",
    "d3n": "Variavel",
}
_CATEGORY_RENAMES = {"d4c": "Cod_Categoria", "d4n": "Categoria"}
_UNIT_AND_LEVEL_RENAMES = {
    "mc": "Cod_Unidade_Medida",
    "mn": "Unidade_Medida",
    "nc": "Cod_Nivel_Territorial",
    "nn": "Nivel_Territorial",
}

POPULATION = SilverSpec(_SUBJECT_RENAMES | _UNIT_AND_LEVEL_RENAMES, measure="Populacao")
INDICATOR = SilverSpec(
    _SUBJECT_RENAMES | _CATEGORY_RENAMES | _UNIT_AND_LEVEL_RENAMES, measure="Valor"
)


def write_silver(lake: Lake, bronze: DataFrame, labels: Labels | None = None) -> Table:
    """Overwrite the Silver table with the cleaned rows of ``bronze``."""
    return lake.table(SILVER).overwrite(POPULATION.apply(bronze), labels=labels)


def read_silver(lake: Lake) -> DataFrame:
    """Read the published columns of the stored Silver table."""
    return lake.table(SILVER).read().select(*POPULATION.columns)


def write_quarantined(lake: Lake, bronze: DataFrame, labels: Labels) -> None:
    """Overwrite Silver with the valid rows of ``bronze`` and the quarantine table with the rest."""
    accepted, rejected = split_quarantine(bronze)
    labels = {**labels, "quarantine": QUARANTINE}
    side_by_side(
        lake.spark,
        [
            lambda: lake.table(SILVER).overwrite(accepted, labels=labels),
            lambda: lake.table(QUARANTINE).overwrite(rejected, labels=labels),
        ],
    )


def ensure_lake_with_silver(
    spark: SparkSession, data_dir: str | None, root: str | None
) -> Lake:
    """Return the lake at ``root``, reusing its stored Silver table where possible.

    Silver is built from the Bronze input in ``data_dir`` only if it is missing or its source
    fingerprint is stale. Quarantine is reapplied if the previous version used it.
    """
    lake = Lake(spark, root)
    version = lake.table(SILVER).current()
    if data_dir is None or (version and "source" not in version.labels):
        return lake
    bronze, labels = _read_bronze_with_fingerprint(spark, data_dir)
    if version is None or version.labels["source"] != labels["source"]:
        was_quarantined = version and "quarantine" in version.labels
        (write_quarantined if was_quarantined else write_silver)(lake, bronze, labels)
    return lake


def _read_bronze_with_fingerprint(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Labels]:
    labels = {"source": input_fingerprint(spark, data_dir, "populacao_raw")}
    return read_input(spark, data_dir, "populacao_raw"), labels


def split_quarantine(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transform Bronze into accepted Silver rows and rejected rows with a ``verdict``.

    Both keep ``raw_value`` so values can be traced to the source. Supports streaming DataFrames.
    """
    silver = POPULATION.apply(
        bronze.withColumn("raw_value", F.col("v")), keep=["raw_value"]
    )
    checked = silver.select(*POPULATION.columns, "raw_value", POPULATION.gate.verdict())
    is_accepted = F.col("verdict") == ACCEPTED
    return checked.filter(is_accepted).drop("verdict"), checked.filter(~is_accepted)


def union_with_verdicts(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Union the two outputs of :func:`split_quarantine`, with a ``verdict`` on every row."""
    return accepted.withColumn("verdict", F.lit(ACCEPTED)).unionByName(quarantined)


def silver_transform(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the Silver table from Bronze.

    Returns every non-header row that has a value, including duplicates. ``Populacao`` is null where
    the source value is a placeholder or malformed text.
    """
    return write_silver(
        Lake(spark, root), *_read_bronze_with_fingerprint(spark, data_dir)
    ).read()


def quality_gate(
    spark: SparkSession, data_dir: str | None, root: str | None = None
) -> DataFrame:
    """Count null keys and negative populations in stored Silver, and report whether it passes.

    Always returns one row, whether or not the table ``passed``; a failure raises an error only
    within a pipeline run. Silver is built first only if it is missing or stale.
    """
    return POPULATION.gate.report(
        read_silver(ensure_lake_with_silver(spark, data_dir, root))
    )


def silver_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine invalid rows with their rejection reason instead of failing the pipeline.

    Returns the union of the Silver and quarantine tables, including ``raw_value`` and ``verdict``.
    """
    lake = Lake(spark, root)
    silver = lake.table(SILVER)
    quarantine = lake.table(QUARANTINE)
    write_quarantined(lake, *_read_bronze_with_fingerprint(spark, data_dir))
    POPULATION.gate.check(silver.read()).enforce()
    combined = union_with_verdicts(silver.read(), quarantine.read())
    return combined.select("Cod_UF", "UF", "Ano", "raw_value", "Populacao", "verdict")
