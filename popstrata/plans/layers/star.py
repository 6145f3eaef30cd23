"""Star schema for reporting tools: one fact table and two dimensions.

Dimension rows are never deleted and their surrogate keys never change, so saved reports stay valid
across runs. Dimensions are published before facts to preserve referential integrity for readers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrata.functions.cells import is_year, extract_state_code
from popstrata.functions.numbers import is_finite
from popstrata.operators.lookup import lookup_join
from popstrata.operators.ordered import with_global_row_number
from popstrata.plans.layers.silver import INDICATOR
from popstrata.plans.views import read_enabled_datasets, read_latest_load, read_register
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Lake, Table
from popstrata.workspace import MeasuredCheckpoint, checkpoint, measure, side_by_side

FACTS = "gold/fact_indicators"
TERRITORIES = "gold/dim_territory"
MEASURES = "gold/dim_measure"

_MEASURE_KEY = ["dataset", "Cod_Variavel", "Cod_Categoria"]
_LABEL_COLUMNS = ["Variavel", "Categoria", "Unidade_Medida"]
_PLACE_NAME_COLUMNS = ["territory_name", "state_name", "region_name"]


def update_dimension(
    table: Table, members: DataFrame, natural: Sequence[str], key: str
) -> MeasuredCheckpoint:
    """Upsert ``members`` into a dimension, with a stable surrogate ``key`` per ``natural`` key.

    Existing members keep their key and have their attributes overwritten (SCD Type 1). Rows missing
    from ``members`` are retained unchanged.
    """
    members = checkpoint(members)
    sort_order = dict.fromkeys(natural, F.asc)
    if table.current() is None:
        return measure(
            table.overwrite(
                with_global_row_number(members, sort_order, position=key)
            ).read()
        )
    existing = table.read()
    key_lookup = measure(existing.select(*natural, key))
    max_key = existing.agg(F.zeroifnull(F.max(key))).first()[0]
    inserts = with_global_row_number(
        lookup_join(members, key_lookup, natural, "anti"), sort_order, position=key
    )
    merged = (
        inserts.withColumn(key, F.col(key) + max_key)
        .unionByName(lookup_join(members, key_lookup, natural, "inner"))
        .unionByName(lookup_join(existing, members.select(*natural), natural, "anti"))
    )
    return measure(table.overwrite(merged).read())


def gold_star_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the enabled datasets as a star schema and return the facts joined to the dimensions.

    Returns one row per measure, territory and year, with the maximum finite value in the latest
    load. Each measure uses its most frequent labels. Surrogate keys never change once assigned.
    """
    lake = Lake(spark, root)
    bronze = read_latest_load(spark, data_dir, *read_enabled_datasets(spark, data_dir))
    indicators = INDICATOR.apply(bronze, keep=["dataset"]).filter(
        F.isnotnull("Cod_UF") & is_year("Ano") & is_finite(F.col("Valor"))
    )
    updates = [
        (
            lake.table(MEASURES),
            _build_measure_dimension(indicators),
            _MEASURE_KEY,
            "measure_key",
        ),
        (
            lake.table(TERRITORIES),
            _build_territory_dimension(indicators, data_dir),
            ["Cod_UF"],
            "territory_key",
        ),
    ]
    measures, territories = side_by_side(
        spark, [partial(update_dimension, *args) for args in updates]
    )

    keyed = lookup_join(
        lookup_join(indicators.drop(*_LABEL_COLUMNS), measures, _MEASURE_KEY),
        territories,
        ["Cod_UF"],
    )
    facts = keyed.groupBy("measure_key", "territory_key", "Ano").agg(
        F.max("Valor").alias("Valor")
    )
    stored_facts = lake.table(FACTS).overwrite(facts).read()
    return lookup_join(
        lookup_join(stored_facts, measures, ["measure_key"]),
        territories,
        ["territory_key"],
    ).select(
        *_MEASURE_KEY,
        "Cod_UF",
        "Ano",
        "Valor",
        "measure_key",
        *_LABEL_COLUMNS,
        "territory_key",
        *_PLACE_NAME_COLUMNS,
    )


def _build_measure_dimension(indicators: DataFrame) -> DataFrame:
    def most_frequent_label(column: str) -> Column:
        sort_key = F.when(F.col("kind") == column, F.struct(-F.col("uses"), "label"))
        return F.min(F.when(F.isnotnull("label"), sort_key))["label"].alias(column)

    return (
        indicators.groupBy(*_MEASURE_KEY, *_LABEL_COLUMNS)
        .count()
        .unpivot([*_MEASURE_KEY, "count"], _LABEL_COLUMNS, "kind", "label")
        .groupBy(*_MEASURE_KEY, "kind", "label")
        .agg(F.sum("count").alias("uses"))
        .groupBy(*_MEASURE_KEY)
        .agg(*map(most_frequent_label, _LABEL_COLUMNS))
    )


def _build_territory_dimension(indicators: DataFrame, data_dir: str) -> DataFrame:
    spark = indicators.sparkSession
    states = read_input(spark, data_dir, "federal_units")
    return (
        indicators.select("Cod_UF")
        .distinct()
        .join(read_register(spark, data_dir, "territory_name"), "Cod_UF", "left")
        .join(states, extract_state_code("Cod_UF") == F.col("state_code"), "left")
        .select("Cod_UF", *_PLACE_NAME_COLUMNS)
    )
