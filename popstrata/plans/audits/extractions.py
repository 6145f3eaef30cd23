"""Page completeness and schema drift checks for API extractions."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstrata.functions.cells import is_data_row
from popstrata.functions.payloads import (
    VARIANT_MAP_SCHEMA,
    VALUE_ONLY_SCHEMA,
    parse_json_objects,
)
from popstrata.operators.ordered import with_rank
from popstrata.sources.inputs import read_input
from popstrata.sources.responses import repartition_for_parsing
from popstrata.workspace import checkpoint

OUTCOMES = ("ok", "empty", "malformed", "http_error", "no_answer")


class MissingPagesError(RuntimeError):
    """Raised when one or more pages of an extraction have no usable response."""


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace each ``body`` with its ``object_count``, ``data_rows`` and one of ``OUTCOMES``."""
    outcome = (
        F.when(F.isnull("http_status") | F.isnull("body"), "no_answer")
        .when(F.col("http_status") != HTTPStatus.OK.value, "http_error")
        .when(F.isnull("object_count"), "malformed")
        .when(F.col("data_rows") == 0, "empty")
        .otherwise("ok")
    )
    count_cols = {
        "object_count": F.array_size("objects"),
        "data_rows": F.array_size(
            F.filter("objects", lambda cell: is_data_row(cell["V"]))
        ),
    }
    return (
        repartition_for_parsing(responses)
        .withColumn("objects", parse_json_objects("body", VALUE_ONLY_SCHEMA))
        .withColumns(count_cols)
        .withColumn("outcome", outcome)
        .drop("body", "objects")
    )


def require_all_pages(responses: DataFrame) -> None:
    """Raise :class:`MissingPagesError` unless each page of one extraction has an 'ok' response."""
    is_usable = F.bool_or(F.col("outcome") == "ok").alias("is_usable")
    pages = classify_responses(responses).groupBy("request_path").agg(is_usable)
    total, missing = pages.agg(F.count("*"), F.count_if(~F.col("is_usable"))).first()
    if missing:
        raise MissingPagesError(f"{missing} of {total} pages never came back usable")


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses, assign attempt numbers and flag pages with no usable response.

    Returns one row per response. ``needs_refetch`` is set on all a page's attempts if none is 'ok'.
    """
    # Checkpoint after dropping the bodies, so they are parsed once and only narrow rows are sorted.
    classified = checkpoint(
        classify_responses(read_input(spark, data_dir, "api_responses"))
    )
    attempts = with_rank(
        classified,
        ["run_date", "request_path"],
        {"fetched_at": F.asc, "response_id": F.asc},
        rank="attempt",
        totals={"good_answers": (F.col("outcome") == "ok").cast("int")},
    )
    return attempts.select(
        "response_id",
        "run_date",
        "request_path",
        F.col("attempt").cast("int"),
        "outcome",
        "object_count",
        "data_rows",
        (F.col("good_answers") == 0).alias("needs_refetch"),
    )


def payload_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count string, null, other and missing values per extraction and JSON key.

    No schema is assumed, so added keys, dropped keys and type changes show up here before they
    break a downstream layer. ``first_run_date`` is the first run in which the API returned the key.
    """
    # There are few distinct object schemas, so aggregating by schema first keeps the explode small.
    schema_counts = (
        repartition_for_parsing(read_input(spark, data_dir, "api_responses"))
        .select(
            "run_date",
            F.explode(parse_json_objects("body", VARIANT_MAP_SCHEMA)).alias("cell"),
        )
        .groupBy(
            "run_date",
            F.map_keys("cell").alias("keys"),
            F.transform(F.map_values("cell"), _json_kind).alias("kinds"),
        )
        .agg(F.count("*").alias("objects"))
    )
    position = F.col("place")
    # Empty objects are kept with a null key. Duplicate keys within an object are counted once.
    entries = schema_counts.select(
        "*", F.posexplode_outer("keys").alias("place", "json_key")
    ).filter((F.array_position("keys", F.col("json_key")) - 1).eqNullSafe(position))

    def count_objects_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("objects")).otherwise(0))

    kind_filters = {
        f"{kind}_count": F.get("kinds", position) == kind
        for kind in ("string", "null", "other")
    }
    key_counts = entries.groupBy("run_date", "json_key").agg(
        *[
            count_objects_if(is_kind).alias(name)
            for name, is_kind in kind_filters.items()
        ],
        F.sum("objects").alias("present"),
        count_objects_if(F.zeroifnull(position) == 0).alias("opened"),
    )
    # From here on there is only one row per extraction and JSON key.
    run_window = Window.partitionBy("run_date")
    return key_counts.select(
        "run_date",
        "json_key",
        F.row_number()
        .over(run_window.orderBy(F.asc_nulls_last("json_key")))
        .alias("ordinal"),
        *kind_filters,
        (F.sum("opened").over(run_window) - F.col("present")).alias("missing_count"),
        F.min("run_date").over(Window.partitionBy("json_key")).alias("first_run_date"),
    ).filter(F.isnotnull("json_key"))


def _json_kind(value: Column) -> Column:
    return (
        F.when(F.schema_of_variant(value) == "STRING", "string")
        .when(value.isNull() | F.is_variant_null(value), "null")
        .otherwise("other")
    )
