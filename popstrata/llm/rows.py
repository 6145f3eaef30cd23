"""Apply keep/drop decisions to document rows, preserving all of their columns.

The join key is the document id plus a text hash, so rows still match when ids are null or
duplicated. Only rejected or duplicate keys are joined, so texts are not shuffled as long as that
set is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstrata.operators.lookup import lookup_join
from popstrata.workspace import measure

ROW_KEY = ("doc_id", "text_hash")


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash() -> Column:
    """Return the text hash used in ``ROW_KEY`` to distinguish rows with the same id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def wrap_in_struct(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct, avoiding name collisions with ``extra_cols``."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def drop_rejected(
    docs: DataFrame, rejected: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``ROW_KEY`` and ``extra_keys``."""
    join_keys = [*ROW_KEY, *extra_keys]
    rows = wrap_in_struct(docs, "doc_id", text_hash(), *extra_keys)
    return lookup_join(
        rows, rejected.select(*join_keys).distinct(), join_keys, "anti"
    ).select("row.*")


def filter_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the ``docs`` marked as ``kept``, deduplicated by id and text.

    ``decisions`` must have ``ROW_KEY`` and ``kept`` for each row of ``docs``.
    """
    rejected_or_duplicate = measure(
        decisions.groupBy(*ROW_KEY)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
        .filter(~F.col("kept") | (F.col("repeats") > 1)),
        flag=F.col("kept"),
    )
    rows = wrap_in_struct(docs, "doc_id", text_hash())
    result = lookup_join(rows, rejected_or_duplicate, ROW_KEY, "anti")
    if rejected_or_duplicate.flagged_count:
        duplicate_keys = rejected_or_duplicate.narrowed(
            rejected_or_duplicate.frame.filter("kept")
        )
        result = result.union(
            lookup_join(rows, duplicate_keys, ROW_KEY, "semi").dropDuplicates(
                list(ROW_KEY)
            )
        )
    return result.select("row.*")
