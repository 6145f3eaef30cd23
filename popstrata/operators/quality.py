"""Data quality checks for null keys and negative measures."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstrata.functions.numbers import is_finite

ACCEPTED = "accepted"


class QualityError(ValueError):
    """Raised when a table fails its data quality checks."""


@dataclass(frozen=True)
class QualityReport:
    """Data quality results for one table."""

    row_count: int
    null_count: int
    negative_count: int
    passed: bool

    def enforce(self) -> None:
        """Raise :class:`QualityError` with the counts if the checks failed."""
        if not self.passed:
            raise QualityError(
                f"of {self.row_count} rows, {self.null_count} have a null key"
                f" and {self.negative_count} a negative value"
            )


@dataclass(frozen=True)
class QualityGate:
    """Data quality rules for one type of table. Set ``min_rows`` to also detect an empty source."""

    keys: tuple[str, ...]
    measure: str
    min_rows: int = 0

    def has_null_key(self) -> Column:
        """Return whether any key column is null. Empty strings are valid keys."""
        return reduce(operator.or_, map(F.isnull, self.keys))

    def is_negative(self) -> Column:
        """Return whether the measure is below zero. False for NaN and -0.0."""
        return F.col(self.measure) < 0

    def counts(self, among: Column | bool = True) -> list[Column]:
        """Build single-pass aggregates for ``row_count``, ``null_count`` and ``negative_count``."""
        return [
            F.count_if(F.lit(among)).alias("row_count"),
            F.count_if(self.has_null_key() & among).alias("null_count"),
            F.count_if(self.is_negative() & among).alias("negative_count"),
        ]

    def passes(self, allow_negative: Column | bool = False) -> Column:
        """Return whether all checks pass, based on the columns from :meth:`counts`."""
        return (
            (F.col("row_count") >= self.min_rows)
            & (F.col("null_count") == 0)
            & ((F.col("negative_count") == 0) | allow_negative)
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return a single row with the counts and ``passed``, even for empty input."""
        return df.agg(*self.counts()).withColumn("passed", self.passes())

    def check(self, df: DataFrame) -> QualityReport:
        """Run :meth:`report` and collect the result as a :class:`QualityReport`."""
        return QualityReport(**self.report(df).first().asDict())

    def verdict(self) -> Column:
        """Return a row's quarantine reason ('null_key', 'no_number', 'negative') or 'accepted'."""
        has_finite_measure = F.coalesce(is_finite(F.col(self.measure)), F.lit(False))
        return (
            F.when(self.has_null_key(), "null_key")
            .when(~has_finite_measure, "no_number")
            .when(self.is_negative(), "negative")
            .otherwise(ACCEPTED)
            .alias("verdict")
        )
