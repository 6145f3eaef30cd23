"""Storage for estimates and corrections, designed so that a batch's cost scales with its size.

The estimates are written once. The latest revisions are appended to a separate table and applied
at read time (merge-on-read). Both tables are partitioned by year, with files sorted by territory
code and split into small Parquet pages, so point lookups read only a few pages.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstrata.operators.lookup import lookup_join
from popstrata.operators.merge import get_latest_per_key
from popstrata.plans.views import ESTIMATE_KEY, read_estimates
from popstrata.sources.inputs import input_fingerprint
from popstrata.sources.lake import Lake, Layout, Table
from popstrata.workspace import measure

ESTIMATES = "silver/populacao_estimates"
RECENCY_COLUMNS = ["published_at", "revision_id"]

_KEYED_LAYOUT = Layout(
    "parquet", {"parquet.page.row.count.limit": "1000"}, partition_by="Ano"
)
_CORRECTION_SCHEMA = (
    "Cod_UF string, Ano string, UF string, Populacao double, revision_id bigint,"
    " published_at timestamp"
)
# Maximum number of codes in a pushed-down filter. Larger batches scan whole year partitions.
_MAX_PUSHDOWN_CODES = 256
# After this many appends, a year partition is compacted to drop superseded corrections.
_APPENDS_BEFORE_COMPACTION = 32


class SourceChangedError(RuntimeError):
    """Raised when the stored estimates no longer match the input."""


def keyed_table(lake: Lake, name: str) -> Table:
    """Return a table keyed by territory and year. Use :func:`cluster_by_key` before writing."""
    return Table(lake.spark, lake.path(name), _KEYED_LAYOUT)


def cluster_by_key(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Range-partition and sort rows so each file and page covers a contiguous range of codes."""
    return rows.repartitionByRange(
        "Ano", "Cod_UF", *extra_columns
    ).sortWithinPartitions("Ano", "Cod_UF")


class LookupBatch:
    """A materialized batch of rows whose territory and year keys can be looked up in a table."""

    def __init__(self, rows: DataFrame) -> None:
        self.measured = measure(rows, listing="Ano")
        self.rows, self.years = self.measured.frame, self.measured.listed
        self.keys = self.measured.narrowed(self.rows.select(*ESTIMATE_KEY))

    def fetch(self, table: Table) -> DataFrame:
        """Return the rows of a :func:`keyed_table` that match this batch's keys."""
        candidates = table.read(partitions=self.years).filter(self._names_code)
        return lookup_join(candidates, self.keys, ESTIMATE_KEY, "semi")

    @cached_property
    def _names_code(self) -> Column:
        if not 0 < self.measured.row_count <= _MAX_PUSHDOWN_CODES:
            return F.lit(True)
        return _is_any_of(
            sorted({code for (code,) in self.rows.select("Cod_UF").collect()})
        )


class EstimateStore:
    """The lake's uncorrected estimates, labelled with the fingerprint of their input."""

    def __init__(self, lake: Lake) -> None:
        self.table = keyed_table(lake, ESTIMATES)

    def replace(self, data_dir: str) -> EstimateStore:
        """Overwrite the table with the estimates from the population cells in ``data_dir``."""
        spark = self.table.spark
        labels = {"source": input_fingerprint(spark, data_dir, "populacao_raw")}
        self.table.overwrite(
            cluster_by_key(read_estimates(spark, data_dir)), labels=labels
        )
        return self

    def ensure(self, data_dir: str) -> EstimateStore:
        """Write the estimates if missing; raise :class:`SourceChangedError` if they have changed.

        The user must decide whether previously merged corrections still apply to new estimates.
        """
        spark = self.table.spark
        stored = self.table.current()
        if stored is None:
            return self.replace(data_dir)
        if stored.labels.get("source") != input_fingerprint(
            spark, data_dir, "populacao_raw"
        ):
            if _compute_checksum(self.table.read()) != _compute_checksum(
                read_estimates(spark, data_dir)
            ):
                raise SourceChangedError(
                    f"the estimates in {data_dir} are new; rebase the lake on them"
                )
        return self


class CorrectionStore:
    """The latest revision per territory and year. Deletes are tombstones with null ``Populacao``.

    Recording revisions is idempotent, and the result does not depend on how they are batched.
    """

    def __init__(self, lake: Lake, name: str) -> None:
        self.table = keyed_table(lake, name).ensure(_CORRECTION_SCHEMA)

    def record(self, incoming: LookupBatch) -> LookupBatch:
        """Append and return the ``incoming`` revisions that are newer than the stored ones.

        Expects only the latest revision per key. The result's ``beaten`` column holds the
        superseded revision, if any.
        """
        stored = get_latest_per_key(
            incoming.fetch(self.table), ESTIMATE_KEY, RECENCY_COLUMNS
        )
        previous = F.struct(
            F.struct(*RECENCY_COLUMNS).alias("recency"), "Populacao"
        ).alias("beaten")
        is_newer = F.isnull("beaten") | (
            F.struct(*RECENCY_COLUMNS) > F.col("beaten.recency")
        )
        joined = lookup_join(
            incoming.rows, stored.select(*ESTIMATE_KEY, previous), ESTIMATE_KEY
        )
        new_revisions = LookupBatch(joined.filter(is_newer))
        if new_revisions.years:
            self.table.append(cluster_by_key(new_revisions.rows.drop("beaten")))
            self._fold(new_revisions.years)
        return new_revisions

    def winners(self, years: Collection[str] | None = None) -> DataFrame:
        """Return the latest revision per key, optionally restricted to ``years``."""
        return get_latest_per_key(
            self.table.read(partitions=years), ESTIMATE_KEY, RECENCY_COLUMNS
        )

    def applied_to(
        self, estimates: EstimateStore, years: Collection[str] | None = None
    ) -> DataFrame:
        """Return the estimates with corrections applied, optionally restricted to ``years``."""
        original = estimates.table.read(partitions=years)
        if not self.table.folders(years):
            return original
        latest = measure(self.winners(years).select(*original.columns))
        unchanged = lookup_join(original, latest, ESTIMATE_KEY, "anti")
        return unchanged.union(latest.frame.filter(F.isnotnull("Populacao")))

    def _fold(self, years: Collection[str]) -> None:
        years_to_compact = [
            y
            for y in years
            if len(self.table.folders([y])) > _APPENDS_BEFORE_COMPACTION
        ]
        if years_to_compact:
            self.table.replace_partitions(
                cluster_by_key(self.winners(years_to_compact))
            )


def _is_any_of(codes: Sequence[str]) -> Column:
    """Build a balanced OR tree of equalities; an IN list pushes only its min and max to Parquet."""
    if len(codes) == 1:
        return F.col("Cod_UF") == codes[0]
    return _is_any_of(codes[: len(codes) // 2]) | _is_any_of(codes[len(codes) // 2 :])


def _compute_checksum(estimates: DataFrame) -> int | None:
    return estimates.agg(F.bit_xor(F.xxhash64(*ESTIMATE_KEY, "Populacao"))).first()[0]
