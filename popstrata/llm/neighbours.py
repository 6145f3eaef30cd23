"""Approximate maximum inner product search (MIPS) using shifted Hilbert curves.

Rows and queries are sorted together along each curve with a range shuffle. Each query scans a
window of rows on both sides of its position. Candidates from all curves are then merged and ranked
by exact inner product.

The required window size depends on the data, so it is calibrated: a sample of queries is solved by
brute force, and the window is made just wide enough to find their true neighbours. Clustered
vectors get narrow windows. For unstructured vectors the window grows with the table, which
increases runtime but preserves recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popstrata.llm.batches import coalesce_batches
from popstrata.llm.hilbert import HilbertCurve
from popstrata.operators.lookup import lookup_join
from popstrata.operators.ordered import with_running_sums
from popstrata.workspace import measure, shuffle_partitions, spill

_HITS_SCHEMA = "query bigint, vec_id bigint, score double"
# Maximum number of rows, and of queries, that a task compares at a time.
_TILE = 4096
_QUERIES_AT_ONCE = 256
_HITS_PER_BATCH = 2_000_000
# Rounding in a matrix product varies by position. Candidates within this tolerance of the top-k
# cutoff, relative to the vector norms, are all rescored in a fixed summation order.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CurveIndex:
    """An index of rows and distinct query vectors by their position on each curve."""

    # ``query_id`` and ``vector`` of each query.
    queries: DataFrame
    # ``point``, ``vector`` and ``vec_id``, which is null for query vectors.
    points: DataFrame
    # Position of each point on each ``curve``, as ``rows_before`` and ``queries_before``.
    places: DataFrame
    k: int

    def window_for(self, recall: float, sample_size: int) -> int:
        """Return the number of rows to scan on each side to reach ``recall`` on sampled queries."""
        sample = self.points.filter("vec_id is null").orderBy(F.xxhash64("vector"))
        sample, top_k = sample.limit(sample_size).toArrow(), self.k + 1
        if not len(sample):
            return top_k

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_args = sample["point"].to_numpy(), _to_matrix(sample)
            hits = (
                _search_top_k(*query_args, b["vec_id"].to_numpy(), _to_matrix(b), top_k)
                for b in batches
            )
            return _merge_partition_hits(hits, top_k)

        rows = self.points.filter("vec_id is not null")
        exact_hits = _top_k_hits(
            rows.mapInArrow(search_brute_force, _HITS_SCHEMA), top_k
        ).select("query", "vec_id")
        query_positions = self.places.select(
            F.col("point").alias("query"), "curve", "rows_before"
        )
        # Both broadcasts are bounded by the sample size: one row per query, neighbour and curve.
        pairs = query_positions.join(
            F.broadcast(exact_hits), "query"
        ).withColumnRenamed("rows_before", "place")
        gaps = (
            self.places.join(F.broadcast(pairs), ["vec_id", "curve"])
            .groupBy("query", "vec_id")
            .agg(F.min(F.abs(F.col("rows_before") - F.col("place"))).alias("gap"))
        )
        gaps_to_cover = np.sort(gaps.toArrow()["gap"])[
            : math.ceil(recall * len(sample) * top_k)
        ]
        return int(gaps_to_cover.max(initial=top_k))

    def search(self, window: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the top hits in ``window``."""
        top_k = self.k + 1
        num_partitions = shuffle_partitions(self.points.sparkSession)
        position = F.col("rows_before")
        group_keys = ["curve", "tile", "batch"]
        tiles = F.sequence(
            _tile_id(F.greatest(position - window, F.lit(0))),
            _tile_id(position + window),
        )
        probe_cols = {
            "batch": _tile_id(F.col("queries_before")),
            "tile": F.explode(tiles),
        }
        indexed_points = self.places.join(
            self.points.select("point", "vector"), "point"
        )
        probes = (
            indexed_points.filter("vec_id is null")
            .withColumns(probe_cols)
            .drop("vec_id")
        )
        # Tiles probed by many queries are replicated, once per query batch.
        groups = (
            self.places.filter("vec_id is null")
            .withColumns(probe_cols)
            .select(*group_keys)
            .distinct()
        )
        rows = indexed_points.filter("vec_id is not null").withColumn(
            "tile", _tile_id(position)
        )
        rows = rows.join(spill(groups), ["curve", "tile"])

        def search_tile(queries: pa.Table, tile: pa.Table) -> pa.Table:
            queries = queries.sort_by("rows_before")
            tile = tile.sort_by("rows_before")
            positions = tile["rows_before"].to_numpy()
            ids = tile["vec_id"].to_numpy()
            hit_batches = []
            vectors = _to_matrix(tile)
            for start in range(0, len(queries) if len(tile) else 0, _QUERIES_AT_ONCE):
                query_batch = queries.slice(start, _QUERIES_AT_ONCE)
                query_pos = query_batch["rows_before"].to_numpy()
                span = slice(
                    *np.searchsorted(
                        positions, [query_pos[0] - window, query_pos[-1] + window + 1]
                    )
                )
                in_window = np.abs(positions[span] - query_pos[:, None]) <= window
                query_args = query_batch["point"].to_numpy(), _to_matrix(query_batch)
                hit_batches.append(
                    _search_top_k(
                        *query_args, ids[span], vectors[span], top_k, in_window
                    )
                )
            return pa.Table.from_batches(hit_batches, _hits_arrow_schema())

        hits = (
            _realias_columns(probes.repartition(num_partitions, *group_keys))
            .groupBy(*group_keys)
            .cogroup(
                _realias_columns(rows.repartition(num_partitions, *group_keys)).groupBy(
                    *group_keys
                )
            )
            .applyInArrow(search_tile, _HITS_SCHEMA)
            .mapInArrow(
                lambda batches: _merge_partition_hits(batches, top_k), _HITS_SCHEMA
            )
        )
        ranked = F.array_sort(F.collect_set(F.struct("rank", "vec_id", "score")))
        top_hits = (
            _top_k_hits(hits, top_k)
            .groupBy(F.col("query").alias("point"))
            .agg(ranked.alias("hits"))
        )
        hits_by_vector = top_hits.join(self.points, "point").select("vector", "hits")
        non_self_hits = F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id"))
        return (
            lookup_join(self.queries, hits_by_vector, ["vector"], "inner")
            .select("query_id", F.posexplode(F.slice(non_self_hits, 1, self.k)))
            .select(
                "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
            )
        )


def build_index(
    rows: DataFrame, queries: DataFrame, k: int, num_curves: int = 8, axes: int = 8
) -> CurveIndex:
    """Index ``rows`` and ``queries`` on ``num_curves`` Hilbert curves of ``axes`` dimensions."""
    rows = _select_valid_vectors(rows)
    queries = _select_valid_vectors(queries)
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    dimensions, max_norm = (
        rows.select("vector", F.sqrt(squared_norm).alias("length"))
        .union(queries.select("vector", F.lit(0.0)))
        .agg(F.max(F.size("vector")), F.max("length"))
        .first()
    )
    dimensions, max_norm = dimensions or 1, max_norm or 1.0
    padded = F.concat(
        "vector", F.array_repeat(F.lit(0.0), dimensions - F.size("vector"))
    )
    queries = queries.select(
        F.col("vec_id").alias("query_id"), padded.alias("vector")
    ).distinct()

    # Ties are broken by smallest id, so only the first k + 1 duplicates of a vector can be hits.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = spill(
        rows.withColumn("vector", padded)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .select("vec_id", "vector")
        .distinct()
        .unionByName(queries.select("vector").distinct(), allowMissingColumns=True)
        .withColumn("point", F.monotonically_increasing_id())
    )

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves = [
            HilbertCurve.random(dimensions + 1, axes, seed)
            for seed in range(num_curves)
        ]
        for batch in batches:
            unit_vectors = _project_to_unit_sphere(
                _to_matrix(batch), np.asarray(batch["vec_id"].is_null()), max_norm
            )
            for curve_id, curve in enumerate(curves):
                keyed = batch.drop_columns("vector").append_column(
                    "key", curve.keys(unit_vectors)
                )
                yield keyed.append_column("curve", np.full(len(batch), curve_id))

    is_row = F.col("vec_id").isNotNull().cast("int")
    keyed = points.mapInArrow(
        compute_keys, "vec_id bigint, point bigint, key binary, curve bigint"
    )
    keyed = measure(
        keyed.withColumns({"rows": is_row, "queries": 1 - is_row}), store=spill
    )
    order = {"key": F.asc, "vec_id": F.asc}
    positions = with_running_sums(
        keyed.frame, ["curve"], order, ["rows", "queries"], keyed.row_count
    )
    positions = spill(
        positions.select("point", "vec_id", "curve", "rows_before", "queries_before")
    )
    return CurveIndex(queries, points, positions, k)


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    sample_size: int = 200,
) -> DataFrame:
    """Find the approximate ``k`` nearest rows for each query.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank``, ``vec_id``
    and ``score``, and a query never matches its own id. The score is the double-precision inner
    product, with ties broken by smallest id. The search window is calibrated to reach ``recall`` on
    ``sample_size`` queries.

    Rows with a null id are ignored, as are vectors that are null, zero or have a null or non-finite
    component. Duplicate rows count once, and shorter vectors are zero-padded to match the longest.
    """
    index = build_index(rows, queries, k)
    return index.search(index.window_for(recall, sample_size))


def _select_valid_vectors(table: DataFrame) -> DataFrame:
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return table.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _tile_id(position: Column) -> Column:
    return F.floor(position / _TILE)


def _realias_columns(frame: DataFrame) -> DataFrame:
    """Re-alias columns so ``frame`` can be cogrouped with a DataFrame that shares its lineage."""
    return frame.toDF(*frame.columns)


def _top_k_hits(hits: DataFrame, top_k: int) -> DataFrame:
    """Return each query's ``top_k`` hits with their ``rank``. Duplicate hits are not removed."""
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= top_k
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(rows)["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), len(values) // max(len(rows), 1))


def _project_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    """Map to unit vectors with one extra dimension, reducing MIPS to nearest-neighbour search.

    See Bachrach et al., "Speeding up the Xbox recommender system using a Euclidean transformation
    for inner-product spaces", 2014.
    """
    norms = np.where(is_query, np.linalg.norm(vectors, axis=1), max_norm)
    scaled = np.nan_to_num(vectors / norms[:, None])
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))])


def _hits_arrow_schema() -> pa.Schema:
    return pa.schema({"query": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


def _search_top_k(
    query_point_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    top_k: int,
    in_window: np.ndarray | bool = True,
) -> pa.RecordBatch:
    """Return each query's ``top_k`` hits among the vectors in its window, including ties."""
    if not len(ids):
        return pa.RecordBatch.from_pylist([], _hits_arrow_schema())
    products = np.where(in_window, queries @ vectors.T, -np.inf)
    cutoff_idx = max(len(ids) - top_k, 0)
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    threshold = np.partition(products, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance
    query_idx, row_idx = np.nonzero((products >= threshold[:, None]) & in_window)
    scores = np.zeros(len(query_idx))
    for query_coords, row_coords in zip(queries.T, vectors.T, strict=True):
        scores += query_coords[query_idx] * row_coords[row_idx]
    return pa.record_batch(
        [query_point_ids[query_idx], ids[row_idx], scores], _hits_arrow_schema()
    )


def _merge_partition_hits(
    hits: Iterator[pa.RecordBatch], top_k: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition's hits and prune them to each query's best before the shuffle."""
    for table in coalesce_batches(hits, len, _HITS_PER_BATCH):
        order = [
            ("query", "ascending"),
            ("score", "descending"),
            ("vec_id", "ascending"),
        ]
        table = (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([])
            .sort_by(order)
        )
        queries = table["query"].to_numpy()
        ranks = np.arange(len(queries)) - np.searchsorted(queries, queries)
        yield from table.filter(ranks < top_k).to_batches()
