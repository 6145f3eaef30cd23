"""The curves are Hilbert curves, and the search finds what brute force finds."""

from __future__ import annotations

import math
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from popstrata.llm import neighbours
from popstrata.llm.hilbert import hilbert_keys
from popstrata.llm.jobs import embedding_neighbours
from popstrata.llm.neighbours import build_index, nearest_neighbours
from popstrata.llm.tables import SCHEMAS
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import with_clashing_columns, write_table


def make_embeddings(spark, vectors):
    rows = enumerate(np.asarray(vectors, np.float32).tolist())
    return with_clashing_columns(frame(spark, rows, SCHEMAS["embeddings"])).repartition(
        3
    )


def brute_force_neighbours(vectors, k, every):
    vectors = np.asarray(vectors, np.float32).astype(float)
    for query in range(0, len(vectors), every):
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        best = [
            row for row in np.argsort(-scores, kind="stable").tolist() if row != query
        ]
        yield from (
            (query, rank, row, scores[row]) for rank, row in enumerate(best[:k], 1)
        )


def recall(found, wanted):
    """The share of the wanted rows that were found, with exactly their score."""
    hits, answers = (
        {(q, row, float(s)) for q, _, row, s in side} for side in (found, wanted)
    )
    assert len(hits) == len(answers)
    return len(hits & answers) / len(answers)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
    )


def test_clustered_vectors_are_found_in_narrow_windows(spark):
    generator = np.random.default_rng(1)
    vectors = np.repeat(generator.normal(size=(200, 32)), 30, axis=0)
    vectors += 0.1 * generator.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = make_embeddings(spark, vectors)
    index = build_index(rows, rows.filter(F.col("vec_id") % 10 == 0), k=10)
    window = index.window_for(0.97, sample_size=100)
    assert window < 60
    assert (
        recall(
            collect_rows(index.search(window)),
            brute_force_neighbours(vectors, 10, every=10),
        )
        > 0.9
    )


def test_unstructured_vectors_of_any_length_and_a_hot_one_are_found_too(
    spark, as_if_large
):
    generator = np.random.default_rng(2)
    vectors = generator.normal(size=(2_400, 24)) * generator.lognormal(
        0, 0.5, (2_400, 1)
    )
    vectors[::3] = 3 * vectors[0]
    rows = make_embeddings(spark, vectors)
    with patch.multiple(neighbours, _TILE=100, _QUERIES_AT_ONCE=16):
        found = nearest_neighbours(
            rows, rows.filter(F.col("vec_id") % 5 == 0), 10, sample_size=80
        )
    assert (
        recall(collect_rows(found), brute_force_neighbours(vectors, 10, every=5)) > 0.9
    )


def test_ties_go_to_the_smaller_id(spark):
    vectors = np.random.default_rng(3).integers(1, 3, size=(300, 3))
    rows = make_embeddings(spark, vectors)
    found = build_index(rows, rows.filter(F.col("vec_id") % 7 == 0), k=5).search(
        window=300
    )
    assert_same_rows(found, brute_force_neighbours(vectors, 5, every=7))


def test_unusable_vectors_take_no_part_and_few_rows_are_all_returned(spark, tmp_path):
    unusable = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [(20 * n, vector) for n, vector in enumerate(unusable, 2)] + [
        (None, [9.0, 9.0])
    ]
    rows += [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [-3.0]), (20, [0.5, 0.25])]
    found = embedding_neighbours(
        spark, write_table(spark, tmp_path, "embeddings", rows)
    )
    assert found.dtypes[1] == ("rank", "int")
    assert_same_rows(
        found, [(0, 1, 20, 1.0), (0, 2, 1, -3.0), (20, 1, 0, 1.0), (20, 2, 1, -1.5)]
    )
