"""Tests that packed series hold the same values as a table with one row per key and year."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from popstrata.operators.series import (
    pack_max_by_decade,
    sum_packed,
    unpack,
    collect_series,
    explode_with_neighbours,
    with_value_as_of,
)
from tests.building import frame
from tests.comparing import assert_same_rows

KEYS = ["a1", "a2", "b1", ""]
YEARS = [0, 9, 1999, 2000, 2001, 2009, 2010, 2045, 9999]


@pytest.fixture(scope="module")
def points():
    rng = Random(2)
    values = [None, 0.0, 1.5, 4.0, 9.0]
    random_points = [tuple(map(rng.choice, (KEYS, YEARS, values))) for _ in range(50)]
    return [
        *random_points,
        ("only nulls", 2000, None),
        ("a1", 2025, None),
        ("once", 2003, 2.0),
    ]


@pytest.fixture(scope="module")
def packed(spark, points):
    return pack_max_by_decade(
        frame(spark, points, "key string, year int, x double"), ["key"], "x"
    )


@pytest.fixture(scope="module")
def series(points):
    """Map each key to its (year, maximum value) pairs in ascending year order."""
    max_values = defaultdict(dict)
    for key, year, value in sorted(point for point in points if point[2] is not None):
        max_values[key][year] = value
    return {key: list(by_year.items()) for key, by_year in max_values.items()}


def test_unpack_returns_max_value_per_year(packed, series):
    expected = [
        (key, *point) for key, key_points in series.items() for point in key_points
    ]
    assert_same_rows(unpack(packed, {"values": "x"}), expected)


def test_packed_sums_can_be_reaggregated(packed, series):
    by_year = defaultdict(list)
    for key_points in series.values():
        for year, value in key_points:
            by_year[year].append(value)
    by_letter = sum_packed(
        packed.withColumn("letter", F.substring("key", 1, 1)), ["letter"]
    )
    totals = unpack(sum_packed(by_letter, []), {"counts": "count", "values": "sum"})
    assert_same_rows(
        totals, [(year, len(values), sum(values)) for year, values in by_year.items()]
    )


def test_neighbours_are_found_across_empty_decades(packed, series):
    expected = []
    for key, key_points in series.items():
        padded = [(None, None), *key_points, (None, None)]
        expected += [
            (key, *p, *padded[i], *padded[i + 2]) for i, p in enumerate(key_points)
        ]
    assert_same_rows(
        explode_with_neighbours(collect_series(packed, ["key"]), "x"), expected
    )


def test_as_of_lookup_returns_latest_value_at_or_before_year(spark, packed, series):
    def lookup_as_of(key, year):
        return max(
            (p for p in series.get(key, []) if p[0] <= year), default=(None, None)
        )

    queries = list(
        product([*KEYS, "once", "only nulls", "unknown"], [0, 2000, 2002, 2003, 2030])
    )
    queries_df = frame(spark, queries, "key string, year int")
    joined_df = queries_df.join(collect_series(packed, ["key"]), "key", "left")
    result = with_value_as_of(joined_df, since="since", value="x")
    assert_same_rows(result, [(*query, *lookup_as_of(*query)) for query in queries])
