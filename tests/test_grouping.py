"""Tests that lookups, aggregates, ranks and merges match plain windows or joins and avoid skew."""

from __future__ import annotations

import math
from itertools import groupby
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from popstrata.operators import ordered
from popstrata.operators.groups import (
    top_k_candidates,
    top_k_per_group,
    with_gap_to_mean,
    with_share_of_total,
)
from popstrata.operators.lookup import (
    BROADCAST_BYTES_CONF,
    HOT_KEY_ROWS_CONF,
    lookup_join,
)
from popstrata.operators.merge import get_latest_per_key
from popstrata.operators.ordered import (
    sort_with_salting,
    build_state_periods,
    with_global_row_number,
    with_rank,
    with_running_sums,
)
from popstrata.workspace import measure
from tests.building import (
    frame,
    max_partition_rows,
    inject_task_failure,
    get_physical_plan,
    settings,
)
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "id int, team string, score double"


@pytest.fixture(scope="module")
def scores(spark):
    """Team scores with a heavily tied hot key, a null key, small groups and edge-case groups."""
    rng = Random(3)
    teams = ["hot"] * 150 + [None] * 30 + [f"t{rng.randrange(25)}" for _ in range(100)]
    pairs = [
        (t, rng.choice([None, 7.0, 7.0, float(rng.randint(-9, 60))])) for t in teams
    ]
    pairs += [("nulls", None)] * 15 + [("zero", 1.0), ("zero", -1.0)]
    pairs += [
        ("odd", score) for score in (math.nan, math.nan, math.inf, 0.0, -0.0, None)
    ]
    rng.shuffle(pairs)
    return frame(spark, [(row_id, *pair) for row_id, pair in enumerate(pairs)], SCHEMA)


@pytest.fixture(scope="module")
def copies(spark):
    """A skewed DataFrame of 4,000 rows in four partitions, 75% of which are identical."""
    score = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(-1).alias("score")
    return spark.range(4_000, numPartitions=4).select(F.lit("hot").alias("team"), score)


@pytest.fixture(params=[("1", "5"), ("13", "5"), ("13", "100000")])
def any_slicing(request, spark):
    """Run the test with skewed groups split into a few slices, many slices, or left unsplit."""
    partitions, threshold = request.param
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": partitions, HOT_KEY_ROWS_CONF: threshold},
    ):
        with patch.object(ordered, "_SIGHTINGS", 5):
            yield


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_null_safe_join(spark, scores, at_any_size, how):
    dim_df = frame(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("t1", 4)], "team string, tag int"
    )
    joined_df = scores.join(
        dim_df, scores["team"].eqNullSafe(dim_df["team"]), how
    ).drop(dim_df["team"])
    assert_same_rows(
        lookup_join(scores, dim_df, ["team"], how), collect_rows(joined_df)
    )


def test_lookup_broadcasts_by_measured_size_not_estimate(spark, scores):
    def get_join_plan(padding):
        dim_df = spark.range(10).select(
            F.col("id").cast("string").alias("team"), padding.alias("p")
        )
        return get_physical_plan(lookup_join(scores, dim_df, ["team"]))

    with settings(spark, {BROADCAST_BYTES_CONF: "10000"}):
        assert "BroadcastHashJoin" in get_join_plan(F.lit("short"))
        assert "Broadcast" not in get_join_plan(F.repeat(F.lit("x"), 5_000))
        assert "Broadcast" not in get_join_plan(F.array_repeat(F.lit(0.0), 500))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_uses_sort_merge_only_for_oversized_partitions(
    spark, copies, as_if_large, how
):
    measured = measure(spark.range(-1, 2_000).toDF("score"))
    expected = collect_rows(
        copies.join(measured.frame, "score", how).select(*copies.columns)
    )
    for size_ratio, strategy in [(2, "ShuffledHashJoin"), (100, "SortMergeJoin")]:
        with settings(
            spark, {BROADCAST_BYTES_CONF: str(measured.size_bytes // size_ratio)}
        ):
            joined_df = lookup_join(copies, measured, ["score"], how)
        assert strategy in get_physical_plan(joined_df)
        assert_same_rows(joined_df, expected)


def test_lookup_distributes_hot_key_across_partitions(spark, copies, as_if_large):
    joined_df = lookup_join(
        copies, spark.range(-1, 4_000).toDF("score"), ["score"], "inner"
    )
    assert joined_df.count() == 4_000
    assert max_partition_rows(joined_df) < 3_000


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_in_place_lookup_matches_plain_join(spark, scores, at_any_size, how):
    dim_df = frame(
        spark, [("hot", 1), ("hot", 2), ("t1", 3), ("new", 4)], "team string, tag int"
    )
    joined_df = lookup_join(
        scores, dim_df.repartition("team"), ["team"], how, in_place=True
    )
    assert_same_rows(joined_df, collect_rows(scores.join(dim_df, "team", how)))


def test_in_place_lookup_uses_sort_merge_only_for_oversized_partitions(spark, copies):
    dim_df = spark.range(50_000).toDF("score").repartition("score")
    for limit, strategy in [
        ("100000000", "ShuffledHashJoin"),
        ("100000", "SortMergeJoin"),
    ]:
        with settings(spark, {BROADCAST_BYTES_CONF: limit}):
            plan = get_physical_plan(
                lookup_join(copies, dim_df, ["score"], in_place=True)
            )
        assert strategy in plan and plan.count("Exchange") == 2


def test_in_place_lookup_keeps_hot_key_distributed(spark, copies, as_if_large):
    dim_df = spark.range(-1, 4_000).select(F.col("id").cast("int").alias("score"))
    joined_df = lookup_join(
        copies, dim_df.repartition("score"), ["score"], "inner", in_place=True
    )
    assert joined_df.count() == 4_000
    assert max_partition_rows(joined_df) < 3_000


def test_share_of_total_matches_window_function(scores, at_any_size):
    total = F.sum("score").over(Window.partitionBy("team"))
    expected_df = scores.select(
        "*", total, F.round(F.try_divide("score", total) * 100, 2)
    )
    shares_df = with_share_of_total(
        scores, ["team"], "score", total="total", share="share"
    )
    assert_same_rows(shares_df, collect_rows(expected_df))


def test_gap_to_mean_matches_window_function(scores, at_any_size):
    mean = F.round(F.avg("score").over(Window.partitionBy("team")), 2)
    expected_df = scores.select("*", mean, F.round(F.col("score") - mean, 2))
    gaps_df = with_gap_to_mean(scores, ["team"], "score", mean="mean", gap="gap")
    assert_same_rows(gaps_df, collect_rows(expected_df))


def test_gap_to_mean_uses_rounded_mean(spark):
    df = frame(spark, [(1, "a", 0.0), (2, "a", 0.25)], SCHEMA)
    gaps_df = with_gap_to_mean(df, ["team"], "score", mean="mean", gap="gap")
    assert_same_rows(gaps_df.select("mean", "gap"), [(0.13, -0.13), (0.13, 0.12)])


@pytest.mark.parametrize("k", [1, 3, 10, 100])
def test_top_k_matches_rank_filter(scores, at_any_size, k):
    rank = F.rank().over(Window.partitionBy("team").orderBy(F.desc("score")))
    expected_df = scores.withColumn("rank", rank).filter(F.col("rank") <= k)
    assert_same_rows(
        top_k_per_group(scores, ["team"], "score", k, rank="rank"),
        collect_rows(expected_df),
    )


def test_top_k_candidates_prunes_rows_with_low_cardinality_values(spark):
    df = spark.range(20_000).select(
        F.lit("all").alias("team"), (F.col("id") < 200).alias("big")
    )
    assert top_k_candidates(df, ["team"], "big", 10).count() == 200


@pytest.mark.parametrize("direction", [F.asc, F.desc, F.asc_nulls_last])
def test_rank_and_totals_match_window_functions(scores, any_slicing, direction):
    window = Window.partitionBy("team")
    rank = F.rank().over(window.orderBy(direction("score")))
    totals = {"ids": F.col("id")}
    ranked_df = with_rank(
        scores, ["team"], {"score": direction}, rank="rank", totals=totals
    )
    assert_same_rows(
        ranked_df, collect_rows(scores.select("*", rank, F.sum("id").over(window)))
    )


def test_ranks_are_correct_after_task_retry(scores):
    rank = F.rank().over(Window.partitionBy("team").orderBy("score"))
    ranked_df = with_rank(
        inject_task_failure(scores), ["team"], {"score": F.asc}, rank="rank"
    )
    assert_same_rows(ranked_df, collect_rows(scores.select("*", rank)))


def test_running_sums_match_window_functions(scores, any_slicing):
    window = Window.partitionBy("team")
    prior_sum = F.sum("id").over(window.orderBy("id")) - F.col("id")
    sums_df = with_running_sums(scores, ["team"], {"id": F.asc}, ["id"])
    assert_same_rows(
        sums_df, collect_rows(scores.select("*", prior_sum, F.sum("id").over(window)))
    )


def test_state_periods_match_python_reference(spark, any_slicing):
    rng = Random(5)
    histories = {
        "hot": [1.0] * 60
        + [rng.choice([None, 1.0, 2.0]) for _ in range(40)]
        + [None] * 40,
        **{f"t{n}": rng.choices([None, 1.0], k=n) for n in range(1, 8)},
    }
    events, expected = [], []
    for team, states in histories.items():
        team_events = [(time, team, state) for time, state in enumerate(states)]
        changes = [
            next(run) for _, run in groupby(team_events, key=lambda event: event[2])
        ]
        end_times = [change[0] for change in changes[1:]] + [None]
        expected += [
            (*change, end) for change, end in zip(changes, end_times, strict=True)
        ]
        events += team_events
    rng.shuffle(events)
    periods_df = build_state_periods(
        frame(spark, events, SCHEMA),
        ["team"],
        {"id": F.asc},
        state="score",
        start="id",
        end="end",
    )
    assert_same_rows(periods_df, expected)


def test_global_row_number_follows_sort_order(scores, as_if_large):
    result_df = with_global_row_number(
        scores, {"score": F.desc, "id": F.asc}, position="position"
    )
    sorted_ids = [row.id for row in scores.orderBy(F.desc("score"), "id").collect()]
    assert [(row.position, row.id) for row in result_df.collect()] == list(
        enumerate(sorted_ids, 1)
    )


def test_rank_and_sort_distribute_skewed_group_across_partitions(copies, as_if_large):
    order = {"score": F.desc}
    assert max_partition_rows(with_rank(copies, ["team"], order, rank="rank")) < 2_000
    assert max_partition_rows(sort_with_salting(copies, order)) < 2_000


def test_merge_keeps_latest_row_per_key(spark, at_any_size):
    schema = "key string, time int, value string, flag boolean"
    target = [
        ("a", None, "old", True),
        ("b", 5, "kept", False),
        ("c", 1, "alone", False),
    ]
    updates = [
        ("a", 1, "new", False),
        ("b", 4, "late", True),
        (None, 1, "added", False),
    ] * 2
    merged_df = get_latest_per_key(
        frame(spark, target + updates, schema), ["key"], ["time"], ["flag"]
    )
    assert_same_rows(
        merged_df,
        [("a", 1, "new", True), ("b", 5, "kept", True), target[2], updates[2]],
    )
