"""Tests that physical plans scale to large tables."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from popstrata.jobs import JOBS
from popstrata.operators.lookup import HOT_KEY_ROWS_CONF
from popstrata.operators.ordered import with_rank
from popstrata.plans.analytics import indicators
from popstrata.plans.layers import datasets
from popstrata.plans.layers.gold import national_share, regional_gap
from popstrata.plans.layers.silver import POPULATION
from popstrata.plans.views import read_estimates, read_latest_load
from popstrata.sources.inputs import read_input
from popstrata.sources.responses import (
    latest_run_date,
    filter_by_run_date,
    parse_payload_rows,
)
from tests.building import get_physical_plan, settings


@pytest.fixture
def silver(spark, sample_dir):
    return POPULATION.apply(read_input(spark, sample_dir, "populacao_raw"))


def get_scan_pushdown(df):
    """Return the columns read and the filters pushed down by the plan's only file scan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(df, "formatted")
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return (
        set(re.findall(r"(\w+):", columns)),
        re.search(r"PushedFilters: (.*)", plan)[1],
    )


def get_shuffle_keys(spark, job_name, data_dir):
    """Return the input columns of each shuffle in a job, including those before checkpoints."""
    df_cls = type(spark.range(0))
    with patch.object(
        df_cls, "checkpoint", autospec=True, side_effect=df_cls.checkpoint
    ) as spy:
        result = JOBS[job_name](spark, data_dir)
    computed_dfs = [call.args[0] for call in spy.call_args_list] + [result]
    plans = "".join(
        get_physical_plan(df.select("*"), "formatted") for df in computed_dfs
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    return [set(re.findall(r"(\w+)#", columns)) for columns in shuffle_inputs]


def test_silver_pushes_down_header_filter_and_has_no_shuffle(silver):
    columns, filters = get_scan_pushdown(silver)
    assert "d2c" not in columns and "Not(EqualTo(v,Valor))" in filters
    assert "Exchange" not in get_physical_plan(silver)


def test_quality_gate_scans_three_columns_once(silver):
    assert get_scan_pushdown(POPULATION.gate.report(silver))[0] == {"d1n", "d2n", "v"}


@pytest.mark.parametrize("build", [national_share, regional_gap])
def test_group_aggregates_are_broadcast_without_shuffling_silver(silver, build):
    plan = get_physical_plan(build(silver))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan


def test_run_date_filter_is_pushed_down_and_bodies_are_parsed_once(spark, sample_dir):
    responses = read_input(spark, sample_dir, "api_responses")
    parsed_df = parse_payload_rows(
        filter_by_run_date(responses, latest_run_date(responses))
    )
    assert "EqualTo(run_date" in get_scan_pushdown(parsed_df)[1]
    assert get_physical_plan(parsed_df).count("from_json") == 1


def test_read_estimates_pushes_down_year_filter_and_shuffles_once(spark, sample_dir):
    estimates = read_estimates(spark, sample_dir, ["2023", "2024"])
    columns, filters = get_scan_pushdown(estimates)
    assert columns == {"d1c", "d2n", "v"} and "In(d2n" in filters
    assert get_physical_plan(estimates).count("Exchange") == 1


def test_read_latest_load_pushes_down_dataset_and_load_filters(spark, sample_dir):
    filters = get_scan_pushdown(read_latest_load(spark, sample_dir, "obitos"))[1]
    assert "EqualTo(dataset,obitos)" in filters and "EqualTo(loaded_at" in filters


def test_preview_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(JOBS["gold_regional_preview"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "coverage_gaps",
        "size_class_transitions",
        "audit_sample",
        "rank_movement",
        "yearly_growth",
    ],
)
def test_reused_estimates_are_scanned_once(spark, sample_dir, name):
    df_cls = type(spark.range(0))
    with patch.object(
        df_cls, "checkpoint", autospec=True, side_effect=df_cls.checkpoint
    ) as spy:
        result = JOBS[name](spark, sample_dir)
    result.collect()
    computed_dfs = [call.args[0] for call in spy.call_args_list] + [result]
    final_plans = [
        get_physical_plan(df).partition("Initial Plan")[0] for df in computed_dfs
    ]
    assert "".join(final_plans).count("FileScan") == 1


@pytest.mark.parametrize("hot_rows", ["5", "1000000000"])
@pytest.mark.parametrize("module", [datasets, indicators])
def test_ranking_adds_one_shuffle_even_for_hot_keys(
    spark, sample_dir, module, hot_rows
):
    df_cls, added_shuffles = type(spark.range(0)), []

    def count_shuffles(df):
        return len(re.findall(r"\bExchange ", get_physical_plan(df.select("*"))))

    def with_rank_spy(df, *args, **kwargs):
        patcher = patch.object(
            df_cls, "checkpoint", autospec=True, side_effect=df_cls.checkpoint
        )
        with patcher as spy:
            ranked_df = with_rank(df, *args, **kwargs)
        checkpointed = [
            c.args[0] for c in spy.call_args_list if "_rank" in c.args[0].columns
        ]
        assert bool(checkpointed) == (hot_rows == "5")
        added_shuffles.append(
            count_shuffles((checkpointed or [ranked_df])[0]) - count_shuffles(df)
        )
        return ranked_df

    job = JOBS["gold_many_tables" if module is datasets else "category_share"]
    with settings(spark, {HOT_KEY_ROWS_CONF: hot_rows}), patch.object(
        module, "with_rank", with_rank_spy
    ):
        with patch.multiple(
            "popstrata.operators.ordered", _SIGHTINGS=5, _SLICES_PER_TASK=500
        ):
            job(spark, sample_dir)
    assert added_shuffles == [1]


def test_estimates_are_ranked_without_shuffling_territory_codes(
    spark, awkward_dir, at_any_size
):
    shuffles = get_shuffle_keys(spark, "rank_movement", awkward_dir)
    code_shuffles = [columns for columns in shuffles if "Cod_UF" in columns]
    assert len(code_shuffles) == 2 and not any(
        "Populacao" in columns for columns in code_shuffles
    )
    assert sum("Ranking" in columns for columns in shuffles) == 1


def test_per_capita_shuffles_counts_once_and_never_shuffles_series(spark, sample_dir):
    shuffles = get_shuffle_keys(spark, "per_capita_indicators", sample_dir)
    indicator_shuffles = [columns for columns in shuffles if "Cod_Variavel" in columns]
    assert indicator_shuffles == [
        {"dataset", "Cod_Variavel", "Cod_UF", "year", "Valor"}
    ]
    assert not any("years" in columns for columns in shuffles)
    assert "Broadcast" not in get_physical_plan(
        JOBS["per_capita_indicators"](spark, sample_dir)
    )
