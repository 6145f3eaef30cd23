"""Tests that incremental loads are order-independent and rewrite only changed data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from popstrata.plans.history.loads import LOAD_ROWS, LoadHistory
from popstrata.plans.history.revisions import (
    silver_upsert_revisions,
)
from popstrata.plans.layers.bronze import upsert_pages
from popstrata.plans.views import filter_latest_load
from popstrata.sources.inputs import SCHEMAS, read_input
from popstrata.sources.responses import CELL_KEYS, filter_by_run_date, list_run_dates
from popstrata.sql_definitions import definition
from tests.building import frame, make_timestamp
from tests.comparing import assert_matches_sql, assert_same_rows


def split_into_batches(feed_df):
    """Split the feed into three batches out of publication order, repeating one batch."""
    return [
        feed_df.filter(F.col("revision_id") % 3 == batch_id)
        for batch_id in (2, 0, 1, 2)
    ]


def make_loads(spark, *cells):
    rows = [
        {
            "dataset": dataset,
            "loaded_at": make_timestamp(days=day),
            "d1n": "Lugar",
            "d2n": "2024",
            "v": v,
        }
        for dataset, day, v in cells
    ]
    return frame(spark, rows, SCHEMAS["indicadores_raw"])


def select_version_values(df):
    return df.select("dataset", "version_number", "Valor")


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 0, 3, 2, 1)])
def test_upsert_pages_is_order_independent(spark, lake, awkward_dir, order):
    responses_df = read_input(spark, awkward_dir, "api_responses")
    run_dates = list_run_dates(responses_df)
    for index in order:
        table = upsert_pages(lake, filter_by_run_date(responses_df, run_dates[index]))
    pages_df = table.read().select(
        "request_path", "ordinal", "response_id", "run_date", *CELL_KEYS
    )
    assert_matches_sql(pages_df, definition("bronze_merge_newest_pages"), awkward_dir)


def test_loads_are_versioned_chronologically_and_stored_idempotently(spark, lake):
    history = LoadHistory(lake).store(make_loads(spark, ("a", 5, "2"), ("b", 9, "7")))
    initial_folders = lake.table(LOAD_ROWS).folders()
    all_loads_df = make_loads(
        spark, ("a", 1, "1"), ("a", 5, "2"), ("a", 8, "Valor"), ("b", 9, "7")
    )
    history.store(all_loads_df).store(all_loads_df)
    assert history.versions().count() == 4
    assert set(initial_folders) < set(lake.table(LOAD_ROWS).folders())
    assert_same_rows(select_version_values(history.version("a", 0)), [("a", 0, 1.0)])
    assert_same_rows(
        select_version_values(history.as_of(make_timestamp(days=5))), [("a", 1, 2.0)]
    )
    assert_same_rows(select_version_values(history.current()), [("b", 0, 7.0)])


def test_rollback_excludes_invalid_loads_but_keeps_them_readable_by_version(
    spark, lake
):
    cells = [
        ("a", 1, "1"),
        ("a", 2, "-2"),
        ("signed", 1, "-3"),
        ("never good", 1, "-4"),
    ]
    catalog_df = frame(spark, [("signed", True, True)], SCHEMAS["dataset_catalog"])
    history = LoadHistory(lake).store(make_loads(spark, *cells)).roll_back(catalog_df)
    assert_same_rows(
        select_version_values(history.current()), [("a", 0, 1.0), ("signed", 0, -3.0)]
    )
    assert_same_rows(select_version_values(history.version("a", 1)), [("a", 1, -2.0)])
    history.store(make_loads(spark, ("a", 3, "5")))
    assert_same_rows(
        select_version_values(history.current()), [("a", 2, 5.0), ("signed", 0, -3.0)]
    )


@pytest.mark.parametrize("datasets", [3, 300])
def test_filter_latest_load_handles_few_or_many_datasets(spark, datasets):
    cells = [
        (str(n), n + offset, str(offset)) for n in range(datasets) for offset in (0, 1)
    ]
    latest_df = filter_latest_load(make_loads(spark, *cells)).select("dataset", "v")
    assert_same_rows(latest_df, [(str(n), "1") for n in range(datasets)])
