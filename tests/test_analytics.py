"""Tests that analytics jobs handle edge-case cells and keep tasks small as tables grow."""

from __future__ import annotations

from popstrata.plans.analytics import indicators, trends
from popstrata.sql_definitions import definition
from tests.building import make_timestamp, write_input
from tests.comparing import assert_same_rows


def write_population(data_dir, cells):
    write_input(
        data_dir, "populacao_raw", [{"d1c": c, "d2n": y, "v": v} for c, y, v in cells]
    )


def test_rank_movement_handles_ties_duplicates_and_invalid_values(
    spark, tmp_path, at_any_size
):
    # The malformed cells are synthetic test data.
    invalid = [
        (None, "2009", "9"),
        ("a", None, "9"),
        ("a", "2010", None),
        ("c", "2011", "X"),
    ]
    earlier = [
        ("a", "2009", "7"),
        ("b", "2009", "7"),
        ("c", "2009", "0"),
        ("", "2009", "-0"),
    ]
    later = [
        ("a", "2011", "1"),
        ("a", "2011", "3"),
        ("b", "2011", "7"),
        ("c", "2030", "7"),
    ]
    write_population(tmp_path, (invalid + earlier + later) * 2)
    expected = [
        ("2009", "a", 7.0, 1, None, None, "entered"),
        ("2009", "b", 7.0, 1, None, None, "entered"),
        ("2009", "c", 0.0, 3, None, None, "entered"),
        ("2009", "", -0.0, 3, None, None, "entered"),
        ("2011", "b", 7.0, 1, 1, 0, "stayed"),
        ("2011", "a", 3.0, 2, 1, -1, "stayed"),
        ("2030", "c", 7.0, 1, None, None, "entered"),
    ]
    assert_same_rows(trends.rank_movement(spark, str(tmp_path)), expected)


def test_per_capita_rates_use_max_valid_count_among_duplicates(
    spark, tmp_path, at_any_size
):
    # The malformed cells are synthetic test data.
    write_population(
        tmp_path, [("a", "0999", "50"), ("", "2020", "-0"), (None, "2020", "9")] * 2
    )
    null_keys = [
        (None, "2020", "1", "5"),
        ("a", None, "1", "5"),
        ("a", "2020", None, "5"),
    ]
    duplicates = [
        ("a", "2020", "1", v) for v in ("2", "4", "NaN", "Infinity", "X", None)
    ] * 10
    others = [
        ("a", "0998", "1", "-3"),
        ("a", "2021", "1", "NaN"),
        ("", "2020", "1", "6"),
    ]
    cells = [*null_keys, *duplicates, *others, ("unknown", "2020", "1", "7")]
    load = {"dataset": "obitos", "loaded_at": make_timestamp(days=1)}
    rows = [
        {**load, "d1c": c, "d2n": y, "d3c": variable, "v": v}
        for c, y, variable, v in cells
    ]
    write_input(tmp_path, "indicadores_raw", rows)
    rates = indicators.per_capita_indicators(spark, str(tmp_path)).collect()
    expected = [
        ("obitos", "1", "a", "2020", 4.0, "0999", 50.0, 80.0),
        ("obitos", "1", "a", "0998", -3.0, None, None, None),
        ("obitos", "1", "", "2020", 6.0, "2020", 0.0, None),
        ("obitos", "1", "unknown", "2020", 7.0, None, None, None),
    ]
    assert_same_rows(rates, expected)
    assert "-0.0" not in str(rates)
