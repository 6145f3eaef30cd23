"""Tests for the medallion pipeline from API responses to Gold: outputs, failures and resuming.

The responses are synthetic test data.
"""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from popstrata.plans.layers.bronze import BRONZE, write_bronze
from popstrata.plans.layers.gold import GOLD_TABLES, RANKING, REGIONAL, SHARE
from popstrata.plans.layers.pipeline import (
    RUN_TABLES,
    QualityGateFailedError,
    MedallionRun,
    StageFailedError,
    resume_medallion,
    run_medallion,
)
from popstrata.plans.layers.silver import POPULATION
from tests.building import failing, frame
from tests.comparing import assert_same_rows

RUN_DATE = date(2025, 3, 1)
HEADER = {"D1C": "Código", "D1N": "Território", "D2N": "Ano", "V": "Valor"}
CELLS = [
    {"D1C": "11", "D1N": "Alfa", "D2N": "2020", "V": "100", "OBS": "estimado"},
    {"D1C": "12", "D1N": "Beta", "D2N": "2020", "V": 400},
    {"D1C": "21", "D1N": "Gama", "D2N": "2020", "V": "400"},
    {"D1C": "22", "D1N": "Delta", "D2N": "2020", "V": "..."},
]
CORRUPT_CELLS = [{"D1N": "Alfa", "V": "1"}, {"D2N": "2020", "V": "-1"}]


def make_responses(spark, cells=CELLS):
    return frame(
        spark, [(RUN_DATE, json.dumps([HEADER, *cells]))], "run_date date, body string"
    )


def stage_outcomes(run):
    return [(report.stage, report.outcome) for report in run.stages]


def version_numbers(lake):
    current = {
        name: lake.table(location).current() for name, location in RUN_TABLES.items()
    }
    return {name: version.number for name, version in current.items() if version}


def assert_gold_is_published(lake):
    ranking_df, share_df, regional_df = (
        lake.table(gold.location).read() for gold in GOLD_TABLES
    )
    assert_same_rows(
        ranking_df.select("UF", "Ranking"),
        [("Beta", 1), ("Gama", 1), ("Alfa", 3), ("Delta", 4)],
    )
    assert_same_rows(
        share_df.select("UF", "Percentual_nacional"),
        [("Alfa", 11.11), ("Beta", 44.44), ("Gama", 44.44), ("Delta", None)],
    )
    assert_same_rows(
        regional_df.select("Cod_Regiao", "Media_Regional_Ano", "Diferenca_da_Media"),
        [
            ("1", 250.0, -150.0),
            ("1", 250.0, 150.0),
            ("2", 400.0, 0.0),
            ("2", 400.0, None),
        ],
    )


def test_run_reports_stages_and_is_idempotent(spark, lake, caplog):
    run_medallion(lake, make_responses(spark))
    with caplog.at_level(logging.INFO, "popstrata"):
        caplog.clear()
        run = run_medallion(lake, make_responses(spark))
    stages = ["bronze", "silver", "quality_gate", "gold"]
    assert stage_outcomes(run) == [(stage, "finished") for stage in stages]
    logged = [message.split()[:2] for message in caplog.messages]
    assert logged == [
        [stage, event] for stage in stages for event in ("started", "finished")
    ]
    assert_gold_is_published(lake)


def test_bronze_preserves_header_row_and_unexpected_keys(spark, lake):
    MedallionRun.start(lake, RUN_DATE).ingest(make_responses(spark, CELLS[:1]))
    other_keys_by_value = {
        row.V: row.other_keys for row in lake.table(BRONZE).read().collect()
    }
    assert other_keys_by_value == {"Valor": {}, "100": {"OBS": "estimado"}}


def test_quality_gate_failure_reports_violation_counts_and_preserves_gold(spark, lake):
    run_medallion(lake, make_responses(spark))
    with pytest.raises(
        QualityGateFailedError, match="2 have a null key and 1 a negative"
    ) as exc_info:
        run_medallion(lake, make_responses(spark, CORRUPT_CELLS))
    assert exc_info.value.stage == "quality_gate"
    with pytest.raises(QualityGateFailedError):
        resume_medallion(lake)
    assert version_numbers(lake) == dict(
        bronze=1, silver=1, ranking=0, share=0, regional=0
    )
    assert_gold_is_published(lake)


def test_empty_extraction_fails_quality_gate_only_if_min_rows_is_set(spark, lake):
    with pytest.raises(QualityGateFailedError):
        run_medallion(
            lake, make_responses(spark, []), gate=replace(POPULATION.gate, min_rows=1)
        )
    assert resume_medallion(lake).quality.passed


def test_run_stops_at_first_failed_stage_and_reports_its_name(spark, lake):
    with pytest.raises(StageFailedError, match="stage 'bronze' failed"):
        run_medallion(lake, failing(make_responses(spark)), RUN_DATE)
    assert version_numbers(lake) == {}


def test_resume_writes_only_the_failed_table(spark, lake):
    tables_with_failure = (RANKING, replace(SHARE, build=failing), REGIONAL)
    with patch("popstrata.plans.layers.pipeline.GOLD_TABLES", tables_with_failure):
        with pytest.raises(StageFailedError, match="stage 'gold' failed"):
            run_medallion(lake, make_responses(spark))
    assert "share" not in version_numbers(lake)

    run = resume_medallion(lake)
    assert stage_outcomes(run)[0] == ("silver", "skipped")
    assert [run.finished_in(gold.location) for gold in GOLD_TABLES] == [1, 2, 1]
    assert version_numbers(lake) == dict.fromkeys(RUN_TABLES, 0)
    assert_gold_is_published(lake)


def test_resume_rebuilds_stale_tables_from_previous_run(spark, lake):
    run_medallion(lake, make_responses(spark, CELLS[:1]))
    MedallionRun.start(lake, RUN_DATE).ingest(make_responses(spark))
    resume_medallion(lake)
    assert_gold_is_published(lake)


def test_resume_builds_gold_from_standalone_bronze_write(spark, lake):
    write_bronze(lake, make_responses(spark))
    resume_medallion(lake)
    assert_gold_is_published(lake)
