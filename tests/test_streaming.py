"""Tests that streams give the same tables for any batching and resume after stops and crashes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from popstrata.jobs import JOBS
from popstrata.sources.lake import Table
from popstrata.sql_definitions import definition
from popstrata.streaming import sinks
from popstrata.streaming.summaries import TopRanksBuffer, RegionalSums
from popstrata.workspace import measure
from tests.building import frame, make_timestamp, read_rows, write_input
from tests.comparing import assert_same_rows

REVISIONS_TABLE = "populacao_revisions"
STREAM_SOURCE_TABLES = {
    "stream_bronze_ingest": "api_responses",
    "stream_service_health": "api_responses",
    "stream_silver_quarantine": "populacao_raw",
    "stream_revision_upsert": REVISIONS_TABLE,
    "stream_gold_ranking": REVISIONS_TABLE,
    "stream_regional_totals": REVISIONS_TABLE,
    "stream_revision_windows": REVISIONS_TABLE,
    "stream_revision_alerts": REVISIONS_TABLE,
}


@pytest.fixture
def arrivals(tmp_path, awkward_dir, name):
    """Return a data directory without the job's streaming source, which the test writes later."""
    data_dir = str(tmp_path / "arrivals")
    if STREAM_SOURCE_TABLES[name] == REVISIONS_TABLE:
        write_input(data_dir, "populacao_raw", read_rows(awkward_dir, "populacao_raw"))
    return data_dir


def remove_last_checkpoint_commit(lake):
    """Delete each stream's last commit to simulate a crash between a batch's write and commit."""
    commit_dirs = list(Path(lake.path(sinks.CHECKPOINT_FOLDER)).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        for entry in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_dir / entry).unlink(missing_ok=True)


def test_every_stream_is_covered():
    assert {name for name in JOBS if name.startswith("stream_")} == set(
        STREAM_SOURCE_TABLES
    )


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=REVISIONS_TABLE):
        JOBS["stream_revision_windows"](spark, str(tmp_path))


def test_deleting_top_row_updates_ranking_and_late_upsert_is_ignored(
    spark, lake, tmp_path
):
    def apply_revision_and_rank(**revision):
        write_input(
            tmp_path, REVISIONS_TABLE, [{"d1c": "11", "d2n": "2024", **revision}]
        )
        ranking = JOBS["stream_gold_ranking"](spark, str(tmp_path), lake.root)
        return ranking.select("Cod_UF", "Ranking")

    rows = [
        {"d1c": str(value), "d2n": "2024", "v": str(value)} for value in range(1, 12)
    ]
    write_input(tmp_path, "populacao_raw", rows)
    expected = [(str(value), 11 - value) for value in range(1, 11)]
    after_delete = apply_revision_and_rank(
        revision_id=1, change_type="delete", published_at=make_timestamp(days=90)
    )
    assert_same_rows(after_delete, expected)
    after_upsert = apply_revision_and_rank(
        revision_id=2, change_type="upsert", published_at=make_timestamp(days=1), v="99"
    )
    assert_same_rows(after_upsert, expected)


def build_changes_df(spark, *changes):
    schema = "Cod_UF string, Ano string, before double, Populacao double"
    return measure(frame(spark, changes, schema), listing="Ano")


def build_estimates_df(spark, *populations):
    rows = [(f"1{i}", "2024", population) for i, population in enumerate(populations)]
    return frame(spark, rows, "Cod_UF string, Ano string, Populacao double")


def test_year_is_rescanned_only_when_rank_buffer_underflows(spark):
    buffer, rescanned = TopRanksBuffer(places=11), []
    summary = buffer.of(build_estimates_df(spark, *map(float, range(20))))

    def rescan(years):
        rescanned.extend(years)
        return build_estimates_df(spark, *map(float, range(18)))

    summary = buffer.updated(
        summary, build_changes_df(spark, ("119", "2024", 19.0, None)), rescan
    )
    assert rescanned == []
    summary = buffer.updated(
        summary, build_changes_df(spark, ("118", "2024", 18.0, None)), rescan
    )
    assert rescanned == ["2024"]
    expected = [(rank, 18.0 - rank) for rank in range(1, 11)]
    assert_same_rows(buffer.published(summary).select("Ranking", "Populacao"), expected)


def test_sum_keeps_precision_after_huge_value_is_retracted(spark):
    sums = RegionalSums()
    summary = sums.of(build_estimates_df(spark, 0.1, 0.0, 5e-324, 256.0, 1.7e308))
    summary = sums.updated(
        summary, build_changes_df(spark, ("14", "2024", 1.7e308, 0.2)), None
    )
    assert_same_rows(sums.published(summary), [("2024", "1", 5, 256.3, 51.26)])
