"""End-to-end CLI tests, from a local API mirror to the Gold tables, using synthetic pages."""

from __future__ import annotations

import json

from popstrata.cli import main
from popstrata.jobs import JOBS
from popstrata.plans.layers.gold import RANKING
from popstrata.plans.layers.silver import SILVER
from tests.comparing import assert_same_rows


def test_jobs_lists_every_job_with_summary(capsys):
    assert main(["jobs"]) == 0
    listed = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _summary in listed] == list(JOBS)


def test_describe_prints_full_description_for_every_job(capsys):
    for name in JOBS:
        assert main(["describe", name]) == 0
        assert "\n\n" in capsys.readouterr().out, name


def test_run_writes_job_tables_and_saves_result(lake, awkward_dir, capsys):
    path_args = ["--data-dir", awkward_dir, "--root", lake.root]
    assert main(["run", "quality_gate", *path_args, "--save-as", "audit/gate"]) == 0
    assert "negative_count" in capsys.readouterr().out
    assert (
        lake.table("audit/gate").read().first().row_count
        == lake.table(SILVER).read().count()
    )


def test_extract_publish_halt_and_restore(lake, tmp_path, capsys):
    def run_cli(*args):
        return main([*args, "--root", lake.root])

    def extract(run_date, value):
        (tmp_path / "1.json").write_text(
            json.dumps([{"D1N": "Alfa", "D2N": "2020", "V": value}])
        )
        mirror_args = ["--url", tmp_path.as_uri(), "--path", "/{page}.json"]
        assert run_cli("extract", *mirror_args, "--run-date", run_date) == 0

    extract("2025-01-01", "5")
    assert run_cli("pipeline") == 0
    extract("2025-02-01", "-5")
    assert run_cli("pipeline") == run_cli("resume") == 1
    assert "stage 'quality_gate' failed" in capsys.readouterr().err
    assert run_cli("show", RANKING.location) == 0
    assert "|Alfa|5.0" in capsys.readouterr().out
    assert run_cli("versions", SILVER) == 0
    assert "run_date=2025-01-01" in capsys.readouterr().out.splitlines()[0]
    assert run_cli("restore", SILVER, "--version", "0") == 0
    assert_same_rows(lake.table(SILVER).read().select("Populacao"), [(5.0,)])


def test_unavailable_api_fails_extraction_without_publishing_empty_gold(
    lake, tmp_path, capsys
):
    mirror_args = ["--url", tmp_path.as_uri(), "--path", "/{page}.json", "--pages", "2"]
    assert main(["extract", *mirror_args, "--attempts", "1", "--root", lake.root]) == 1
    assert "2 of 2 pages" in capsys.readouterr().err
    assert main(["pipeline", "--root", lake.root]) == 1
    assert main(["show", RANKING.location, "--root", lake.root]) == 1
    assert "has no version yet" in capsys.readouterr().err


def test_check_publish_and_locations_require_only_lake_root(lake, awkward_dir, capsys):
    def run_cli(*args):
        return main([*args, "--root", lake.root])

    assert run_cli("run", "silver_transform", "--data-dir", awkward_dir) == 0
    assert run_cli("check") == run_cli("publish") == 1
    assert run_cli("run", "silver_quarantine", "--data-dir", awkward_dir) == 0
    assert run_cli("check") == run_cli("publish", "--only", "ranking") == 0
    capsys.readouterr()
    assert run_cli("locations") == 0
    assert capsys.readouterr().out.count("gold/") == 1
