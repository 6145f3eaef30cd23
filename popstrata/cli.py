"""Build and inspect a lake of population statistics."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from popstrata.jobs import JOBS
from popstrata.operators.quality import QualityError, QualityGate
from popstrata.plans.audits.extractions import MissingPagesError, require_all_pages
from popstrata.plans.history.revisions import rebase_estimates
from popstrata.plans.history.stores import SourceChangedError
from popstrata.plans.layers.gold import GOLD_TABLES
from popstrata.plans.layers.pipeline import (
    StageFailedError,
    resume_medallion,
    run_medallion,
)
from popstrata.plans.layers.publishing import list_locations, publish_gold
from popstrata.plans.layers.silver import POPULATION, read_silver
from popstrata.session import build_session, build_local_session
from popstrata.sources import service
from popstrata.sources.inputs import read_input
from popstrata.sources.lake import Lake
from popstrata.sources.responses import filter_by_run_date

_DATA_DIR_HELP = "the folder with the input tables"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a stage or check fails, or data is missing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("popstrata").setLevel(logging.INFO)
    try:
        args.command(args)
    except (
        StageFailedError,
        QualityError,
        SourceChangedError,
        MissingPagesError,
        FileNotFoundError,
    ) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _cmd_jobs(_args: Namespace) -> None:
    """List the available jobs."""
    lines = [
        f"{name:34}{inspect.getdoc(job).splitlines()[0]}\n"
        for name, job in JOBS.items()
    ]
    sys.stdout.write("".join(lines))


def _cmd_describe(args: Namespace) -> None:
    """Describe a job and its output."""
    print(inspect.getdoc(JOBS[args.job]))


def _cmd_run(args: Namespace) -> None:
    """Run a job and show its result, optionally saving it as a table."""
    job, lake = JOBS[args.job], _lake(args)
    accepts_root = "root" in inspect.signature(job).parameters
    result_df = job(
        lake.spark, args.data_dir, **({"root": lake.root} if accepts_root else {})
    )
    if args.save_as:
        result_df = lake.table(args.save_as).overwrite(result_df).read()
    result_df.show(args.rows, truncate=False)


def _cmd_extract(args: Namespace) -> None:
    """Fetch an extraction's pages from the statistics API and land the raw responses."""
    lake = _lake(args)
    page_requests = service.build_page_requests(
        lake.spark, args.run_date, args.path, args.pages
    )
    policy = service.FetchPolicy(connections=args.connections, attempts=args.attempts)
    landing_table = service.extract(
        lake, page_requests, service.http_transport(args.url), policy
    )
    require_all_pages(filter_by_run_date(landing_table.read(), args.run_date))


def _cmd_pipeline(args: Namespace) -> None:
    """Run an extraction through Bronze, Silver, the quality gate and Gold."""
    lake = _lake(args)
    if args.data_dir:
        responses_df = read_input(lake.spark, args.data_dir, "api_responses")
    else:
        responses_df = lake.table(service.RESPONSES).read()
    run_medallion(lake, responses_df, args.run_date, _build_quality_gate(args))


def _cmd_resume(args: Namespace) -> None:
    """Resume an interrupted pipeline from its persisted layers."""
    resume_medallion(_lake(args), _build_quality_gate(args))


def _cmd_check(args: Namespace) -> None:
    """Validate the stored Silver table against the quality gate."""
    report = _build_quality_gate(args).check(read_silver(_lake(args)))
    report.enforce()
    print(f"all {report.row_count} rows pass")


def _publish(args: Namespace) -> None:
    """Rebuild Gold tables from the stored Silver table if it passes the quality gate."""
    publish_gold(
        _lake(args), [table for table in GOLD_TABLES if args.only in (None, table.name)]
    )


def _cmd_locations(args: Namespace) -> None:
    """Show the directory where external tools can read each Gold table."""
    list_locations(_lake(args)).show(truncate=False)


def _cmd_rebase(args: Namespace) -> None:
    """Rebase the estimates on new population data, preserving previously merged corrections."""
    rebase_estimates(_lake(args), args.data_dir)


def _cmd_show(args: Namespace) -> None:
    """Preview the rows of a stored table."""
    _lake(args).table(args.table).read(args.version).show(args.rows, truncate=False)


def _cmd_versions(args: Namespace) -> None:
    """List the versions of a stored table, oldest first."""
    for version in _lake(args).table(args.table).history():
        published_at = datetime.fromtimestamp(version.published_at, timezone.utc)
        labels = [f"{name}={value}" for name, value in version.labels.items()]
        print(version.number, published_at.isoformat(timespec="seconds"), *labels)


def _cmd_restore(args: Namespace) -> None:
    """Restore a table to an earlier version."""
    _lake(args).table(args.table).restore(args.version)


def _build_quality_gate(args: Namespace) -> QualityGate:
    return replace(POPULATION.gate, min_rows=args.min_rows)


def _lake(args: Namespace) -> Lake:
    return Lake(_create_session(args), args.root)


def _create_session(args: Namespace) -> SparkSession:
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    return (
        build_local_session(args.local, spark_conf)
        if args.local
        else build_session(spark_conf)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("popstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help=_cmd_jobs.__doc__).set_defaults(
        command=_cmd_jobs
    )
    describe = subparsers.add_parser("describe", help=_cmd_describe.__doc__)
    describe.add_argument("job", choices=JOBS, metavar="job")
    describe.set_defaults(command=_cmd_describe)

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        command_parser.add_argument(
            "--root", required=handler is not _cmd_run, help="the lake's folder"
        )
        command_parser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        command_parser.add_argument(
            "--conf", action="append", default=[], metavar="SETTING=VALUE"
        )
        return command_parser

    run = add_command("run", _cmd_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data-dir", required=True, help=_DATA_DIR_HELP)
    run.add_argument(
        "--save-as", metavar="TABLE", help="also store the result in the lake"
    )

    extract = add_command("extract", _cmd_extract)
    extract.add_argument("--url", required=True, help="the service's address")
    extract.add_argument(
        "--path", required=True, help="a page's path; {page} is its number"
    )
    extract.add_argument("--pages", type=int, default=1)
    extract.add_argument(
        "--connections", type=int, default=service.FetchPolicy.connections
    )
    extract.add_argument("--attempts", type=int, default=service.FetchPolicy.attempts)
    extract.add_argument("--run-date", type=date.fromisoformat, default=date.today())

    pipeline = add_command("pipeline", _cmd_pipeline)
    pipeline.add_argument(
        "--data-dir", help=f"{_DATA_DIR_HELP}; by default, what was extracted"
    )
    pipeline.add_argument(
        "--run-date", type=date.fromisoformat, help="by default, the newest"
    )
    for subparser in (
        pipeline,
        add_command("resume", _cmd_resume),
        add_command("check", _cmd_check),
    ):
        subparser.add_argument(
            "--min-rows", type=int, default=1, help="halt if Silver has fewer"
        )

    publish = add_command("publish", _publish)
    publish.add_argument("--only", choices=[table.name for table in GOLD_TABLES])
    add_command("locations", _cmd_locations)
    add_command("rebase", _cmd_rebase).add_argument(
        "--data-dir", required=True, help=_DATA_DIR_HELP
    )

    show = add_command("show", _cmd_show)
    restore = add_command("restore", _cmd_restore)
    for table_parser in (show, restore, add_command("versions", _cmd_versions)):
        table_parser.add_argument("table", help="such as gold/ranking_populacao_uf")
    show.add_argument("--version", type=int, help="by default, the current one")
    restore.add_argument("--version", type=int, required=True)
    for preview_parser in (run, show):
        preview_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser
