"""Pipeline orchestration: API responses to Bronze, Silver, the quality gate and Gold.

Each stage reads the previous stage's stored output. A table version is labelled with its run in the
same step that publishes it, so the labels record which stages completed and partial output is never
mistaken for complete.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from popstrata.operators.quality import QualityError, QualityGate, QualityReport
from popstrata.plans.layers.bronze import BRONZE, write_bronze
from popstrata.plans.layers.gold import GOLD_TABLES
from popstrata.plans.layers.silver import POPULATION, SILVER, read_silver, write_silver
from popstrata.sources.lake import Labels, Lake
from popstrata.sources.responses import latest_run_date, filter_by_run_date
from popstrata.workspace import side_by_side

# Locations of the tables a run writes, keyed by short name.
RUN_TABLES = {
    "bronze": BRONZE,
    "silver": SILVER,
    **{t.name: t.location for t in GOLD_TABLES},
}

_log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Downstream stages are not started."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


class QualityGateFailedError(StageFailedError):
    """Raised when Silver fails the quality gate. Gold is left unchanged."""


@dataclass(frozen=True)
class StageReport:
    """A stage's outcome: 'finished', 'failed', or 'skipped' if an earlier attempt completed it."""

    stage: str
    outcome: str
    seconds: float


@dataclass
class MedallionRun:
    """A single attempt to process one extraction through the medallion layers."""

    lake: Lake
    labels: Labels
    quality: QualityReport | None = None
    stages: list[StageReport] = field(default_factory=list)

    @classmethod
    def start(cls, lake: Lake, run_date: date | None) -> MedallionRun:
        """Create the first attempt of a new run, which will overwrite every table."""
        iso_date = run_date and run_date.isoformat()
        return cls(
            lake, {"run_id": uuid.uuid4().hex, "run_date": iso_date, "attempt": 1}
        )

    @classmethod
    def resume(cls, lake: Lake) -> MedallionRun:
        """Create the next attempt of the run that wrote current Bronze, or a new run if none did."""
        run = cls(lake, lake.table(BRONZE).version().labels)
        if "run_id" not in run.labels:
            return cls.start(lake, None)
        last_attempt = max(
            run.finished_in(location) or 0 for location in RUN_TABLES.values()
        )
        return cls(lake, {**run.labels, "attempt": last_attempt + 1})

    def finished_in(self, location: str) -> int | None:
        """Return the attempt that wrote a table, or None if this run has not written it yet."""
        version = self.lake.table(location).current()
        if version is None or version.labels.get("run_id") != self.labels["run_id"]:
            return None
        return version.labels["attempt"]

    def ingest(self, responses: DataFrame) -> MedallionRun:
        """Write ``responses`` to Bronze. This is the only stage that needs the source data."""
        return self._store(
            "bronze", {BRONZE: partial(write_bronze, self.lake, responses)}
        )

    def refine(self) -> MedallionRun:
        """Build Silver from stored Bronze."""
        bronze = self.lake.table(BRONZE)
        return self._store(
            "silver",
            {SILVER: lambda labels: write_silver(self.lake, bronze.read(), labels)},
        )

    def publish(self, gate: QualityGate = POPULATION.gate) -> MedallionRun:
        """Validate stored Silver and, if it passes, build the Gold tables concurrently."""
        with self._stage("quality_gate"):
            self.quality = gate.check(read_silver(self.lake))
            self.quality.enforce()
        writers = {
            table.location: partial(table.publish, self.lake) for table in GOLD_TABLES
        }
        return self._store("gold", writers)

    def _store(
        self, stage: str, writers: Mapping[str, Callable[[Labels], object]]
    ) -> MedallionRun:
        """Run the writers for tables that this run has not written yet."""
        pending = [
            write
            for location, write in writers.items()
            if not self.finished_in(location)
        ]
        if not pending:
            self._report(stage, "skipped", 0.0)
            return self
        with self._stage(stage):
            side_by_side(
                self.lake.spark, [partial(write, self.labels) for write in pending]
            )
        return self

    @contextmanager
    def _stage(self, stage: str) -> Iterator[None]:
        _log.info("%s started", stage)
        start_time = time.monotonic()
        try:
            yield
        except Exception as exc:
            self._report(stage, "failed", time.monotonic() - start_time)
            if not isinstance(exc, QualityError):
                raise StageFailedError(stage, exc) from exc
            _log.error("Gold stays as it was: %s", exc)
            raise QualityGateFailedError(stage, exc) from exc
        self._report(stage, "finished", time.monotonic() - start_time)

    def _report(self, stage: str, outcome: str, seconds: float) -> None:
        self.stages.append(StageReport(stage, outcome, seconds))
        level = logging.ERROR if outcome == "failed" else logging.INFO
        _log.log(level, "%s %s after %.1f s", stage, outcome, seconds)


def run_medallion(
    lake: Lake,
    responses: DataFrame,
    run_date: date | None = None,
    gate: QualityGate = POPULATION.gate,
) -> MedallionRun:
    """Run all stages on one extraction (the latest by default), or raise StageFailedError."""
    run_date = run_date or latest_run_date(responses)
    run = MedallionRun.start(lake, run_date)
    return run.ingest(filter_by_run_date(responses, run_date)).refine().publish(gate)


def resume_medallion(lake: Lake, gate: QualityGate = POPULATION.gate) -> MedallionRun:
    """Resume the latest run from its stored layers, raising StageFailedError on failure.

    If a standalone job, such as the quarantine job, wrote Silver more recently than Bronze, the run
    continues from that Silver table.
    """
    bronze = lake.table(BRONZE).current()
    silver = lake.table(SILVER).current()
    is_standalone = silver and "source" in silver.labels
    if is_standalone and (bronze is None or bronze.published_at < silver.published_at):
        return MedallionRun.start(lake, None).publish(gate)
    return MedallionRun.resume(lake).refine().publish(gate)
