"""Tests against hand-computed results, to catch bugs shared by a job and its reference SQL."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from popstrata.jobs import JOBS
from popstrata.sources.inputs import SCHEMAS
from tests.building import write_input
from tests.comparing import assert_same_rows, collect_rows
from tests.worked_examples import EXAMPLES, make_indicator_row


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs six at a time, since a single job leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        example = EXAMPLES[name]
        for table in SCHEMAS:
            write_input(base_dir / name, table, example.tables.get(table, []))
        return collect_rows(
            JOBS[name](spark, str(base_dir / name)).select(*example.columns.split())
        )

    selected = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_example, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)


def test_suppressed_counts_cannot_be_inferred_even_if_rule_is_known(spark, tmp_path):
    breakdowns = {str(counts): counts for counts in product(range(9), repeat=3)}
    rows = [
        make_indicator_row("empregos", code, count, str(category))
        for code, counts in breakdowns.items()
        for category, count in enumerate(counts)
    ]
    write_input(tmp_path, "indicadores_raw", rows)
    published = defaultdict(list)
    for row in sorted(
        JOBS["small_cell_suppression"](spark, str(tmp_path), fewest=4).collect()
    ):
        published[row.Cod_UF].append((row.Valor, row.status, row.category_total))

    # At best, an attacker can enumerate the breakdowns that produce the same published output.
    candidates_by_output = defaultdict(list)
    for code, output in published.items():
        candidates_by_output[tuple(output)].append(breakdowns[code])
    assert len(published) == len(breakdowns)
    for output, candidates in candidates_by_output.items():
        for category, (value, _, _) in enumerate(output):
            values = {counts[category] for counts in candidates}
            assert (
                len(values) > 1 if value is None else values == {value} - {1, 2, 3}
            ), output
