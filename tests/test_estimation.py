"""Tests that approximate jobs stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from popstrata.jobs import JOBS
from popstrata.plans.estimation.models import (
    growth_profile_clusters,
    population_from_indicators,
)
from popstrata.plans.estimation.sketches import (
    approx_most_revised_territories,
    approx_population_quantiles,
    approx_territory_coverage,
    audit_sample,
    build_coverage_report,
    write_coverage_sketches,
)
from popstrata.sources.inputs import read_input
from popstrata.sql_definitions import definition_files, with_definitions
from tests.building import read_rows, settings, write_input
from tests.comparing import assert_same_rows, collect_rows, run_sql

EXACT_COVERAGE_SQL = """-- uses: indicator_cells
select ['year', 'dataset', 'total'][1 + grouping(dataset) + grouping(d2n)],
       coalesce(dataset, 'all'), coalesce(d2n, 'all'), count(*), count(distinct d1c)
from indicator_cells
where d1c is not null and regexp_full_match(d2n, '[0-9]{4}') and isfinite(number)
group by rollup (dataset, d2n)
"""
PREDICTABLE_CODES_SQL = """-- uses: current_cells, estimates
select distinct d1c, nullif(Populacao, 0)
from current_cells left join estimates on Cod_UF = d1c and Ano = d2n
where dataset in ('nascimentos', 'obitos', 'matriculas', 'domicilios')
  and d1c is not null and d2n = '2024' and d4c is null and nc = '30' and number > 0
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(sql, data_dir):
    return collect_rows(run_sql(with_definitions(sql), data_dir))


def reference_estimates(data_dir):
    return run_reference_query(
        "-- uses: estimates\nselect Cod_UF, Ano, Populacao from estimates", data_dir
    )


def reference_strata(data_dir):
    """Return the (population, code) pairs of each (year, region) stratum in ascending order."""
    strata = defaultdict(list)
    for code, year, population in reference_estimates(data_dir):
        strata[year, code[:1]].append((population, code))
    return {stratum: sorted(members) for stratum, members in strata.items()}


def assert_coverage_is_close(report_df, data_dir):
    expected = {
        row[:3]: row[3:] for row in run_reference_query(EXACT_COVERAGE_SQL, data_dir)
    }
    actual = collect_rows(report_df)
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for *key, cells, territories in actual:
        exact_cells, exact_territories = expected[tuple(key)]
        assert cells == exact_cells
        assert abs(territories - exact_territories) <= max(2, 0.05 * exact_territories)


def assert_heavy_hitters_are_found(spark, data_dir):
    exact_counts = Counter(
        code
        for (code,) in run_reference_query(
            "select d1c from populacao_revisions", data_dir
        )
    )
    del exact_counts[None]
    total = exact_counts.total()
    actual = collect_rows(approx_most_revised_territories(spark, data_dir))
    heavy_hitters = {
        code for code, count in exact_counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters and heavy_hitters <= {row[0] for row in actual}
    for code, estimate, feed_rows in actual:
        assert feed_rows == total
        assert exact_counts[code] >= 0.001 * total
        assert abs(estimate - exact_counts[code]) <= 0.001 * total


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in definition_files()]
)
def test_empty_input_returns_no_rows_except_gold_table_locations(
    spark, empty_dir, name
):
    expected_rows = 3 if name == "gold_table_locations" else 0
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_rows


def test_coverage_is_within_five_percent(spark, data_dir):
    assert_coverage_is_close(approx_territory_coverage(spark, data_dir), data_dir)


def test_incremental_loads_merge_into_coverage_sketches(spark, lake, sample_dir):
    indicators_df = read_input(spark, sample_dir, "indicadores_raw")
    is_early = F.month("loaded_at") < 5
    for batch_filter in (is_early, ~is_early, is_early):
        table = write_coverage_sketches(
            lake.table("coverage"), indicators_df.filter(batch_filter)
        )
    assert_coverage_is_close(build_coverage_report(table.read()), sample_dir)


def test_finds_heavy_hitters(spark, data_dir):
    assert_heavy_hitters_are_found(spark, data_dir)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    codes = [f"rare {i}" for i in range(120_000)]
    codes += (
        ["hot"] * 60_000 + ["just over"] * 365 + ["just under"] * 178 + [None] * 900
    )
    for part in range(3):
        write_input(
            tmp_path, "populacao_revisions", [{"d1c": code} for code in codes[part::3]]
        )
    assert_heavy_hitters_are_found(spark, str(tmp_path))


def test_audit_sample_depends_on_seed_and_year_but_not_row_order(
    spark, sample_dir, tmp_path
):
    sample = collect_rows(audit_sample(spark, sample_dir))
    cells = read_rows(sample_dir, "populacao_raw")[::-1]
    for part in range(5):
        write_input(tmp_path, "populacao_raw", cells[part::5])
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_same_rows(audit_sample(spark, str(tmp_path)), sample)
    assert (
        len({*sample} & {*collect_rows(audit_sample(spark, sample_dir, seed=1))})
        < len(sample) / 2
    )
    earlier, later = (
        {row[1] for row in sample if row[0] == year} for year in ("2023", "2024")
    )
    assert len(earlier & later) < len(later) / 2


def test_holdout_error_is_at_most_one_third_of_median_baseline(spark, sample_dir):
    rows = population_from_indicators(spark, sample_dir).collect()
    baseline = median(row.Populacao for row in rows if row.data_split == "train")
    holdout = [row for row in rows if row.data_split == "test"]
    model_error = median(abs(row.predicted / row.Populacao - 1) for row in holdout)
    assert (
        model_error <= median(abs(baseline / row.Populacao - 1) for row in holdout) / 3
    )


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    cells = read_rows(awkward_dir, "populacao_raw")
    altered = [
        c | {"v": "987654"} if (c["d1c"] or "").endswith(("0", "5")) else c
        for c in cells
    ]
    write_input(tmp_path, "populacao_raw", altered)
    write_input(tmp_path, "indicadores_raw", read_rows(awkward_dir, "indicadores_raw"))
    before, after = (
        collect_rows(
            population_from_indicators(spark, input_dir).select("Cod_UF", "predicted")
        )
        for input_dir in (awkward_dir, str(tmp_path))
    )
    assert_same_rows(after, before)


def test_growth_clusters_are_compact_and_ordered_by_growth(spark, sample_dir):
    rows = collect_rows(growth_profile_clusters(spark, sample_dir))
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (np.diff(centroids.sum(axis=1)) > 0).all()
