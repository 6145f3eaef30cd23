"""Synthetic input rows and hand-calculated expected output for each deterministic job."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date
from math import log, log10
from typing import NamedTuple

from tests.building import make_timestamp

FIRST = make_timestamp(days=1)
SECOND = make_timestamp(days=200)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


class Example(NamedTuple):
    """Input ``tables`` and ``expected`` output rows for the selected ``columns`` (default: all)."""

    tables: Mapping[str, Sequence]
    expected: Sequence[tuple]
    columns: str = "*"


def make_population_input(*records):
    """Build ``populacao_raw`` from (code, year, value), deriving territory names from codes."""
    rows = [
        dict(d1c=code, d1n=f"N{code}", d2n=str(year), d3c="p", v=str(value))
        for code, year, value in records
    ]
    return {"populacao_raw": rows}


def make_yearly_series(code, start_year, *values):
    return [(code, start_year + offset, value) for offset, value in enumerate(values)]


def make_indicator_row(
    dataset, code, value, category=None, year=2024, loaded_at=FIRST, **overrides
):
    row = dict(
        dataset=dataset, loaded_at=loaded_at, d1c=code, d1n=f"N{code}", d2n=str(year)
    )
    return {**row, "d3c": "x", "d4c": category, "v": str(value), **overrides}


def make_indicator_inputs(*rows):
    catalog = [(dataset, True, False) for dataset in {row["dataset"] for row in rows}]
    return {"indicadores_raw": rows, "dataset_catalog": catalog}


def make_hierarchy_input(**children_by_parent):
    """Build ``territories`` from space-separated child codes per parent; ``top`` lists roots."""
    edges = [
        (code, parent)
        for parent, codes in children_by_parent.items()
        for code in codes.split()
    ]
    return {
        "territories": [
            (code, f"N{code}", "30", None if parent == "top" else parent)
            for code, parent in edges
        ]
    }


def make_revisions_input(*revisions):
    """Build ``populacao_revisions`` for 2024 from (code, published day, received day, value).

    A value of None marks a delete. The first revision is duplicated.
    """
    rows = [
        dict(
            revision_id=revision_id,
            published_at=make_timestamp(days=published_day),
            received_at=make_timestamp(days=received_day),
        )
        | dict(
            change_type="upsert" if value else "delete",
            d1c=code,
            d2n="2024",
            v=value and str(value),
        )
        for revision_id, (code, published_day, received_day, value) in enumerate(
            revisions, 1
        )
    ]
    return {"populacao_revisions": rows + rows[:1]}


def make_api_responses_input(*responses):
    """Build ``api_responses`` from (run date, page, status, record values or raw body)."""

    def build_body(payload):
        records = [
            {"D1C": "11", "D1N": "A", "D2N": "2024", "V": value} for value in payload
        ]
        return payload if isinstance(payload, str) else json.dumps(records)

    rows = [
        (
            response_id,
            run_date,
            page,
            make_timestamp(minutes=20 * response_id),
            status,
            build_body(payload),
        )
        for response_id, (run_date, page, status, payload) in enumerate(responses)
    ]
    return {"api_responses": rows}


def make_boundary_changes_input(*changes):
    return {
        "boundary_changes": [
            (change_id, *change) for change_id, change in enumerate(changes, 1)
        ]
    }


FEDERAL_UNITS = {
    "federal_units": [
        ("11", "Alto", "AL", "1", "North"),
        ("12", "Baixo", "BX", "1", "North"),
        ("21", "Campo", "CP", "2", "South"),
    ]
}
BASE_POPULATION = make_population_input(
    ("111", 2024, 10), ("112", 2024, 30), ("121", 2024, 30), ("211", 2024, 130)
)
DIRTY_POPULATION = make_population_input(
    *(("11", 2024, v) for v in ("Valor", " 5 ", "5.0", "-1", "..."))
)
INDICATOR_LOADS = make_indicator_inputs(
    make_indicator_row("d", "11", 1),
    make_indicator_row("d", "12", 3),
    make_indicator_row("d", "21", 4),
    make_indicator_row("d", "11", "1.0", loaded_at=SECOND),
    make_indicator_row("d", "12", -5, loaded_at=SECOND),
    make_indicator_row("d", "22", "X", loaded_at=SECOND),
    make_indicator_row("d", "23", "Valor", loaded_at=SECOND),
)
POPULATION_WITH_REVISIONS = BASE_POPULATION | make_revisions_input(
    ("111", 1, 1, 11),
    ("111", 3, 150, 50),
    ("112", 2, 2, None),
    ("113", 1, 1, 7),
    ("111", 2, 4, 11),
)
API_RESPONSES = make_api_responses_input(
    (JANUARY, "/1", 200, ["Valor", "-1"]),
    (JANUARY, "/2", 200, ["7"]),
    (FEBRUARY, "/1", 503, "busy"),
    (FEBRUARY, "/1", 200, ["Valor", "1", 3]),
    (FEBRUARY, "/2", 200, "[{"),
)
ALL_RESPONSE_VALUES = [("Valor",), ("-1",), ("7",), ("Valor",), ("1",), ("3",)]
POPULATION_WITH_HIERARCHY = BASE_POPULATION | make_hierarchy_input(
    a="111 112 121", b="211", all="a b", top="all"
)
POPULATION_WITH_CONTROL_TOTALS = POPULATION_WITH_HIERARCHY | make_indicator_inputs(
    make_indicator_row("totais_controle", "a", 71),
    make_indicator_row("totais_controle", "b", 9),
)
POPULATION_WITH_GAPS = make_population_input(
    ("11", 2020, 100), ("11", 2024, 1600), ("12", 2021, 5000), ("12", 2024, 625)
)
POPULATION_WITH_BOUNDARY_CHANGES = make_population_input(
    ("a", 2020, 100), ("b", 2020, 10), ("b", 2022, 40), ("z", 2020, 1)
) | make_boundary_changes_input(
    (2021, "transfer", "a", "b", 2500), (2023, "recode", "b", "c", 10_000)
)
DOUBLING_POPULATION = make_population_input(
    *make_yearly_series("11", 2015, 1, 2, 4, 8, 16, 40)
)

EXAMPLES = {
    "bronze_ingest": Example(API_RESPONSES, ALL_RESPONSE_VALUES[3:], "V"),
    "bronze_merge_newest_pages": Example(API_RESPONSES, ALL_RESPONSE_VALUES[2:], "V"),
    "landed_json_scan": Example(API_RESPONSES, ALL_RESPONSE_VALUES, "V"),
    "stream_bronze_ingest": Example(API_RESPONSES, ALL_RESPONSE_VALUES, "V"),
    "response_audit": Example(
        API_RESPONSES,
        [
            (0, JANUARY, "/1", 1, "ok", 2, 1, False),
            (1, JANUARY, "/2", 1, "ok", 1, 1, False),
            (2, FEBRUARY, "/1", 1, "http_error", None, None, False),
            (3, FEBRUARY, "/1", 2, "ok", 3, 2, False),
            (4, FEBRUARY, "/2", 1, "malformed", None, None, True),
        ],
    ),
    "stream_service_health": Example(
        API_RESPONSES,
        [
            (make_timestamp(), 2, 0, 0, 1, 0, 2),
            (make_timestamp(hours=1), 1, 0, 1, 0, 0, 2),
        ],
    ),
    "payload_schema_discovery": Example(
        make_api_responses_input(
            (JANUARY, "/", 200, '[{"V": "1"}]'),
            (FEBRUARY, "/", 200, '[{"V": 2}, {"A": null}]'),
        ),
        [
            (JANUARY, "V", 1, 1, 0, 0, 0, JANUARY),
            (FEBRUARY, "A", 1, 0, 1, 0, 1, FEBRUARY),
            (FEBRUARY, "V", 2, 0, 0, 1, 1, JANUARY),
        ],
    ),
    "medallion_full_run": Example(
        API_RESPONSES,
        [("ranking", 1.0, 2.0), ("share", 1.0, 25.0), ("regional", 1.0, -1.0)]
        + [("ranking", 3.0, 1.0), ("share", 3.0, 75.0), ("regional", 3.0, 1.0)],
        "gold_table Populacao gold_figure",
    ),
    "medallion_halt_on_bad_extraction": Example(
        API_RESPONSES,
        [
            (JANUARY, 3, 2, 0, 1, "halted", None, None, None),
            (FEBRUARY, 3, 2, 0, 0, "published", FEBRUARY, 2, 4.0),
        ],
    ),
    "medallion_restart_after_stop": Example(
        API_RESPONSES,
        [("bronze", "2024", 3, 4.0, 1), ("silver", "2024", 2, 4.0, 1)]
        + [(table, "2024", 2, 4.0, 2) for table in ("ranking", "share", "regional")],
    ),
    "silver_transform": Example(
        DIRTY_POPULATION, [(5.0,), (5.0,), (-1.0,), (None,)], "Populacao"
    ),
    "quality_gate": Example(DIRTY_POPULATION, [(4, 0, 1, False)]),
    "silver_quarantine": Example(
        DIRTY_POPULATION,
        [
            (" 5 ", "accepted"),
            ("5.0", "accepted"),
            ("-1", "negative"),
            ("...", "no_number"),
        ],
        "raw_value verdict",
    ),
    "stream_silver_quarantine": Example(
        DIRTY_POPULATION,
        [("accepted", 2, 10.0), ("negative", 1, -1.0), ("no_number", 1, None)],
        "verdict row_count population_sum",
    ),
    "repeated_key_report": Example(
        DIRTY_POPULATION, [("11", "2024", "p", 4, 2, -1.0, 5.0, True)]
    ),
    "gold_from_stored_silver": Example(
        DIRTY_POPULATION,
        [("ranking", None, 1.0), ("share", 10.0, 50.0), ("regional", 5.0, 0.0)] * 2,
        "gold_table group_figure gold_figure",
    ),
    "gold_population_ranking": Example(
        BASE_POPULATION,
        [("N211", 1), ("N112", 2), ("N121", 2), ("N111", 4)],
        "UF Ranking",
    ),
    "gold_national_share": Example(
        BASE_POPULATION,
        [
            ("111", 200.0, 5.0),
            ("112", 200.0, 15.0),
            ("121", 200.0, 15.0),
            ("211", 200.0, 65.0),
        ],
        "Cod_UF Total_Brasil Percentual_nacional",
    ),
    "gold_regional_gap": Example(
        BASE_POPULATION,
        [
            ("1", 23.33, -13.33),
            ("1", 23.33, 6.67),
            ("1", 23.33, 6.67),
            ("2", 130.0, 0.0),
        ],
        "Cod_Regiao Media_Regional_Ano Diferenca_da_Media",
    ),
    "gold_regional_preview": Example(
        BASE_POPULATION,
        [(1, "N112"), (2, "N121"), (3, "N211"), (4, "N111")],
        "row_position UF",
    ),
    "gold_share_sorted_export": Example(
        BASE_POPULATION,
        [(1, "211"), (2, "112"), (3, "121"), (4, "111")],
        "row_position Cod_UF",
    ),
    "population_wide_export": Example(
        POPULATION_WITH_GAPS | make_hierarchy_input(top="11"),
        [("11", "N11", 100.0, None, 1600.0), ("12", None, None, 5000.0, 625.0)],
        "Cod_UF territory_name y2020 y2021 y2024",
    ),
    "silver_many_tables": Example(
        INDICATOR_LOADS,
        [("d_silver", 1.0), ("d_silver", -5.0), ("d_silver", None)],
        "silver_table Valor",
    ),
    "gold_many_tables": Example(
        INDICATOR_LOADS,
        [("11", 1, -25.0, -2.0, 3.0), ("12", 2, 125.0, -2.0, -3.0)],
        "Cod_UF Ranking share_pct regional_mean regional_gap",
    ),
    "medallion_many_tables": Example(
        INDICATOR_LOADS,
        [
            (True, "11", 3, 12.5, -1.0),
            (True, "12", 2, 37.5, 1.0),
            (True, "21", 1, 50.0, 0.0),
        ],
        "is_stale Cod_UF Ranking share_pct regional_gap",
    ),
    "quality_gate_per_load": Example(
        INDICATOR_LOADS,
        [("d", FIRST, 3, 0, 0, 0, None, True), ("d", SECOND, 3, 0, 1, 1, 0, False)],
    ),
    "silver_time_travel": Example(
        INDICATOR_LOADS, [(0, 1.0), (0, 3.0), (0, 4.0)], "version_number Valor"
    ),
    "silver_rollback_to_good_load": Example(
        INDICATOR_LOADS, [(1, 1.0), (1, 3.0), (1, 4.0)], "versions_undone Valor"
    ),
    "load_diff": Example(
        INDICATOR_LOADS,
        [("12", "updated", 3.0, -5.0), ("21", "deleted", 4.0, None)]
        + [("22", "inserted", None, None)],
        "Cod_UF change_kind old_value new_value",
    ),
    "value_marker_report": Example(
        INDICATOR_LOADS,
        [("d", "number", 5, 3, 500 / 7), ("d", "withheld", 1, 1, 100 / 7)]
        + [("d", "header", 1, 1, 100 / 7)],
    ),
    "bronze_column_profile": Example(
        make_indicator_inputs(
            *(dict(dataset="d", loaded_at=FIRST, v=v) for v in (" ", "bé", "bé", None))
        ),
        [("d", "v", 4, 1, 1, 2, 2, "bé", 2)]
        + [
            ("d", prefix + suffix, 4, 4, 0, 0, None, None, None)
            for prefix in ("d1", "d2", "d3", "d4", "m", "n")
            for suffix in "cn"
        ],
    ),
    "leading_digit_audit": Example(
        make_indicator_inputs(
            *(
                make_indicator_row("d", "11", value)
                for value in (0, 0.019, -100, 1e5, 92)
            )
        ),
        [
            ("d", digit, count, 25.0 * count, 100 * log10((digit + 1) / digit))
            for digit, count in enumerate([3, 0, 0, 0, 0, 0, 0, 0, 1], 1)
        ],
    ),
    "coverage_gaps": Example(POPULATION_WITH_GAPS, [("11", "2021", "2021", 1)]),
    "estimate_spikes": Example(
        make_population_input(*make_yearly_series("11", 2019, 10, 31, 10, 30, 9, 28)),
        [
            ("11", "2020", 31.0, 10.0, 10.0, "high"),
            ("11", "2023", 9.0, 30.0, 28.0, "low"),
        ],
    ),
    "series_breaks": Example(
        make_population_input(
            *make_yearly_series("a", 2017, 10, 10, 20, 20, 99, 20, 5, 5)
        )
        | make_boundary_changes_input((2019, "merge", "b", "a", 10_000)),
        [("a", "2019", 10.0, 20.0, 2019), ("a", "2023", 20.0, 5.0, None)],
    ),
    "territory_reference_check": Example(
        FEDERAL_UNITS
        | make_hierarchy_input(a="111")
        | make_indicator_inputs(
            *(make_indicator_row("d", code, 1) for code in (None, "0", "129", "111")),
            make_indicator_row("d", "111", 1, d1n="n111"),
        ),
        [(None, "no_code"), (None, "country"), ("Baixo", "unknown_code")]
        + [("Alto", "ok"), ("Alto", "name_differs")],
        "state_name finding",
    ),
    "territory_name_matching": Example(
        make_hierarchy_input(top="orte orto ovo")
        | make_indicator_inputs(
            *(
                make_indicator_row("d", None, 1, d1n=name)
                for name in (" NÓRTE", "Nort", "Novos", "Sul", "Sul")
            )
        ),
        [
            (" NÓRTE", 1, 0, 1, "orte"),
            ("Nort", 1, 1, 2, None),
            ("Novos", 1, 1, 1, "ovo"),
        ]
        + [("Sul", 2, None, 0, None)],
    ),
    "territory_name_variants": Example(
        make_hierarchy_input(top="11")
        | {
            "populacao_raw": [
                dict(d1c="11", d1n=name, v="1") for name in ("Sé", "Sé", "Se", "SE")
            ]
        },
        [("11", 3, "Sé", 2, "N11")],
    ),
    "silver_upsert_revisions": Example(
        POPULATION_WITH_REVISIONS,
        [("111", 50.0, 2, "updated"), ("113", 7.0, 4, "inserted")]
        + [("121", 30.0, None, "original"), ("211", 130.0, None, "original")],
        "Cod_UF Populacao revision_id origin",
    ),
    "gold_incremental_refresh": Example(
        POPULATION_WITH_REVISIONS,
        [
            ("111", 217.0, 23.04),
            ("113", 217.0, 3.23),
            ("121", 217.0, 13.82),
            ("211", 217.0, 59.91),
        ],
        "Cod_UF Total_Brasil Percentual_nacional",
    ),
    "revision_history": Example(
        POPULATION_WITH_REVISIONS,
        [
            (1, 11.0, make_timestamp(days=3), False),
            (2, 50.0, None, True),
            (4, 7.0, None, True),
        ],
        "revision_id Populacao valid_to is_current",
    ),
    "estimates_as_known": Example(
        POPULATION_WITH_REVISIONS,
        [("111", 11.0, 5), ("113", 7.0, 4), ("121", 30.0, None), ("211", 130.0, None)],
        "Cod_UF Populacao revision_id",
    ),
    "revision_impact": Example(
        POPULATION_WITH_REVISIONS, [("2024", "11", 3, 40.0, 7.0, 40.0, -30.0, 57.0)]
    ),
    "stream_revision_upsert": Example(
        POPULATION_WITH_REVISIONS,
        [("111", 50.0, 2), ("113", 7.0, 4)],
        "Cod_UF Populacao revision_id",
    ),
    "stream_gold_ranking": Example(
        POPULATION_WITH_REVISIONS,
        [("211", 1), ("111", 2), ("121", 3), ("113", 4)],
        "Cod_UF Ranking",
    ),
    "stream_regional_totals": Example(
        POPULATION_WITH_REVISIONS,
        [("2024", "1", 3, 87.0, 29.0), ("2024", "2", 1, 130.0, 130.0)],
    ),
    "stream_revision_windows": Example(
        POPULATION_WITH_REVISIONS,
        [
            (date(2025, 1, 2), "1", 2, 0, 0, 0),
            (date(2025, 1, 3), "1", 2, 1, 1, 2 * 86_400),
            (date(2025, 1, 4), "1", 1, 0, 1, 147 * 86_400),
        ],
    ),
    "stream_revision_alerts": Example(
        POPULATION_WITH_REVISIONS, [(2, "111", "2024", 10.0, 50.0, 400.0)]
    ),
    "state_scorecard": Example(
        BASE_POPULATION | FEDERAL_UNITS,
        [
            ("2024", "11", "Alto", "North", 40.0, 2, 20.0, 35.0, 5.0),
            ("2024", "12", "Baixo", "North", 30.0, 3, 15.0, 35.0, -5.0),
            ("2024", "21", "Campo", "South", 130.0, 1, 65.0, 130.0, 0.0),
        ],
    ),
    "top_territories_per_state": Example(
        BASE_POPULATION | FEDERAL_UNITS,
        [("111", 2, 25.0, 100.0), ("112", 1, 75.0, 75.0)]
        + [("121", 1, 100.0, 100.0), ("211", 1, 100.0, 100.0)],
        "Cod_UF Ranking state_pct cumulative_pct",
    ),
    "population_subtotals": Example(
        FEDERAL_UNITS
        | make_population_input(("111", 2024, 10), ("121", 2024, 30), ("991", 2024, 5)),
        [("state", "11", 1, 10.0), ("state", "12", 1, 30.0), ("region", "1", 2, 20.0)]
        + [
            ("state", "unknown", 1, 5.0),
            ("region", "unknown", 1, 5.0),
            ("country", "0", 3, 15.0),
        ],
        "area_level area_code territory_count population_mean",
    ),
    "rank_movement": Example(
        POPULATION_WITH_GAPS,
        [
            ("2020", "11", 100.0, 1, None, None, "entered"),
            ("2021", "12", 5000.0, 1, None, None, "entered"),
            ("2024", "11", 1600.0, 1, None, None, "entered"),
            ("2024", "12", 625.0, 2, 1, -1, "stayed"),
        ],
    ),
    "yearly_growth": Example(
        POPULATION_WITH_GAPS,
        [
            ("11", "2024", 1600.0, 4, 1500.0, 2.0, 1.0),
            ("12", "2024", 625.0, 3, -4375.0, 0.5, 1.0),
        ],
    ),
    "series_interpolation": Example(
        make_population_input(("11", 2021, 0), ("11", 2024, 30)),
        [
            ("2021", 0.0, False),
            ("2022", 10.0, True),
            ("2023", 20.0, True),
            ("2024", 30.0, False),
        ],
        "Ano Populacao is_filled",
    ),
    "size_class_transitions": Example(
        POPULATION_WITH_GAPS,
        [("2021", "2020", 0, -1, 1, -100.0), ("2021", "2020", -1, 5000, 1, 5000.0)]
        + [("2024", "2021", -1, 0, 1, 1600.0), ("2024", "2021", 5000, 0, 1, -4375.0)],
    ),
    "regional_median_gap": Example(
        make_population_input(
            ("11", 2024, 1), ("12", 2024, 1), ("13", 2024, 4), ("14", 2024, 90)
        ),
        [("11", 2.5, -1.5, 0.0), ("12", 2.5, -1.5, 0.0)]
        + [("13", 2.5, 1.5, 50.0), ("14", 2.5, 87.5, 75.0)],
        "Cod_UF regional_median median_gap pct_smaller",
    ),
    "population_concentration": Example(
        BASE_POPULATION, [("2024", 4, 200.0, 0.45, 1, 100.0)]
    ),
    "inequality_decomposition": Example(
        make_population_input(
            ("111", 2024, 8), ("112", 2024, 0), ("121", 2024, 0), ("122", 2024, 0)
        ),
        [("2024", log(4), log(2), log(2))],
    ),
    "category_share": Example(
        make_indicator_inputs(
            *(
                make_indicator_row("d", "11", *args)
                for args in [(1, "a"), (4, "a"), (4, "b"), (2, "c"), (99, None)]
            )
        ),
        [("a", 10.0, 1, 40.0), ("b", 10.0, 1, 40.0), ("c", 10.0, 3, 20.0)],
        "Cod_Categoria category_total Ranking share_pct",
    ),
    "small_cell_suppression": Example(
        make_indicator_inputs(
            *(
                make_indicator_row("empregos", "lone", value, str(i))
                for i, value in enumerate([3, 0])
            ),
            *(
                make_indicator_row("empregos", "ones", value, str(i))
                for i, value in enumerate([1, 1, 50, 60])
            ),
            *(
                make_indicator_row("empregos", "mixed", value, str(i))
                for i, value in enumerate([2, 5, 50])
            ),
        ),
        [
            ("lone", None, None),
            ("lone", 0.0, None),
            ("ones", 60.0, 112.0),
            ("mixed", 50.0, 57.0),
        ]
        + [("ones", None, 112.0)] * 3
        + [("mixed", None, 57.0)] * 2,
        "Cod_UF Valor category_total",
    ),
    "per_capita_indicators": Example(
        POPULATION_WITH_GAPS
        | make_indicator_inputs(
            make_indicator_row("obitos", "11", 3, year=2023),
            make_indicator_row("obitos", "12", 3, year=2020),
        ),
        [("11", "2020", 30.0), ("12", None, None)],
        "Cod_UF estimate_year per_thousand",
    ),
    "age_structure": Example(
        make_indicator_inputs(
            *(
                make_indicator_row("faixas_etarias", "11", 10, str(age))
                for age in range(0, 90, 15)
            ),
            make_indicator_row("faixas_etarias", "12", 10, "0"),
        ),
        [
            ("11", "2024", 10.0, 30.0, 20.0, 100.0, 200.0),
            ("12", "2024", 10.0, *[None] * 4),
        ],
    ),
    "demographic_balance": Example(
        make_population_input(
            *make_yearly_series("11", 2023, 100, 110),
            *make_yearly_series("12", 2023, 100, 110),
        )
        | make_indicator_inputs(
            make_indicator_row("nascimentos", "11", 30),
            make_indicator_row("nascimentos", "12", -30),
            *(make_indicator_row("obitos", code, 12) for code in ("11", "12")),
            *(
                make_indicator_row("saldo_migratorio", code, -9)
                for code in ("11", "12")
            ),
        ),
        [("11", 30.0, -9.0, 1.0), ("12", None, -9.0, None)],
        "Cod_UF births net_migration residual",
    ),
    "urban_population_by_state": Example(
        make_population_input(("111", 2024, 100), ("112", 2024, 100), ("113", 2024, 50))
        | make_indicator_inputs(
            *(
                make_indicator_row("taxa_urbana", *args)
                for args in [("111", 80), ("111", 800), ("112", 20)]
            )
        ),
        [("2024", "11", 100.0, 50.0, 80.0)],
    ),
    "territory_ancestry": Example(
        make_hierarchy_input(top="a", a="b", gone="c", x="y", y="x"),
        [
            ("a", "a", 0, "a", "root"),
            ("b", "a", 1, "a/b", "root"),
            ("c", "c", 0, "c", "orphan"),
        ]
        + [("x", "y", 1, "y/x", "cycle"), ("y", "x", 1, "x/y", "cycle")],
    ),
    "hierarchy_population_totals": Example(
        POPULATION_WITH_HIERARCHY,
        [("a", 3, 70.0), ("b", 1, 130.0), ("all", 4, 200.0)],
        "territory_code descendant_count population_sum",
    ),
    "share_of_parent": Example(
        POPULATION_WITH_HIERARCHY,
        [("111", 100 / 7, -20.0), ("112", 300 / 7, 10.0), ("121", 300 / 7, 10.0)]
        + [("211", 100.0, None)],
        "Cod_UF parent_pct gap_to_others",
    ),
    "control_total_reconciliation": Example(
        POPULATION_WITH_CONTROL_TOTALS,
        [
            ("a", "2024", 71.0, 3, 70.0, -1.0, True),
            ("b", "2024", 9.0, 1, 130.0, 121.0, False),
        ],
    ),
    "apportion_control_totals": Example(
        POPULATION_WITH_CONTROL_TOTALS,
        [("111", 10), ("112", 31), ("121", 30), ("211", 9)],
        "Cod_UF adjusted",
    ),
    "age_band_raking": Example(
        POPULATION_WITH_HIERARCHY
        | make_indicator_inputs(
            *(
                make_indicator_row("faixas_etarias", code, 5, age_band, 2020)
                for code in ("111", "112")
                for age_band in ("0", "15")
            ),
            make_indicator_row("faixas_etarias", "a", 8, "0"),
            make_indicator_row("faixas_etarias", "a", 32, "15"),
        ),
        [("111", "0", 2.0), ("111", "15", 8.0), ("112", "0", 6.0), ("112", "15", 24.0)],
        "Cod_UF age_band people",
    ),
    "boundary_change_audit": Example(
        make_boundary_changes_input(
            (2021, "split", "a", "b", 6000),
            (2021, "split", "a", "c", 5000),
            (2021, "split", "a", "c", 4000),
            (2022, "merge", "b", "d", 9000),
            (2022, "transfer", "c", "c", 100),
            (None, "recode", "d", "e", 10_000),
        ),
        [
            (1, 11_000, "over_allocated"),
            (2, 11_000, "over_allocated"),
            (3, None, "repeat"),
        ]
        + [(4, 9000, "under_allocated"), (5, None, "no_move"), (6, None, "incomplete")],
        "change_id leaving_bp finding",
    ),
    "comparable_areas": Example(
        POPULATION_WITH_BOUNDARY_CHANGES,
        [
            ("a", "2020", 3, 2, 110.0),
            ("a", "2022", 3, 1, 40.0),
            ("z", "2020", 1, 1, 1.0),
        ],
    ),
    "rebase_to_current_boundaries": Example(
        POPULATION_WITH_BOUNDARY_CHANGES,
        [
            ("a", "2020", 75.0),
            ("c", "2020", 35.0),
            ("c", "2022", 40.0),
            ("z", "2020", 1.0),
        ],
    ),
    "population_trend_forecast": Example(
        make_population_input(
            *make_yearly_series("11", 2020, 1, 2, 4, 8, 16),
            *make_yearly_series("12", 2021, 1, 2, 4, 8),
        ),
        [("11", str(2025 + offset), 32.0 * 2**offset, 2.0, 5) for offset in range(5)],
    ),
    "forecast_backtest": Example(DOUBLING_POPULATION, [(0, 1, 1, -20.0, 20.0, 60.0)]),
}
