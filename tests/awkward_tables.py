"""Generators for input tables with a high proportion of edge cases.

All names, codes, responses and malformed values are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from itertools import cycle, pairwise, product
from pathlib import Path
from random import Random

from tests.building import make_timestamp, write_input

HOT_CODE = "1100"
LOCALITIES = [
    f"{state}{number:02d}" for state in ("11", "21") for number in range(14)
] + [
    "1200",
    "9900",
    "0042",
    "0",
    "",
    " 11",
]
STATES = ["11", "12", "21"]
DISTRICTS = ["11D1", "11D2", "21D1"]
YEARS = ["2001", "2008", "2015", "2017", "2019", "2020", "2022", "2024"]
EDGE_CASE_YEARS = [None, "", "2020*", "2020 ", "2020\n", "٢٠٢٠", "1999", "2031"]
NON_NUMERIC_VALUES = [None, "", " ", "-", " .. ", "...", "X", "x", "12,5", "12d"]
NON_NUMERIC_VALUES += ["Valor", " Valor", "valor"]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-7",
    " 12 ",
    "+5.50",
    "1e3",
    ".5",
    "5000",
    "500000",
    "1e12",
]
NOT_FINITE = ["NaN", "Infinity", "-Infinity"]
NAMES = [
    "São Bento",
    "Sa\N{COMBINING TILDE}o  Bento ",
    "SAO BENTA",
    "São Bentos",
    "ão Bento",
    "Vila Nova",
    "Vila Nvoa",
    'Foz, "a Velha"',
    " Barra\\Sul ",
    "Duas\nLinhas",
    "Ilha 😀",
    "Ilha Ａ",
    "A",
    "",
    None,
]
CATALOG = [
    ("totais_controle", True, False),
    ("faixas_etarias", True, False),
    ("nascimentos", True, False),
    ("obitos", False, False),
    ("saldo/migração {2}*", True, True),
    ("", True, False),
    ("emptied", True, False),
    ("never_loaded", True, False),
]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write every input table in random row order, split across three files."""
    rng = Random(seed)
    tables = {
        "populacao_raw": _generate_population(rng),
        "indicadores_raw": _generate_indicators(rng),
        "api_responses": _generate_responses(rng),
        "populacao_revisions": _generate_revisions(rng),
        "territories": _generate_territories(rng),
        "boundary_changes": _generate_boundary_changes(rng),
        "federal_units": [
            (s, f"Estado {s}", f"E{s}", s[0], f"R{s[0]}") for s in STATES
        ],
        "dataset_catalog": list(CATALOG),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_input(data_dir, table, rows[part::3])


def _random_value(rng: Random) -> str | None:
    typical = [str(rng.choice([40, 300, 4_000, 30_000]) * rng.randint(1, 3))]
    return rng.choice(
        rng.choices([typical, EDGE_CASE_NUMBERS, NON_NUMERIC_VALUES], [8, 1, 1])[0]
    )


def _random_cell(
    rng: Random, code: str | None, year: str | None, **overrides: object
) -> dict:
    return {
        "d1c": code,
        "d1n": rng.choice(NAMES),
        "d2c": year,
        "d2n": year,
        "d3c": rng.choice(["1"] * 9 + [None]),
        "mc": rng.choice(["12"] * 9 + [None]),
        "mn": "Pessoas",
        "nc": "30",
        "v": _random_value(rng),
        **overrides,
    }


def _generate_population(rng: Random) -> list[dict]:
    codes = [*LOCALITIES, *DISTRICTS[:1], "C1", "SELF", None]
    rows = [_random_cell(rng, code, year) for code, year in product(codes, YEARS)]
    rows += [_random_cell(rng, rng.choice(codes), rng.choice(YEARS)) for _ in range(30)]
    rows += [_random_cell(rng, rng.choice(codes), year) for year in EDGE_CASE_YEARS * 3]
    rows += [_random_cell(rng, code, "2003", v="0") for code in LOCALITIES[:3]]
    rows += [_random_cell(rng, code, "2004", v="...") for code in LOCALITIES[:12]]
    rows += [_random_cell(rng, "2101", "2005", v=value) for value in [*NOT_FINITE, "7"]]
    rows += [_random_cell(rng, "7700", year, v="9") for year in ("0998", "1001")]
    return rows + [_random_cell(rng, HOT_CODE, "2024", v="90000")] * (len(rows) // 2)


def _generate_indicators(rng: Random) -> list[dict]:
    def make_load(dataset: str, day: int, cells: list[dict]) -> list[dict]:
        header = {"d1c": "Código", "v": "Valor"}
        metadata = {"dataset": dataset, "loaded_at": make_timestamp(days=day)}
        return [{**cell, **metadata} for cell in [header, *cells, *cells[:3]]]

    def make_cells(
        codes: list, years: list, categories: tuple = (None,), **overrides: object
    ) -> list[dict]:
        keys = product(codes, years, categories)
        sampled = [key for key in keys if rng.random() < 0.9]
        return [
            _random_cell(rng, code, year, d4c=category, **overrides)
            for code, year, category in sampled
        ]

    ages = ("0", "15", "30", "45", "60", "75", "90")
    all_codes = [*LOCALITIES, "7700", "8800", None]
    age_cells = make_cells(LOCALITIES, ["2020"], ages) + make_cells(
        [*DISTRICTS, None], ["2024"], (*ages, None)
    )
    null_code_cells = [
        _random_cell(rng, None, "2024", d1n=name)
        for name in [*NAMES, "Ilha", "Nenhures"] * 2
    ]
    high_cardinality_cells = make_cells(
        ["0"], ["2024"], tuple(map(str, range(150))), d3c="1"
    )
    non_finite_cells = [
        _random_cell(rng, HOT_CODE, "2024", v=value) for value in NOT_FINITE
    ]
    return [
        *make_load(
            "totais_controle", 10, make_cells(DISTRICTS, YEARS, d1n="Distrito", v="77")
        ),
        *make_load(
            "totais_controle",
            150,
            make_cells([*DISTRICTS, "SELF", "GONE", None], YEARS + ["2003"]),
        ),
        *make_load("faixas_etarias", 129, age_cells),
        *make_load(
            "nascimentos",
            20,
            make_cells(all_codes, ["2023", "2024"], d1n="Lugar", v="300"),
        ),
        *make_load("nascimentos", 60, make_cells(all_codes, ["2023", "2024"])),
        *make_load(
            "nascimentos",
            130,
            make_cells(all_codes, ["2000", "2023", "2024", None]) + non_finite_cells,
        ),
        *make_load(
            "obitos", 140, make_cells(all_codes, ["2024", "2020*"]) + null_code_cells
        ),
        *make_load(
            CATALOG[4][0], 30, make_cells(LOCALITIES, ["2024"], d1n="Lugar", v="-5")
        ),
        *make_load("", 30, high_cardinality_cells + make_cells(LOCALITIES, ["2024"])),
        *make_load("emptied", 30, make_cells(LOCALITIES[:4], ["2024"])),
        *make_load("emptied", 40, []),
        *make_load(
            "unlisted", 30, make_cells(LOCALITIES[:4], ["2024"], d1n="Lugar", v="-5")
        ),
    ]


def _generate_responses(rng: Random) -> list[tuple]:
    def make_body(is_clean: bool) -> str:
        cells = [{"V": "Valor", "D1N": "Território", "D2N": "Período"}]
        for _ in range(rng.randint(0, 12)):
            cell = _random_cell(
                rng, rng.choice([*LOCALITIES, None]), rng.choice(YEARS[:2])
            )
            if is_clean:
                cell.update(
                    d1n=cell["d1n"] or "Lugar",
                    v=None if cell["v"] == "-7" else cell["v"],
                )
            extra = rng.choice(
                [{}, {}, {"OBS": None}, {"V": 41}, {"v": [1]}, {"": "é"}]
            )
            cells.append(
                {**{key.upper(): value for key, value in cell.items()}, **extra}
            )
        json_options = rng.choice([{}, {"indent": 1}, {"ensure_ascii": False}])
        return json.dumps(cells + rng.choice([[], [{}]]), **json_options)

    valid = '[{"D1N": "Perdido", "D2N": "2001", "V": "1"}]'
    malformed = [
        None,
        "",
        "[]",
        "ocupado",
        '{"V": "1"}',
        "[1]",
        '[{"V": "1"}, null]',
        valid[:-1],
    ]
    malformed += [
        valid + valid,
        f"{valid},{valid}",
        valid + "]",
        valid.replace("Per", "Per\n"),
    ]
    rows = []
    for month, is_clean in [(1, False), (2, True), (3, False), (4, True)]:
        bodies = [make_body(is_clean) for _ in range(9)] + malformed
        bodies += [] if is_clean else ['[{"D2N": "2001", "V": -3}]']
        for body in bodies:
            page = rng.choice(["/p/1"] * 4 + [f"/p/{number}" for number in range(2, 9)])
            fetched_at = make_timestamp(
                days=rng.choice([31 * month, 200]), seconds=rng.randint(0, 1)
            )
            status = rng.choice([200] * 6 + [503, None])
            rows.append(
                (len(rows), date(2025, month, 1), page, fetched_at, status, body)
            )
    return rows


def _generate_revisions(rng: Random) -> list[tuple]:
    def make_revision(
        revision_id: int, change_type: str, code: str | None, year: str | None
    ) -> tuple:
        published_at = make_timestamp(hours=rng.randint(0, 12) * 6)
        delay = timedelta(
            seconds=rng.choice([-1.5, 0, 59.9, 86_400, 86_400.5, 2_000_000])
        )
        value = rng.choice(
            ["300", "300", "330", "NaN", _random_value(rng), _random_value(rng)]
        )
        name = rng.choice(NAMES)
        return (
            revision_id,
            published_at,
            published_at + delay,
            change_type,
            code,
            name,
            year,
            value,
            None,
        )

    keys = [(HOT_CODE, "2024")] * 90 + [(HOT_CODE, year) for year in EDGE_CASE_YEARS]
    codes = [*LOCALITIES, "8800", None]
    years = ["2020", "2024", "2025"]
    keys += [(rng.choice(codes), rng.choice(years)) for _ in range(150)]
    changes = [
        (rng.choice(["upsert"] * 3 + ["delete", "DELETE"]), *key) for key in keys
    ]
    changes += [("delete", code, "2003") for code in LOCALITIES[:3]]
    rows = [
        make_revision(revision_id, *change)
        for revision_id, change in enumerate(changes)
    ]
    return rows + rng.sample(rows, 30) + [rows[0]] * 100


def _generate_territories(rng: Random) -> list[tuple]:
    parents = {
        code: rng.choice([*DISTRICTS, "11D1", "11D1"]) for code in LOCALITIES[:-5]
    }
    parents.update(
        {"2113": "C2", "2112": "GONE", "2111": "SELF", "2110": None, "": "11D2"}
    )
    parents.update({"C1": "C2", "C2": "C3", "C3": "C1", "SELF": "SELF"})
    parents.update({"11D2": "GONE", "21D1": "C1"})
    parents.update(pairwise(["11D1", *(f"L{level}" for level in range(9)), None]))
    levels = ["25", None]
    return [
        (
            code,
            rng.choice([rng.choice(NAMES), f"Lugar {code}"]),
            rng.choice(levels),
            parent,
        )
        for code, parent in parents.items()
    ]


def _generate_boundary_changes(rng: Random) -> list[tuple]:
    codes = [*LOCALITIES[:16], "N1", "N2", None]
    changes = [
        (
            rng.choice([1990, 2008, 2008, 2016, 2020, 2021, 2030, None]),
            rng.choice(codes),
            rng.choice(codes),
            rng.choice([10_000, 10_000, 7_000, 2_500, 1, 0, -5, None]),
        )
        for _ in range(25)
    ]
    chain = ["2110", *(f"R{step}" for step in range(9)), "2110"]
    changes += [
        (2010 + step, *edge, 9_000) for step, edge in enumerate(pairwise(chain))
    ]
    changes += [(2016, "2111", "2112", 5_000), (2016, "2112", "2111", 10_000)]
    changes += [(2018, "2112", f"S{part}", 300) for part in range(40)]
    changes += [(2023, "S1", "S2", 10_000), (2016, "2111", "2112", 6_000)]
    change_types = cycle(["transfer", "split", "merge", "recode", None])
    return [
        (change_id, year, next(change_types), *transfer)
        for change_id, (year, *transfer) in enumerate(changes)
    ]
