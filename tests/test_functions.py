"""Tests for column expressions against Python reference implementations and Spark built-ins.

The malformed cells, names and response bodies are synthetic test data.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from popstrata.functions.cells import (
    is_year,
    extract_region_code,
    extract_state_code,
    classify_value,
)
from popstrata.functions.names import normalize_name
from popstrata.functions.numbers import (
    parse_double,
    is_valid_amount,
    percent,
    fast_round,
)
from popstrata.functions.payloads import parse_json_objects
from tests.awkward_tables import NAMES
from tests.building import frame, settings
from tests.comparing import assert_same_rows

PARSEABLE_NUMBERS = {
    "12": 12.0,
    " 12\t": 12.0,
    "+5.50": 5.5,
    "-.5": -0.5,
    "5.": 5.0,
    "1E3": 1000.0,
    "1e999": math.inf,
    "NaN": math.nan,
    "-Infinity": -math.inf,
}
UNPARSEABLE_NUMBERS = [None, "", " ", "-", "..", "X", "12,5", "1 2", "1e", "١٢"]
UNPARSEABLE_NUMBERS += ["12d", "12f", "0x1p3", "inf"]


def assert_maps(spark, expression, expected, input_type="string"):
    input_df = frame(spark, [(value,) for value in expected], f"x {input_type}")
    assert_same_rows(input_df.select("x", expression), expected.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_double_returns_number_or_null_without_raising(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark,
            parse_double("x"),
            PARSEABLE_NUMBERS | dict.fromkeys(UNPARSEABLE_NUMBERS),
        )


def test_is_valid_amount_requires_finite_non_negative_value(spark):
    invalid = dict.fromkeys([-1e-300, math.nan, math.inf, -math.inf], False)
    expected = {-0.0: True, 1.7e308: True, None: None, **invalid}
    assert_maps(spark, is_valid_amount(F.col("x")), expected, "double")


def test_percent_returns_null_for_zero_denominator(spark):
    assert_maps(
        spark, percent(F.lit(1.0), "x"), {4.0: 25.0, 0.0: None, None: None}, "double"
    )


def test_fast_round_rounds_decimal_ties_away_from_zero(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        0.285: 0.29,
        8.325: 8.33,
        1.0049: 1.0,
        None: None,
    }
    assert_maps(spark, fast_round(F.col("x"), 2), expected, "double")


@pytest.mark.parametrize("digits", [-1, 0, 2, 9])
def test_fast_round_matches_spark_round(spark, digits):
    step = F.col("id") - 20_000
    any_magnitude = (F.rand(1) - 0.5) * F.pow(10, F.col("id") % 30 - 12)
    large_tie = F.floor(F.rand(2) * 1e11) + 0.005
    special = [F.lit(number) for number in (math.nan, math.inf, -0.0, 1.7e308)]
    cases = F.array(
        step / 2, step / 1000, step / 1e10, any_magnitude, large_tie, *special
    )
    numbers_df = spark.range(40_000).select(F.explode(cases).alias("x"))
    differs = fast_round(F.col("x"), digits).cast("string") != F.round(
        "x", digits
    ).cast("string")
    assert numbers_df.filter(differs).take(3) == []


def test_is_year_requires_exactly_four_ascii_digits(spark):
    invalid = dict.fromkeys(
        ["", "202", "20201", "2020*", "2020\n", " 202", "-202", "٢٠٢٠"], False
    )
    assert_maps(
        spark, is_year("x"), {"2020": True, "0000": True, None: None, **invalid}
    )


def test_region_and_state_codes_are_untrimmed_prefixes(spark):
    assert_maps(
        spark, extract_region_code("x"), {"3504": "3", " 35": " ", "": "", None: None}
    )
    assert_maps(spark, extract_state_code("x"), {"3504": "35", "0": "0"})


def test_classify_value_identifies_each_category(spark):
    expected = {
        None: "null",
        "Valor": "header",
        " 7 ": "number",
        "  ": "blank",
        "-": "nil",
        " .. ": "not_applicable",
        "...": "not_available",
        "X": "withheld",
        **dict.fromkeys(["x", " Valor", "NaN", "12,5"], "garbled"),
    }
    assert_maps(spark, classify_value("x"), expected)


def test_normalize_name_matches_unicodedata_reference(spark):
    def normalize_in_python(name):
        decomposed = unicodedata.normalize("NFD", name)
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return re.sub(" +", " ", unaccented.lower()).strip(" ")

    names = [*NAMES, "  ÁGUA   Çedo ", "Ǖber", "a \N{COMBINING ACUTE ACCENT} b"]
    assert_maps(
        spark,
        normalize_name("x"),
        {name: name and normalize_in_python(name) for name in names},
    )


def test_parse_json_objects_requires_single_complete_array_of_objects(spark):
    def count_objects(body):
        try:
            parsed = json.loads(body)
        except ValueError:
            return None
        is_valid = isinstance(parsed, list) and all(
            isinstance(item, dict) for item in parsed
        )
        return len(parsed) if is_valid else None

    payload = '[{"V": "1", "D1N": "a]b"},\n {}]'
    truncated = [payload[:length] for length in range(len(payload) + 1)]
    suffixed = [
        payload + tail
        for tail in (" \n", payload, f",{payload}", "]", "x", '],"seal":0}')
    ]
    others = [
        "[]",
        "null",
        '{"V": "1"}',
        "[1]",
        "[null]",
        "[[]]",
        "[{},]",
        "[{'V': 1}]",
        "<html>",
    ]
    expected = {body: count_objects(body) for body in truncated + suffixed + others}
    assert_maps(spark, F.array_size(parse_json_objects("x")), expected)


def test_json_values_are_parsed_as_strings(spark):
    expected = {
        r'[{"V": "São \"J\""}]': 'São "J"',
        '[{"V": 123456789012345678901234567890}]': "123456789012345678901234567890",
        '[{"V": null}]': None,
        '[{"v": "other key"}]': None,
    }
    assert_maps(spark, parse_json_objects("x")[0]["V"], expected)
