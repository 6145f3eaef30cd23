"""Tests for the files written by the layer jobs, as seen by readers outside Spark."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from popstrata.operators.quality import QualityError
from popstrata.plans.layers.datasets import DatasetTables, silver_many_tables
from popstrata.plans.layers.exports import (
    SORTED_SHARES,
    WIDE_POPULATION,
    gold_share_sorted_export,
    population_wide_export,
)
from popstrata.plans.layers.gated_datasets import (
    FAILED_LOADS,
    GATED,
    medallion_many_tables,
)
from popstrata.plans.layers.gold import REGIONAL, SHARE, gold_regional_gap
from popstrata.plans.layers.publishing import gold_table_locations, publish_gold
from popstrata.plans.layers.silver import (
    POPULATION,
    SILVER,
    quality_gate,
    silver_quarantine,
    silver_transform,
)
from popstrata.plans.layers.star import FACTS, gold_star_schema
from popstrata.sql_definitions import definition
from tests.building import make_timestamp, read_rows, write_input
from tests.comparing import assert_matches_sql, assert_same_rows


def list_part_files(table):
    (table_dir,) = table.folders()
    return sorted(Path(table_dir).glob("part-*"))


def read_rows_in_file_order(table):
    files = list_part_files(table)
    assert len(files) > 1
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def test_regional_table_is_sorted_by_year_and_gap_descending(
    spark, lake, awkward_dir, as_if_large
):
    def get_sort_key(row):
        year, gap = row["Ano"], row["Diferenca_da_Media"]
        gap_key = (0, 0) if gap is None else (2, 0) if math.isnan(gap) else (1, gap)
        return year is not None, year or "", gap_key

    gold_regional_gap(spark, awkward_dir, lake.root)
    keys = [
        get_sort_key(row)
        for row in read_rows_in_file_order(lake.table(REGIONAL.location))
    ]
    assert keys == sorted(keys, reverse=True)


def test_share_export_is_sorted_by_row_position(spark, lake, awkward_dir, as_if_large):
    row_count = gold_share_sorted_export(spark, awkward_dir, lake.root).count()
    positions = [
        row["row_position"]
        for row in read_rows_in_file_order(lake.table(SORTED_SHARES))
    ]
    assert positions == list(range(1, row_count + 1))


def test_exported_names_round_trip_through_standard_csv_reader(
    spark, lake, awkward_dir
):
    row_count = population_wide_export(spark, awkward_dir, lake.root).count()
    exported = {}
    for file in list_part_files(lake.table(WIDE_POPULATION)):
        with file.open(encoding="utf-8", newline="") as csv_file:
            exported |= {
                row["Cod_UF"]: row["territory_name"] for row in csv.DictReader(csv_file)
            }
    territories = read_rows(awkward_dir, "territories")
    names_by_code = {
        row["territory_code"]: row["territory_name"] for row in territories
    }
    assert len(exported) == row_count and "0042" in exported
    assert exported == {code: names_by_code.get(code) or "" for code in exported}


def test_load_overwrites_only_its_own_dataset_directory(spark, lake, tmp_path):
    def run_load(day, values):
        data_dir = tmp_path / str(day)
        write_input(
            data_dir, "dataset_catalog", [(name, True, False) for name in values]
        )
        rows = [
            dict(dataset=name, loaded_at=make_timestamp(days=day), v=v)
            for name, v in values.items()
        ]
        write_input(data_dir, "indicadores_raw", rows)
        silver_many_tables(spark, str(data_dir), lake.root)

    run_load(1, {"kept": "1", "reloaded": "2", "emptied": "3"})
    run_load(2, {"reloaded": "4", "emptied": "Valor"})
    tables = DatasetTables(lake, "silver")
    assert pq.read_table(tables.folder("kept"))["Valor"].to_pylist() == [1.0]
    assert pq.read_table(tables.folder("reloaded"))["Valor"].to_pylist() == [4.0]
    assert tables.folder("emptied") is None


@pytest.mark.parametrize(("count", "is_shared"), [(12, False), (64, True)])
def test_single_input_file_is_split_across_tasks_only_with_many_datasets(
    spark, lake, tmp_path, as_if_large, count, is_shared
):
    names = [f"set{n}" for n in range(count)]
    values = list(enumerate(names + names[:1] * 100))
    write_input(tmp_path, "dataset_catalog", [(name, True, False) for name in names])
    rows = [
        dict(dataset=name, loaded_at=make_timestamp(days=1), v=str(n))
        for n, name in values
    ]
    write_input(tmp_path, "indicadores_raw", rows)
    silver_df = silver_many_tables(spark, str(tmp_path), lake.root).select(
        "Valor", "silver_table"
    )
    assert_same_rows(silver_df, [(float(n), f"{name}_silver") for n, name in values])
    files = pq.ParquetDataset(DatasetTables(lake, "silver").folder(names[0])).files
    assert (len(files) > 1) == is_shared


def test_stale_silver_is_rebuilt_in_its_original_mode(spark, lake, tmp_path):
    def write_raw_values(*values):
        write_input(
            tmp_path, "populacao_raw", [dict(d1n="A", d2n="2024", v=v) for v in values]
        )

    write_raw_values("1", "-1")
    silver_quarantine(spark, str(tmp_path), lake.root)
    write_raw_values("2", "-2")
    assert_same_rows(quality_gate(spark, str(tmp_path), lake.root), [(2, 0, 0, True)])


def test_gold_is_not_published_when_stored_silver_fails_validation(
    spark, lake, awkward_dir
):
    silver_transform(spark, awkward_dir, lake.root)
    with pytest.raises(QualityError, match=r"\d+ have a null key and \d+ a negative"):
        publish_gold(lake, [SHARE])
    assert lake.table(SHARE.location).current() is None


def test_overwrite_replaces_table_schema(spark, lake, awkward_dir):
    silver_quarantine(spark, awkward_dir, lake.root)
    silver_transform(spark, awkward_dir, lake.root)
    assert (
        pq.read_schema(list_part_files(lake.table(SILVER))[0]).names
        == POPULATION.columns
    )
    population_wide_export(spark, awkward_dir, lake.root)
    narrower_df = population_wide_export(
        spark, awkward_dir, lake.root, range(2023, 2025)
    )
    assert narrower_df.columns == ["Cod_UF", "territory_name", "y2023", "y2024"]


def test_listed_location_contains_exactly_the_current_rows(
    spark, lake, tmp_path, awkward_dir
):
    gold_table_locations(spark, awkward_dir, lake.root)
    rows = [
        dict(d1n="A", d2n="2024", v=str(population)) for population in range(-1, 13)
    ]
    write_input(tmp_path, "populacao_raw", rows)
    locations_df = gold_table_locations(spark, str(tmp_path), lake.root)
    expected = [
        ("ranking_populacao_uf", "parquet", 5, 10, 75.0),
        ("representatividade_nacional_brasil", "parquet", 12, 13, 78.0),
        ("populacao_vs_media_regional", "parquet", 6, 13, 78.0),
    ]
    assert_same_rows(locations_df.drop("location"), expected)
    for table in locations_df.collect():
        assert pq.read_table(lake.path(table.location)).shape == (table[4], table[3])


def test_empty_gold_tables_are_listed(spark, empty_dir):
    stats_df = gold_table_locations(spark, empty_dir).select(
        "row_count", "population_sum"
    )
    assert_same_rows(stats_df, [(0, None)] * 3)


def test_failed_load_is_reported_and_gold_keeps_last_valid_load(spark, lake, tmp_path):
    loads = [
        ("sound", 1, "4"),
        ("spoilt", 1, "5"),
        ("spoilt", 2, "-5"),
        ("never good", 1, "-6"),
    ]
    base_row = dict(d1c="11", d1n="A", d2n="2024")
    rows = [
        dict(base_row, dataset=name, loaded_at=make_timestamp(days=day), v=v)
        for name, day, v in loads
    ]
    write_input(tmp_path, "indicadores_raw", rows)
    write_input(
        tmp_path, "dataset_catalog", {(name, True, False) for name, *_ in loads}
    )
    for _ in range(2):
        gold_df = medallion_many_tables(spark, str(tmp_path), lake.root)
    expected = [("sound", False, 4.0), ("spoilt", True, 5.0)]
    assert_same_rows(gold_df.select("dataset", "is_stale", "Valor"), expected)
    failures = lake.table(FAILED_LOADS).read().drop("loaded_at")
    assert_same_rows(failures, [("spoilt", 0, 1), ("never good", 0, 1)])
    assert (
        pq.read_table(DatasetTables(lake, "gold", GATED).folder("spoilt")).num_rows == 1
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_star_schema_join_matches_denormalized_facts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    facts = gold_star_schema(spark, data_dir).drop("measure_key", "territory_key")
    assert_matches_sql(facts, definition("described_facts"), data_dir)


def test_surrogate_keys_are_stable_when_dimension_members_change(spark, lake, tmp_path):
    def load_and_get_keys(day, *members):
        base_row = dict(
            dataset="d", loaded_at=make_timestamp(days=day), d2n="2024", v="1"
        )
        write_input(
            tmp_path, "indicadores_raw", [dict(base_row, d1c=m, d4c=m) for m in members]
        )
        facts = gold_star_schema(spark, str(tmp_path), lake.root).collect()
        return {fact.Cod_UF: (fact.territory_key, fact.measure_key) for fact in facts}

    write_input(tmp_path, "dataset_catalog", [("d", True, False)])
    write_input(tmp_path, "territories", [])
    write_input(tmp_path, "federal_units", [])
    assert load_and_get_keys(1, "b", "c") == {"b": (1, 1), "c": (2, 2)}
    assert load_and_get_keys(2, "a", "b") == {"a": (3, 3), "b": (1, 1)}
    assert load_and_get_keys(3, "c") == {"c": (2, 2)}
    assert_same_rows(lake.table(FACTS).read(), [(2, 2, "2024", 1.0)])
