"""Tests comparing graph, matching and allocation operators with brute-force Python results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise, product
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from popstrata.operators import hierarchy
from popstrata.operators.allocation import apportion, rake
from popstrata.operators.components import connected_components
from popstrata.operators.flows import carry_forward
from popstrata.operators.fuzzy import find_edit_candidates, join_within_one_edit
from popstrata.operators.hierarchy import ancestor_paths
from popstrata.plans.territory.hierarchy import hierarchy_population_totals
from popstrata.workspace import spill
from tests.building import frame, write_input
from tests.comparing import assert_same_rows, collect_rows


def test_connected_components_on_chain_star_and_random_graphs(spark, at_any_size):
    rng = Random(1)
    edges = list(pairwise(rng.sample(range(300), 300)))
    edges += [(1_000, leaf) for leaf in range(1_001, 1_200)]
    edges += [
        (rng.randrange(2_000, 2_150), rng.randrange(2_000, 2_150)) for _ in range(80)
    ]
    component_by_node = {}
    for edge in edges:
        if edge[0] != edge[1]:
            merged = frozenset().union(
                *(component_by_node.get(node, {node}) for node in edge)
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    dirty_edges = [(5_000, 5_000), (5_001, None), (None, 0), *edges[:20]]
    result = connected_components(
        frame(spark, edges + dirty_edges, "a int, b int"), "a", "b"
    )
    members = result.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = sorted(map(sorted, set(component_by_node.values())))
    assert sorted(row.nodes for row in members.collect()) == expected


def test_ancestor_paths_end_at_roots_orphans_and_cycles(spark, at_any_size):
    rng = Random(4)
    parents = dict(pairwise([*range(40), None]))
    parents |= dict(pairwise([*range(100, 125), 107]))
    parents |= {
        node: rng.choice([None, 999, *range(200, 260)]) for node in range(200, 260)
    }
    parents |= {300: 300, 301: 300, 302: 999} | dict.fromkeys(range(400, 480), 5)

    def traverse_ancestors(node):
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        return (
            node,
            path,
            "root" if parent is None else "cycle" if parent in path else "orphan",
        )

    nodes = frame(spark, parents.items(), "node int, parent int")
    assert_same_rows(
        ancestor_paths(nodes, "node", "parent"), map(traverse_ancestors, parents)
    )


def compute_hierarchy_totals(spark, data_dir, parents, populations):
    nodes = [
        dict(territory_code=str(n), parent_code=p and str(p))
        for n, p in parents.items()
    ]
    write_input(data_dir, "territories", nodes)
    rows = [
        dict(d1c=str(node), d2n="2024", v=str(v)) for node, v in populations.items()
    ]
    write_input(data_dir, "populacao_raw", rows)
    totals = hierarchy_population_totals(spark, str(data_dir))
    return totals.select(
        F.col("territory_code").cast("int"), "descendant_count", "population_sum"
    )


def test_hierarchy_totals_match_brute_force_rollup(spark, tmp_path, at_any_size):
    rng = Random(2)
    parents = {node: rng.choice([None, 999, *range(1, 90)]) for node in range(1, 90)}
    parents |= dict(pairwise([*range(100, 130), 111])) | {
        200: 200,
        201: 200,
        300: 301,
        301: 300,
    }
    populations = {node: float(rng.randrange(50)) for node in parents if node % 7}
    populations |= {300: 1e300, 301: 3.0, 999: 5.0}
    by_ancestor = defaultdict(list)
    for node in populations.keys() & parents.keys():
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
            by_ancestor[parent].append(populations[node])
    expected = [
        (node, len(values), math.fsum(values)) for node, values in by_ancestor.items()
    ]
    assert_same_rows(
        compute_hierarchy_totals(spark, tmp_path, parents, populations), expected
    )


def test_long_chain_and_cycle_are_summed_without_materializing_ancestors(
    spark, tmp_path
):
    length, cycle = 20_000, range(30_000, 31_000)
    parents = dict(pairwise([*range(1, length + 1), None])) | dict(
        pairwise([*cycle, cycle[0]])
    )
    spilled_dfs = []

    def spill_spy(df):
        spilled_dfs.append(spill(df))
        return spilled_dfs[-1]

    with patch.object(
        hierarchy, "side_by_side", lambda _, actions: [fn() for fn in actions]
    ):
        with patch.object(hierarchy, "spill", spill_spy):
            totals = compute_hierarchy_totals(
                spark, tmp_path, parents, {node: node for node in parents}
            )
    expected_chain = [
        (node, node - 1, node * (node - 1) / 2) for node in range(2, length + 1)
    ]
    expected_cycle = [
        (node, len(cycle) - 1, float(sum(cycle) - node)) for node in cycle
    ]
    assert_same_rows(totals, expected_chain + expected_cycle)
    assert sum(df.count() for df in spilled_dfs) < 3 * len(parents) * math.log2(
        len(parents)
    )


def test_carry_forward_matches_year_by_year_replay(spark, at_any_size):
    rng = Random(6)
    targets = {(step, 2001 + step): [step + 1] for step in range(12)}
    targets |= {(code, 2003): [50] for code in range(20, 45)}
    targets |= {(50, 2005): range(100, 140), (100, 2007): [101], (101, 2007): [100, 3]}
    for _ in range(25):
        targets[rng.randrange(20, 45), rng.randint(2001, 2012)] = rng.sample(
            range(45), 2
        )
    transfers = [
        (*src, code, 1 / len(codes)) for src, codes in targets.items() for code in codes
    ]
    origins = (2000, 2003, 2006, 2020)
    amounts = [
        (code, origin, code + 1.0) for code in (*range(55), 102) for origin in origins
    ]

    balances = Counter({(code, origin): amount for code, origin, amount in amounts})
    for year in range(2001, 2013):
        previous_balances, balances = balances, Counter()
        for (code, origin), amount in previous_balances.items():
            codes = targets.get((code, year), [code]) if year > origin else [code]
            balances.update(
                {(to_code, origin): amount / len(codes) for to_code in codes}
            )

    result = carry_forward(
        frame(spark, amounts, "code int, origin int, amount double"),
        frame(spark, transfers, "code int, year int, to_code int, fraction double"),
    )
    assert_same_rows(result, [(*key, amount) for key, amount in balances.items()])


def test_fuzzy_join_matches_all_pairs_levenshtein(spark):
    # Synthetic data: all short strings over two characters, plus single edits of a long string.
    short = ["".join(word) for size in range(5) for word in product("a😀", repeat=size)]
    long = "".join(Random(8).choices("abc", k=257))
    edits = product((0, 1, 128, 256), [("x", 1), ("x", 0), ("", 1)])
    edited = [
        long[:pos] + inserted + long[pos + deleted :]
        for pos, (inserted, deleted) in edits
    ]
    texts = {*short, long, long + "x", *edited}
    pairs = frame(spark, product(texts, texts), "a string, b string")
    expected = pairs.withColumn("distance", F.levenshtein("a", "b")).filter(
        "distance <= 1"
    )
    texts_df = frame(spark, [(text,) for text in texts], "a string")
    assert_same_rows(
        join_within_one_edit(texts_df, texts_df.toDF("b")), collect_rows(expected)
    )


def test_long_names_with_common_suffix_produce_one_candidate_each(spark):
    rng = Random(10)
    names = ["".join(rng.choices("abcdefgh", k=8)) + "x" * 1_272 for _ in range(300)]
    misspelled_df = frame(
        spark, [(name[:700] + "y" + name[701:],) for name in names], "a string"
    )
    reference_df = frame(spark, [(name,) for name in names], "b string")
    assert find_edit_candidates(misspelled_df, reference_df).count() == 300
    assert (
        join_within_one_edit(misspelled_df, reference_df).filter("distance = 1").count()
        == 300
    )


def test_apportioning_is_exact_and_breaks_ties_by_name(spark, at_any_size):
    rng = Random(7)
    groups = {
        "hot": (1_003, [rng.choice([0, 3, 3, 10]) for _ in range(90)]),
        "huge": (10**12 - 1, [10**12 - 1, 10**12 - 2, 10**12 - 3, 1]),
        "tied": (2, [1, 1, 1]),
        "nothing to share": (0, [4, 5]),
    }
    expected = []
    for group, (total, weights) in groups.items():
        quotas = [Fraction(total * weight, sum(weights)) for weight in weights]
        by_remainder = sorted(
            range(len(quotas)), key=lambda name: (-(quotas[name] % 1), name)
        )
        rounded_up = by_remainder[: total - sum(map(math.floor, quotas))]
        expected += [
            (
                group,
                name,
                weights[name],
                total,
                math.floor(quota) + (name in rounded_up),
            )
            for name, quota in enumerate(quotas)
        ]

    members = [row[:-1] for row in expected] + [("no weight", 0, 0, 9)]
    df = frame(spark, members, "group string, name int, weight long, total long")
    apportioned_df = apportion(
        df, ["group"], weight="weight", total="total", tie_break="name", result="share"
    )
    assert_same_rows(apportioned_df, expected)


def test_raking_matches_iterative_proportional_fitting(spark, at_any_size):
    rng = Random(9)
    blocks = {"outsized": 12, "small": 2, None: 1}
    keys = [
        (b, row, col)
        for b, rows in blocks.items()
        for row in range(rows)
        for col in range(3)
    ]
    cells = [
        (*key, 10.0 + key[1], 50.0 * (key[2] + 1), rng.uniform(1, 9)) for key in keys
    ]

    values = [cell[-1] for cell in cells]
    for margin, target in [(2, 4), (1, 3)] * 2:
        sums = defaultdict(float)
        for cell, value in zip(cells, values, strict=True):
            sums[cell[0], cell[margin]] += value
        values = [
            v * c[target] / sums[c[0], c[margin]]
            for c, v in zip(cells, values, strict=True)
        ]

    schema = "block string, row int, col int, row_sum double, col_sum double, x double"
    margins = {"col": "col_sum", "row": "row_sum"}
    fitted = rake(
        frame(spark, cells, schema), block="block", value="x", margins=margins, sweeps=2
    )
    assert_same_rows(
        fitted, [(*cell[:-1], x) for cell, x in zip(cells, values, strict=True)]
    )


def test_raking_extreme_values_matches_exact_arithmetic(spark, at_any_size):
    cells = [
        ("d", 0, 0, 1e-300),
        ("d", 1, 0, 1e300),
        ("d", 1, 1, 5.0),
        ("d", 2, 1, 1e-300),
    ]
    values = [Fraction(cell[-1]) for cell in cells]
    for margin, target in [(2, 40), (1, 30)] * 2:
        sums = Counter()
        for cell, value in zip(cells, values, strict=True):
            sums[cell[margin]] += value
        values = [
            v * target / sums[cell[margin]]
            for cell, v in zip(cells, values, strict=True)
        ]

    df = frame(spark, cells, "block string, row int, col int, x double")
    df = df.withColumns({"col_sum": F.lit(40.0), "row_sum": F.lit(30.0)})
    margins = {"col": "col_sum", "row": "row_sum"}
    fitted = rake(df, block="block", value="x", margins=margins, sweeps=2).orderBy(
        "row", "col"
    )
    assert [row.x for row in fitted.collect()] == pytest.approx(
        list(map(float, values)), rel=1e-9
    )
