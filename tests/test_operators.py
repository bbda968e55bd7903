"""Unit tests of the building blocks on small tables built here, odd rows included."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from capledger.functions.amounts import parse_grid_amount, parse_text_amount, trailing_integer
from capledger.functions.keys import composite_key
from capledger.functions.text import contract_code, contract_codes_all, norm_location, squish
from capledger.operators.aggregates import prose_list
from capledger.operators.columns import with_stored
from capledger.operators.graph import connected_components, resolve_chains
from capledger.operators.joins import join_many_to_one
from capledger.operators.ordered import blocked_fill, first_per_key
from capledger.operators.quantiles import group_median
from capledger.operators.versions import version_history


def test_contract_codes(spark):
    df = spark.createDataFrame([("Main WC-1234",), ("Tr 77",), ("CENTER 2",), ("Tr-77",), ("sc 1",), (None,),
                                ("SWC 12 SC-9",), ("x",)], "t string")
    got = [(r.a, r.b) for r in df.select(contract_code("t").alias("a"), contract_codes_all("t").alias("b")).collect()]
    assert got == [("WC1234", ["WC1234"]), ("TR77", ["TR77"]), ("ER2", ["ER2"]), (None, []), (None, []),
                   (None, None), ("SWC12", ["SWC12", "SC9"]), (None, [])]


def test_amount_parsers(spark):
    df = spark.createDataFrame([("1,200",), ("Zero",), ("-3",), ("1.5",), ("n/a",), (None,), ("5",)], "t string")
    grid = [r[0] for r in df.select(parse_grid_amount("t")).collect()]
    assert grid == [1200000, 0, -3000, None, None, None, 5000]
    text = [r[0] for r in df.select(parse_text_amount("t")).collect()]
    assert text == [None, None, -3000, 1500, None, None, 5000]
    imp = spark.createDataFrame([("Budget: 5",), ("Budget: 1,200",), ("Budget: -7",), ("Budget:",)], "t string")
    assert [r[0] for r in imp.select(trailing_integer("t")).collect()] == [5, 200, 7, None]


def test_squish_and_norm_location(spark):
    df = spark.createDataFrame([("  a   b\t c  ",), ("Various  Locations.",), (None,)], "t string")
    got = df.select(squish("t").alias("s"), norm_location("t").alias("n")).collect()
    assert [tuple(r) for r in got] == [("a b c", "a b c"), ("Various Locations.", "various locations"), (None, None)]


def test_composite_key_prints_na(spark):
    df = spark.createDataFrame([("557-100", 2019), (None, 2024), ("557-100", None)], "c string, y int")
    assert [r[0] for r in df.select(composite_key("c", "y")).collect()] == ["557-100_2019", "NA_2024", "557-100_NA"]


def test_prose_list(spark):
    df = spark.createDataFrame([(["a"],), (["a", "b"],), (["a", "b", "c"],), (["a", None],)], "x array<string>")
    assert [r[0] for r in df.select(prose_list("x")).collect()] == ["a", "a and b", "a, b, and c", "a and NA"]


def test_first_per_key_takes_earliest_row(spark):
    rows = [("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), (None, 5, "n1"), (None, 4, "n0")]
    df = spark.createDataFrame(rows, "k string, o int, v string").repartition(3)
    got = sorted((r.k or "", r.v) for r in first_per_key(df, ["k"], ["o"]).collect())
    assert got == [("", "n0"), ("k", "a")]


def test_many_to_one_join_fails_only_on_matched_duplicates(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a", 1), ("c", 2), ("c", 3), (None, 4), (None, 5)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in join_many_to_one(left, right, ["k"]).collect())
    assert got == [("", None), ("a", 1), ("b", None)]
    dup = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(Exception):
        join_many_to_one(left, dup, ["k"]).collect()


def test_group_median_matches_python(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 1000))) for _ in range(3000)] + \
           [(f"g{i}", float(rnd.randint(0, 50))) for i in range(40) for _ in range(rnd.randint(1, 6))] + \
           [("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in group_median(df, ["g"], "v", "m").collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    for g, vs in groups.items():
        vs.sort()
        n = len(vs)
        expected = vs[n // 2] if n % 2 else (vs[n // 2 - 1] + vs[n // 2]) / 2
        assert got[g] == pytest.approx(expected)
    assert "nulls" not in got


def test_version_history(spark):
    rows = [("p", 2014, "A"), ("p", 2015, "A"), ("p", 2017, "B"), ("p", 2018, "A"), ("p", 2019, None),
            ("p", 2020, None), ("q", 2016, "X")]
    df = spark.createDataFrame(rows, "k string, y int, v string")
    got = sorted(tuple(r) for r in version_history(df, ["k"], "y", "v").collect())
    assert got == [("p", 2014, 2015, "A", 2, False), ("p", 2017, 2017, "B", 1, False),
                   ("p", 2018, 2018, "A", 1, False), ("p", 2019, 2020, None, 2, True), ("q", 2016, 2016, "X", 1, True)]


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_random_graph(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # A long chain, which label propagation would need many rounds for.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _components_brute(edges)


def test_resolve_chains(spark):
    # One fiscal year: a->b->c, d->e and d->f (ambiguous), g->d (leads to the ambiguous d),
    # x->y->z->x (cycle), w->x (leads into the cycle), and the same edge listed twice.
    rows = [(1, "a", "b"), (1, "b", "c"), (1, "d", "e"), (1, "d", "f"), (1, "g", "d"), (1, "x", "y"),
            (1, "y", "z"), (1, "z", "x"), (1, "w", "x"), (1, "a", "b"), (2, "b", "q"), (1, "k", None)]
    df = spark.createDataFrame(rows, "fy int, src string, dst string")
    got = {(r.fy, r.src): (r.final, r.hops, r.ambiguous, r.cyclic)
           for r in resolve_chains(df, ["fy"], "src", "dst").collect()}
    assert got == {
        (1, "a"): ("c", 2, False, False), (1, "b"): ("c", 1, False, False),
        (1, "d"): (None, None, True, False), (1, "g"): (None, None, True, False),
        (1, "x"): (None, None, False, True), (1, "y"): (None, None, False, True),
        (1, "z"): (None, None, False, True), (1, "w"): (None, None, False, True),
        (2, "b"): ("q", 1, False, False),
    }


def test_key_remap_chains_job(spark, tables_root):
    from capledger import jobs
    d = str(tables_root / "odd")
    rows = jobs.key_remap_chains(spark, d).collect()
    fixes = spark.read.parquet(f"{d}/key_fixes.parquet").where("cip_number_updated is not null").collect()
    edges = defaultdict(set)
    for f in fixes:
        edges[(f.fiscal_year, f.cip_number)].add(f.cip_number_updated)
    assert {(r.fiscal_year, r.cip_number) for r in rows} == set(edges)
    for r in rows:
        seen, node, hops, state = {r.cip_number}, r.cip_number, 0, None
        while True:
            nxt = edges.get((r.fiscal_year, node))
            if not nxt:
                state = "final"
                break
            if len(nxt) > 1:
                state = "ambiguous"
                break
            node = next(iter(nxt))
            hops += 1
            if node in seen:
                state = "cyclic"
                break
            seen.add(node)
        assert (r.ambiguous, r.cyclic) == (state == "ambiguous", state == "cyclic")
        if state == "final":
            assert (r.final_number, r.hops) == (node, hops)
        else:
            assert r.final_number is None and r.hops is None


def test_filling_backwards_reads_each_row_once(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 2, "x"), ("a", 3, None), ("a", 5, "y"), ("a", 6, None)],
                                 "part string, at int, v string")
    filled = blocked_fill(rows, "part", "at", {"next": "v"}, block_rows=4, reverse=True, inclusive=False)
    assert {r["at"]: r["next"] for r in filled.collect()} == {1: "x", 2: "y", 3: "y", 5: None, 6: None}
    # A frame that reaches up to the last row is read anew for every row.
    assert "unboundedfollowing" not in filled._jdf.queryExecution().optimizedPlan().toString().lower()


def test_stored_columns_are_computed_once_for_later_filters(spark):
    rows = spark.createDataFrame([("a1b2",), ("zz",), (None,)], "t string")
    digits = with_stored(rows, digits=F.regexp_replace("t", "[a-z]", ""))
    kept = digits.where((F.col("digits") != "") & (F.length("digits") < 5)).withColumn("twice", F.concat("digits", "digits"))
    assert [tuple(r) for r in kept.collect()] == [("a1b2", "12", "1212")]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("[a-z]") == 1
