"""Approximate and learned jobs: error bounds, reproducibility and held-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from capledger import jobs
from capledger.plans import locations, models
from capledger.plans.budget_reports import approx_budget_quantiles, first_totals


def test_approx_distinct_exact_when_small_and_close_when_large(spark):
    rows = [("small", None, f"p{i % 97}") for i in range(500)] + [("big", 2020, f"p{i}") for i in range(30000)]
    df = spark.createDataFrame(rows, "layer_name string, fiscal_year int, cip_number string")
    got = {r.layer_name: r for r in locations.approx_distinct_projects(df).collect()}
    assert got["small"].approx_projects == 97 and got["small"].n_features == 500
    assert abs(got["big"].approx_projects - 30000) <= 0.05 * 30000


def test_approx_distinct_projects_against_exact(spark, tables_root):
    clean = jobs.locations_clean(spark, str(tables_root / "sf0.01"), sort=False).where(F.col("cip_number").isNotNull())
    exact = {(r.layer_name, r.fiscal_year): r.n for r in
             clean.groupBy("layer_name", "fiscal_year").agg(F.count_distinct("cip_number").alias("n")).collect()}
    got = {(r.layer_name, r.fiscal_year): r.approx_projects
           for r in jobs.approx_distinct_projects(spark, str(tables_root / "sf0.01")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_budget_quantiles_within_rank_tolerance(spark, tables_root):
    enriched = jobs.grid_budget_enriched(spark, str(tables_root / "sf0.1"), sort=False)
    py = first_totals(enriched).where(F.col("budget_amt").isNotNull())
    values = defaultdict(list)
    for r in py.select("bureau_name", "budget_amt").collect():
        values[r.bureau_name].append(r.budget_amt)
    for r in approx_budget_quantiles(enriched).collect():
        vs = sorted(values[r.bureau_name])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_feature_sample_is_reproducible_and_sized(spark, tables_root):
    d = str(tables_root / "sf0.1")
    a = jobs.feature_review_sample(spark, d, seed=5)
    b = jobs.feature_review_sample(spark, d, seed=5)
    feats = spark.read.parquet(f"{d}/map_features.parquet").repartition(7)
    c = locations.feature_review_sample(feats, 0.01, 5)
    sa = {tuple(r) for r in a.collect()}
    assert sa == {tuple(r) for r in b.collect()} == {tuple(r) for r in c.collect()}
    sizes = {r.layer_no: r.n for r in feats.select("layer_no", "feature_no").distinct()
             .groupBy("layer_no").agg(F.count(F.lit(1)).alias("n")).collect()}
    per_layer = defaultdict(int)
    for _, layer, _ in sa:
        per_layer[layer] += 1
    assert set(per_layer) == set(sizes)
    for layer, n in sizes.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert per_layer[layer] <= mean + 3.3 * sd + 1
        assert per_layer[layer] >= max(1, mean - 3.3 * sd) or per_layer[layer] == 1


def _labelled_rows(n_projects: int, seed: int = 1):
    """Made-up project-years whose titles carry a bureau-specific word among shared noise words."""
    import random
    rnd = random.Random(seed)
    bureaus = {"Transportation": ["bridge", "street", "signal"], "Water Supply": ["main", "reservoir", "pump"],
               "Recreation and Parks": ["playground", "pool", "trail"], "Library Services": ["branch", "reading"]}
    noise = ["north", "south", "upgrade", "renewal", "repairs", "central", "lake", "hill"]
    names = list(bureaus)
    rows = []
    for i in range(n_projects):
        b = names[0] if i % 3 == 0 else rnd.choice(names)
        for year in (2015, 2016):
            title = " ".join([rnd.choice(noise), rnd.choice(bureaus[b]), rnd.choice(noise)]).title()
            desc = " ".join(rnd.choice(noise) for _ in range(6))
            rows.append((f"{100 + i % 900:03d}-{i:03d}", year, "Total", f"FY{year}.xls", 1, i, b, title, desc))
    return rows


def test_bureau_model_beats_majority_on_held_out_projects(spark):
    rows = _labelled_rows(300)
    enriched = spark.createDataFrame(rows, "cip_number string, fiscal_year int, amt_type string, filename string, "
                                           "sheet_no int, row_no int, bureau_name string, project_title string, "
                                           "project_desc string")
    r = models.holdout_accuracy(enriched).collect()[0]
    assert r.n_test > 0
    assert r.accuracy >= 0.5 and r.accuracy > r.majority_share


def test_bureau_predictions_are_known_bureaus(spark, tables_root):
    d = str(tables_root / "sf0.1")
    enriched = jobs.grid_budget_enriched(spark, d, sort=False)
    known = {r[0] for r in enriched.select("bureau_name").distinct().collect() if r[0] is not None}
    for r in jobs.bureau_from_project_text(spark, d).collect():
        assert r.predicted_bureau in known and 0.0 <= r.confidence <= 1.0


def test_next_year_forecast_matches_least_squares(spark, tables_root):
    d = str(tables_root / "sf0.01")
    py = first_totals(jobs.grid_reports_all_years(spark, d)).select("cip_number", "fiscal_year", "budget_amt").collect()
    last = max(r.fiscal_year for r in py)
    per = defaultdict(list)
    for r in py:
        per[r.cip_number].append(r)
    got = {r.cip_number: r for r in jobs.next_year_budget_forecast(spark, d).collect()}
    assert set(got) == {c for c, rs in per.items() if max(r.fiscal_year for r in rs) == last}
    for cip, r in got.items():
        pts = [(x.fiscal_year, x.budget_amt) for x in per[cip] if x.budget_amt is not None]
        assert r.forecast_year == last + 1 and r.n_years == len(pts)
        if len(pts) >= 2:
            n = len(pts)
            mx, my = sum(p[0] for p in pts) / n, sum(p[1] for p in pts) / n
            sxx = sum((p[0] - mx) ** 2 for p in pts)
            slope = sum((p[0] - mx) * (p[1] - my) for p in pts) / sxx if sxx else None
            if slope is not None:
                expected = max(0.0, my + slope * (last + 1 - mx))
                assert abs(r.forecast_amt - expected) <= 1.0
