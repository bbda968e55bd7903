"""Order independence and invariants of the published tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from capledger import jobs
from capledger.plans import grid_era, locations, text_era
from capledger.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of


def _scrambled(df):
    return df.repartition(7).orderBy(F.rand(3))


def test_results_do_not_depend_on_input_order(spark, tables_root):
    d = str(tables_root / "odd")
    pages, cells = read_table(spark, d, "report_pages"), read_table(spark, d, "budget_cells")
    feats, fixes = read_table(spark, d, "map_features"), read_table(spark, d, "key_fixes")
    pairs = [
        (text_era.text_report_lines(pages), text_era.text_report_lines(_scrambled(pages))),
        (grid_era.grid_report_rows(cells), grid_era.grid_report_rows(_scrambled(cells))),
        (grid_era.project_history(grid_era.grid_reports_all_years(cells)),
         grid_era.project_history(grid_era.grid_reports_all_years(_scrambled(cells)))),
        (locations.locations_clean(locations.locations_harmonized(feats), fixes, sort=False),
         locations.locations_clean(locations.locations_harmonized(_scrambled(feats)), _scrambled(fixes), sort=False)),
    ]
    for a, b in pairs:
        cols = [c for c in a.columns if c != "geometry"]
        assert_same_rows(rows_of(b, cols), rows_of(a, cols), cols)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_grid_table_invariants(spark, tables_root, folder):
    e = jobs.grid_budget_enriched(spark, str(tables_root / folder), sort=False)
    r = e.agg(
        F.count_distinct("amt_type").alias("n_types"),
        F.count_if(F.col("source").isNull()).alias("null_source"),
        F.count_if(F.col("source_code").isNull()).alias("null_code"),
        F.count_if(F.col("source_name").isNull()).alias("null_name"),
        F.count_if(F.col("n_budget_year").isNull()).alias("null_n_budget"),
        F.count_if(F.col("amt_type") == "Total").alias("totals"),
    ).collect()[0]
    assert r.n_types == 2
    assert r.null_source == r.totals
    assert r.null_code >= r.null_source and r.null_name == r.null_code
    assert r.null_n_budget == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_totals_equal_their_sources(spark, tables_root, folder):
    f = jobs.text_project_funding(spark, str(tables_root / folder))
    sums = (f.where(F.col("amt_type") == "Source").groupBy("cip_year_id")
            .agg(F.coalesce(F.sum("boe_amt"), F.lit(0)).alias("s"), F.coalesce(F.sum("appropriated_amt"), F.lit(0)).alias("a")))
    totals = f.where(F.col("amt_type") == "Total").select("cip_year_id", "boe_amt", "appropriated_amt")
    bad = totals.join(sums, "cip_year_id", "left").where(
        (F.col("boe_amt") != F.coalesce(F.col("s"), F.lit(0))) | (F.col("appropriated_amt") != F.coalesce(F.col("a"), F.lit(0))))
    assert bad.count() == 0
