"""The end-to-end jobs against row-by-row Python restatements of their rules.

Run over every scale folder and the ``odd`` tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from capledger import jobs
from capledger.plans.combined import COMBINED_COLUMNS
from capledger.plans.grid_era import ENRICHED_COLUMNS, GRID_ROW_COLUMNS, PROGRAM_ROW_COLUMNS
from capledger.plans.text_era import DETAIL_COLUMNS, FUNDING_COLUMNS
from tests import brute
from tests.compare import assert_same_rows, geometry_close, rows_of

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, tables_root):
    return str(tables_root / request.param)


def test_text_report_lines(spark, data_dir):
    expected = brute.text_lines(brute.load(data_dir, "report_pages"))
    cols = ["filename", "page", "year", "line_no", "text", "key"]
    assert_same_rows(rows_of(jobs.text_report_lines(spark, data_dir)), expected, cols)


def test_text_project_details(spark, data_dir):
    expected = brute.text_details(brute.load(data_dir, "report_pages"))
    assert_same_rows(rows_of(jobs.text_project_details(spark, data_dir)), expected, DETAIL_COLUMNS)


def test_text_project_info(spark, data_dir):
    expected = brute.text_info(brute.text_details(brute.load(data_dir, "report_pages")))
    cols = ["filename", "bureau_name", "cip_number", "project_desc", "project_title", "location",
            "operating_impact_amt", "fiscal_year", "cip_year_id", "contract_number"]
    assert_same_rows(rows_of(jobs.text_project_info(spark, data_dir)), expected, cols)


def test_text_project_funding(spark, data_dir):
    details = brute.text_details(brute.load(data_dir, "report_pages"))
    expected = brute.text_funding(details, brute.text_info(details))
    assert_same_rows(rows_of(jobs.text_project_funding(spark, data_dir)), expected, FUNDING_COLUMNS)


def test_grid_report_rows(spark, data_dir):
    expected = brute.grid_rows(brute.load(data_dir, "budget_cells"), "budget")
    assert_same_rows(rows_of(jobs.grid_report_rows(spark, data_dir)), expected, GRID_ROW_COLUMNS)


def test_program_report_rows(spark, data_dir):
    expected = brute.grid_rows(brute.load(data_dir, "budget_cells"), "program")
    assert_same_rows(rows_of(jobs.program_report_rows(spark, data_dir)), expected, PROGRAM_ROW_COLUMNS)


def test_project_history(spark, data_dir):
    expected = list(brute.history(brute.grid_all_years(brute.load(data_dir, "budget_cells"))).values())
    cols = ["cip_number", "project_titles", "request_year_min", "request_year_max", "request_year_list",
            "n_request_year", "total_budget_amt", "request_year_range", "budget_year_min", "budget_year_max",
            "n_budget_year"]
    assert_same_rows(rows_of(jobs.project_history(spark, data_dir)), expected, cols)


def test_bureau_crosswalk(spark, data_dir):
    expected = [dict(bureau_program=k, bureau_name=v)
                for k, v in brute.crosswalk(brute.load(data_dir, "agency_cells")).items()]
    assert_same_rows(rows_of(jobs.bureau_crosswalk(spark, data_dir)), expected, ["bureau_program", "bureau_name"])


def _brute_enriched(data_dir):
    all_years = brute.grid_all_years(brute.load(data_dir, "budget_cells"))
    return brute.enriched(all_years, brute.history(all_years), brute.crosswalk(brute.load(data_dir, "agency_cells")))


def test_grid_budget_enriched(spark, data_dir):
    assert_same_rows(rows_of(jobs.grid_budget_enriched(spark, data_dir)), _brute_enriched(data_dir), ENRICHED_COLUMNS)


def test_grid_budget_enriched_is_sorted(spark, tables_root):
    rows = jobs.grid_budget_enriched(spark, str(tables_root / "sf0.01")).collect()

    def key(r):
        return ((r.bureau_program is None, r.bureau_program or ""), (r.fiscal_year is None, -(r.fiscal_year or 0)),
                (r.cip_number is None, r.cip_number or ""), (r.source is None, r.source or ""))
    keys = [key(r) for r in rows]
    assert keys == sorted(keys)


def _brute_combined(data_dir):
    details = brute.text_details(brute.load(data_dir, "report_pages"))
    funding = brute.text_funding(details, brute.text_info(details))
    return brute.combined(_brute_enriched(data_dir), funding)


def test_budgets_combined(spark, data_dir):
    assert_same_rows(rows_of(jobs.budgets_combined(spark, data_dir)), _brute_combined(data_dir), COMBINED_COLUMNS)


def test_budgets_corrected(spark, data_dir):
    fixes = brute.load(data_dir, "location_fixes")
    try:
        expected = brute.corrected(_brute_combined(data_dir), fixes)
    except ValueError:
        with pytest.raises((PySparkException, Py4JJavaError)):
            jobs.budgets_corrected(spark, data_dir).collect()
        return
    assert_same_rows(rows_of(jobs.budgets_corrected(spark, data_dir)), expected, COMBINED_COLUMNS)


def test_locations_harmonized(spark, data_dir):
    expected = brute.harmonized(brute.load(data_dir, "map_features"))
    actual = rows_of(jobs.locations_harmonized(spark, data_dir))
    cols = [c for c in expected[0] if c != "geometry"]
    assert_same_rows(actual, expected, cols)
    by_id = {r["feature_no"]: r["geometry"] for r in expected}
    assert all(geometry_close(r["geometry"], by_id[r["feature_no"]]) for r in actual)


def test_locations_clean(spark, data_dir):
    expected = brute.clean(brute.harmonized(brute.load(data_dir, "map_features")), brute.load(data_dir, "key_fixes"))
    actual = rows_of(jobs.locations_clean(spark, data_dir))
    cols = ["feature_no", "cip_number", "fiscal_year", "project_title_map", "cip_year_id", "location_map",
            "new_request_flag", "layer_name", "geom_type"]
    assert_same_rows(actual, expected, cols)


def _profile(rows, columns, labels):
    out = []
    for i, c in enumerate(columns):
        vals = [r[c] for r in rows]
        nn = [v for v in vals if v is not None]
        if nn and isinstance(nn[0], list):
            lo = hi = None
            distinct = {tuple(v) for v in nn}
        else:
            def key(v):
                return v.encode() if isinstance(v, str) else v
            lo, hi = (min(nn, key=key), max(nn, key=key)) if nn else (None, None)
            distinct = set(nn)

        def text(v):
            return None if v is None else ("true" if v is True else "false" if v is False else str(v))
        out.append(dict(pos=i + 1, variable=c, label=labels.get(c), n_na=len(vals) - len(nn),
                        unique_values=len(distinct) + (1 if len(nn) < len(vals) else 0),
                        range_min=text(lo), range_max=text(hi)))
    return out


def test_data_dictionary(spark, data_dir):
    columns = [c for c in ENRICHED_COLUMNS if c not in ("sheet_no", "row_no")]
    labels = {r["variable"]: r["label"] for r in brute.load(data_dir, "column_labels")}
    expected = _profile(_brute_enriched(data_dir), columns, labels)
    cols = ["pos", "variable", "label", "n_na", "unique_values", "range_min", "range_max"]
    assert_same_rows(rows_of(jobs.data_dictionary(spark, data_dir)), expected, cols)


@pytest.mark.parametrize("block_rows", [2, 5])
def test_sheet_jobs_with_small_blocks(spark, data_dir, block_rows):
    """Blocks of a few rows make every sheet span many blocks; the results must not change."""
    from capledger.plans import budget_reports, grid_era
    from capledger.sources.tables import read_table
    from tests import brute_reports
    cells = read_table(spark, data_dir, "budget_cells")
    raw = brute.load(data_dir, "budget_cells")
    assert_same_rows(rows_of(grid_era.grid_report_rows(cells, block_rows)), brute.grid_rows(raw, "budget"),
                     GRID_ROW_COLUMNS)
    assert_same_rows(rows_of(grid_era.program_report_rows(cells, block_rows)), brute.grid_rows(raw, "program"),
                     PROGRAM_ROW_COLUMNS)
    checks = rows_of(budget_reports.sheet_structure_check(cells, block_rows))
    expected = brute_reports.sheet_structure_check(raw)
    assert_same_rows(checks, expected, ["folder", "filename", "sheet_no", "problem", "count"])
    all_years = grid_era.grid_reports_all_years(cells)
    got = rows_of(grid_era.grid_total_check(all_years, block_rows))
    assert_same_rows(got, brute_reports.grid_total_check(brute.grid_all_years(raw)),
                     ["filename", "sheet_no", "row_no", "fiscal_year", "cip_number", "stage", "printed_amt",
                      "sum_amt"])
