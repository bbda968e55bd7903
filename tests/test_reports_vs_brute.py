"""Report jobs against Python restatements over the row-by-row pipeline outputs."""

from __future__ import annotations

import pytest

from capledger import jobs
from tests import brute
from tests import brute_reports as br
from tests.compare import assert_same_rows, rows_of

FOLDERS = ["sf0.01", "odd"]


class Brute:
    """The row-by-row pipeline outputs of one data folder, computed once."""

    def __init__(self, data_dir: str):
        self.pages = brute.load(data_dir, "report_pages")
        self.cells = brute.load(data_dir, "budget_cells")
        self.agency = brute.load(data_dir, "agency_cells")
        self.features = brute.load(data_dir, "map_features")
        self.fixes = brute.load(data_dir, "location_fixes")
        self.details = brute.text_details(self.pages)
        self.info = brute.text_info(self.details)
        self.funding = brute.text_funding(self.details, self.info)
        self.all_years = brute.grid_all_years(self.cells)
        self.hist = brute.history(self.all_years)
        self.enriched = brute.enriched(self.all_years, self.hist, brute.crosswalk(self.agency))
        self.combined = brute.combined(self.enriched, self.funding)
        try:
            self.corrected = brute.corrected(self.combined, self.fixes)
        except ValueError:
            self.corrected = None
        self.clean = brute.clean(brute.harmonized(self.features), brute.load(data_dir, "key_fixes"))
        self.program = brute.grid_rows(self.cells, "program")


_CACHE: dict[str, Brute] = {}


@pytest.fixture(params=FOLDERS)
def case(request, tables_root):
    d = str(tables_root / request.param)
    if d not in _CACHE:
        _CACHE[d] = Brute(d)
    return d, _CACHE[d]


def check(spark, d, name, expected):
    actual = rows_of(getattr(jobs, name)(spark, d))
    cols = list(actual[0]) if actual else (list(expected[0]) if expected else [])
    assert_same_rows(actual, expected, cols)


def fails_by_conflict(spark, d, name):
    """The corrections of this folder conflict, so the corrected table must not be built."""
    with pytest.raises(Exception, match="(?i)correct"):
        getattr(jobs, name)(spark, d).collect()


def test_funding_by_source_year(spark, case):
    d, b = case
    check(spark, d, "funding_by_source_year", br.funding_by_source_year(b.funding, b.all_years))


def test_bureau_stage_totals(spark, case):
    d, b = case
    check(spark, d, "bureau_stage_totals", br.bureau_stage_totals(b.enriched))


def test_stage_reduction_by_year(spark, case):
    d, b = case
    check(spark, d, "stage_reduction_by_year", br.stage_reduction_by_year(b.all_years))


def test_project_budget_changes(spark, case):
    d, b = case
    check(spark, d, "project_budget_changes", br.project_budget_changes(b.all_years))


def test_top_projects_by_bureau(spark, case):
    d, b = case
    check(spark, d, "top_projects_by_bureau", br.top_projects_by_bureau(b.hist, b.enriched))


def test_source_share_by_bureau(spark, case):
    d, b = case
    check(spark, d, "source_share_by_bureau", br.source_share_by_bureau(b.enriched))


def test_operating_impact_by_bureau(spark, case):
    d, b = case
    check(spark, d, "operating_impact_by_bureau", br.operating_impact_by_bureau(b.enriched))


def test_project_entries_exits(spark, case):
    d, b = case
    check(spark, d, "project_entries_exits", br.project_entries_exits(b.enriched))


def test_duplicate_project_years(spark, case):
    d, b = case
    check(spark, d, "duplicate_project_years", br.duplicate_project_years(b.all_years))


def test_request_year_gaps(spark, case):
    d, b = case
    check(spark, d, "request_year_gaps", br.request_year_gaps(b.hist))


def test_bureau_budget_by_year_wide(spark, case):
    d, b = case
    check(spark, d, "bureau_budget_by_year_wide", br.bureau_budget_by_year_wide(b.enriched))


def test_project_source_history(spark, case):
    d, b = case
    check(spark, d, "project_source_history", br.project_source_history(b.all_years))


def test_project_title_history(spark, case):
    d, b = case
    check(spark, d, "project_title_history", br.project_title_history(b.all_years))


def test_bureau_name_history(spark, case):
    d, b = case
    check(spark, d, "bureau_name_history", br.bureau_name_history(b.agency))


def test_text_info_duplicates(spark, case):
    d, b = case
    check(spark, d, "text_info_duplicates", br.text_info_duplicates(b.info))


def test_location_fix_coverage(spark, case):
    d, b = case
    check(spark, d, "location_fix_coverage", br.location_fix_coverage(b.combined, b.fixes))


def test_location_variants(spark, case):
    d, b = case
    check(spark, d, "location_variants", br.location_variants(b.combined, b.fixes))


def test_approx_frequent_locations(spark, case):
    d, b = case
    check(spark, d, "approx_frequent_locations", br.frequent_locations(b.combined))


def test_project_lifetime_all_eras(spark, case):
    d, b = case
    if b.corrected is None:
        fails_by_conflict(spark, d, "project_lifetime_all_eras")
        return
    check(spark, d, "project_lifetime_all_eras", br.project_lifetime_all_eras(b.corrected))


def test_citywide_totals_by_year(spark, case):
    d, b = case
    if b.corrected is None:
        fails_by_conflict(spark, d, "citywide_totals_by_year")
        return
    check(spark, d, "citywide_totals_by_year", br.citywide_totals_by_year(b.corrected))


def test_contract_ids_all(spark, case):
    d, b = case
    check(spark, d, "contract_ids_all", br.contract_ids_all(b.combined))


def test_contract_project_groups(spark, case):
    d, b = case
    check(spark, d, "contract_project_groups", br.contract_project_groups(br.contract_ids_all(b.combined)))


def test_contract_number_conflicts(spark, case):
    d, b = case
    check(spark, d, "contract_number_conflicts", br.contract_number_conflicts(b.info, b.all_years))


def test_project_year_coverage(spark, case):
    d, b = case
    check(spark, d, "project_year_coverage", br.project_year_coverage(b.funding, b.all_years, b.clean))


def test_era_bridge_projects(spark, case):
    d, b = case
    check(spark, d, "era_bridge_projects", br.era_bridge_projects(b.funding, b.all_years))


def test_program_budget_consistency(spark, case):
    d, b = case
    check(spark, d, "program_budget_consistency", br.program_budget_consistency(b.program, b.all_years))


def test_feature_counts_by_type(spark, case):
    d, b = case
    check(spark, d, "feature_counts_by_type", br.feature_counts_by_type(b.clean))


def test_project_extents(spark, case):
    d, b = case
    check(spark, d, "project_extents", br.project_extents(b.clean))


def test_co_located_projects(spark, case):
    d, b = case
    check(spark, d, "co_located_projects", br.co_located_projects(br.project_extents(b.clean)))


def test_feature_location_outliers(spark, case):
    d, b = case
    check(spark, d, "feature_location_outliers", br.feature_location_outliers(b.clean))


def test_funded_projects_without_location(spark, case):
    d, b = case
    check(spark, d, "funded_projects_without_location", br.funded_projects_without_location(b.enriched, b.clean))


def test_locations_without_budget(spark, case):
    d, b = case
    check(spark, d, "locations_without_budget", br.locations_without_budget(b.clean, b.all_years))


def test_new_request_flag_check(spark, case):
    d, b = case
    check(spark, d, "new_request_flag_check", br.new_request_flag_check(b.clean, b.hist))


def test_layer_schema_drift(spark, case):
    d, b = case
    check(spark, d, "layer_schema_drift", br.layer_schema_drift(b.features))


def test_sheet_index(spark, case):
    d, b = case
    check(spark, d, "sheet_index", br.sheet_index(b.cells))


def test_text_funding_quarantine(spark, case):
    d, b = case
    check(spark, d, "text_funding_quarantine", br.text_funding_quarantine(b.pages))


def test_text_printed_total_check(spark, case):
    d, b = case
    check(spark, d, "text_printed_total_check", br.text_printed_total_check(b.details))


def test_text_plan_amounts(spark, case):
    d, b = case
    check(spark, d, "text_plan_amounts", br.text_plan_amounts(b.details))


def test_program_plan_amounts(spark, case):
    d, b = case
    check(spark, d, "program_plan_amounts", br.program_plan_amounts(b.program))


def test_report_page_inventory(spark, case):
    d, b = case
    check(spark, d, "report_page_inventory", br.report_page_inventory(b.pages))


def test_grid_amount_quarantine(spark, case):
    d, b = case
    check(spark, d, "grid_amount_quarantine", br.grid_amount_quarantine(b.cells))


def test_grid_total_check(spark, case):
    d, b = case
    check(spark, d, "grid_total_check", br.grid_total_check(b.all_years))


def test_sheet_structure_check(spark, case):
    d, b = case
    check(spark, d, "sheet_structure_check", br.sheet_structure_check(b.cells))


def test_feature_quality_check(spark, case):
    d, b = case
    check(spark, d, "feature_quality_check", br.feature_quality_check(brute.harmonized(b.features)))


def test_locations_with_budget(spark, case):
    d, b = case
    check(spark, d, "locations_with_budget", br.locations_with_budget(b.clean, b.enriched))


def test_quarantine_sheets_splits_cells(spark, tables_root):
    from capledger.plans.budget_reports import quarantine_sheets, sheet_structure_check
    from capledger.sources.tables import read_table
    from pyspark.sql import functions as F
    cells = read_table(spark, str(tables_root / "odd"), "budget_cells")
    # Made-up damage: drop a row in the middle of one sheet so that it breaks the layout.
    first = cells.select("filename", "sheet_no").orderBy("filename", "sheet_no").first()
    damaged = cells.where(~((F.col("filename") == first.filename) & (F.col("sheet_no") == first.sheet_no)
                            & (F.col("row_no") == 2)))
    problems = sheet_structure_check(damaged)
    ok, held = quarantine_sheets(damaged, problems)
    held_sheets = {(r.filename, r.sheet_no) for r in held.select("filename", "sheet_no").distinct().collect()}
    assert (first.filename, first.sheet_no) in held_sheets
    assert held_sheets == {(r.filename, r.sheet_no) for r in problems.collect()}
    assert ok.count() + held.count() == damaged.count()


def test_bureau_totals_all_eras(spark, case):
    d, b = case
    if b.corrected is None:
        fails_by_conflict(spark, d, "bureau_totals_all_eras")
        return
    check(spark, d, "bureau_totals_all_eras", br.bureau_totals_all_eras(b.corrected))
