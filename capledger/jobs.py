"""One function per published job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Every
function reads what it needs with the declared schemas, composes the plans
from :mod:`capledger.plans` and returns a DataFrame; nothing is collected to
the driver. Tables that a plan reads several times are computed once and kept
under the checkpoint folder. Jobs that must also write their result have a
writer in :mod:`capledger.sources.sinks` and are run end to end by
:func:`capledger.plans.build.build_all_outputs`.
"""

from __future__ import annotations

import hashlib
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from capledger import code_version
from capledger.plans import (
    budget_reports,
    build,
    combined,
    contracts,
    grid_era,
    locations,
    models,
    profile,
    projects,
    scanned,
    text_era,
)
from capledger.sources.storage import computed_once, work_folder
from capledger.sources.tables import SCHEMAS, read_table, table_path
from capledger.streaming import incremental


# -- text era ---------------------------------------------------------------

def text_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_era.text_report_lines(read_table(spark, data_dir, "report_pages"))


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_era.text_project_details(read_table(spark, data_dir, "report_pages"))


def text_project_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return _details(spark, data_dir).select(*text_era.DETAIL_COLUMNS)


def text_project_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_era.text_project_info(_details(spark, data_dir))


def text_project_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    d = computed_once(_details(spark, data_dir))
    return text_era.text_project_funding(d, text_era.text_project_info(d))


def text_funding_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_era.text_funding_quarantine(_details(spark, data_dir))


def text_plan_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_era.text_plan_amounts(_details(spark, data_dir))


def text_printed_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_era.text_printed_total_check(_details(spark, data_dir))


def text_info_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_era.text_info_duplicates(text_project_info(spark, data_dir))


def report_page_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_era.report_page_inventory(read_table(spark, data_dir, "report_pages"))


# -- grid era ---------------------------------------------------------------

def grid_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_era.grid_report_rows(read_table(spark, data_dir, "budget_cells"))


def program_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_era.program_report_rows(read_table(spark, data_dir, "budget_cells"))


def grid_reports_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_era.grid_reports_all_years(read_table(spark, data_dir, "budget_cells"))


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_era.project_history(grid_reports_all_years(spark, data_dir))


def bureau_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_era.bureau_crosswalk(read_table(spark, data_dir, "agency_cells"))


def grid_budget_enriched(spark: SparkSession, data_dir: str, sort: bool = True) -> DataFrame:
    all_years = computed_once(grid_reports_all_years(spark, data_dir))
    return grid_era.grid_budget_enriched(all_years, grid_era.project_history(all_years),
                                         bureau_crosswalk(spark, data_dir), sort=sort)


def sheet_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_era.sheet_index(read_table(spark, data_dir, "budget_cells"))


def grid_amount_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_era.grid_amount_quarantine(read_table(spark, data_dir, "budget_cells"))


def grid_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_era.grid_total_check(grid_reports_all_years(spark, data_dir))


def program_plan_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_era.program_plan_amounts(program_report_rows(spark, data_dir))


# -- locations --------------------------------------------------------------

def locations_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.locations_harmonized(read_table(spark, data_dir, "map_features"))


def locations_clean(spark: SparkSession, data_dir: str, sort: bool = True) -> DataFrame:
    return locations.locations_clean(locations_harmonized(spark, data_dir),
                                     read_table(spark, data_dir, "key_fixes"), sort=sort)


def locations_with_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.locations_with_budget(locations_clean(spark, data_dir, sort=False),
                                           grid_budget_enriched(spark, data_dir, sort=False))


def locations_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.locations_geojson(locations_clean(spark, data_dir, sort=False))


def layer_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.layer_schema_drift(read_table(spark, data_dir, "map_features"))


def feature_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.feature_counts_by_type(locations_clean(spark, data_dir, sort=False))


def project_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.project_extents(locations_clean(spark, data_dir, sort=False))


def co_located_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.co_located_projects(computed_once(project_extents(spark, data_dir)))


def feature_location_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.feature_location_outliers(locations_clean(spark, data_dir, sort=False))


def locations_with_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.locations_clean(locations_harmonized(spark, data_dir), read_table(spark, data_dir, "key_fixes"),
                                     keep_funds=True)


def budget_by_map_square(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.budget_by_map_square(locations_clean(spark, data_dir, sort=False),
                                          budget_reports.first_totals(grid_reports_all_years(spark, data_dir)))


def feature_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.feature_quality_check(locations_harmonized(spark, data_dir))


# -- combined eras ----------------------------------------------------------

def budgets_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.budgets_combined(grid_budget_enriched(spark, data_dir, sort=False),
                                     text_project_funding(spark, data_dir))


def budgets_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.budgets_corrected(budgets_combined(spark, data_dir),
                                      read_table(spark, data_dir, "location_fixes"))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(computed_once(grid_budget_enriched(spark, data_dir, sort=False)),
                                  read_table(spark, data_dir, "column_labels"), exclude=["sheet_no", "row_no"])


def location_fix_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.location_fix_coverage(budgets_combined(spark, data_dir),
                                          read_table(spark, data_dir, "location_fixes"))


def location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.location_variants(budgets_combined(spark, data_dir),
                                      read_table(spark, data_dir, "location_fixes"))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.frequent_locations(budgets_combined(spark, data_dir))


def project_lifetime_all_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.project_lifetime_all_eras(budgets_corrected(spark, data_dir))


def bureau_totals_all_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.bureau_totals_all_eras(budgets_corrected(spark, data_dir))


def citywide_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.citywide_totals_by_year(budgets_corrected(spark, data_dir))


def contract_ids_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.contract_ids_all(budgets_combined(spark, data_dir))


def contract_project_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.contract_project_groups(contract_ids_all(spark, data_dir))


def contract_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.contract_number_conflicts(text_project_info(spark, data_dir),
                                              grid_reports_all_years(spark, data_dir))


def project_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.project_year_coverage(text_project_funding(spark, data_dir),
                                          grid_reports_all_years(spark, data_dir),
                                          locations_clean(spark, data_dir, sort=False))


def era_bridge_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.era_bridge_projects(text_project_funding(spark, data_dir),
                                        grid_reports_all_years(spark, data_dir))


def funding_by_source_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.funding_by_source_year(text_project_funding(spark, data_dir),
                                                 grid_reports_all_years(spark, data_dir))


def key_remap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.key_remap_chains(read_table(spark, data_dir, "key_fixes"))


# -- grid-era reports -------------------------------------------------------

def bureau_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.bureau_stage_totals(grid_budget_enriched(spark, data_dir, sort=False))


def stage_reduction_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.stage_reduction_by_year(grid_reports_all_years(spark, data_dir))


def project_budget_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.project_budget_changes(grid_reports_all_years(spark, data_dir))


def top_projects_by_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.top_projects_by_bureau(project_history(spark, data_dir),
                                                 grid_budget_enriched(spark, data_dir, sort=False))


def source_share_by_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.source_share_by_bureau(grid_budget_enriched(spark, data_dir, sort=False))


def operating_impact_by_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.operating_impact_by_bureau(grid_budget_enriched(spark, data_dir, sort=False))


def project_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.project_entries_exits(grid_budget_enriched(spark, data_dir, sort=False))


def duplicate_project_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.duplicate_project_years(grid_reports_all_years(spark, data_dir))


def request_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.request_year_gaps(project_history(spark, data_dir))


def bureau_budget_by_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.bureau_budget_by_year_wide(grid_budget_enriched(spark, data_dir, sort=False))


def approx_budget_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.approx_budget_quantiles(grid_budget_enriched(spark, data_dir, sort=False))


def project_source_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.project_source_history(grid_reports_all_years(spark, data_dir))


def project_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.project_title_history(grid_reports_all_years(spark, data_dir))


def bureau_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.bureau_name_history(read_table(spark, data_dir, "agency_cells"))


def program_budget_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.program_budget_consistency(program_report_rows(spark, data_dir),
                                                     grid_reports_all_years(spark, data_dir))


def sheet_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.sheet_structure_check(read_table(spark, data_dir, "budget_cells"))


def funded_projects_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.funded_projects_without_location(grid_budget_enriched(spark, data_dir, sort=False),
                                                           locations_clean(spark, data_dir, sort=False))


def locations_without_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.locations_without_budget(locations_clean(spark, data_dir, sort=False),
                                                   grid_reports_all_years(spark, data_dir))


def key_fix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.key_fix_suggestions(locations_clean(spark, data_dir, sort=False),
                                              computed_once(grid_reports_all_years(spark, data_dir)))


def plan_versus_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined.plan_versus_outcome(computed_once(text_plan_amounts(spark, data_dir)),
                                        program_plan_amounts(spark, data_dir),
                                        budget_reports.first_totals(grid_reports_all_years(spark, data_dir)))


def text_report_lines_by_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_era.text_report_lines_by_bureau(
        {name: read_table(spark, data_dir, name) for name in ("report_pages", "volume_pages")})


def new_request_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_reports.new_request_flag_check(locations_clean(spark, data_dir, sort=False),
                                                 project_history(spark, data_dir))


def approx_distinct_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.approx_distinct_projects(locations_clean(spark, data_dir, sort=False))


def feature_review_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return locations.feature_review_sample(read_table(spark, data_dir, "map_features"), fraction, seed)


def bureau_from_project_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.bureau_from_project_text(grid_budget_enriched(spark, data_dir, sort=False))


def next_year_budget_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.next_year_budget_forecast(grid_reports_all_years(spark, data_dir))


# -- projects through the years ------------------------------------------------

def appropriation_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.appropriation_roll_forward(grid_reports_all_years(spark, data_dir))


def wait_for_first_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    years = computed_once(grid_reports_all_years(spark, data_dir))
    return projects.wait_for_first_funding(years, grid_era.project_history(years), bureau_crosswalk(spark, data_dir))


def plan_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.plan_revisions(computed_once(text_plan_amounts(spark, data_dir)),
                                   computed_once(program_plan_amounts(spark, data_dir)))


def project_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.project_lineages(computed_once(budgets_combined(spark, data_dir)))


def project_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested row per project; also written as JSON lines, one document each, to the session's work folder."""
    funding = computed_once(text_project_funding(spark, data_dir))
    years = computed_once(grid_reports_all_years(spark, data_dir))
    both = computed_once(combined.budgets_combined(grid_era.grid_budget_enriched(
        years, grid_era.project_history(years), bureau_crosswalk(spark, data_dir), sort=False), funding))
    dossiers = projects.project_dossiers(
        combined.project_year_coverage(funding, years, locations_clean(spark, data_dir, sort=False)),
        combined.budgets_corrected(both, read_table(spark, data_dir, "location_fixes")),
        combined.contract_ids_all(both), funding, years)
    folder = work_folder(spark, f"project_dossiers-{uuid.uuid4().hex}")
    dossiers.write.option("ignoreNullFields", False).json(folder)
    return spark.read.schema(dossiers.schema).json(folder)


def text_era_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.text_era_locations(computed_once(text_project_funding(spark, data_dir)),
                                       computed_once(locations_clean(spark, data_dir, sort=False)))


def volume_project_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bound report's funding lines; those that do not parse are written to the session's work folder."""
    pages = computed_once(scanned.mended_pages(read_table(spark, data_dir, "volume_pages")))
    details = computed_once(text_era.text_project_details(pages.drop("changed")))
    text_era.text_funding_quarantine(details).write.parquet(
        work_folder(spark, f"volume_funding_quarantine-{uuid.uuid4().hex}"))
    return scanned.scanned_project_funding(details, pages)


# -- streams, incremental merges and the full build ---------------------------

def _stream_folder(spark: SparkSession, name: str, data_dir: str, table: str) -> str:
    """Where a stream keeps its progress and result: a fresh folder once a file that it has read changed or went."""
    digest = hashlib.sha256(f"{data_dir}:{code_version()}".encode("utf-8")).hexdigest()[:12]
    root = work_folder(spark, f"streams/{name}-v{incremental.LAYOUT_VERSION}-{digest}")
    files = (spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
             .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct())
    for run in count():
        seen = incremental.read_stored(spark, f"{root}/{run}/inputs")
        if seen is None or seen.join(files, seen.columns, "left_anti").isEmpty():
            files.write.mode("append").parquet(f"{root}/{run}/inputs")
            return f"{root}/{run}"


def stream_report_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_folder(spark, "report_page_lines", data_dir, "report_pages")
    incremental.stream_report_page_lines(spark, data_dir, out, pattern="report_pages.parquet*").awaitTermination()
    return spark.read.parquet(f"{out}/lines").select("filename", "page", "year", "line_no", "text", "key")


def stream_budget_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_folder(spark, "budget_rows", data_dir, "budget_cells")
    incremental.stream_budget_rows(spark, data_dir, out, pattern="budget_cells.parquet*").awaitTermination()
    return spark.read.parquet(f"{out}/rows").select(*incremental.BUDGET_ROW_COLUMNS)


def stream_feature_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_folder(spark, "feature_latest", data_dir, "map_features")
    incremental.stream_feature_latest(spark, data_dir, out, pattern="map_features.parquet*").awaitTermination()
    return spark.read.parquet(f"{out}/features").select(*[f.name for f in SCHEMAS["map_features"].fields])


def stream_daily_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _stream_folder(spark, "daily_edit_counts", data_dir, "map_features")
    incremental.stream_daily_edit_counts(spark, data_dir, out, pattern="map_features.parquet*").awaitTermination()
    return incremental.read_daily_edit_counts(spark, out)


def upsert_budget_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every budget workbook of ``data_dir`` into the stored grid-era table (idempotent on rerun)."""
    store = _stream_folder(spark, "grid_store", data_dir, "budget_cells")
    return build.upsert_budget_year(spark, store, read_table(spark, data_dir, "budget_cells"),
                                    read_table(spark, data_dir, "agency_cells"))


def build_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every published output into the session's work folder and return the corrected table."""
    return build.build_all_outputs(spark, data_dir, _stream_folder(spark, "outputs", data_dir, "report_pages"))
