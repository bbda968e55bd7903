"""Building and maintaining the published outputs.

* :func:`build_all_outputs` builds every published output from the raw
  tables in dependency order. Each output is written into a version folder
  named by a fingerprint of its inputs; only when every output has been
  written are the outputs' pointer files switched, so a failing check
  replaces nothing, and a rerun after a stop skips the versions already
  written from unchanged inputs. Downstream outputs read the written
  upstream tables, which cuts the lineage and computes shared steps once.
* :func:`upsert_budget_year` merges newly landed budget workbooks into a
  stored grid-era table, recomputing the history of only the projects the
  workbooks touch.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capledger import code_version
from capledger.functions.keys import composite_key, fy_year
from capledger.functions.text import contract_number, squish
from capledger.plans import budget_reports, combined, grid_era, locations, profile, text_era
from capledger.sources import sinks
from capledger.sources.storage import computed_once
from capledger.sources.tables import read_table, table_path

# Bump to rebuild every output even when neither the inputs nor the library code changed.
BUILD_VERSION = "1"


def _versioned(spark: SparkSession, out_dir: str, name: str, inputs: list[str], data_dir: str, write,
               pending: list) -> str:
    """Write one output's version folder unless a complete one exists; queue its pointer switch."""
    root = f"{out_dir.rstrip('/')}/{name}"
    fp = sinks.fingerprint_inputs(spark, [table_path(data_dir, t) for t in inputs],
                                  salt=f"{name}:{BUILD_VERSION}:{code_version()}")
    version = f"{root}/v-{fp[:24]}"
    # Some outputs have several parts, so only this marker, written last, says that all of them are there.
    if not sinks.path_exists(spark, f"{version}/_COMPLETE"):
        write(version)
        sinks.write_text_file_atomically(spark, f"{version}/_COMPLETE", fp)
    pending.append((root, version, fp))
    return version


def build_all_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build every published output under ``out_dir`` and return the final corrected table.

    Outputs: tagged report lines, text-era funding and grid-era table
    (Parquet partitioned by fiscal_year), bureau crosswalk, project history,
    cleaned locations, GeoJSON lines, combined CSV, corrected table
    (partitioned by fiscal_year) and the data dictionary (CSV). The grid-era
    table also gets a sorted CSV export. Funding lines that do not parse,
    the cells of sheets that break the print layout and unusable map features
    are written to their own quarantine tables next to the outputs.

    The text, grid and location outputs depend on disjoint raw tables, so
    their writes are submitted as concurrent Spark jobs from three threads;
    the combined outputs follow once all three are written.
    """
    pending: list = []
    text_in = ["report_pages"]
    grid_in = ["budget_cells"]
    agency_in = ["agency_cells"]
    loc_in = ["map_features", "key_fixes"]

    def parquet(df_fn, partition_by=None):
        return lambda path: sinks.write_parquet(df_fn(), path, partition_by)

    def read(version: str) -> DataFrame:
        return spark.read.parquet(version)

    def text_outputs() -> str:
        # The tagged lines feed every text-era output: write them once.
        lines = read(_versioned(spark, out_dir, "_tagged_lines", text_in, data_dir, parquet(
            lambda: text_era.tagged_lines(read_table(spark, data_dir, "report_pages"))), []))
        _versioned(spark, out_dir, "text_report_lines", text_in, data_dir, parquet(
            lambda: lines.select("filename", "page", "year", "line_no", "text", "key")), pending)
        details = text_era.project_details(lines)
        _versioned(spark, out_dir, "text_funding_quarantine", text_in, data_dir, parquet(
            lambda: text_era.text_funding_quarantine(details)), pending)
        return _versioned(spark, out_dir, "text_project_funding", text_in, data_dir, parquet(
            lambda: text_era.text_project_funding(details, text_era.text_project_info(details)), ["fiscal_year"]),
            pending)

    def grid_outputs() -> str:
        xwalk_v = _versioned(spark, out_dir, "bureau_crosswalk", agency_in, data_dir, parquet(
            lambda: grid_era.bureau_crosswalk(read_table(spark, data_dir, "agency_cells"))), pending)
        # The flattened rows feed both the history and the enriched table: write them once.
        rows_v = _versioned(spark, out_dir, "_grid_reports_all_years", grid_in, data_dir, parquet(
            lambda: grid_era.grid_reports_all_years(read_table(spark, data_dir, "budget_cells"))), [])
        all_years = read(rows_v)
        cells = read_table(spark, data_dir, "budget_cells")
        problems_v = _versioned(spark, out_dir, "sheet_structure_check", grid_in, data_dir, parquet(
            lambda: budget_reports.sheet_structure_check(cells)), pending)
        _versioned(spark, out_dir, "held_back_sheets", grid_in, data_dir, parquet(
            lambda: budget_reports.quarantine_sheets(cells, read(problems_v))[1]), pending)
        history_v = _versioned(spark, out_dir, "project_history", grid_in, data_dir, parquet(
            lambda: grid_era.project_history(all_years)), pending)

        def write_enriched(path: str) -> None:
            e = grid_era.grid_budget_enriched(all_years, read(history_v), read(xwalk_v), sort=False)
            sinks.write_parquet(e, f"{path}/table", ["fiscal_year"])
            sorted_e = spark.read.parquet(f"{path}/table").orderBy(
                F.asc_nulls_last("bureau_program"), F.desc_nulls_last("fiscal_year"), F.asc_nulls_last("cip_number"),
                F.asc_nulls_last("source"), "filename", "sheet_no", "row_no").select(*grid_era.ENRICHED_COLUMNS)
            sinks.write_csv(sorted_e, f"{path}/csv")
        return _versioned(spark, out_dir, "grid_budget_enriched", grid_in + agency_in, data_dir, write_enriched,
                          pending)

    def location_outputs() -> None:
        # Geometry is costly to project, and sorting reads its input twice: write the harmonised features once.
        harmonized = read(_versioned(spark, out_dir, "_locations_harmonized", ["map_features"], data_dir, parquet(
            lambda: locations.locations_harmonized(read_table(spark, data_dir, "map_features"))), []))
        clean_v = _versioned(spark, out_dir, "locations_clean", loc_in, data_dir, parquet(
            lambda: locations.locations_clean(harmonized, read_table(spark, data_dir, "key_fixes"), sort=True)),
            pending)
        _versioned(spark, out_dir, "feature_quality_check", ["map_features"], data_dir, parquet(
            lambda: locations.feature_quality_check(harmonized)), pending)
        _versioned(spark, out_dir, "locations_geojson", loc_in, data_dir, lambda path: sinks.write_lines(
            locations.locations_geojson(read(clean_v)), "feature", path), pending)

    with ThreadPoolExecutor(max_workers=3) as pool:
        lanes = [pool.submit(text_outputs), pool.submit(grid_outputs), pool.submit(location_outputs)]
        funding_v, enriched_v, _ = [lane.result() for lane in lanes]
    enriched = spark.read.parquet(f"{enriched_v}/table").select(*grid_era.ENRICHED_COLUMNS)

    combined_df = combined.budgets_combined(enriched, read(funding_v))
    _versioned(spark, out_dir, "budgets_combined", text_in + grid_in + agency_in, data_dir,
               lambda path: sinks.write_csv(combined_df, path), pending)
    corrected_v = _versioned(spark, out_dir, "budgets_corrected", text_in + grid_in + agency_in + ["location_fixes"],
                             data_dir, parquet(lambda: combined.budgets_corrected(
                                 combined_df, read_table(spark, data_dir, "location_fixes")), ["fiscal_year"]), pending)
    _versioned(spark, out_dir, "data_dictionary", grid_in + agency_in + ["column_labels"], data_dir,
               lambda path: sinks.write_csv(profile.column_profile(
                   enriched, read_table(spark, data_dir, "column_labels"), exclude=["sheet_no", "row_no"]), path),
               pending)

    # Every output is written: make them current together.
    for root, version, fp in pending:
        sinks.publish(spark, root, version, fp)
    return read(corrected_v).select(*combined.COMBINED_COLUMNS)


# -- incremental grid-era table -------------------------------------------------

UPSERT_COLUMNS = ["fiscal_year", "cip_number", "cip_year_id", "filename", "sheet_no", "row_no", "amt_type", "source",
                  "budget_amt", "total_amt", "request_year_min", "n_request_year", "bureau_name"]
_BY_PROJECT = ["request_year_min", "n_request_year", "bureau_name"]


def grid_rows_by_name(cells: DataFrame) -> DataFrame:
    """Budget rows labelled with the fiscal year printed in each workbook's name (``FY2019_...``)."""
    rows = grid_era.grid_report_rows(cells)
    year = fy_year(F.col("filename"))
    return rows.withColumns({
        "FY": F.concat(F.lit("FY"), year.cast("string")),
        "fiscal_year": year,
        "contract_number": contract_number(F.col("project_title"), F.col("project_desc")),
    }).select(*grid_era.GRID_ROW_COLUMNS, "FY", "fiscal_year", "contract_number")


def read_budget_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The published grid-era table: the current rows of every workbook with their project's history and bureau."""
    version = sinks.current_version(spark, store_dir)
    projects = spark.read.parquet(f"{version}/projects")
    rows = _stored_rows(spark, store_dir, version).withColumn(
        "cip_year_id", composite_key(F.col("cip_number"), F.col("fiscal_year")))
    return rows.join(projects, "cip_number", "left").select(*UPSERT_COLUMNS)


def _stored_rows(spark: SparkSession, store_dir: str, version: str) -> DataFrame:
    """The rows of each workbook's latest landing; what a stopped merge left behind belongs to none."""
    return spark.read.parquet(f"{store_dir}/rows").join(
        spark.read.parquet(f"{version}/workbooks"), ["landing", "filename"], "left_semi")


def upsert_budget_year(spark: SparkSession, store_dir: str, cells_batch: DataFrame,
                       agency_cells: DataFrame) -> DataFrame:
    """Merge a batch of landed budget workbook rows into the stored grid-era table and return that table.

    The batch's rows are added under a landing of their own. A new version
    then says which landing each workbook's rows come from, and holds one row
    per project with its history and bureau name, recomputed for the projects
    with rows in the replaced or the new workbooks. A workbook that landed
    again without some of its projects, or with none, loses them. Rows of
    other workbooks are not rewritten. The version becomes current last and in
    one step, so a merge that stops leaves the previous table as it was, and a
    rerun completes it. Running a batch again changes no row of the table.
    """
    landing = f"b{uuid.uuid4().hex}"
    version, before = f"{store_dir}/v-{landing}", sinks.current_version(spark, store_dir)
    cells = cells_batch.where(F.col("folder") == "budget")
    grid_rows_by_name(cells).withColumn("landing", F.lit(landing)).write.mode("append").partitionBy("landing").parquet(
        f"{store_dir}/rows")
    landed = computed_once(cells.select("filename", F.lit(landing).alias("landing")).distinct())
    workbooks = landed
    if before:
        workbooks = landed.unionByName(
            spark.read.parquet(f"{before}/workbooks").join(landed.select("filename"), "filename", "left_anti"))
    workbooks.write.parquet(f"{version}/workbooks")

    # History is kept by the number without extra spaces, so that is what decides which projects are touched.
    number = squish("cip_number")
    rows = _stored_rows(spark, store_dir, version)
    touched = rows.join(landed, ["landing", "filename"], "left_semi").select(number.alias("__number"))
    if before:
        touched = touched.unionByName(_stored_rows(spark, store_dir, before).join(
            landed.select("filename"), "filename", "left_semi").select(number.alias("__number")))
    touched = computed_once(touched.distinct())
    own = rows.join(touched, number == F.col("__number"), "left_semi").drop("landing")
    projects = (grid_era.grid_budget_enriched(own, grid_era.project_history(own), grid_era.bureau_crosswalk(agency_cells),
                                              sort=False)
                .groupBy("cip_number").agg(*[F.first(c).alias(c) for c in _BY_PROJECT]))
    if before:
        projects = projects.unionByName(spark.read.parquet(f"{before}/projects").join(
            touched, number == F.col("__number"), "left_anti"))
    projects.write.parquet(f"{version}/projects")
    sinks.publish(spark, store_dir, version)
    return read_budget_store(spark, store_dir)
