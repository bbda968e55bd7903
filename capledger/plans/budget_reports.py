"""Reports over the grid-era tables: stage totals, shares, changes, histories and checks.

Most reports work at the project-year grain: the first ``Total`` row of each
(fiscal_year, cip_number) in reading order, which removes projects printed
twice in one year's workbooks. That row is picked with a partial ``min_by``
aggregate, so a project-year printed many times costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.functions.keys import fy_year
from capledger.functions.text import squish
from capledger.operators.ordered import DEFAULT_BLOCK_ROWS, blocked_fill, first_per_key
from capledger.operators.versions import version_history
from capledger.plans.grid_era import ROW_ORDER, cell, trimmed_cells

STAGES = ["appropriated_amt", "agency_amt", "planning_amt", "bof_amt", "boe_amt", "budget_amt"]
FISCAL_YEARS_GRID = list(range(2014, 2025))
LAYOUT_WIDTH = {"budget": 18, "program": 17}
TITLE_PREFIX = "Ordinance of Estimates Recommendation for:"
PROJECT_NUMBER = r"\d{3}-\d{3}"


def first_totals(rows: DataFrame) -> DataFrame:
    """The first Total row (by file, sheet, row) of each (fiscal_year, cip_number) with a project number."""
    totals = rows.where((F.col("amt_type") == "Total") & F.col("cip_number").isNotNull())
    return first_per_key(totals, ["fiscal_year", "cip_number"], ROW_ORDER)


def bureau_stage_totals(enriched: DataFrame) -> DataFrame:
    """Per fiscal year and bureau, the sum of every approval stage over its project-years."""
    py = first_totals(enriched)
    return py.groupBy("fiscal_year", "bureau_name").agg(
        *[F.sum(c).alias(c) for c in STAGES], F.count(F.lit(1)).alias("n_projects"))


def stage_reduction_by_year(all_years: DataFrame) -> DataFrame:
    """Per fiscal year, how much of the agency requests survives each review stage."""
    py = first_totals(all_years)
    agg = py.groupBy("fiscal_year").agg(
        *[F.sum(c).alias(c) for c in ("agency_amt", "planning_amt", "bof_amt", "boe_amt", "budget_amt")],
        F.count_if(F.col("budget_amt") < F.col("agency_amt")).alias("n_cut"))

    def ratio(c: str):
        return F.when(F.col("agency_amt") != 0, F.col(c) / F.col("agency_amt"))

    return agg.select("fiscal_year", "agency_amt", "planning_amt", "bof_amt", "boe_amt", "budget_amt",
                      ratio("planning_amt").alias("planning_ratio"), ratio("bof_amt").alias("bof_ratio"),
                      ratio("budget_amt").alias("budget_ratio"), "n_cut")


def project_budget_changes(all_years: DataFrame) -> DataFrame:
    """Year-over-year change in each project's adopted budget, with a running lifetime total.

    The window is per project over its request years, at most one row per
    fiscal year, so no partition grows with the data.
    """
    py = first_totals(all_years).select("cip_number", "fiscal_year", "budget_amt")
    w = Window.partitionBy("cip_number").orderBy("fiscal_year")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = py.withColumns({
        "prev_fiscal_year": F.lag("fiscal_year").over(w),
        "prev_budget_amt": F.lag("budget_amt").over(w),
        "__nulls": F.sum(F.col("budget_amt").isNull().cast("int")).over(upto),
        "__sum": F.sum("budget_amt").over(upto),
    })
    return out.select(
        "cip_number", "fiscal_year", "budget_amt", "prev_fiscal_year", "prev_budget_amt",
        (F.col("budget_amt") - F.col("prev_budget_amt")).alias("change_amt"),
        (F.col("fiscal_year") - F.col("prev_fiscal_year") - 1).alias("gap_years"),
        F.when(F.col("__nulls") == 0, F.col("__sum")).alias("running_budget_amt"))


def latest_bureau(enriched: DataFrame) -> DataFrame:
    """Each project's bureau name in its latest fiscal year."""
    py = first_totals(enriched)
    return py.groupBy("cip_number").agg(F.max_by("bureau_name", "fiscal_year").alias("bureau_name"))


def top_projects_by_bureau(history: DataFrame, enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` projects with the largest lifetime adopted budget in each bureau.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per bureau in
    every map task before the shuffle, so a bureau holding most projects
    does not move all of them.
    """
    projects = history.where(F.col("total_budget_amt").isNotNull()).join(latest_bureau(enriched), "cip_number", "left")
    w = Window.partitionBy("bureau_name").orderBy(F.desc("total_budget_amt"), F.asc("cip_number"))
    ranked = projects.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("bureau_name", "rank", "cip_number", "project_titles", "total_budget_amt", "n_request_year")


def source_share_by_bureau(enriched: DataFrame) -> DataFrame:
    """Each funding source's share of its bureau's adopted budget over all grid-era years."""
    src = enriched.where((F.col("amt_type") == "Source") & F.col("budget_amt").isNotNull())
    agg = src.groupBy("bureau_name", "source_code", "source_name").agg(F.sum("budget_amt").alias("budget_amt"))
    bureau_total = F.sum("budget_amt").over(Window.partitionBy("bureau_name"))
    return agg.withColumn("share", F.when(bureau_total != 0, F.col("budget_amt") / bureau_total))


def operating_impact_by_bureau(enriched: DataFrame) -> DataFrame:
    """Expected operating-budget impact of the projects of each bureau and fiscal year."""
    py = first_totals(enriched)
    return py.groupBy("fiscal_year", "bureau_name").agg(
        F.sum("operating_impact_amt").alias("operating_impact_amt"), F.count(F.lit(1)).alias("n_projects"),
        F.count_if(F.col("operating_impact_amt") > 0).alias("n_with_impact"))


def project_entries_exits(enriched: DataFrame) -> DataFrame:
    """Per fiscal year and bureau: projects requested, requested for the first time, and for the last time."""
    rows = enriched.where((F.col("amt_type") == "Total") & F.col("cip_number").isNotNull())
    last_year = rows.select(F.max("fiscal_year")).scalar()
    cip = F.col("cip_number")
    return rows.groupBy("fiscal_year", "bureau_name").agg(
        F.count_distinct(cip).alias("n_projects"),
        F.count_distinct(F.when(F.col("request_year_min") == F.col("fiscal_year"), cip)).alias("n_new"),
        F.count_distinct(F.when((F.col("request_year_max") == F.col("fiscal_year"))
                                & (F.col("fiscal_year") < last_year), cip)).alias("n_last"))


def duplicate_project_years(all_years: DataFrame) -> DataFrame:
    """Project-years printed as a Total more than once in the budget workbooks."""
    totals = all_years.where((F.col("amt_type") == "Total") & F.col("cip_number").isNotNull())
    agg = totals.groupBy("fiscal_year", "cip_number").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("filename", "sheet_no").alias("n_sheets"),
        F.array_sort(F.collect_set("budget_amt")).alias("budget_values"))
    return agg.where(F.col("n_rows") >= 2).withColumn("conflicting", F.size("budget_values") > 1)


def request_year_gaps(history: DataFrame) -> DataFrame:
    """Projects whose requests skip fiscal years between their first and last request."""
    gaps = history.where(F.col("n_request_year") < F.col("request_year_range"))
    missing = F.array_sort(F.array_except(F.sequence("request_year_min", "request_year_max"), "request_year_list"))
    return gaps.select("cip_number", "request_year_min", "request_year_max", missing.alias("missing_years")) \
        .withColumn("n_missing", F.size("missing_years"))


def bureau_budget_by_year_wide(enriched: DataFrame, years=FISCAL_YEARS_GRID) -> DataFrame:
    """One row per bureau, one adopted-budget column per fiscal year, and their total.

    The year columns are conditional sums in one aggregate, so the wide form
    costs a single pass and no list of years is computed from the data.
    """
    py = first_totals(enriched)
    cols = [F.sum(F.when(F.col("fiscal_year") == y, F.col("budget_amt"))).alias(f"fy{y}_amt") for y in years]
    total = F.sum(F.when(F.col("fiscal_year").isin(list(years)), F.col("budget_amt"))).alias("total_amt")
    return py.groupBy("bureau_name").agg(*cols, total)


def approx_budget_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of project-year adopted budgets per bureau.

    ``percentile_approx`` keeps a mergeable summary per bureau; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the group size.
    """
    py = first_totals(enriched).where(F.col("budget_amt").isNotNull())
    q = F.percentile_approx("budget_amt", [0.5, 0.9, 0.99], accuracy)
    agg = py.groupBy("bureau_name").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("bureau_name", "n", *[F.col("__q")[i].cast("long").alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])])


def project_source_history(all_years: DataFrame) -> DataFrame:
    """Per project and funding source: the years funded from it, the amounts and the funded-year count."""
    src = all_years.where((F.col("amt_type") == "Source") & F.col("cip_number").isNotNull())
    return src.groupBy("cip_number", "source_code", "source_name").agg(
        F.array_sort(F.collect_set("fiscal_year")).alias("years"),
        F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"),
        F.sum("budget_amt").alias("budget_amt"),
        F.count_distinct(F.when(F.col("budget_amt") > 0, F.col("fiscal_year"))).alias("n_funded_years"))


def funding_by_source_year(text_funding: DataFrame, all_years: DataFrame) -> DataFrame:
    """Recommended funding per funding source and fiscal year across both eras."""
    cols = ["fiscal_year", "source_code", "source_name", "cip_number", "boe_amt", "budget_amt"]
    text = text_funding.where(F.col("amt_type") == "Source").withColumn("budget_amt", F.lit(None).cast("long"))
    grid = all_years.where(F.col("amt_type") == "Source")
    rows = text.select(*cols).unionByName(grid.select(*cols))
    return rows.groupBy("fiscal_year", "source_code", "source_name").agg(
        F.sum("boe_amt").alias("boe_amt"), F.sum("budget_amt").alias("budget_amt"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("cip_number").alias("n_projects"))


def project_title_history(all_years: DataFrame) -> DataFrame:
    """Versions of each project's title: one row per run of request years with the same title."""
    py = first_totals(all_years).select("cip_number", "fiscal_year", squish(F.col("project_title")).alias("project_title"))
    return version_history(py, ["cip_number"], "fiscal_year", "project_title")


def agency_listings(agency_cells: DataFrame, first_row: int = 8, last_row: int = 33) -> DataFrame:
    """(bureau_program, year, bureau_name) listed in each agency summary; a code listed twice keeps its first row."""
    rows = trimmed_cells(agency_cells)
    rows = rows.where((F.col("sheet_no") == 1) & F.col("row_no").between(first_row, last_row))
    rows = rows.select("filename", "row_no", fy_year(F.col("filename")).alias("year"),
                       cell(2).alias("bureau_program"), cell(4).alias("bureau_name"))
    rows = rows.where(F.col("bureau_program").isNotNull() & F.col("bureau_name").isNotNull())
    return first_per_key(rows, ["bureau_program", "year"], ["filename", "row_no"])


def bureau_name_history(agency_cells: DataFrame) -> DataFrame:
    """Versions of the bureau name listed for each program code across the yearly summaries."""
    listed = agency_listings(agency_cells).select("bureau_program", "year", "bureau_name")
    return version_history(listed, ["bureau_program"], "year", "bureau_name")


def program_budget_consistency(program_rows: DataFrame, all_years: DataFrame) -> DataFrame:
    """Project-year-sources where the program workbook's first plan year differs from the adopted budget."""
    key = ["fiscal_year", "cip_number", "amt_type", "source_code"]
    prog = (program_rows.withColumn("fiscal_year", fy_year(F.col("filename")))
            .groupBy(*key).agg(F.sum("fy1_amt").alias("fy1_amt")).withColumn("on_program", F.lit(True)))
    bud = all_years.groupBy(*key).agg(F.sum("budget_amt").alias("budget_amt")).withColumn("on_budget", F.lit(True))
    p, b = prog.alias("p"), bud.alias("b")
    same_code = (F.col("p.source_code") == F.col("b.source_code")) | (
        (F.col("p.amt_type") == "Total") & F.col("p.source_code").isNull() & F.col("b.source_code").isNull())
    cond = ((F.col("p.fiscal_year") == F.col("b.fiscal_year")) & (F.col("p.cip_number") == F.col("b.cip_number"))
            & (F.col("p.amt_type") == F.col("b.amt_type")) & same_code)
    j = p.join(b, cond, "full")
    out = j.select(*[F.coalesce(F.col(f"p.{k}"), F.col(f"b.{k}")).alias(k) for k in key],
                   "p.fy1_amt", "b.budget_amt",
                   F.coalesce(F.col("p.on_program"), F.lit(False)).alias("on_program"),
                   F.coalesce(F.col("b.on_budget"), F.lit(False)).alias("on_budget"))
    differs = (F.col("fy1_amt").isNull() | F.col("budget_amt").isNull()
               | (F.col("fy1_amt") != F.col("budget_amt")))
    return out.where(differs)


def sheet_structure_check(cells: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sheets that break the print layout, one row per sheet and problem.

    Problems: rows of the wrong width, no title row, a project row not
    followed by a ``Total`` before the next project or the sheet end, and
    missing row numbers. The next project and Total rows come from a blocked
    backward scan, so a very large sheet still spreads over many tasks.
    """
    rows = trimmed_cells(cells)
    width = F.when(F.col("folder") == "budget", F.lit(LAYOUT_WIDTH["budget"])).otherwise(
        F.lit(LAYOUT_WIDTH["program"]))
    key2 = cell(2)
    rows = rows.select("folder", "filename", "sheet_no", "row_no",
                       (F.size("cells") != width).alias("bad_width"),
                       F.coalesce(cell(1).startswith(TITLE_PREFIX), F.lit(False)).alias("is_title"),
                       F.coalesce(key2.rlike(PROJECT_NUMBER), F.lit(False)).alias("is_project"),
                       F.coalesce(key2 == "Total", F.lit(False)).alias("is_total"))
    rows = rows.withColumns({"__proj_row": F.when(F.col("is_project"), F.col("row_no")),
                             "__total_row": F.when(F.col("is_total"), F.col("row_no"))})
    rows = blocked_fill(rows, ["filename", "sheet_no"], "row_no",
                        {"next_project": "__proj_row", "next_total": "__total_row"},
                        block_rows, reverse=True, inclusive=False)
    no_total = F.col("is_project") & (F.col("next_total").isNull() | (
        F.col("next_project").isNotNull() & (F.col("next_project") < F.col("next_total"))))
    per_sheet = rows.groupBy("folder", "filename", "sheet_no").agg(
        F.count_if("bad_width").alias("wrong_width"),
        F.max(F.col("is_title").cast("int")).alias("__has_title"),
        F.count_if(no_total).alias("project_without_total"),
        (F.max("row_no") - F.count_distinct(F.when(F.col("row_no") >= 1, F.col("row_no")))).alias("row_gap"))
    problems = F.array(
        F.struct(F.lit("wrong_width").alias("problem"), F.col("wrong_width").alias("count"),
                 (F.col("wrong_width") > 0).alias("hit")),
        F.struct(F.lit("no_title").alias("problem"), F.lit(0).cast("long").alias("count"),
                 (F.col("__has_title") == 0).alias("hit")),
        F.struct(F.lit("project_without_total").alias("problem"), F.col("project_without_total").alias("count"),
                 (F.col("project_without_total") > 0).alias("hit")),
        F.struct(F.lit("row_gap").alias("problem"), F.col("row_gap").cast("long").alias("count"),
                 (F.col("row_gap") > 0).alias("hit")))
    long = per_sheet.select("folder", "filename", "sheet_no", F.explode(problems).alias("__p"))
    return long.where(F.col("__p.hit")).select("folder", "filename", "sheet_no", "__p.problem", "__p.count")


def quarantine_sheets(cells: DataFrame, problems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cells into sheets that pass the structure check and sheets held back."""
    bad = problems.select("filename", "sheet_no").distinct()
    return (cells.join(bad, ["filename", "sheet_no"], "left_anti"),
            cells.join(bad, ["filename", "sheet_no"], "left_semi"))


def funded_projects_without_location(enriched: DataFrame, clean_locations: DataFrame) -> DataFrame:
    """Grid-era project-years with adopted funding and no mapped feature."""
    py = first_totals(enriched).where(F.col("budget_amt") > 0)
    # Distinct keys first: one project may hold a large share of the features.
    mapped = clean_locations.select("fiscal_year", "cip_number").distinct()
    return py.join(mapped, ["fiscal_year", "cip_number"], "left_anti").select(
        "fiscal_year", "cip_number", "bureau_name", "project_title", "budget_amt")


def locations_without_budget(clean_locations: DataFrame, all_years: DataFrame) -> DataFrame:
    """Mapped features whose project-year has no grid-era Total row (null keys never match)."""
    return _without_budget(clean_locations, all_years).select(
        "feature_no", "fiscal_year", "cip_number", "cip_year_id", "layer_name")


def _without_budget(clean_locations: DataFrame, all_years: DataFrame) -> DataFrame:
    key = ["fiscal_year", "cip_number"]
    totals = all_years.where(F.col("amt_type") == "Total").select(*key).distinct()
    return clean_locations.join(totals, key, "left_anti")


def key_fix_suggestions(clean_locations: DataFrame, all_years: DataFrame) -> DataFrame:
    """Project numbers for mapped features without a budget request, found by title in that year's budget.

    Titles are compared without regard to case and white space. A number is
    suggested only if a single project of the year has the title.
    """
    lost = _without_budget(clean_locations, all_years).where(
        F.col("fiscal_year").isNotNull() & F.col("project_title_map").isNotNull())
    lost = lost.groupBy("fiscal_year", "cip_number", F.lower(squish("project_title_map")).alias("title")).agg(
        F.count(F.lit(1)).alias("n_features"))
    found = (all_years.where((F.col("amt_type") == "Total") & F.col("cip_number").isNotNull())
             .groupBy("fiscal_year", F.lower(squish("project_title")).alias("title")).agg(
                 F.count_distinct("cip_number").alias("n"), F.min("cip_number").alias("candidate")))
    return lost.join(found, ["fiscal_year", "title"], "left").select(
        "fiscal_year", "cip_number", "title", "n_features", F.coalesce("n", F.lit(0)).cast("long").alias("n_candidates"),
        F.when(F.col("n") == 1, F.col("candidate")).alias("cip_number_updated"))


def new_request_flag_check(clean_locations: DataFrame, history: DataFrame) -> DataFrame:
    """Per fiscal year, how often the map layers' new-or-existing flag agrees with the request history."""
    f = clean_locations.where(F.col("fiscal_year").isNotNull() & F.col("cip_number").isNotNull()
                              & F.col("new_request_flag").isin("New", "Existing"))
    h = history.select("cip_number", F.col("request_year_min"), F.lit(True).alias("__has"))
    j = f.join(h, "cip_number", "left")
    expected_new = F.col("fiscal_year") == F.col("request_year_min")
    is_new = F.col("new_request_flag") == "New"
    has = F.col("__has").isNotNull()
    agree = has & ((is_new & expected_new) | (~is_new & ~expected_new))
    return j.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("n_features"), F.count_if(~has).alias("n_no_history"),
        F.count_if(agree).alias("n_agree"), F.count_if(has & ~agree).alias("n_disagree"))
