"""Both eras in one table, curated corrections, and reports over the combined table.

The text era (2008-2013) and the grid era (2014-2024) share the project-year
grain of their ``Total`` rows. The combined table stacks those rows by column
name; the corrected table then swaps raw location texts for hand-curated ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.functions.text import contract_codes_all, contract_code, norm_location
from capledger.operators.joins import join_null_safe

COMBINED_COLUMNS = [
    "fiscal_year", "cip_number", "cip_year_id", "filename", "project_title", "location", "project_desc",
    "amt_type", "operating_impact_amt", "appropriated_amt", "agency_amt", "planning_amt", "bof_amt", "boe_amt",
    "bureau_program", "bureau_name", "contract_number",
]
# Fiscal years before this one come from the printed text reports.
FIRST_GRID_YEAR = 2014


def budgets_combined(grid_enriched: DataFrame, text_funding: DataFrame) -> DataFrame:
    """``Total`` rows of the grid era, then those of the text era, in the 17 combined columns.

    Columns are matched by name; a column one era lacks is null there.
    Repeated rows are kept.
    """
    grid = grid_enriched.where(F.col("amt_type") == "Total").select(
        *[c for c in COMBINED_COLUMNS if c in grid_enriched.columns])
    text = text_funding.where(F.col("amt_type") == "Total").select(
        *[c for c in COMBINED_COLUMNS if c in text_funding.columns])
    stacked = grid.unionByName(text, allowMissingColumns=True)
    return stacked.select(*COMBINED_COLUMNS)


def checked_location_fixes(location_fixes: DataFrame) -> DataFrame:
    """Distinct (location, location_corrected) pairs with a correction.

    Fails the job when one location text has two different corrections. The
    check sits in a filter, so it runs whenever the corrections are used.
    """
    fixes = (location_fixes.where(F.col("location_corrected").isNotNull())
             .select("location", "location_corrected").distinct())
    fixes = fixes.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("location")))
    guard = F.when(F.col("__n") > 1, F.raise_error(F.concat(
        F.lit("conflicting location corrections for "), F.coalesce(F.col("location"), F.lit("NULL")))))
    return fixes.where(F.coalesce(guard, F.lit(True))).select("location", "location_corrected")


def budgets_corrected(combined: DataFrame, location_fixes: DataFrame) -> DataFrame:
    """The combined table with curated locations swapped in (null matches null)."""
    fixes = checked_location_fixes(location_fixes)
    j = join_null_safe(combined, fixes, ["location"], "left")
    return j.withColumn("location", F.coalesce(F.col("location_corrected"), F.col("location"))) \
        .select(*COMBINED_COLUMNS)


def location_fix_coverage(combined: DataFrame, location_fixes: DataFrame) -> DataFrame:
    """Per correction: combined rows it would change, and whether it changes the text at all."""
    fixes = (location_fixes.where(F.col("location_corrected").isNotNull())
             .select("location", "location_corrected").distinct())
    counts = combined.groupBy("location").agg(F.count(F.lit(1)).alias("n_matched"))
    j = join_null_safe(fixes, counts, ["location"], "left")
    return j.select("location", "location_corrected",
                    F.coalesce(F.col("n_matched"), F.lit(0).cast("long")).alias("n_matched"),
                    (~F.col("location").eqNullSafe(F.col("location_corrected"))).alias("changed"))


def location_variants(combined: DataFrame, location_fixes: DataFrame) -> DataFrame:
    """Raw location texts that normalise to the same form as another raw text."""
    raw = (combined.where(F.col("location").isNotNull()).groupBy("location")
           .agg(F.count(F.lit(1)).alias("n_rows"))
           .withColumn("norm_location", norm_location(F.col("location"))))
    raw = raw.withColumn("n_variants", F.count(F.lit(1)).over(Window.partitionBy("norm_location")))
    fixed = (location_fixes.where(F.col("location").isNotNull() & F.col("location_corrected").isNotNull())
             .select("location").distinct().withColumn("has_fix", F.lit(True)))
    out = raw.where(F.col("n_variants") >= 2).join(fixed, "location", "left")
    return out.select("location", "norm_location", "n_rows", F.col("n_variants").cast("long"),
                      F.coalesce(F.col("has_fix"), F.lit(False)).alias("has_fix"))


def frequent_locations(combined: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Normalised location texts holding at least ``min_share`` of the located rows.

    Counts are exact: a map-side partial count per normalised text makes the
    exact answer as cheap as a sketch, and the share threshold lies inside
    the tolerance a frequent-items sketch would need.
    """
    located = combined.where(F.col("location").isNotNull()).withColumn("norm_location",
                                                                       norm_location(F.col("location")))
    counts = located.groupBy("norm_location").agg(F.count(F.lit(1)).alias("approx_rows"))
    # The row total is a scalar subquery, computed once and read by every group.
    total = located.select(F.count(F.lit(1))).scalar()
    j = counts.withColumn("share", F.col("approx_rows") / total)
    return j.where(F.col("share") >= min_share).select("norm_location", "approx_rows", "share")


def project_lifetime_all_eras(corrected: DataFrame) -> DataFrame:
    """One row per project over both eras: years, lifetime estimates-board amount, latest title and location."""
    rows = corrected.where(F.col("cip_number").isNotNull())
    # Latest row: greatest year, then smallest file name, then smallest title; nulls last throughout.
    rank = F.struct(
        F.col("fiscal_year").isNull(), -F.col("fiscal_year"),
        F.col("filename").isNull(), F.col("filename"),
        F.col("project_title").isNull(), F.col("project_title"),
        F.col("location").isNull(), F.col("location"))
    latest = F.min_by(F.struct("project_title", "location"), rank)
    agg = rows.groupBy("cip_number").agg(
        F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"),
        F.count_distinct("fiscal_year").alias("n_years"), F.sum("boe_amt").alias("total_boe_amt"),
        F.count(F.lit(1)).alias("n_rows"), latest.alias("__latest"))
    return agg.select("cip_number", "first_year", "last_year", "n_years", "total_boe_amt", "n_rows",
                      F.col("__latest.project_title").alias("latest_title"),
                      F.col("__latest.location").alias("latest_location"))


def citywide_totals_by_year(corrected: DataFrame) -> DataFrame:
    """Headline series per fiscal year: estimates-board and appropriated amounts, projects, bureaus."""
    agg = corrected.groupBy("fiscal_year").agg(
        F.sum("boe_amt").alias("boe_amt"), F.sum("appropriated_amt").alias("appropriated_amt"),
        F.count_distinct("cip_number").alias("n_projects"), F.count_distinct("bureau_name").alias("n_bureaus"))
    era = F.when(F.col("fiscal_year") < FIRST_GRID_YEAR, F.lit("text")).otherwise(F.lit("grid"))
    return agg.select("fiscal_year", era.alias("era"), "boe_amt", "appropriated_amt", "n_projects", "n_bureaus")


def contract_ids_all(combined: DataFrame) -> DataFrame:
    """Every contract code named in the titles and descriptions of each project-year."""
    rows = combined.where(F.col("cip_number").isNotNull() & F.col("fiscal_year").isNotNull())
    codes = F.concat(F.coalesce(contract_codes_all(F.col("project_title")), F.array().cast("array<string>")),
                     F.coalesce(contract_codes_all(F.col("project_desc")), F.array().cast("array<string>")))
    per_row = rows.select("fiscal_year", "cip_number", F.explode_outer(codes).alias("code"))
    agg = per_row.groupBy("fiscal_year", "cip_number").agg(F.array_sort(F.collect_set("code")).alias("contract_ids"))
    return agg.select("fiscal_year", "cip_number", "contract_ids", F.size("contract_ids").alias("n_codes"))


def contract_number_conflicts(text_info: DataFrame, grid_all_years: DataFrame) -> DataFrame:
    """Project-years whose title and description name different contract codes."""
    def side(df: DataFrame, era: str) -> DataFrame:
        return df.where(F.col("cip_number").isNotNull() & F.col("fiscal_year").isNotNull()).select(
            F.lit(era).alias("era"), "fiscal_year", "cip_number",
            contract_code(F.col("project_title")).alias("title_code"),
            contract_code(F.col("project_desc")).alias("desc_code"))
    grid_totals = grid_all_years.where(F.col("amt_type") == "Total")
    both = side(text_info, "text").unionByName(side(grid_totals, "grid"))
    return both.where(F.col("title_code").isNotNull() & F.col("desc_code").isNotNull()
                      & (F.col("title_code") != F.col("desc_code"))).distinct()


def project_year_coverage(text_funding: DataFrame, grid_all_years: DataFrame, clean_locations: DataFrame) -> DataFrame:
    """For every project-year seen anywhere, which sources carry it and how many mapped features it has."""
    key = ["fiscal_year", "cip_number"]

    def flags(df: DataFrame, name: str, count: bool = False) -> DataFrame:
        rows = df.where(F.col("fiscal_year").isNotNull() & F.col("cip_number").isNotNull())
        aggs = [F.lit(True).alias(name)]
        if count:
            aggs.append(F.count(F.lit(1)).alias("n_features"))
        return rows.groupBy(*key).agg(*aggs)

    j = (flags(text_funding, "in_text")
         .join(flags(grid_all_years, "in_grid"), key, "full")
         .join(flags(clean_locations, "in_map", count=True), key, "full"))
    return j.select(*key, *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_text", "in_grid", "in_map")],
                    F.coalesce(F.col("n_features"), F.lit(0).cast("long")).alias("n_features"))


def era_bridge_projects(text_funding: DataFrame, grid_all_years: DataFrame) -> DataFrame:
    """Projects present in both eras, with their last text-era and first grid-era amounts."""
    text = (text_funding.where((F.col("amt_type") == "Total") & F.col("cip_number").isNotNull())
            .groupBy("cip_number", "fiscal_year").agg(F.sum("boe_amt").alias("boe"))
            .groupBy("cip_number").agg(F.max_by(F.struct("fiscal_year", "boe"), F.col("fiscal_year")).alias("__t")))
    grid = (grid_all_years.where((F.col("amt_type") == "Total") & F.col("cip_number").isNotNull())
            .groupBy("cip_number").agg(F.min_by(F.struct("fiscal_year", "boe_amt"),
                                                F.struct("fiscal_year", "filename", "sheet_no", "row_no")).alias("__g")))
    j = text.join(grid, "cip_number")
    return j.select("cip_number",
                    F.col("__t.fiscal_year").alias("last_text_year"), F.col("__t.boe").alias("last_text_boe_amt"),
                    F.col("__g.fiscal_year").alias("first_grid_year"), F.col("__g.boe_amt").alias("first_grid_boe_amt"),
                    (F.col("__g.fiscal_year") - F.col("__t.fiscal_year") - 1).alias("gap_years"))


def bureau_totals_all_eras(corrected: DataFrame) -> DataFrame:
    """Recommended funding per bureau and fiscal year over 2008-2024, from the final combined table.

    One row per (fiscal_year, bureau_name), null bureau a group: estimates-board and appropriated
    amounts (null-skipping sums, null if all null), distinct projects, and the era of the year.
    """
    agg = corrected.groupBy("fiscal_year", "bureau_name").agg(
        F.sum("boe_amt").alias("boe_amt"), F.sum("appropriated_amt").alias("appropriated_amt"),
        F.count_distinct("cip_number").alias("n_projects"))
    era = F.when(F.col("fiscal_year") < FIRST_GRID_YEAR, F.lit("text")).otherwise(F.lit("grid"))
    return agg.select("fiscal_year", "bureau_name", era.alias("era"), "boe_amt", "appropriated_amt", "n_projects")


def plan_versus_outcome(text_plan: DataFrame, program_plan: DataFrame, grid_totals: DataFrame,
                        first_grid_year: int = 2014) -> DataFrame:
    """How much of what each six-year plan foresaw was recommended when the year came, by years of lead.

    ``text_plan`` and ``program_plan`` hold the plan-year amounts of both
    eras, ``grid_totals`` one Total row per project-year. A planned project
    without a later budget still counts as planned, with an outcome of 0.
    Years for which there are no outcomes at all are left out.
    """
    project, columns = ["fiscal_year", "cip_number"], ["report_fy", "fiscal_year", "cip_number", "amount_amt"]
    plans = text_plan.where(F.col("offset_fy").between(1, 5)).select(*columns).unionByName(
        program_plan.where((F.col("amt_type") == "Total") & F.col("plan_year").between(2, 6)).select(*columns))
    plans = (plans.where(F.col("cip_number").isNotNull()).groupBy("report_fy", *project)
             .agg(F.sum("amount_amt").alias("planned")).where(F.col("planned") > 0))
    printed = (text_plan.where((F.col("offset_fy") == 0) & (F.col("fiscal_year") < first_grid_year))
               .groupBy(*project).agg(F.sum("amount_amt").alias("outcome")))
    outcomes = printed.unionByName(grid_totals.where(F.col("fiscal_year") >= first_grid_year).select(
        *project, F.col("boe_amt").alias("outcome"))).where(F.col("cip_number").isNotNull())
    judged = plans.join(outcomes.select("fiscal_year").distinct(), "fiscal_year").join(outcomes, project, "left")
    outcome = F.coalesce("outcome", F.lit(0))
    return judged.groupBy("fiscal_year", (F.col("fiscal_year") - F.col("report_fy")).alias("lead_years")).agg(
        F.count(F.lit(1)).alias("n_planned"), F.count_if(outcome > 0).alias("n_funded"),
        F.sum("planned").alias("planned_amt"), F.sum(outcome).alias("outcome_amt"),
        (F.sum(outcome) / F.sum("planned")).cast("double").alias("outcome_share"))
