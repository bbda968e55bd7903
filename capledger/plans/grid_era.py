"""Grid-era jobs: print-layout budget and program workbooks (fiscal years 2014-2024).

Each workbook sheet is a key/value print layout: a project row, label rows
(``Description:``, ``Location:``), an operating-impact cell, a ``Source of
Funds`` header, one row per funding source and a ``Total`` row. The jobs name
cells by position, carry project attributes down each sheet and keep the
typed Source and Total rows.

Sheet order is explicit (``row_no``). Carried-down values run as blocked
scans over blocks of rows within each sheet, so a sheet of any size -- one
agency may hold a large share of all rows -- spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.functions.amounts import parse_grid_amount, grid_amount_text, leading_integer, sum_strict, trailing_integer
from capledger.functions.keys import code_prefix, composite_key, fy_year
from capledger.functions.text import (
    blank_to_null,
    contract_number,
    remove_first_literal,
    remove_first_match,
    squish,
    trim_ws,
)
from capledger.operators.aggregates import prose_list
from capledger.operators.joins import join_many_to_one
from capledger.operators.ordered import (
    DEFAULT_BLOCK_ROWS,
    block_of,
    blocked_carry,
    blocked_fill,
    first_per_key,
)

# Cell positions (from 1) of the budget layout, 18 cells wide.
BUDGET_LAYOUT = {
    2: "key", 3: "value", 5: "operating_impact_amt", 7: "appropriated_amt", 8: "agency_amt",
    9: "planning_amt", 10: "bof_amt", 13: "boe_amt", 15: "budget_amt", 18: "total_amt",
}
# Cell positions (from 1) of the program layout, 17 cells wide.
PROGRAM_LAYOUT = {
    2: "key", 3: "value", 4: "agency_name", 6: "appropriated_amt", 7: "fy1_amt", 8: "fy2_amt",
    9: "operating_impact_amt", 10: "fy3_amt", 11: "fy4_amt", 13: "fy5_amt", 16: "fy6_amt", 17: "total_amt",
}
LAYOUT_WIDTH = {"budget": 18, "program": 17}
TITLE_PREFIX = "Ordinance of Estimates Recommendation for: "
# Fiscal-year labels paired, in order, with the sorted budget workbook names.
FISCAL_YEAR_LABELS = [f"FY{y}" for y in range(2014, 2025)]

SHEET = ["filename", "sheet_no"]
ROW_ORDER = ["filename", "sheet_no", "row_no"]
STAGE_COLUMNS = ["appropriated_amt", "agency_amt", "planning_amt", "bof_amt", "boe_amt", "budget_amt", "total_amt"]

GRID_ROW_COLUMNS = [
    "filename", "sheet_no", "row_no", "cip_number", "project_title", "location", "project_desc", "amt_type",
    "operating_impact_amt", "appropriated_amt", "agency_amt", "planning_amt", "bof_amt", "boe_amt", "budget_amt",
    "total_amt", "source", "source_code", "source_name", "bureau_program", "has_prior_appropriation",
]
PROGRAM_ROW_COLUMNS = [
    "filename", "sheet_no", "row_no", "cip_number", "project_title", "location", "project_desc", "amt_type",
    "agency_name", "operating_impact_amt", "appropriated_amt", "fy1_amt", "fy2_amt", "fy3_amt", "fy4_amt",
    "fy5_amt", "fy6_amt", "total_amt", "source", "source_code", "source_name", "bureau_program",
    "has_prior_appropriation",
]


def trimmed_cells(cells: DataFrame, keys=ROW_ORDER) -> DataFrame:
    """Cells trimmed with blanks as null; repeated copies of a row count once."""
    return cells.dropDuplicates(list(keys)).withColumn(
        "cells", F.transform("cells", lambda x: blank_to_null(trim_ws(x))))


def cell(i: int):
    """Cell at position ``i`` (from 1); null when the row is shorter."""
    return F.try_element_at(F.col("cells"), F.lit(i))


def flatten_sheets(cells: DataFrame, folder: str, keep_raw: bool = False,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Source and Total rows of every sheet in ``folder``, typed.

    With ``keep_raw`` the trimmed amount texts are kept as ``raw_<column>``.
    The rows are partitioned once, by sheet and block of rows, so one sheet
    holding a large share of all rows still spreads over many tasks. There one
    pass carries the project's attributes down
    (:func:`capledger.operators.ordered.blocked_carry`).
    """
    layout = BUDGET_LAYOUT if folder == "budget" else PROGRAM_LAYOUT
    amount_cols = [n for n in layout.values() if n.endswith("_amt") and n != "operating_impact_amt"]
    rows = cells.where(F.col("folder") == folder).select(*ROW_ORDER, "cells", block_of("row_no", block_rows).alias("block"))
    rows = trimmed_cells(rows.repartition(*SHEET, "block"), [*ROW_ORDER, "block"])
    rows = rows.select(*ROW_ORDER, "block", *[cell(i).alias(n) for i, n in layout.items()])
    has_agency = "agency_name" in layout.values()
    if has_agency:
        rows = rows.withColumn("agency_name", remove_first_match(F.col("agency_name"), "^" + TITLE_PREFIX))
    key, value, number = F.col("key"), F.col("value"), F.col("cip_number")
    rows = rows.withColumn("operating_impact_amt", trailing_integer(F.col("operating_impact_amt")))
    rows = rows.withColumns({
        "cip_number": F.when(key.rlike(r"\d{3}-\d{3}"), key),
        "key": F.when(F.col("operating_impact_amt").isNull(), key),
    })
    carried = {
        "location": lambda above: F.when(key == "Location:", value),
        "project_desc": lambda above: F.when(key == "Description:", value),
        "project_title": lambda above: F.when(number.isNotNull(), value),
        "amt_type": lambda above: (F.when(number.isNotNull(), number)
                                   .when(above["key"] == "Source of Funds", F.lit("Source"))
                                   .when(key == "Total", F.lit("Total"))),
        **{c: lambda above, c=c: F.col(c)
           for c in ("cip_number", "operating_impact_amt", *(["agency_name"] if has_agency else []))},
    }
    rows = blocked_carry(rows, SHEET, "row_no", carried, ["key"], "block")
    rows = rows.where(F.col("amt_type").isin("Source", "Total") & F.col("key").isNotNull())
    if keep_raw:
        rows = rows.withColumns({f"raw_{c}": F.col(c) for c in amount_cols})
    rows = rows.withColumns({c: parse_grid_amount(F.col(c)) for c in amount_cols})
    rows = rows.withColumns({
        "operating_impact_amt": F.col("operating_impact_amt").cast("long") * F.lit(1000),
        "source": F.when(F.col("amt_type") == "Source", F.col("key")),
    })
    rows = rows.withColumns({"source_code": leading_integer(F.col("source")),
                             "__digits": F.regexp_substr(F.col("source"), F.lit(r"^\d+"))})
    rows = rows.withColumns({
        "source_name": F.when(F.col("source_code").isNotNull(), trim_ws(
            remove_first_literal(F.col("source"), F.col("__digits")))),
        "bureau_program": code_prefix(F.col("cip_number")),
        "has_prior_appropriation": (F.when(F.col("appropriated_amt") > 0, F.lit(True))
                                    .when(F.col("appropriated_amt") == 0, F.lit(False))),
    })
    out_cols = GRID_ROW_COLUMNS if folder == "budget" else PROGRAM_ROW_COLUMNS
    extra = [f"raw_{c}" for c in amount_cols] if keep_raw else []
    return rows.select(*out_cols, *extra)


def grid_report_rows(cells: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Typed Source and Total rows of every budget-layout sheet."""
    return flatten_sheets(cells, "budget", block_rows=block_rows)


def program_report_rows(cells: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Typed Source and Total rows of every program-layout sheet, with six plan-year amounts."""
    return flatten_sheets(cells, "program", block_rows=block_rows)


def fiscal_year_by_file(cells: DataFrame, labels=FISCAL_YEAR_LABELS) -> DataFrame:
    """Pair the sorted budget workbook names with the fiscal-year labels by position.

    Fails the job unless there is exactly one workbook per label. The result
    has one row per workbook.
    """
    files = cells.where(F.col("folder") == "budget").select("filename").distinct()
    everything = Window.partitionBy()
    files = files.withColumns({
        "__pos": F.row_number().over(everything.orderBy("filename")),
        "__n": F.count(F.lit(1)).over(everything),
    })
    label_arr = F.array(*[F.lit(x) for x in labels])
    check = F.when(F.col("__n") != len(labels), F.raise_error(F.concat(
        F.lit(f"expected {len(labels)} budget workbooks, found "), F.col("__n").cast("string")))
    ).otherwise(F.lit(True))
    return files.where(check).select("filename", F.element_at(label_arr, F.col("__pos")).alias("FY"))


def grid_reports_all_years(cells: DataFrame) -> DataFrame:
    """All budget rows with their fiscal-year label, fiscal year and contract number."""
    rows = grid_report_rows(cells)
    # One row per workbook: small by construction, so it is broadcast.
    fy = F.broadcast(fiscal_year_by_file(cells))
    rows = rows.join(fy, on="filename", how="left")
    rows = rows.withColumns({
        "fiscal_year": F.regexp_replace(F.col("FY"), "^FY", "").try_cast("int"),
        "contract_number": contract_number(F.col("project_title"), F.col("project_desc")),
    })
    return rows.select(*GRID_ROW_COLUMNS, "FY", "fiscal_year", "contract_number")


def project_years(all_years: DataFrame) -> DataFrame:
    """First Total row (by file, sheet, row) of each (fiscal_year, cip_number)."""
    return first_per_key(all_years.where(F.col("source").isNull()), ["fiscal_year", "cip_number"], ROW_ORDER)


def project_history(all_years: DataFrame) -> DataFrame:
    """One row per project: titles, request years, funded years and lifetime adopted budget.

    After the first Total row per project-year is kept, a project has at most
    one row per fiscal year, so the per-project list below is bounded by the
    fiscal-year span.
    """
    first = project_years(all_years)
    first = first.withColumns({c: squish(F.col(c)) for c, t in first.dtypes if t == "string"})
    funded = F.when(F.col("budget_amt") > 0, F.col("fiscal_year"))
    h = first.groupBy("cip_number").agg(
        F.array_sort(F.collect_list(F.struct(*ROW_ORDER, "fiscal_year", "project_title"))).alias("__rows"),
        F.min("fiscal_year").alias("request_year_min"),
        F.max("fiscal_year").alias("request_year_max"),
        sum_strict("budget_amt").alias("total_budget_amt"),
        F.min(funded).alias("budget_year_min"),
        F.max(funded).alias("budget_year_max"),
        F.count_distinct(funded).cast("int").alias("n_budget_year"),
    )
    years = F.array_distinct(F.transform("__rows", lambda s: s["fiscal_year"]))
    titles = F.array_distinct(F.transform("__rows", lambda s: s["project_title"]))
    return h.select(
        "cip_number",
        prose_list(titles).alias("project_titles"),
        "request_year_min", "request_year_max",
        years.alias("request_year_list"),
        F.size(years).alias("n_request_year"),
        "total_budget_amt",
        (F.col("request_year_max") - F.col("request_year_min") + 1).alias("request_year_range"),
        "budget_year_min", "budget_year_max", "n_budget_year",
    )


def bureau_crosswalk(agency_cells: DataFrame, first_row: int = 8, last_row: int = 33) -> DataFrame:
    """Current bureau name per program code: the latest summary workbook wins, then its earliest row."""
    rows = trimmed_cells(agency_cells)
    rows = rows.where((F.col("sheet_no") == 1) & F.col("row_no").between(first_row, last_row))
    rows = rows.select("filename", "row_no", cell(2).alias("bureau_program"), cell(4).alias("bureau_name"))
    rows = rows.where(F.col("bureau_name").isNotNull())
    best = F.max_by(F.col("bureau_name"), F.struct(F.col("filename"), -F.col("row_no")))
    return rows.groupBy("bureau_program").agg(best.alias("bureau_name"))


ENRICHED_COLUMNS = [
    "fiscal_year", "cip_number", "cip_year_id", "filename", "project_title", "location", "project_desc", "FY",
    "amt_type", "operating_impact_amt", "appropriated_amt", "agency_amt", "planning_amt", "bof_amt", "boe_amt",
    "budget_amt", "total_amt", "source", "source_code", "source_name", "bureau_program", "bureau_name",
    "contract_number", "project_titles", "has_prior_appropriation", "has_prior_request", "request_year_min",
    "request_year_max", "request_year_list", "n_request_year", "total_budget_amt", "request_year_range",
    "budget_year_min", "budget_year_max", "n_budget_year", "sheet_no", "row_no",
]


def grid_budget_enriched(all_years: DataFrame, history: DataFrame, crosswalk: DataFrame,
                         sort: bool = True) -> DataFrame:
    """Grid rows with project history, bureau name and the prior-request flag (35 columns plus row identity).

    Both lookups are many-to-one and fail the job when a row matches several
    lookup rows. Adaptive execution broadcasts a lookup when its measured size
    allows.
    """
    e = join_many_to_one(all_years, history, ["cip_number"], "project history")
    e = join_many_to_one(e, crosswalk, ["bureau_program"], "bureau crosswalk")
    e = e.withColumns({
        "cip_year_id": composite_key(F.col("cip_number"), F.col("fiscal_year")),
        "has_prior_request": F.col("has_prior_appropriation") | (F.col("fiscal_year") > F.col("request_year_min")),
    }).select(*ENRICHED_COLUMNS)
    if sort:
        e = e.orderBy(F.asc_nulls_last("bureau_program"), F.desc_nulls_last("fiscal_year"),
                      F.asc_nulls_last("cip_number"), F.asc_nulls_last("source"),
                      "filename", "sheet_no", "row_no")
    return e


def sheet_index(cells: DataFrame) -> DataFrame:
    """The agency named in each sheet's title row (cell 1 of row 2, else row 3)."""
    rows = trimmed_cells(cells)
    first = cell(1)
    pick = F.when(F.col("row_no").isin(2, 3) & first.isNotNull(), F.col("row_no"))
    agg = rows.groupBy("folder", "filename", "sheet_no", "sheet").agg(F.min_by(first, pick).alias("agency"))
    return agg.withColumn("agency", trim_ws(remove_first_match(F.col("agency"), "^" + TITLE_PREFIX)))


def grid_amount_quarantine(cells: DataFrame) -> DataFrame:
    """Amount cells of kept budget rows whose text is not a whole number (they become null)."""
    rows = flatten_sheets(cells, "budget", keep_raw=True)
    long = rows.select(
        *ROW_ORDER, "cip_number", "amt_type",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"raw_{c}").alias("cell_text"))
                            for c in STAGE_COLUMNS])).alias("__c"))
    long = long.select(*ROW_ORDER, "__c.column", "__c.cell_text", "cip_number", "amt_type")
    bad = F.col("cell_text").isNotNull() & grid_amount_text(F.col("cell_text")).try_cast("int").isNull()
    return long.where(bad)


def grid_total_check(all_years: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Printed Total rows that differ from the sum of their section's Source rows, per stage.

    A Source row belongs to the next Total row of its sheet (a blocked
    backward scan) when it shares that Total's project number.
    """
    rows = all_years.withColumn("__total_row", F.when(F.col("amt_type") == "Total", F.col("row_no")))
    rows = blocked_fill(rows, SHEET, "row_no", {"__section": "__total_row"}, block_rows, reverse=True)
    totals = rows.where(F.col("amt_type") == "Total").select(
        *ROW_ORDER, "fiscal_year", "cip_number", *[F.col(c).alias(f"p_{c}") for c in STAGE_COLUMNS])
    sources = rows.where(F.col("amt_type") == "Source").groupBy(*SHEET, "__section", "cip_number").agg(
        *[sum_strict(c).alias(f"s_{c}") for c in STAGE_COLUMNS])
    t, s = totals.alias("t"), sources.alias("s")
    cond = ((F.col("t.filename") == F.col("s.filename")) & (F.col("t.sheet_no") == F.col("s.sheet_no"))
            & (F.col("t.row_no") == F.col("s.__section")) & F.col("t.cip_number").eqNullSafe(F.col("s.cip_number")))
    j = t.join(s, cond, "left").select("t.*", *[F.col(f"s.s_{c}") for c in STAGE_COLUMNS])
    long = j.select(*ROW_ORDER, "fiscal_year", "cip_number", F.explode(F.array(*[
        F.struct(F.lit(c).alias("stage"), F.col(f"p_{c}").alias("printed_amt"), F.col(f"s_{c}").alias("sum_amt"))
        for c in STAGE_COLUMNS])).alias("__x"))
    long = long.select(*ROW_ORDER, "fiscal_year", "cip_number", "__x.stage", "__x.printed_amt", "__x.sum_amt")
    bad = (F.col("printed_amt").isNull() | F.col("sum_amt").isNull()
           | (F.col("printed_amt") != F.col("sum_amt")))
    return long.where(bad)


def program_plan_amounts(program_rows: DataFrame) -> DataFrame:
    """Six plan-year amounts of every program row, one row per plan year, nulls kept."""
    r = program_rows.withColumn("report_fy", fy_year(F.col("filename")))
    long = r.select(*ROW_ORDER, "cip_number", "amt_type", "source_code", "report_fy", F.explode(F.array(*[
        F.struct(F.lit(i).alias("plan_year"), F.col(f"fy{i}_amt").alias("amount_amt")) for i in range(1, 7)
    ])).alias("__p"))
    return long.select(*ROW_ORDER, "cip_number", "amt_type", "source_code", "report_fy", "__p.plan_year",
                       (F.col("report_fy") + F.col("__p.plan_year") - 1).alias("fiscal_year"), "__p.amount_amt")
