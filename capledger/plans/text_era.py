"""Text-era jobs: printed program reports (fiscal years 2008-2013) to tables.

A report arrives as extracted page text. The jobs split pages into lines, tag
each line by kind, carry the bureau and project down to the lines below them,
and parse the funding lines into per-source amounts.

Reading order is (filename, page, line_no). Order-dependent steps run per page
and carry values across pages through :mod:`capledger.operators.ordered`, so a
long report never has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.functions.amounts import parse_text_amount
from capledger.functions.keys import composite_key
from capledger.functions.text import (
    contract_number,
    first_match,
    remove_first_literal,
    remove_first_match,
    squish,
    trim_ws,
)
from capledger.operators.columns import with_stored
from capledger.operators.ordered import DEFAULT_BLOCK_ROWS, blocked_fill
from capledger.sources.storage import computed_once

# Line tags, first matching pattern wins.
LINE_RULES: list[tuple[str, str]] = [
    (r"^Board of Estimates Recommendation for:", "bureau"),
    (r"^Source of Funds", "source header"),
    (r"(?U)^\d{3}\s", "source"),
    (r"^Description:", "description"),
    (r"(?U)^\d{3}-\d{3}", "project"),
    (r"^Location:", "location"),
    (r"^Total", "total"),
    (r"(?U)Print Date:\s", "page footer"),
    (r"(?U)^City of Fairhaven\s+", "page header"),
]
# Lines dropped as layout noise, compared exactly after trimming.
NOISE_LINES = ["", "Description:", "Amounts in Thousands"]
# Known-bad (location, filename) pairs whose lines are dropped.
EXCLUDED_LOCATION_FILES = [("High Level Sewer Shed", "2010cp.pdf")]
# Funding-source names starting with the prefix are printed under the full name.
SOURCE_NAME_RENAMES = [("Urban Development Action Grant", "Urban Development Action Grant (UDAG) Repayments")]
# A funding line holds at most this many amount tokens: appropriated, then seven years.
MAX_AMOUNT_TOKENS = 8

PART, BLOCK, ORDER = ["filename"], ["page"], ["line_no"]
READING_ORDER = ["page", "line_no"]


def classify(text_col, rules=LINE_RULES):
    expr = None
    for pattern, tag in rules:
        cond = text_col.rlike(pattern)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr


def split_lines(pages: DataFrame) -> DataFrame:
    """One row per line of every page, trimmed; ``line_no`` counts from 1 per page."""
    pages = pages.dropDuplicates(["filename", "page"])
    return (pages
            .select("filename", "page", "year",
                    F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "raw"))
            .select("filename", "page", "year", (F.col("pos") + 1).alias("line_no"),
                    trim_ws(F.col("raw")).alias("text")))


def _v(struct_col):
    return struct_col.getField("v")


def _box(col):
    """Wrap a value in a struct so that a null value and a missing row differ."""
    return F.struct(col.alias("v"))


def _location(text):
    """The place named by a location line."""
    return squish(remove_first_match(first_match(text, r"(?U).+(?=\s{3,}Impact)"), r"(?U)^Location:\s"))


def _is_excluded(excluded):
    """Whether a line is a location line of the known-bad (location, filename) pairs."""
    bad = F.lit(False)
    for place, filename in excluded:
        # Only a branch keeps the place from being looked for in every line.
        bad = bad | F.when((F.col("key0") == "location") & (F.col("filename") == filename),
                           _location(F.col("text")) == place)
    return F.coalesce(bad, F.lit(False))


def _is_desc(col):
    return F.when(col == "description", F.lit("description"))


def tagged_lines(pages: DataFrame, rules=LINE_RULES, noise=NOISE_LINES, block_pages: int = DEFAULT_BLOCK_ROWS,
                 excluded=EXCLUDED_LOCATION_FILES) -> DataFrame:
    """Kept report lines with their final tag and the values carried down the file.

    The tag rules look one line ahead (an untagged line before a description
    line is one), then, among kept lines, one line back; bureau, project,
    title and the tag itself carry down through the whole file. A file can be
    any length, so the work is split by page:

    1. one window pass per page over the raw lines computes everything that
       needs no other page;
    2. a per-page summary (one row per page, kept under the checkpoint folder)
       is scanned in page order, in blocks of ``block_pages`` pages, to find
       what each page inherits from the pages before it and needs from the
       first line of the next page;
    3. that context is joined back on (filename, page) and a second window
       pass over the same partitioning finishes the tags and fills.

    The lines are shuffled once, by (filename, page); only the page table
    moves again. Lines of the ``excluded`` pairs are marked as such and carry
    no tag to the lines below them.
    """
    lines = split_lines(pages)
    key0, text = classify(F.col("text"), rules), F.col("text")
    lines = lines.withColumns({
        "key0": key0,
        "kept": ~text.isin(noise),
    }).withColumn("excluded", _is_excluded(excluded)).withColumns({
        "v_bureau": F.when(F.col("key0") == "bureau", trim_ws(
            remove_first_match(text, r"(?U)^Board of Estimates Recommendation for:\s"))),
        "v_cip": F.when(F.col("key0") == "project", first_match(text, r"(?U)^\d{3}-\d{3}")),
    }).withColumn(
        "v_title", F.when(F.col("key0") == "project", squish(remove_first_literal(text, F.col("v_cip")))))

    page = PART + BLOCK
    w = Window.partitionBy(*page).orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p1 = lines.withColumn("nk", F.lead(_box(F.col("key0")), 1).over(w))
    p1 = p1.withColumns({
        "is_last_raw": F.col("nk").isNull(),
        "key1_loc": F.coalesce(F.col("key0"), _is_desc(_v(F.col("nk")))),
    })
    p1 = p1.withColumn("pk", F.last(F.when(F.col("kept"), _box(F.col("key1_loc"))), ignorenulls=True).over(before))

    kept = F.col("kept")
    carries = kept & ~F.col("excluded")
    summary = p1.groupBy(*page).agg(
        F.min_by(F.col("key0"), F.col("line_no")).alias("first_key0"),
        F.max(kept.cast("int")).alias("has_kept"),
        F.max_by(F.struct("key0", "key1_loc", "is_last_raw"), F.when(kept, F.col("line_no"))).alias("lk"),
        F.max_by(F.struct(carries.alias("carries"), "key0"), F.col("line_no")).alias("lr"),
        F.max_by(F.col("key1_loc"), F.when(carries & F.col("key1_loc").isNotNull() & ~F.col("is_last_raw"),
                                           F.col("line_no"))).alias("m_key1"),
        *[F.max_by(F.col(c), F.when(kept & F.col(c).isNotNull(), F.col("line_no"))).alias(f"last_{c}")
          for c in ("v_bureau", "v_cip", "v_title")],
    )
    # Page-level context: scans over the per-page summary, blocked so that a report of any
    # length spreads over many tasks.
    ctx = computed_once(summary).withColumn("__first", _box(F.col("first_key0")))
    ctx = blocked_fill(ctx, PART, "page", {"__next": "__first"}, block_pages, reverse=True, inclusive=False)
    ctx = ctx.withColumn("next_first_key0", _v(F.col("__next")))
    nxt = _is_desc(F.col("next_first_key0"))
    ctx = ctx.withColumn("lk_key1", F.when(F.col("lk.is_last_raw"), F.coalesce(F.col("lk.key0"), nxt))
                         .otherwise(F.col("lk.key1_loc")))
    ctx = ctx.withColumn("__lk_box", F.when(F.col("has_kept") == 1, _box(F.col("lk_key1"))))
    # The tag carried into a page is the last non-null tag of the kept lines before it. A line
    # that takes "description" from the line before it follows a line tagged "description",
    # so that value is already the last non-null forward-extended tag of some earlier line.
    l_key1 = F.coalesce(F.col("lr.key0"), nxt)
    ctx = ctx.withColumn("page_last_key1", F.coalesce(F.when(F.col("lr.carries"), l_key1), F.col("m_key1")))
    ctx = blocked_fill(ctx, PART, "page",
                       {"__in_prev": "__lk_box", "in_key": "page_last_key1",
                        **{f"in_{c}": f"last_{c}" for c in ("v_bureau", "v_cip", "v_title")}},
                       block_pages, inclusive=False)
    ctx = ctx.withColumn("in_prev_key1", _v(F.col("__in_prev")))
    ctx = ctx.select(*page, "next_first_key0", "in_prev_key1", "in_key",
                     *[f"in_{c}" for c in ("v_bureau", "v_cip", "v_title")])

    p2 = p1.join(ctx, on=page, how="left")
    key1 = F.when(F.col("is_last_raw"), F.coalesce(F.col("key0"), _is_desc(F.col("next_first_key0")))) \
        .otherwise(F.col("key1_loc"))
    prev_key1 = F.when(F.col("pk").isNull(), F.col("in_prev_key1")).otherwise(_v(F.col("pk")))
    p2 = p2.where(F.col("kept")).withColumn("key", F.coalesce(key1, _is_desc(prev_key1)))
    fills = {
        "key_carried": F.coalesce(F.last(F.when(~F.col("excluded"), F.col("key")), ignorenulls=True).over(upto),
                                  F.col("in_key")),
        "bureau_name": F.coalesce(F.last("v_bureau", ignorenulls=True).over(upto), F.col("in_v_bureau")),
        "cip_num": F.coalesce(F.last("v_cip", ignorenulls=True).over(upto), F.col("in_v_cip")),
        "project_title": F.coalesce(F.last("v_title", ignorenulls=True).over(upto), F.col("in_v_title")),
    }
    return p2.withColumns(fills).select("filename", "page", "year", "line_no", "text", "key", "key_carried",
                                        "bureau_name", "cip_num", "project_title", "excluded")


def text_report_lines(pages: DataFrame, rules=LINE_RULES, noise=NOISE_LINES,
                      block_pages: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Tagged, de-noised report lines.

    An untagged line just before a description line becomes one; noise lines
    are dropped; then an untagged line just after a description line (among
    kept lines) becomes one.
    """
    return tagged_lines(pages, rules, noise, block_pages).select("filename", "page", "year", "line_no", "text", "key")


def text_project_details(pages: DataFrame, excluded=EXCLUDED_LOCATION_FILES,
                         block_pages: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every tagged line with its bureau, project number, title, location and raw impact.

    Bureau, project number and title carry down within the file; location and
    impact stay on their own line. ``key_carried`` (the last non-null tag) is
    kept for :func:`text_project_info`; select ``DETAIL_COLUMNS`` for the
    published table.
    """
    return project_details(tagged_lines(pages, block_pages=block_pages, excluded=excluded))


def project_details(lines: DataFrame) -> DataFrame:
    """The details of lines tagged by :func:`tagged_lines`, without the excluded ones."""
    key, text = F.col("key"), F.col("text")
    return lines.where(~F.col("excluded")).withColumns({
        "location": F.when(key == "location", _location(text)),
        "operating_impact_amt": F.when(key == "location", first_match(text, r"(?<=Budget:).+$")),
    }).select(*DETAIL_COLUMNS, "key_carried")


DETAIL_COLUMNS = ["filename", "page", "year", "line_no", "text", "key", "bureau_name", "cip_num",
                  "project_title", "location", "operating_impact_amt"]


def _joined(items: str):
    """The texts (``t``) of a list of structs, in the order of what stands before them."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["t"]), " ")


def text_project_info(details: DataFrame) -> DataFrame:
    """One descriptive row per (file, bureau, project): description, title, location, impact, id, contract.

    The description lines are joined in reading order, first those of each
    page and then the pages, so that a group with very many lines, as above a
    report's first project, comes together as few texts and not line by line.
    The distinct (title, location, impact) combinations of a project's
    location lines give a row each; one without any gives nulls, and one
    without description lines gives none.
    """
    group = ["filename", "bureau_name", "cip_num"]
    is_desc = F.col("key_carried") == "description"
    line = F.when(is_desc, F.struct("line_no", remove_first_match(F.col("text"), r"(?U)^Description:\s").alias("t")))
    has_attr = F.col("location").isNotNull() | F.col("operating_impact_amt").isNotNull()
    attr_item = F.when(has_attr, F.struct("project_title", "location", "operating_impact_amt"))
    pages = details.groupBy(*group, "page").agg(F.collect_list(line).alias("__lines"), F.collect_set(attr_item).alias("__attrs"))
    page = F.when(F.size("__lines") > 0, F.struct("page", _joined("__lines").alias("t")))
    g = pages.groupBy(*group).agg(F.collect_list(page).alias("__desc"),
                                  F.array_distinct(F.flatten(F.collect_list("__attrs"))).alias("__attrs"))
    g = g.where(F.size("__desc") > 0)
    info = g.select(
        *group,
        squish(_joined("__desc")).alias("project_desc"),
        F.explode_outer("__attrs").alias("__a"))
    info = info.select(*group, "project_desc", "__a.project_title", "__a.location", "__a.operating_impact_amt",
                       F.regexp_substr(F.col("filename"), F.lit(r"^\d+")).try_cast("int").alias("fiscal_year"))
    return info.select(
        "filename", "bureau_name", F.col("cip_num").alias("cip_number"), "project_desc", "project_title",
        "location", "operating_impact_amt", "fiscal_year",
        composite_key(F.col("cip_num"), F.col("fiscal_year")).alias("cip_year_id"),
        contract_number(F.col("project_title"), F.col("project_desc")).alias("contract_number"))


def funding_lines(details: DataFrame, renames=SOURCE_NAME_RENAMES) -> DataFrame:
    """Lines tagged source or total with their code, name, type and amount tokens."""
    return with_funding_parts(details.where(F.col("key").isin("source", "total")), renames)


def with_funding_parts(f: DataFrame, renames=SOURCE_NAME_RENAMES) -> DataFrame:
    """Parse lines as funding lines into code, name, type and amount tokens.

    White space is collapsed, commas deleted and ``Zero`` read as 0. The code
    is the leading digits; the name the first non-digit run without one
    trailing ``-``. Removing the first code and then the first name leaves the
    amount text, split on spaces into ``tokens``.
    """
    clean = F.regexp_replace(F.regexp_replace(squish(F.col("text")), ",", ""), "Zero", "0")
    f = with_stored(f, __clean=clean)
    f = with_stored(f, __name=trim_ws(F.regexp_replace(first_match(F.col("__clean"), r"(?U)\D+"), "-$", "")))
    name = F.col("__name")
    # The digits go as printed, leading zeros included.
    rest = F.regexp_replace("__clean", r"^\d+", "")
    f = with_stored(f, amount_text=squish(F.when(name == "", rest).otherwise(remove_first_literal(rest, name))))
    renamed = name
    for prefix, full in renames:
        renamed = F.when(name.startswith(prefix), F.lit(full)).otherwise(renamed)
    f = with_stored(f, tokens=F.split(F.col("amount_text"), " ", -1)).withColumns({
        "source_code": first_match(F.col("__clean"), r"^\d+").try_cast("int"),
        "source_name": renamed,
        "amt_type": F.when(name == "Total", F.lit("Total")).otherwise(F.lit("Source")),
        "report_fy": first_match(F.col("filename"), r"^\d+").try_cast("int"),
        "n_tokens": F.when(F.col("amount_text") == "", F.lit(0)).otherwise(F.size("tokens")),
    })
    return f.drop("__clean", "__name")


def text_project_funding(details: DataFrame, info: DataFrame) -> DataFrame:
    """Budget-year funding per project and source, plus a recomputed Total row per project-year.

    Source rows join the project attributes on ``cip_year_id``; several
    attribute rows for one id repeat the source rows, as the printed reports
    imply, and count as often in the totals. A project-year has one Total row
    for each distinct combination of its descriptive columns. Its sums are
    taken before the join, so only a few rows per project-year are combined
    with the long descriptions; they skip nulls, and an all-null project-year
    gives 0. Lines with more than eight amount tokens are left out here and
    listed by :func:`text_funding_quarantine`. ``details`` is read several
    times, so it should be a stored table.
    """
    f = funding_lines(details).where((F.col("n_tokens") <= MAX_AMOUNT_TOKENS) & (F.col("amt_type") == "Source"))
    src = f.select(
        F.col("report_fy").alias("fiscal_year"),
        F.col("cip_num").alias("cip_number"),
        "filename", "bureau_name", "source_code", "source_name", "report_fy",
        parse_text_amount(F.get(F.col("tokens"), 0)).alias("appropriated_amt"),
        parse_text_amount(F.get(F.col("tokens"), 1)).alias("boe_amt"),
    ).withColumn("cip_year_id", composite_key(F.col("cip_number"), F.col("fiscal_year")))
    attrs = info.select("cip_year_id", "project_desc", "project_title", "location",
                        parse_text_amount(F.col("operating_impact_amt")).alias("operating_impact_amt"),
                        "contract_number")
    sources = src.join(attrs, "cip_year_id", "left").withColumns({
        "amt_type": F.lit("Source"), "offset_fy": F.lit(0)})

    printed = ["fiscal_year", "cip_number", "filename", "bureau_name", "report_fy", "cip_year_id"]
    described = [c for c in attrs.columns if c != "cip_year_id"]
    sums = src.groupBy(*printed).agg(F.sum("appropriated_amt").alias("__appropriated"), F.sum("boe_amt").alias("__boe"))
    per_year = Window.partitionBy("cip_year_id")
    repeats = attrs.groupBy("cip_year_id").agg(F.count(F.lit(1)).alias("__n"),
                                               F.collect_set(F.struct(*described)).alias("__described"))

    def total(part: str):
        return F.coalesce(F.col(part) * F.coalesce(F.col("__n"), F.lit(1)), F.lit(0)).cast("long")

    totals = (sums.withColumns({c: F.sum(c).over(per_year) for c in ("__appropriated", "__boe")})
              .join(repeats, "cip_year_id", "left")
              .select(*printed, F.explode_outer("__described").alias("__d"),
                      total("__appropriated").alias("appropriated_amt"), total("__boe").alias("boe_amt"))
              .select(*printed, *[F.col("__d").getField(c).alias(c) for c in described], "appropriated_amt", "boe_amt",
                      F.lit(None).cast("int").alias("source_code"), F.lit(None).cast("string").alias("source_name"),
                      F.lit("Total").alias("amt_type"), F.lit(None).cast("int").alias("offset_fy")))
    return sources.select(*FUNDING_COLUMNS).unionByName(totals.select(*FUNDING_COLUMNS))


FUNDING_COLUMNS = [
    "fiscal_year", "cip_number", "filename", "bureau_name", "source_code", "source_name", "amt_type",
    "appropriated_amt", "report_fy", "offset_fy", "boe_amt", "cip_year_id", "project_desc", "project_title",
    "location", "operating_impact_amt", "contract_number",
]


def _funding_problem():
    """What keeps a funding line from parsing cleanly; null if nothing does."""
    bad_token = F.exists(F.col("tokens"), lambda t: ~t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"))
    return F.when(F.col("n_tokens") > 0, F.when(F.col("n_tokens") > MAX_AMOUNT_TOKENS, F.lit("too_many_tokens"))
                  .when(bad_token, F.lit("bad_amount")))


def text_funding_quarantine(details: DataFrame) -> DataFrame:
    """Funding lines that do not parse cleanly: too many amount tokens or a token that is not a number."""
    f = funding_lines(details).withColumn("reason", _funding_problem()).where(F.col("reason").isNotNull())
    return f.select("filename", "page", "line_no", "text", "amount_text", "n_tokens", "reason")


def text_report_lines_by_bureau(tables: dict[str, DataFrame]) -> DataFrame:
    """Lines, projects and funding lines per bureau and report file, to see which bureaus' pages parse poorly.

    ``tables`` maps a table's name to its pages; files of different tables
    stay apart. Lines above a file's first bureau line form a group without a
    bureau.
    """
    group = ["source_table", "filename", "bureau_name"]
    lines = None
    for name, pages in tables.items():
        own = tagged_lines(pages).withColumn("source_table", F.lit(name))
        lines = own if lines is None else lines.unionByName(own)
    is_funding = F.coalesce(F.col("key").isin("source", "total"), F.lit(False))
    # One pass over the lines counts both kinds, but only funding lines are read as such.
    lines = lines.withColumns({
        "__project": F.when(F.col("key") == "project", first_match(F.col("text"), r"(?U)^\d{3}-\d{3}")),
        "text": F.when(is_funding, F.col("text"))})
    lines = with_funding_parts(lines).withColumn("__bad", is_funding & _funding_problem().isNotNull())
    return lines.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("__project").alias("n_projects"),
        F.count_if(is_funding).alias("n_funding_lines"),
        F.count_if(F.col("key").isNull()).alias("n_untagged_lines"),
        F.count_if("__bad").alias("n_bad_funding_lines"))


def text_plan_amounts(details: DataFrame) -> DataFrame:
    """Every programmed plan-year amount of the source lines, one row per line and offset."""
    f = funding_lines(details).where((F.col("n_tokens") <= MAX_AMOUNT_TOKENS) & (F.col("amt_type") == "Source"))
    plan = F.slice(F.col("tokens"), 2, 6)
    f = f.select("filename", "page", "line_no", F.col("cip_num").alias("cip_number"), "source_code", "source_name",
                 "report_fy", F.posexplode(plan).alias("offset_fy", "tok"), "n_tokens")
    return f.select("filename", "page", "line_no", "cip_number", "source_code", "source_name", "report_fy",
                    "offset_fy", (F.col("report_fy") + F.col("offset_fy")).alias("fiscal_year"),
                    parse_text_amount(F.col("tok")).alias("amount_amt"))


def text_printed_total_check(details: DataFrame) -> DataFrame:
    """Printed Total lines that disagree with the sum of the project's source lines in the file.

    Printed values come from the last line tagged total and named ``Total``
    of each (file, project); sums run over every line tagged source of that
    project in the file, skipping nulls (0 when there is none).
    """
    f = funding_lines(details).withColumns({
        "__app": parse_text_amount(F.get(F.col("tokens"), 0)),
        "__boe": parse_text_amount(F.get(F.col("tokens"), 1)),
    })
    key = ["filename", "cip_num"]
    sums = (f.where(F.col("key") == "source")
            .groupBy(*key).agg(F.sum("__app").alias("sum_appropriated_amt"), F.sum("__boe").alias("sum_boe_amt")))
    printed = (f.where((F.col("key") == "total") & (F.col("amt_type") == "Total"))
               .groupBy(*key).agg(F.max_by(F.struct("__app", "__boe"), F.struct(*READING_ORDER)).alias("__p")))
    r = sums.select(*[F.col(k).alias(f"__r_{k}") for k in key], "sum_appropriated_amt", "sum_boe_amt")
    cond = printed["filename"].eqNullSafe(r["__r_filename"]) & printed["cip_num"].eqNullSafe(r["__r_cip_num"])
    j = printed.join(r, cond, "left").withColumns({
        "printed_appropriated_amt": F.col("__p.__app"),
        "printed_boe_amt": F.col("__p.__boe"),
        "sum_appropriated_amt": F.coalesce(F.col("sum_appropriated_amt"), F.lit(0).cast("long")),
        "sum_boe_amt": F.coalesce(F.col("sum_boe_amt"), F.lit(0).cast("long")),
    })
    bad = (F.col("printed_appropriated_amt").isNull() | F.col("printed_boe_amt").isNull()
           | (F.col("printed_appropriated_amt") != F.col("sum_appropriated_amt"))
           | (F.col("printed_boe_amt") != F.col("sum_boe_amt")))
    return j.where(bad).select(
        "filename", F.col("cip_num").alias("cip_number"),
        F.regexp_substr(F.col("filename"), F.lit(r"^\d+")).try_cast("int").alias("fiscal_year"),
        "printed_appropriated_amt", "sum_appropriated_amt", "printed_boe_amt", "sum_boe_amt")


def text_info_duplicates(info: DataFrame) -> DataFrame:
    """Project-years with several descriptive rows, which multiply their source rows."""
    return (info.groupBy("cip_year_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("project_title").alias("n_titles"),
        F.count_distinct("location").alias("n_locations"),
        F.count_distinct("operating_impact_amt").alias("n_impacts"),
        F.array_sort(F.collect_set("filename")).alias("files"),
    ).where(F.col("n_rows") >= 2))


def report_page_inventory(pages: DataFrame) -> DataFrame:
    """Per report file: pages, lines before and after cleanup, projects, bureaus and lines by tag."""
    lines = tagged_lines(pages)
    raw = split_lines(pages).groupBy("filename").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("page").alias("n_pages"),
        F.min_by("year", F.struct("page", "line_no")).alias("year"))
    kept = lines.groupBy("filename").agg(
        F.count(F.lit(1)).alias("n_kept_lines"),
        F.count_distinct(F.when(F.col("key") == "project",
                                first_match(F.col("text"), r"(?U)^\d{3}-\d{3}"))).alias("n_projects"),
        F.count_if(F.col("key").isNull()).alias("n_untagged"),
        F.count_if(F.col("key") == "source").alias("n_source_lines"),
        F.count_if(F.col("key") == "total").alias("n_total_lines"),
        F.count_distinct(F.when(F.col("key") == "bureau", F.col("bureau_name"))).alias("n_bureaus"))
    out = raw.join(kept, "filename", "left")
    return out.select(
        "filename", "year", "n_pages", "n_lines",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ("n_kept_lines", "n_projects", "n_bureaus", "n_untagged", "n_source_lines", "n_total_lines")])
