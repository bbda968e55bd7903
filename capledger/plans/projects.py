"""Reports that follow single projects through the years, from printed reports to budgets and the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capledger.functions.keys import code_prefix
from capledger.functions.text import squish
from capledger.operators.graph import connected_components
from capledger.plans.budget_reports import first_totals
from capledger.plans.grid_era import ROW_ORDER

#: Fiscal years that a plan covers, from the year of its report.
PLAN_YEARS = 6


def _title(name: str) -> Column:
    """A title as it is compared: in lower case, white space collapsed; an empty one is null."""
    plain = F.lower(squish(F.col(name)))
    return F.when(plain != "", plain)


def appropriation_roll_forward(all_years: DataFrame) -> DataFrame:
    """Whether each project's prior appropriations follow from its previous request.

    By then, what had been appropriated before that request and what it
    brought should have been appropriated. An unknown amount leaves the
    result unknown. A project's first request has no row.
    """
    before = F.lag(F.struct("fiscal_year", (F.col("appropriated_amt") + F.col("budget_amt")).alias("expected"))).over(
        Window.partitionBy("cip_number").orderBy("fiscal_year"))
    years = first_totals(all_years.where(F.col("fiscal_year").isNotNull())).withColumn("before", before)
    return years.where(F.col("before").isNotNull()).select(
        "cip_number", "fiscal_year", F.col("before.fiscal_year").alias("prev_fiscal_year"),
        F.col("before.expected").alias("expected_amt"), "appropriated_amt",
        (F.col("appropriated_amt") - F.col("before.expected")).alias("unexplained_amt"))


def wait_for_first_funding(all_years: DataFrame, history: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """How long new projects of each bureau wait for their first adopted budget, by the Kaplan-Meier estimate.

    Projects that had money before their first request, or may have had, are
    left out. Those that are never funded count as waiting until their last
    request.
    """
    earliest = F.min_by("has_prior_appropriation", F.struct("fiscal_year", *ROW_ORDER))
    new = (all_years.where((F.col("amt_type") == "Total") & F.col("fiscal_year").isNotNull())
           .groupBy(squish("cip_number").alias("cip_number")).agg(earliest.alias("had_money")).where("NOT had_money"))
    projects = history.where(F.col("cip_number").isNotNull()).join(new, "cip_number").select(
        code_prefix(F.col("cip_number")).alias("bureau_program"), F.col("budget_year_min").isNotNull().alias("funded"),
        (F.coalesce("budget_year_min", "request_year_max") - F.col("request_year_min")).alias("wait_years"))
    waits = projects.join(crosswalk, "bureau_program", "left").groupBy("bureau_name", "wait_years").agg(
        F.count_if("funded").alias("n_funded"), F.count_if(~F.col("funded")).alias("n_left"))
    by_wait = Window.partitionBy("bureau_name").orderBy("wait_years")
    still = F.sum(F.col("n_funded") + F.col("n_left")).over(by_wait.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    waits = waits.withColumn("n_waiting", still)
    unfunded = F.product(1 - F.col("n_funded") / F.col("n_waiting")).over(
        by_wait.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return waits.select("bureau_name", "wait_years", "n_waiting", "n_funded", "n_left", (1 - unfunded).alias("funded_share"))


def plan_revisions(text_plan: DataFrame, program_plan: DataFrame) -> DataFrame:
    """What each six-year plan changed for a project against the plan before it, in the years that both cover.

    Amounts that are missing count as 0, and a project has a row if either
    plan has money for it in those years. The first plan has no rows.
    """
    project = ["report_fy", "cip_number", "fiscal_year"]
    plans = text_plan.select(*project, "amount_amt").unionByName(
        program_plan.where(F.col("amt_type") == "Total").select(*project, "amount_amt"))
    plans = (plans.where(F.col("report_fy").isNotNull() & F.col("cip_number").isNotNull())
             .groupBy(*project).agg(F.coalesce(F.sum("amount_amt"), F.lit(0)).alias("amount")))
    # One row per report, so its window is small.
    reports = plans.select("report_fy").distinct().withColumn("prev_report_fy", F.lag("report_fy").over(Window.orderBy("report_fy")))
    reports = reports.where(F.col("prev_report_fy").isNotNull())
    new = plans.join(reports, "report_fy").withColumn("is_new", F.lit(True))
    old = (plans.withColumnRenamed("report_fy", "prev_report_fy").join(reports, "prev_report_fy")
           .withColumn("is_new", F.lit(False)))
    both = new.unionByName(old).where(F.col("fiscal_year").between(F.col("report_fy"), F.col("prev_report_fy") + PLAN_YEARS - 1))

    def planned(own: Column) -> Column:
        return F.coalesce(F.sum(F.when(own, F.col("amount"))), F.lit(0))

    def start(own: Column) -> Column:
        return F.min(F.when(own & (F.col("amount") > 0), F.col("fiscal_year")))

    is_new = F.col("is_new")
    out = both.groupBy("report_fy", "cip_number", "prev_report_fy").agg(
        planned(~is_new).alias("prev_planned_amt"), planned(is_new).alias("planned_amt"),
        start(~is_new).alias("prev_start_year"), start(is_new).alias("start_year"))
    return out.where(F.coalesce("prev_start_year", "start_year").isNotNull()).withColumn(
        "shift_years", F.col("start_year") - F.col("prev_start_year"))


def project_lineages(combined: DataFrame) -> DataFrame:
    """Chains of project numbers that go on under the same title.

    A number follows another if its first title is the other's last, it starts
    after the other ends, and both are the only ones nearest to each other.
    Numbers with the same title and year are counted first, so a title that
    very many projects share is a few rows. A chain's years and amounts are
    those of all its numbers.
    """
    rows = combined.where(F.col("cip_number").isNotNull() & F.col("fiscal_year").isNotNull())
    years = rows.groupBy("cip_number", "fiscal_year").agg(F.min(_title("project_title")).alias("title"), F.sum("boe_amt").alias("boe"))
    numbers = years.groupBy("cip_number").agg(
        F.min("fiscal_year").alias("first"), F.max("fiscal_year").alias("last"), F.sum("boe").alias("boe"),
        F.min_by("title", "fiscal_year").alias("first_title"), F.max_by("title", "fiscal_year").alias("last_title"))

    def borders(title: str, year: str, ends: bool) -> DataFrame:
        return numbers.where(F.col(title).isNotNull()).groupBy(F.col(title).alias("title"), F.col(year).alias("year")).agg(
            F.lit(ends).alias("ends"), F.when(F.count(F.lit(1)) == 1, F.min("cip_number")).alias("number"))

    # In the order of years, and starts before ends within a year, an end is followed at once by the start that goes on.
    after = F.lead(F.struct("ends", "number")).over(Window.partitionBy("title").orderBy("year", "ends"))
    links = (borders("first_title", "first", False).unionByName(borders("last_title", "last", True))
             .withColumn("after", after).where(F.col("ends") & ~F.col("after.ends"))
             .select(F.col("number").alias("src"), F.col("after.number").alias("dst")).dropna())
    chains = connected_components(links).select(F.col("node").alias("cip_number"), "component")
    members = numbers.join(chains, "cip_number", "left").withColumn("component", F.coalesce("component", "cip_number"))
    chain = Window.partitionBy("component")
    return members.select(
        "cip_number", F.min_by("cip_number", "first").over(chain).alias("lineage_id"),
        F.row_number().over(chain.orderBy("first")).alias("position"), F.count(F.lit(1)).over(chain).cast("int").alias("n_numbers"),
        F.min("first").over(chain).alias("first_year"), F.max("last").over(chain).alias("last_year"), F.sum("boe").over(chain).alias("boe_amt"))


def _nulls_last(*names: str) -> list[Column]:
    return [c for n in names for c in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))]


def project_dossiers(coverage: DataFrame, corrected: DataFrame, contract_ids: DataFrame, text_funding: DataFrame,
                     grid_rows: DataFrame) -> DataFrame:
    """One nested row per project: titles, places, contracts, years with funding and map coverage, and sources.

    Everything is summed up per project and value first, so what is collected
    into lists has one element per distinct value. Lists are empty, never
    null, where there is nothing to show.
    """
    def values(table: DataFrame, *lists: Column) -> DataFrame:
        return table.groupBy("cip_number").agg(*lists)

    def distinct(name: str, out: str) -> Column:
        return F.array_sort(F.collect_set(name)).alias(out)

    yearly = corrected.groupBy("cip_number", "fiscal_year").agg(F.sum("boe_amt").alias("boe_amt"))
    years = values(coverage.join(yearly, ["cip_number", "fiscal_year"], "left"), F.array_sort(F.collect_list(
        F.struct("fiscal_year", "boe_amt", "n_features"))).alias("years"))
    texts = values(corrected, distinct("project_title", "titles"), distinct("location", "locations"))
    codes = values(contract_ids.select("cip_number", F.explode("contract_ids").alias("code")), distinct("code", "contract_ids"))
    lines = ["cip_number", "source_code", "source_name", "boe_amt"]
    sources = text_funding.where("amt_type = 'Source'").select(*lines).unionByName(
        grid_rows.where("amt_type = 'Source'").select(*lines))
    sources = sources.groupBy("cip_number", "source_code", "source_name").agg(F.sum("boe_amt").alias("boe_amt"))
    in_order = F.array_sort(F.collect_list(F.struct(*_nulls_last("source_code", "source_name"), "boe_amt")))
    sources = values(sources, F.transform(in_order, lambda x: F.struct(
        *[x[c].alias(c) for c in ("source_code", "source_name", "boe_amt")])).alias("sources"))
    out = years.join(texts, "cip_number", "left").join(codes, "cip_number", "left").join(sources, "cip_number", "left")

    def filled(name: str) -> Column:
        return F.coalesce(name, F.array().cast(out.schema[name].dataType)).alias(name)

    return out.select("cip_number", *[filled(c) for c in ("titles", "locations", "contract_ids", "years", "sources")])


def text_era_locations(text_funding: DataFrame, clean: DataFrame) -> DataFrame:
    """A draft map of the projects in printed reports, from later features of the same number or title.

    A project-year takes the features of its number's first year on the map. A
    number without any takes those of the only number that has a feature with
    one of its titles. Project-years that find nothing keep a row of nulls.
    """
    features = clean.where(F.col("geometry").isNotNull() & F.col("fiscal_year").isNotNull() & F.col("cip_number").isNotNull())
    mapped = features.groupBy(F.col("cip_number").alias("map_cip_number")).agg(F.min("fiscal_year").alias("map_year"))
    owners = (features.groupBy(_title("project_title_map").alias("title"))
              .agg(F.min("cip_number").alias("low"), F.max("cip_number").alias("high")).where(F.col("title").isNotNull()))
    totals = text_funding.where((F.col("amt_type") == "Total") & F.col("fiscal_year").isNotNull() & F.col("cip_number").isNotNull())
    project = ["fiscal_year", "cip_number"]
    by_title = (totals.select(*project, _title("project_title").alias("title")).distinct().join(owners, "title", "left")
                .groupBy(*project).agg(F.min("low").alias("low"), F.max("high").alias("high")))
    own = mapped.select(F.col("map_cip_number").alias("cip_number"), F.lit(True).alias("is_mapped"))
    number = (F.when(F.col("is_mapped"), F.col("cip_number")).when(F.col("low") == F.col("high"), F.col("low")))
    match = F.when(F.col("is_mapped"), F.lit("number")).when(number.isNotNull(), F.lit("title"))
    wanted = by_title.join(own, "cip_number", "left").select(
        *project, match.alias("match"), number.alias("map_cip_number")).join(mapped, "map_cip_number", "left")
    shapes = features.select(F.col("cip_number").alias("map_cip_number"), F.col("fiscal_year").alias("map_year"),
                             "feature_no", "geom_type", "geometry")
    return wanted.join(shapes, ["map_cip_number", "map_year"], "left").select(
        *project, "match", "map_cip_number", "map_year", "feature_no", "geom_type", "geometry")
