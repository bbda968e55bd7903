"""Jobs on a few made-up rows whose results can be worked out by hand."""

from __future__ import annotations

from collections import Counter

from capledger.plans import budget_reports, combined, locations, text_era
from tests import brute


def test_project_years_share_their_budget_among_map_squares(spark):
    def point(x):
        return f'{{"type":"Point","coordinates":[{x},-5.0]}}'
    clean = spark.createDataFrame(
        [(1, 2020, "a", "l", point(10.0)), (2, 2020, "a", "l", point(999.0)), (3, 2020, "a", "l", point(1000.0)),
         (4, 2020, "b", "l", point(10.0)), (5, 2020, "c", "l", point(10.0)), (6, 2020, "a", "l", None)],
        "feature_no long, fiscal_year int, cip_number string, layer_name string, geometry string")
    totals = spark.createDataFrame([(2020, "a", 300), (2020, "b", 50), (2020, "c", None), (2020, "d", 7)],
                                   "fiscal_year int, cip_number string, budget_amt long")
    got = {(r.square_x, r.square_y): (r.n_features, r.n_projects, r.budget_amt)
           for r in locations.budget_by_map_square(clean, totals).collect()}
    assert got == {(0, -1): (3, 2, 250.0), (1, -1): (1, 1, 100.0)}


def test_numbers_are_suggested_only_for_titles_of_one_project(spark):
    clean = spark.createDataFrame(
        [(1, 2020, "x", "Pier\u00a0 REPAIRS"), (2, 2020, "x", "pier repairs"), (3, 2020, None, "Twin"),
         (4, 2020, "a", "Pier Repairs"), (5, 2020, "y", "Unknown"), (6, None, "y", "Twin"), (7, 2020, "y", None)],
        "feature_no long, fiscal_year int, cip_number string, project_title_map string")
    years = spark.createDataFrame(
        [(2020, "a", "Total", "Pier Repairs"), (2020, "b", "Total", "Twin"), (2020, "c", "Total", "twin "),
         (2021, "d", "Total", "Unknown")], "fiscal_year int, cip_number string, amt_type string, project_title string")
    got = {tuple(r) for r in budget_reports.key_fix_suggestions(clean, years).collect()}
    assert got == {(2020, "x", "pier repairs", 2, 1, "a"), (2020, None, "twin", 1, 2, None),
                   (2020, "y", "unknown", 1, 0, None)}


def test_plans_are_held_against_what_was_recommended(spark):
    text = spark.createDataFrame(
        [(2012, 2012, "a", 0, 5), (2012, 2013, "a", 1, 100), (2012, 2014, "a", 2, 40), (2012, 2014, "b", 2, 60),
         (2012, 2015, "a", 3, 9), (2013, 2013, "a", 0, 30), (2013, 2013, "a", 0, None), (2012, 2013, None, 1, 8)],
        "report_fy int, fiscal_year int, cip_number string, offset_fy int, amount_amt long")
    program = spark.createDataFrame([], "report_fy int, fiscal_year int, cip_number string, plan_year int, "
                                        "amt_type string, amount_amt long")
    totals = spark.createDataFrame([(2014, "a", 25), (2014, "b", None)], "fiscal_year int, cip_number string, boe_amt long")
    got = {tuple(r) for r in combined.plan_versus_outcome(text, program, totals).collect()}
    assert got == {(2013, 1, 1, 1, 100, 30, 0.3), (2014, 2, 2, 1, 100, 25, 0.25)}


def test_lines_by_bureau_count_every_kept_line(spark):
    # Made-up pages; the second file holds a funding line with too many amounts.
    pages = [dict(filename="2010a.pdf", page=1, year="2010", text="intro\nBoard of Estimates Recommendation for: Parks\n"
                  "557-100 Pool\n302 Bonds 1 2"),
             dict(filename="2011b.pdf", page=1, year="2011", text="302 Bonds 1 2 3 4 5 6 7 8 9")]
    df = spark.createDataFrame(pages, "filename string, page int, year string, text string")
    got = text_era.text_report_lines_by_bureau({"x": df, "y": df}).collect()
    assert Counter((r.source_table, r.filename, r.bureau_name, r.n_lines, r.n_projects, r.n_funding_lines,
                    r.n_untagged_lines, r.n_bad_funding_lines) for r in got) == Counter(
        row for t in "xy" for row in [(t, "2010a.pdf", None, 1, 0, 0, 1, 0), (t, "2010a.pdf", "Parks", 3, 1, 1, 0, 0),
                                      (t, "2011b.pdf", None, 1, 0, 1, 0, 1)])


def test_source_rows_repeat_for_attributes_that_parse_alike(spark):
    # Made-up page: two location lines whose impact texts are no numbers.
    pages = [dict(filename="2010a.pdf", page=1, year="2010", text="557-100 Pool\nDescription: new pool\n"
                  "Location: Elm St     Impact on Operating Budget:n/a\nLocation: Elm St     Impact on Operating Budget:none\n"
                  "302 Bonds 1 2")]
    df = spark.createDataFrame(pages, "filename string, page int, year string, text string")
    details = text_era.text_project_details(df)
    got = text_era.text_project_funding(details, text_era.text_project_info(details)).collect()
    assert Counter((r.amt_type, r.appropriated_amt, r.boe_amt) for r in got) == {
        ("Source", 1000, 2000): 2, ("Total", 2000, 4000): 1}
    plain = brute.text_details(pages)
    assert len(got) == len(brute.text_funding(plain, brute.text_info(plain)))
