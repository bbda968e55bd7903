"""Reports on projects through the years against Python restatements, and small made-up cases."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from capledger.plans import projects
from tests import brute
from tests import brute_reports as br
from tests.compare import assert_same_rows, rows_of
from tests.test_reports_vs_brute import case, check, fails_by_conflict


def plain_title(text):
    return brute.squish(text.lower()) or None if text else None


def test_appropriation_roll_forward(spark, case):
    d, b = case
    want = []
    for number, rows in br.group(br.first_totals(b.all_years), lambda r: r["cip_number"]).items():
        rows.sort(key=lambda r: r["fiscal_year"])
        for before, r in zip(rows, rows[1:], strict=False):
            known = before["appropriated_amt"] is not None and before["budget_amt"] is not None
            expected = before["appropriated_amt"] + before["budget_amt"] if known else None
            now = r["appropriated_amt"]
            want.append(dict(cip_number=number, fiscal_year=r["fiscal_year"], prev_fiscal_year=before["fiscal_year"],
                             expected_amt=expected, appropriated_amt=now,
                             unexplained_amt=None if expected is None or now is None else now - expected))
    check(spark, d, "appropriation_roll_forward", want)


def test_wait_for_first_funding(spark, case):
    d, b = case
    bureau = brute.crosswalk(b.agency)
    bureau = bureau if isinstance(bureau, dict) else {r["bureau_program"]: r["bureau_name"] for r in bureau}
    totals = sorted((r for r in b.all_years if r["amt_type"] == "Total"), key=lambda r: (r["fiscal_year"], *br.order_key(r)))
    first = {}
    for r in totals:
        first.setdefault(brute.squish(r["cip_number"]) if r["cip_number"] else None, r)
    waits = defaultdict(list)
    for h in b.hist.values() if isinstance(b.hist, dict) else b.hist:
        if h["cip_number"] is not None and first[h["cip_number"]]["has_prior_appropriation"] is False:
            funded = h["budget_year_min"] is not None
            end = h["budget_year_min"] if funded else h["request_year_max"]
            waits[bureau.get(h["cip_number"][:3])].append((end - h["request_year_min"], funded))
    want = []
    for name, own in waits.items():
        left = 1.0
        for w in sorted({w for w, _ in own}):
            n, f = sum(x >= w for x, _ in own), own.count((w, True))
            left *= 1 - f / n
            want.append(dict(bureau_name=name, wait_years=w, n_waiting=n, n_funded=f, n_left=own.count((w, False)), funded_share=1 - left))
    check(spark, d, "wait_for_first_funding", want)


def test_plan_revisions(spark, case):
    d, b = case
    plans = defaultdict(int)
    for r in br.text_plan_amounts(b.details) + [r for r in br.program_plan_amounts(b.program) if r["amt_type"] == "Total"]:
        if r["report_fy"] is not None and r["cip_number"] is not None:
            plans[r["report_fy"], r["cip_number"], r["fiscal_year"]] += r["amount_amt"] or 0
    reports, want = sorted({r for r, _, _ in plans}), []
    for prev, report in zip(reports, reports[1:], strict=False):
        years = range(report, prev + 6)
        for number in {n for _, n, _ in plans}:
            old, new = ([plans.get((r, number, y), 0) for y in years] for r in (prev, report))
            start = [next((y for y, a in zip(years, x, strict=True) if a > 0), None) for x in (old, new)]
            if start != [None, None]:
                want.append(dict(report_fy=report, cip_number=number, prev_report_fy=prev, prev_planned_amt=sum(old), planned_amt=sum(new),
                                 prev_start_year=start[0], start_year=start[1], shift_years=None if None in start else start[1] - start[0]))
    check(spark, d, "plan_revisions", want)


def lineages(rows: list[dict]) -> list[dict]:
    numbers = {}
    for number, own in br.group([r for r in rows if r["cip_number"] is not None and r["fiscal_year"] is not None],
                                lambda r: r["cip_number"]).items():
        years = [r["fiscal_year"] for r in own]
        title = {y: min((t.encode() for r in own if r["fiscal_year"] == y and (t := plain_title(r["project_title"]))), default=None)
                 for y in (min(years), max(years))}
        numbers[number] = (min(years), max(years), title[min(years)], title[max(years)], br.nsum(r["boe_amt"] for r in own))

    def alone(candidates: list, nearest: int | None) -> str | None:
        found = [n for n, year in candidates if year == nearest]
        return found[0] if len(found) == 1 else None

    def can_follow(b: str, a: str) -> bool:
        return numbers[b][2] is not None and numbers[b][2] == numbers[a][3] and numbers[b][0] > numbers[a][1]

    after = {}
    for a in numbers:
        followers = [(b, numbers[b][0]) for b in numbers if can_follow(b, a)]
        b = alone(followers, min((y for _, y in followers), default=None))
        leaders = [(x, numbers[x][1]) for x in numbers if b and can_follow(b, x)]
        if b and alone(leaders, max(y for _, y in leaders)) == a:
            after[a] = b
    out = []
    for start in numbers.keys() - set(after.values()):
        chain = [start]
        while chain[-1] in after:
            chain.append(after[chain[-1]])
        out += [dict(cip_number=n, lineage_id=start, position=i, n_numbers=len(chain), first_year=numbers[start][0],
                     last_year=numbers[chain[-1]][1], boe_amt=br.nsum(numbers[n][4] for n in chain)) for i, n in enumerate(chain, 1)]
    return out


def test_project_lineages(spark, case):
    d, b = case
    check(spark, d, "project_lineages", lineages(b.combined))


def test_lineages_follow_titles_and_stop_at_ties(spark):
    rows = [("a", 2008, "Pier  Repair", 1), ("a", 2009, "PIER repair 2", None), ("b", 2011, "pier repair 2", 5), ("b", 2012, "Dock", 2),
            ("c", 2013, "dock", None), ("d", 2010, "Twin", 1), ("e", 2012, "Twin", 1), ("f", 2012, "twin", 1), ("g", 2014, "Twin", 1),
            ("h", 2010, None, 4), ("i", 2011, "", 4), ("j", 2009, "same year", 1), ("k", 2009, "same year", 1), (None, 2010, "Dock", 1)]
    names = ["cip_number", "fiscal_year", "project_title", "boe_amt"]
    df = spark.createDataFrame(rows, "cip_number string, fiscal_year int, project_title string, boe_amt long")
    got = rows_of(projects.project_lineages(df))
    assert_same_rows(got, lineages([dict(zip(names, r, strict=True)) for r in rows]), list(got[0]))
    assert {(r["cip_number"], r["lineage_id"], r["position"], r["n_numbers"], r["boe_amt"]) for r in got} >= {
        ("a", "a", 1, 3, 8), ("c", "a", 3, 3, 8), ("g", "g", 1, 1, 1)}


def test_project_dossiers(spark, case):
    d, b = case
    if b.corrected is None:
        fails_by_conflict(spark, d, "project_dossiers")
        return
    want = []
    codes = br.contract_ids_all(b.combined)
    for number, seen in br.group(br.project_year_coverage(b.funding, b.all_years, b.clean), lambda r: r["cip_number"]).items():
        own = [r for r in b.corrected if r["cip_number"] == number]
        lines = br.group([r for r in b.funding + b.all_years if r["cip_number"] == number and r["amt_type"] == "Source"],
                         lambda r: (r["source_code"], r["source_name"]))
        order = lambda k: (k[0] is None, k[0] or 0, k[1] is None, (k[1] or "").encode())
        want.append((
            number, *(sorted({r[c] for r in own if r[c] is not None}, key=str.encode) for c in ("project_title", "location")),
            sorted({c for r in codes if r["cip_number"] == number for c in r["contract_ids"]}),
            [(r["fiscal_year"], br.nsum(x["boe_amt"] for x in own if x["fiscal_year"] == r["fiscal_year"]), r["n_features"])
             for r in sorted(seen, key=lambda r: r["fiscal_year"])],
            [(*k, br.nsum(r["boe_amt"] for r in lines[k])) for k in sorted(lines, key=order)]))
    from capledger import jobs
    got = [(r.cip_number, r.titles, r.locations, r.contract_ids, [tuple(x) for x in r.years], [tuple(x) for x in r.sources])
           for r in jobs.project_dossiers(spark, d).collect()]
    assert sorted(got) == sorted(want)


def draft_map(funding: list[dict], clean: list[dict]) -> list[dict]:
    shapes = [r for r in clean if r["geometry"] is not None and r["fiscal_year"] is not None and r["cip_number"] is not None]
    by_number, titles = br.group(shapes, lambda r: r["cip_number"]), defaultdict(set)
    for r in shapes:
        titles[plain_title(r["project_title_map"])].add(r["cip_number"])
    want = []
    for (year, number), rows in br.group([r for r in funding if r["amt_type"] == "Total" and r["fiscal_year"] and r["cip_number"]],
                                         lambda r: (r["fiscal_year"], r["cip_number"])).items():
        owners = set().union(*(titles.get(t, ()) for r in rows if (t := plain_title(r["project_title"]))))
        found, match = (number, "number") if number in by_number else (*owners, "title") if len(owners) == 1 else (None, None)
        first = min((r["fiscal_year"] for r in by_number.get(found, ())), default=None)
        taken = [r["feature_no"] for r in by_number.get(found, ()) if r["fiscal_year"] == first] or [None]
        want += [dict(fiscal_year=year, cip_number=number, match=match, map_cip_number=found, map_year=first, feature_no=n) for n in taken]
    return want


def test_text_era_locations(spark, case):
    d, b = case
    from capledger import jobs
    columns = ["fiscal_year", "cip_number", "match", "map_cip_number", "map_year", "feature_no"]
    assert_same_rows(rows_of(jobs.text_era_locations(spark, d), columns), draft_map(b.funding, b.clean), columns)


def test_features_are_found_by_the_title_of_one_number_only(spark):
    funding = [(2010, "a", "Total", "x"), (2010, "b", "Total", "The  PIER"), (2010, "b", "Total", None), (2010, "c", "Total", "Twin"),
               (2010, "d", "Total", "Pier"), (2010, "d", "Total", "The Pier"), (2010, "e", "Source", "Pier")]
    clean = [(1, 2015, "a", "-", "POINT", "{}"), (2, 2014, "a", "-", "POINT", "{}"), (3, 2014, "m", "the pier ", "POINT", "{}"),
             (4, 2014, "m", "other", "POINT", "{}"), (5, 2014, "n", "twin", "POINT", "{}"), (6, 2014, "o", "Twin", "POINT", "{}"),
             (7, 2014, "p", "Pier", "POINT", "{}"), (8, 2013, "m", "the pier", None, None)]
    got = projects.text_era_locations(
        spark.createDataFrame(funding, "fiscal_year int, cip_number string, amt_type string, project_title string"),
        spark.createDataFrame(clean, "feature_no long, fiscal_year int, cip_number string, project_title_map string, geom_type string, geometry string"))
    assert {tuple(r)[1:6] for r in got.collect()} == {
        ("a", "number", "a", 2014, 2), ("b", "title", "m", 2014, 3), ("b", "title", "m", 2014, 4), ("c", None, None, None, None),
        ("d", None, None, None, None)}


# -- scanned reports ------------------------------------------------------------

def mended(line: str) -> str:
    words = re.findall(r"\s+|\S+", line)
    at = next((i for i, w in enumerate(words) if w.strip()), None)
    if at is None:
        return line
    digits = lambda w: w.replace("O", "0").replace("l", "1")
    first = digits(words[at])
    if not re.fullmatch(r"\d{3}(-\d{3})?", first, re.ASCII):
        return line
    words[at] = first
    if "-" not in first:
        words[at + 1:] = [digits(w) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", digits(w).replace(",", ""), re.ASCII) else w
                          for w in words[at + 1:]]
    return "".join(words)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_volume_project_funding(spark, tables_root, folder):
    pages = brute.dedupe(brute.load(str(tables_root / folder), "volume_pages"), ["filename", "page"])
    changed = {(p["filename"], p["page"], i) for p in pages for i, x in enumerate(p["text"].split("\n"), 1) if mended(x) != x}
    details = brute.text_details([p | {"text": "\n".join(map(mended, p["text"].split("\n")))} for p in pages])
    want = []
    for r in details:
        line = brute.funding_line(r) if r["key"] in ("source", "total") else None
        if line and len(line["tokens"]) <= 8 and line["amt_type"] == "Source":
            amounts = [brute.text_amount(t) for t in line["tokens"][:2]] + [None, None]
            want.append(dict(filename=r["filename"], page=r["page"], line_no=r["line_no"], fiscal_year=int(r["filename"][:4]),
                             bureau_name=r["bureau_name"], cip_number=r["cip_num"], source_code=line["code"], source_name=line["name"],
                             appropriated_amt=amounts[0], boe_amt=amounts[1], mended=(r["filename"], r["page"], r["line_no"]) in changed))
    assert any(r["mended"] for r in want)
    check(spark, str(tables_root / folder), "volume_project_funding", want)
