"""Python restatements of the report jobs over the outputs of :mod:`tests.brute`."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict

from tests import brute


def nsum(values):
    vs = [v for v in values if v is not None]
    return sum(vs) if vs else None


def order_key(r):
    return (r["filename"].encode(), r["sheet_no"], r["row_no"])


def first_totals(rows):
    out = {}
    for r in sorted((r for r in rows if r["amt_type"] == "Total" and r["cip_number"] is not None), key=order_key):
        out.setdefault((r["fiscal_year"], r["cip_number"]), r)
    return list(out.values())


def group(rows, key):
    g = defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return g


def funding_by_source_year(funding, all_years):
    rows = [dict(r, budget_amt=None) for r in funding if r["amt_type"] == "Source"] + \
           [r for r in all_years if r["amt_type"] == "Source"]
    out = []
    for (fy, code, name), rs in group(rows, lambda r: (r["fiscal_year"], r["source_code"], r["source_name"])).items():
        out.append(dict(fiscal_year=fy, source_code=code, source_name=name, boe_amt=nsum(r["boe_amt"] for r in rs),
                        budget_amt=nsum(r["budget_amt"] for r in rs), n_rows=len(rs),
                        n_projects=len({r["cip_number"] for r in rs if r["cip_number"] is not None})))
    return out


STAGES = ["appropriated_amt", "agency_amt", "planning_amt", "bof_amt", "boe_amt", "budget_amt"]


def bureau_stage_totals(enriched):
    out = []
    for (fy, b), rs in group(first_totals(enriched), lambda r: (r["fiscal_year"], r["bureau_name"])).items():
        out.append(dict(fiscal_year=fy, bureau_name=b, n_projects=len(rs), **{s: nsum(r[s] for r in rs) for s in STAGES}))
    return out


def stage_reduction_by_year(all_years):
    out = []
    for fy, rs in group(first_totals(all_years), lambda r: r["fiscal_year"]).items():
        d = {s: nsum(r[s] for r in rs) for s in ["agency_amt", "planning_amt", "bof_amt", "boe_amt", "budget_amt"]}
        a = d["agency_amt"]

        def ratio(x):
            return None if not a or x is None else x / a
        out.append(dict(fiscal_year=fy, **d, planning_ratio=ratio(d["planning_amt"]), bof_ratio=ratio(d["bof_amt"]),
                        budget_ratio=ratio(d["budget_amt"]),
                        n_cut=sum(1 for r in rs if r["budget_amt"] is not None and r["agency_amt"] is not None
                                  and r["budget_amt"] < r["agency_amt"])))
    return out


def project_budget_changes(all_years):
    out = []
    for cip, rs in group(first_totals(all_years), lambda r: r["cip_number"]).items():
        rs.sort(key=lambda r: r["fiscal_year"])
        running, broken, prev = 0, False, None
        for r in rs:
            b = r["budget_amt"]
            broken = broken or b is None
            running = None if broken else running + b
            out.append(dict(cip_number=cip, fiscal_year=r["fiscal_year"], budget_amt=b,
                            prev_fiscal_year=prev and prev["fiscal_year"], prev_budget_amt=prev and prev["budget_amt"],
                            change_amt=None if prev is None or b is None or prev["budget_amt"] is None
                            else b - prev["budget_amt"],
                            gap_years=None if prev is None else r["fiscal_year"] - prev["fiscal_year"] - 1,
                            running_budget_amt=running))
            prev = r
    return out


def latest_bureau(enriched):
    return {cip: max(rs, key=lambda r: r["fiscal_year"])["bureau_name"]
            for cip, rs in group(first_totals(enriched), lambda r: r["cip_number"]).items()}


def top_projects_by_bureau(hist, enriched, k=10):
    lb = latest_bureau(enriched)
    projects = [dict(h, bureau_name=lb.get(h["cip_number"])) for h in hist.values() if h["total_budget_amt"] is not None]
    out = []
    for b, rs in group(projects, lambda r: r["bureau_name"]).items():
        rs.sort(key=lambda r: (-r["total_budget_amt"], r["cip_number"] is None, r["cip_number"] or ""))
        for i, r in enumerate(rs[:k]):
            out.append(dict(bureau_name=b, rank=i + 1, cip_number=r["cip_number"], project_titles=r["project_titles"],
                            total_budget_amt=r["total_budget_amt"], n_request_year=r["n_request_year"]))
    return out


def source_share_by_bureau(enriched):
    src = [r for r in enriched if r["amt_type"] == "Source" and r["budget_amt"] is not None]
    out = []
    for b, rs in group(src, lambda r: r["bureau_name"]).items():
        total = sum(r["budget_amt"] for r in rs)
        for (code, name), g in group(rs, lambda r: (r["source_code"], r["source_name"])).items():
            s = sum(r["budget_amt"] for r in g)
            out.append(dict(bureau_name=b, source_code=code, source_name=name, budget_amt=s,
                            share=None if total == 0 else s / total))
    return out


def operating_impact_by_bureau(enriched):
    out = []
    for (fy, b), rs in group(first_totals(enriched), lambda r: (r["fiscal_year"], r["bureau_name"])).items():
        out.append(dict(fiscal_year=fy, bureau_name=b, operating_impact_amt=nsum(r["operating_impact_amt"] for r in rs),
                        n_projects=len(rs), n_with_impact=sum(1 for r in rs if (r["operating_impact_amt"] or 0) > 0)))
    return out


def project_entries_exits(enriched):
    rows = [r for r in enriched if r["amt_type"] == "Total" and r["cip_number"] is not None]
    last = max(r["fiscal_year"] for r in rows)
    out = []
    for (fy, b), rs in group(rows, lambda r: (r["fiscal_year"], r["bureau_name"])).items():
        out.append(dict(fiscal_year=fy, bureau_name=b, n_projects=len({r["cip_number"] for r in rs}),
                        n_new=len({r["cip_number"] for r in rs if r["request_year_min"] == fy}),
                        n_last=len({r["cip_number"] for r in rs if r["request_year_max"] == fy and fy < last})))
    return out


def duplicate_project_years(all_years):
    rows = [r for r in all_years if r["amt_type"] == "Total" and r["cip_number"] is not None]
    out = []
    for (fy, cip), rs in group(rows, lambda r: (r["fiscal_year"], r["cip_number"])).items():
        if len(rs) >= 2:
            vals = sorted({r["budget_amt"] for r in rs if r["budget_amt"] is not None})
            out.append(dict(fiscal_year=fy, cip_number=cip, n_rows=len(rs),
                            n_sheets=len({(r["filename"], r["sheet_no"]) for r in rs}), budget_values=vals,
                            conflicting=len(vals) > 1))
    return out


def request_year_gaps(hist):
    out = []
    for h in hist.values():
        if h["n_request_year"] < h["request_year_range"]:
            miss = [y for y in range(h["request_year_min"], h["request_year_max"] + 1) if y not in h["request_year_list"]]
            out.append(dict(cip_number=h["cip_number"], request_year_min=h["request_year_min"],
                            request_year_max=h["request_year_max"], missing_years=miss, n_missing=len(miss)))
    return out


def bureau_budget_by_year_wide(enriched):
    out = []
    for b, rs in group(first_totals(enriched), lambda r: r["bureau_name"]).items():
        row = dict(bureau_name=b)
        for y in range(2014, 2025):
            row[f"fy{y}_amt"] = nsum(r["budget_amt"] for r in rs if r["fiscal_year"] == y)
        row["total_amt"] = nsum(row[f"fy{y}_amt"] for y in range(2014, 2025))
        out.append(row)
    return out


def project_source_history(all_years):
    rows = [r for r in all_years if r["amt_type"] == "Source" and r["cip_number"] is not None]
    out = []
    for (cip, code, name), rs in group(rows, lambda r: (r["cip_number"], r["source_code"], r["source_name"])).items():
        years = sorted({r["fiscal_year"] for r in rs})
        out.append(dict(cip_number=cip, source_code=code, source_name=name, years=years, first_year=years[0],
                        last_year=years[-1], budget_amt=nsum(r["budget_amt"] for r in rs),
                        n_funded_years=len({r["fiscal_year"] for r in rs if (r["budget_amt"] or 0) > 0})))
    return out


def versions(pairs_by_key):
    out = []
    for key, pairs in pairs_by_key.items():
        pairs.sort(key=lambda p: p[0])
        runs = []
        for y, v in pairs:
            if runs and runs[-1][2] == v:
                runs[-1][1] = y
                runs[-1][3] += 1
            else:
                runs.append([y, y, v, 1])
        for i, (a, b, v, n) in enumerate(runs):
            out.append((key, a, b, v, n, i == len(runs) - 1))
    return out


def project_title_history(all_years):
    pairs = defaultdict(list)
    for r in first_totals(all_years):
        pairs[r["cip_number"]].append((r["fiscal_year"], brute.squish(r["project_title"])))
    return [dict(cip_number=k, valid_from=a, valid_to=b, project_title=v, n_years=n, is_current=c)
            for k, a, b, v, n, c in versions(pairs)]


def bureau_name_history(agency):
    firsts = {}
    for r in sorted(brute.dedupe(agency, ["filename", "sheet_no", "row_no"]), key=lambda r: (r["filename"].encode(), r["row_no"])):
        if r["sheet_no"] != 1 or not 8 <= r["row_no"] <= 33:
            continue
        c = brute.trim_cells(r["cells"])
        code, name = (c[1] if len(c) > 1 else None), (c[3] if len(c) > 3 else None)
        m = re.search(r"FY(\d{4})", r["filename"])
        if code is None or name is None or not m:
            continue
        firsts.setdefault((code, int(m.group(1))), name)
    pairs = defaultdict(list)
    for (code, y), name in firsts.items():
        pairs[code].append((y, name))
    return [dict(bureau_program=k, valid_from=a, valid_to=b, bureau_name=v, n_years=n, is_current=c)
            for k, a, b, v, n, c in versions(pairs)]


def text_info_duplicates(info):
    out = []
    for cid, rs in group(info, lambda r: r["cip_year_id"]).items():
        if len(rs) >= 2:
            out.append(dict(cip_year_id=cid, n_rows=len(rs),
                            n_titles=len({r["project_title"] for r in rs if r["project_title"] is not None}),
                            n_locations=len({r["location"] for r in rs if r["location"] is not None}),
                            n_impacts=len({r["operating_impact_amt"] for r in rs if r["operating_impact_amt"] is not None}),
                            files=sorted({r["filename"] for r in rs}, key=str.encode)))
    return out


def location_fix_coverage(comb, fixes):
    pairs = {(f["location"], f["location_corrected"]) for f in fixes if f["location_corrected"] is not None}
    counts = defaultdict(int)
    for r in comb:
        counts[r["location"]] += 1
    return [dict(location=a, location_corrected=b, n_matched=counts.get(a, 0), changed=a != b) for a, b in pairs]


def norm_location(s):
    s = "".join(ch for ch in s.lower() if not unicodedata.category(ch).startswith("P"))
    return " ".join(s.split())


def location_variants(comb, fixes):
    counts = defaultdict(int)
    for r in comb:
        if r["location"] is not None:
            counts[r["location"]] += 1
    by_norm = group(list(counts), norm_location)
    fixed = {f["location"] for f in fixes if f["location"] is not None and f["location_corrected"] is not None}
    out = []
    for n, locs in by_norm.items():
        if len(locs) >= 2:
            for loc in locs:
                out.append(dict(location=loc, norm_location=n, n_rows=counts[loc], n_variants=len(locs),
                                has_fix=loc in fixed))
    return out


def frequent_locations(comb, min_share=0.01):
    located = [norm_location(r["location"]) for r in comb if r["location"] is not None]
    counts = defaultdict(int)
    for n in located:
        counts[n] += 1
    return [dict(norm_location=n, approx_rows=c, share=c / len(located)) for n, c in counts.items()
            if c / len(located) >= min_share]


def project_lifetime_all_eras(corr):
    out = []
    for cip, rs in group([r for r in corr if r["cip_number"] is not None], lambda r: r["cip_number"]).items():
        latest = min(rs, key=lambda r: (r["fiscal_year"] is None, -(r["fiscal_year"] or 0),
                                        r["filename"] is None, (r["filename"] or "").encode(),
                                        r["project_title"] is None, (r["project_title"] or "").encode(),
                                        r["location"] is None, (r["location"] or "").encode()))
        years = [r["fiscal_year"] for r in rs if r["fiscal_year"] is not None]
        out.append(dict(cip_number=cip, first_year=min(years), last_year=max(years), n_years=len(set(years)),
                        total_boe_amt=nsum(r["boe_amt"] for r in rs), n_rows=len(rs),
                        latest_title=latest["project_title"], latest_location=latest["location"]))
    return out


def citywide_totals_by_year(corr):
    out = []
    for fy, rs in group(corr, lambda r: r["fiscal_year"]).items():
        out.append(dict(fiscal_year=fy, era="text" if fy is not None and fy < 2014 else "grid",
                        boe_amt=nsum(r["boe_amt"] for r in rs), appropriated_amt=nsum(r["appropriated_amt"] for r in rs),
                        n_projects=len({r["cip_number"] for r in rs if r["cip_number"] is not None}),
                        n_bureaus=len({r["bureau_name"] for r in rs if r["bureau_name"] is not None})))
    return out


def contract_ids_all(comb):
    rows = [r for r in comb if r["cip_number"] is not None and r["fiscal_year"] is not None]
    out = []
    for (fy, cip), rs in group(rows, lambda r: (r["fiscal_year"], r["cip_number"])).items():
        codes = set()
        for r in rs:
            codes.update(brute.all_contracts(r["project_title"]) or [])
            codes.update(brute.all_contracts(r["project_desc"]) or [])
        ids = sorted(codes, key=str.encode)
        out.append(dict(fiscal_year=fy, cip_number=cip, contract_ids=ids, n_codes=len(ids)))
    return out


def contract_project_groups(ids):
    codes = defaultdict(set)
    for r in ids:
        codes[r["cip_number"]].update(r["contract_ids"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_code = defaultdict(list)
    for cip, cs in codes.items():
        for c in cs:
            by_code[c].append(cip)
    for cips in by_code.values():
        for a in cips[1:]:
            ra, rb = find(a), find(cips[0])
            if ra != rb:
                parent[ra] = rb
    members = group([c for c in codes if codes[c]], find)
    out = []
    for ms in members.values():
        gid = min(ms, key=str.encode)
        for m in ms:
            out.append(dict(cip_number=m, group_id=gid, group_size=len(ms), n_codes=len(codes[m])))
    return out


def contract_number_conflicts(info, all_years):
    rows = [("text", r) for r in info] + [("grid", r) for r in all_years if r["amt_type"] == "Total"]
    out = set()
    for era, r in rows:
        if r["cip_number"] is None or r["fiscal_year"] is None:
            continue
        t, d = brute.first_contract(r["project_title"]), brute.first_contract(r["project_desc"])
        if t is not None and d is not None and t != d:
            out.add((era, r["fiscal_year"], r["cip_number"], t, d))
    return [dict(zip(["era", "fiscal_year", "cip_number", "title_code", "desc_code"], t)) for t in out]


def project_year_coverage(funding, all_years, clean):
    def keys(rows):
        return {(r["fiscal_year"], r["cip_number"]) for r in rows if r["fiscal_year"] is not None and r["cip_number"] is not None}
    t, g, m = keys(funding), keys(all_years), keys(clean)
    n = defaultdict(int)
    for r in clean:
        n[(r["fiscal_year"], r["cip_number"])] += 1
    return [dict(fiscal_year=k[0], cip_number=k[1], in_text=k in t, in_grid=k in g, in_map=k in m,
                 n_features=n.get(k, 0) if k in m else 0) for k in t | g | m]


def era_bridge_projects(funding, all_years):
    text = group([r for r in funding if r["amt_type"] == "Total" and r["cip_number"] is not None], lambda r: r["cip_number"])
    grid = group([r for r in all_years if r["amt_type"] == "Total" and r["cip_number"] is not None], lambda r: r["cip_number"])
    out = []
    for cip in set(text) & set(grid):
        ly = max(r["fiscal_year"] for r in text[cip])
        first = min(grid[cip], key=lambda r: (r["fiscal_year"], r["filename"].encode(), r["sheet_no"], r["row_no"]))
        out.append(dict(cip_number=cip, last_text_year=ly,
                        last_text_boe_amt=nsum(r["boe_amt"] for r in text[cip] if r["fiscal_year"] == ly),
                        first_grid_year=first["fiscal_year"], first_grid_boe_amt=first["boe_amt"],
                        gap_years=first["fiscal_year"] - ly - 1))
    return out


def program_budget_consistency(program_rows, all_years):
    def fy(f):
        m = re.search(r"FY(\d{4})", f)
        return int(m.group(1)) if m else None
    prog = group(program_rows, lambda r: (fy(r["filename"]), r["cip_number"], r["amt_type"], r["source_code"]))
    bud = group(all_years, lambda r: (r["fiscal_year"], r["cip_number"], r["amt_type"], r["source_code"]))

    def matchable(k):
        return k[0] is not None and k[1] is not None and k[2] is not None and (k[3] is not None or k[2] == "Total")
    out = []
    keys = set(prog) | set(bud)
    for k in keys:
        on_p, on_b = k in prog, k in bud
        if not matchable(k):
            # Null parts never match across sides: each side's group stands alone.
            for side, present in (("p", on_p), ("b", on_b)):
                if present:
                    a = nsum(r["fy1_amt"] for r in prog[k]) if side == "p" else None
                    b = nsum(r["budget_amt"] for r in bud[k]) if side == "b" else None
                    out.append(dict(fiscal_year=k[0], cip_number=k[1], amt_type=k[2], source_code=k[3], fy1_amt=a,
                                    budget_amt=b, on_program=side == "p", on_budget=side == "b"))
            continue
        a = nsum(r["fy1_amt"] for r in prog[k]) if on_p else None
        b = nsum(r["budget_amt"] for r in bud[k]) if on_b else None
        if a is None or b is None or a != b:
            out.append(dict(fiscal_year=k[0], cip_number=k[1], amt_type=k[2], source_code=k[3], fy1_amt=a, budget_amt=b,
                            on_program=on_p, on_budget=on_b))
    return out


def feature_counts_by_type(clean):
    out = []
    for (fy, layer, gt), rs in group(clean, lambda r: (r["fiscal_year"], r["layer_name"], r["geom_type"])).items():
        out.append(dict(fiscal_year=fy, layer_name=layer, geom_type=gt, n_features=len(rs),
                        n_projects=len({r["cip_number"] for r in rs if r["cip_number"] is not None}),
                        n_new=sum(1 for r in rs if r["new_request_flag"] == "New")))
    return out


def positions(coords):
    if isinstance(coords[0], (int, float)):
        return [coords]
    out = []
    for c in coords:
        out.extend(positions(c))
    return out


def project_extents(clean):
    rows = [r for r in clean if r["geometry"] is not None and r["cip_number"] is not None and r["fiscal_year"] is not None]
    out = []
    for (fy, cip), rs in group(rows, lambda r: (r["fiscal_year"], r["cip_number"])).items():
        ps = [p for r in rs for p in positions(r["geometry"]["coordinates"])]
        out.append(dict(fiscal_year=fy, cip_number=cip, min_x=min(p[0] for p in ps), min_y=min(p[1] for p in ps),
                        max_x=max(p[0] for p in ps), max_y=max(p[1] for p in ps), n_features=len(rs),
                        n_vertices=len(ps)))
    return out


def co_located_projects(extents):
    out = []
    for fy, rs in group(extents, lambda r: r["fiscal_year"]).items():
        for a in rs:
            for b in rs:
                if a["cip_number"].encode() < b["cip_number"].encode() and a["min_x"] <= b["max_x"] and \
                        b["min_x"] <= a["max_x"] and a["min_y"] <= b["max_y"] and b["min_y"] <= a["max_y"]:
                    w = min(a["max_x"], b["max_x"]) - max(a["min_x"], b["min_x"])
                    h = min(a["max_y"], b["max_y"]) - max(a["min_y"], b["min_y"])
                    out.append(dict(fiscal_year=fy, cip_a=a["cip_number"], cip_b=b["cip_number"], overlap_area=w * h))
    return out


def feature_location_outliers(clean, limit=5000.0, min_group=3):
    rows = [r for r in clean if r["geometry"] is not None and r["cip_number"] is not None and r["fiscal_year"] is not None]
    out = []
    for (fy, cip), rs in group(rows, lambda r: (r["fiscal_year"], r["cip_number"])).items():
        if len(rs) < min_group:
            continue
        cs = []
        for r in rs:
            ps = positions(r["geometry"]["coordinates"])
            cs.append((r, sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps)))

        def med(v):
            v = sorted(v)
            n = len(v)
            return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2
        mx, my = med([c[1] for c in cs]), med([c[2] for c in cs])
        for r, x, y in cs:
            d = math.hypot(x - mx, y - my)
            if d > limit:
                out.append(dict(feature_no=r["feature_no"], fiscal_year=fy, cip_number=cip, layer_name=r["layer_name"],
                                distance_m=d))
    return out


def funded_projects_without_location(enriched, clean):
    mapped = {(r["fiscal_year"], r["cip_number"]) for r in clean}
    return [dict(fiscal_year=r["fiscal_year"], cip_number=r["cip_number"], bureau_name=r["bureau_name"],
                 project_title=r["project_title"], budget_amt=r["budget_amt"])
            for r in first_totals(enriched)
            if (r["budget_amt"] or 0) > 0 and (r["fiscal_year"], r["cip_number"]) not in mapped]


def locations_without_budget(clean, all_years):
    totals = {(r["fiscal_year"], r["cip_number"]) for r in all_years if r["amt_type"] == "Total"}
    return [dict(feature_no=r["feature_no"], fiscal_year=r["fiscal_year"], cip_number=r["cip_number"],
                 cip_year_id=r["cip_year_id"], layer_name=r["layer_name"]) for r in clean
            if r["fiscal_year"] is None or r["cip_number"] is None or (r["fiscal_year"], r["cip_number"]) not in totals]


def new_request_flag_check(clean, hist):
    rows = [r for r in clean if r["fiscal_year"] is not None and r["cip_number"] is not None
            and r["new_request_flag"] in ("New", "Existing")]
    out = []
    for fy, rs in group(rows, lambda r: r["fiscal_year"]).items():
        no_h = agree = disagree = 0
        for r in rs:
            h = hist.get(r["cip_number"])
            if h is None:
                no_h += 1
                continue
            expected_new = fy == h["request_year_min"]
            if (r["new_request_flag"] == "New") == expected_new:
                agree += 1
            else:
                disagree += 1
        out.append(dict(fiscal_year=fy, n_features=len(rs), n_no_history=no_h, n_agree=agree, n_disagree=disagree))
    return out


def layer_schema_drift(features):
    feats = brute.dedupe(features, ["feature_no"])
    sizes = defaultdict(int)
    stats = defaultdict(lambda: [0, 0])
    for f in feats:
        sizes[(f["layer_no"], f["layer_name"])] += 1
        for k, v in (f["properties"] or []):
            s = stats[(f["layer_no"], f["layer_name"], k)]
            s[0] += 1
            s[1] += 1 if v is not None and brute.squish(v) != "" else 0
    feeds = {a: col for col, names in brute.ALIASES.items() for a in names}
    feeds["FY"] = "FY"
    return [dict(layer_no=k[0], layer_name=k[1], property=k[2], n_features=sizes[(k[0], k[1])], n_present=s[0],
                 n_filled=s[1], feeds=feeds.get(k[2])) for k, s in stats.items()]


def sheet_index(cells):
    sheets = group(brute.dedupe(cells, ["filename", "sheet_no", "row_no"]),
                   lambda r: (r["folder"], r["filename"], r["sheet_no"], r["sheet"]))
    out = []
    for (folder, f, s, name), rs in sheets.items():
        agency = None
        for r in sorted(rs, key=lambda r: r["row_no"]):
            c = brute.trim_cells(r["cells"])
            if r["row_no"] in (2, 3) and c and c[0] is not None:
                agency = re.sub(r"^Ordinance of Estimates Recommendation for: ", "", c[0], count=1).strip()
                break
        out.append(dict(folder=folder, filename=f, sheet_no=s, sheet=name, agency=agency))
    return out


PLAIN_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)"


def text_funding_quarantine(pages):
    out = []
    for r in brute.text_lines(pages):
        if r["key"] not in ("source", "total"):
            continue
        p = brute.funding_line(r)
        n = len(p["tokens"])
        if n == 0:
            continue
        reason = "too_many_tokens" if n > 8 else (
            "bad_amount" if any(not re.fullmatch(PLAIN_NUMBER, t) for t in p["tokens"]) else None)
        if reason:
            out.append(dict(filename=r["filename"], page=r["page"], line_no=r["line_no"], text=r["text"],
                            amount_text=p["amount_text"], n_tokens=n, reason=reason))
    return out


def text_printed_total_check(details):
    printed, sums = {}, defaultdict(lambda: [0, 0])
    for r in sorted(details, key=lambda r: (r["filename"], r["page"], r["line_no"])):
        if r["key"] not in ("source", "total"):
            continue
        p = brute.funding_line(r)
        toks = p["tokens"] + [None, None]
        a, b = brute.text_amount(toks[0]), brute.text_amount(toks[1])
        k = (r["filename"], r["cip_num"])
        if r["key"] == "total" and p["name"] == "Total":
            printed[k] = (a, b)
        if r["key"] == "source":
            sums[k][0] += a or 0
            sums[k][1] += b or 0
    out = []
    for (f, cip), (a, b) in printed.items():
        sa, sb = sums[(f, cip)] if (f, cip) in sums else (0, 0)
        if a is None or b is None or a != sa or b != sb:
            out.append(dict(filename=f, cip_number=cip, fiscal_year=int(re.match(r"^\d+", f).group(0)),
                            printed_appropriated_amt=a, sum_appropriated_amt=sa, printed_boe_amt=b, sum_boe_amt=sb))
    return out


def text_plan_amounts(details):
    out = []
    for r in details:
        if r["key"] not in ("source", "total"):
            continue
        p = brute.funding_line(r)
        if len(p["tokens"]) > 8 or p["amt_type"] != "Source":
            continue
        fy = int(re.match(r"^\d+", r["filename"]).group(0))
        for off, tok in enumerate(p["tokens"][1:7]):
            out.append(dict(filename=r["filename"], page=r["page"], line_no=r["line_no"], cip_number=r["cip_num"],
                            source_code=p["code"], source_name=p["name"], report_fy=fy, offset_fy=off,
                            fiscal_year=fy + off, amount_amt=brute.text_amount(tok)))
    return out


def program_plan_amounts(program_rows):
    out = []
    for r in program_rows:
        m = re.search(r"FY(\d{4})", r["filename"])
        fy = int(m.group(1)) if m else None
        for i in range(1, 7):
            out.append(dict(filename=r["filename"], sheet_no=r["sheet_no"], row_no=r["row_no"],
                            cip_number=r["cip_number"], amt_type=r["amt_type"], source_code=r["source_code"],
                            report_fy=fy, plan_year=i, fiscal_year=None if fy is None else fy + i - 1,
                            amount_amt=r[f"fy{i}_amt"]))
    return out


def report_page_inventory(pages):
    kept = brute.text_lines(pages)
    details = brute.text_details(pages)
    out = []
    for f, ps in group(brute.dedupe(pages, ["filename", "page"]), lambda p: p["filename"]).items():
        ks = [r for r in kept if r["filename"] == f]
        ds = [r for r in details if r["filename"] == f]
        out.append(dict(filename=f, year=min(ps, key=lambda p: p["page"])["year"], n_pages=len({p["page"] for p in ps}),
                        n_lines=sum(len(p["text"].split("\n")) for p in ps), n_kept_lines=len(ks),
                        n_projects=len({re.match(r"^\d{3}-\d{3}", r["text"]).group(0) for r in ks if r["key"] == "project"}),
                        n_bureaus=len({r["bureau_name"] for r in ds if r["bureau_name"] is not None}),
                        n_untagged=sum(1 for r in ks if r["key"] is None),
                        n_source_lines=sum(1 for r in ks if r["key"] == "source"),
                        n_total_lines=sum(1 for r in ks if r["key"] == "total")))
    return out


AMOUNT_POSITIONS = {7: "appropriated_amt", 8: "agency_amt", 9: "planning_amt", 10: "bof_amt", 13: "boe_amt",
                    15: "budget_amt", 18: "total_amt"}


def grid_amount_quarantine(cells):
    kept = {(r["filename"], r["sheet_no"], r["row_no"]): r for r in brute.grid_rows(cells, "budget")}
    out = []
    for c in brute.dedupe([c for c in cells if c["folder"] == "budget"], ["filename", "sheet_no", "row_no"]):
        k = (c["filename"], c["sheet_no"], c["row_no"])
        if k not in kept:
            continue
        t = brute.trim_cells(c["cells"])
        for pos, col in AMOUNT_POSITIONS.items():
            v = t[pos - 1] if pos - 1 < len(t) else None
            if v is not None and brute.grid_int(v) is None:
                out.append(dict(filename=k[0], sheet_no=k[1], row_no=k[2], column=col, cell_text=v,
                                cip_number=kept[k]["cip_number"], amt_type=kept[k]["amt_type"]))
    return out


def grid_total_check(all_years):
    stages = ["appropriated_amt", "agency_amt", "planning_amt", "bof_amt", "boe_amt", "budget_amt", "total_amt"]
    out = []
    for (f, s), rs in group(all_years, lambda r: (r["filename"], r["sheet_no"])).items():
        rs.sort(key=lambda r: r["row_no"])
        for i, r in enumerate(rs):
            if r["amt_type"] != "Total":
                continue
            srcs = []
            j = i - 1
            while j >= 0 and rs[j]["amt_type"] == "Source" and rs[j]["cip_number"] == r["cip_number"]:
                srcs.append(rs[j])
                j -= 1
            for st in stages:
                vals = [x[st] for x in srcs]
                total = None if not srcs or any(v is None for v in vals) else sum(vals)
                if r[st] is None or total is None or r[st] != total:
                    out.append(dict(filename=f, sheet_no=s, row_no=r["row_no"], fiscal_year=r["fiscal_year"],
                                    cip_number=r["cip_number"], stage=st, printed_amt=r[st], sum_amt=total))
    return out


def sheet_structure_check(cells):
    out = []
    rows = brute.dedupe(cells, ["filename", "sheet_no", "row_no"])
    for (folder, f, s), rs in group(rows, lambda r: (r["folder"], r["filename"], r["sheet_no"])).items():
        rs.sort(key=lambda r: r["row_no"])
        width = 18 if folder == "budget" else 17
        t = [brute.trim_cells(r["cells"]) for r in rs]
        bad_width = sum(1 for r in rs if len(r["cells"]) != width)
        has_title = any(c and c[0] is not None and c[0].startswith("Ordinance of Estimates Recommendation for:") for c in t)
        is_proj = [len(c) > 1 and c[1] is not None and re.search(r"\d{3}-\d{3}", c[1]) is not None for c in t]
        is_total = [len(c) > 1 and c[1] == "Total" for c in t]
        no_total = 0
        for i in range(len(rs)):
            if not is_proj[i]:
                continue
            for j in range(i + 1, len(rs) + 1):
                if j == len(rs) or is_proj[j]:
                    no_total += 1
                    break
                if is_total[j]:
                    break
        mx = max(r["row_no"] for r in rs)
        gap = mx - len({r["row_no"] for r in rs if r["row_no"] >= 1})
        for name, count, hit in (("wrong_width", bad_width, bad_width > 0), ("no_title", 0, not has_title),
                                 ("project_without_total", no_total, no_total > 0), ("row_gap", gap, gap > 0)):
            if hit:
                out.append(dict(folder=folder, filename=f, sheet_no=s, problem=name, count=count))
    return out


def feature_quality_check(harm):
    out = []
    for h in harm:
        g = h["geometry"]
        checks = [
            ("no_geometry", g is None or not g.get("coordinates"), None),
            ("no_project", h["cip_number"] is None, None),
            ("bad_project", h["cip_number"] is not None and not re.fullmatch(r"\d{3}-\d{3}", h["cip_number"]),
             h["cip_number"]),
            ("id_year_mismatch", h["FY"] is not None and h["cip_year_id"] is not None and h["cip_year_id"][-4:] != h["FY"],
             h["cip_year_id"]),
            ("bad_id", h["cip_year_id"] is not None and not re.search(r"\d{4}$", h["cip_year_id"]), h["cip_year_id"]),
        ]
        for name, hit, detail in checks:
            if hit:
                out.append(dict(feature_no=h["feature_no"], layer_name=h["layer_name"], problem=name, detail=detail))
    return out


def locations_with_budget(clean, enriched):
    totals = group([r for r in enriched if r["amt_type"] == "Total"], lambda r: (r["fiscal_year"], r["cip_number"]))
    cols = ["project_title", "bureau_name", "appropriated_amt", "agency_amt", "planning_amt", "bof_amt", "boe_amt",
            "budget_amt", "total_amt"]
    out = []
    for c in clean:
        k = (c["fiscal_year"], c["cip_number"])
        m = totals.get(k) if None not in k else None
        if m and len(m) > 1:
            raise ValueError("several budget totals")
        t = m[0] if m else {}
        out.append(dict(feature_no=c["feature_no"], fiscal_year=c["fiscal_year"], cip_number=c["cip_number"],
                        cip_year_id=c["cip_year_id"], layer_name=c["layer_name"], geom_type=c["geom_type"],
                        **{x: t.get(x) for x in cols}))
    return out


def bureau_totals_all_eras(corr):
    out = []
    for (fy, b), rs in group(corr, lambda r: (r["fiscal_year"], r["bureau_name"])).items():
        out.append(dict(fiscal_year=fy, bureau_name=b, era="text" if fy is not None and fy < 2014 else "grid",
                        boe_amt=nsum(r["boe_amt"] for r in rs), appropriated_amt=nsum(r["appropriated_amt"] for r in rs),
                        n_projects=len({r["cip_number"] for r in rs if r["cip_number"] is not None})))
    return out
