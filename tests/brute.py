"""Row-by-row Python restatements of the main jobs, used only as test oracles.

Each function follows the written rules of its job directly over Python
lists of dicts, in reading order, with no Spark and no shared code with the
library, so agreement with the Spark plans is independent evidence.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import OrderedDict, defaultdict

import pyarrow.parquet as pq

LINE_RULES = [
    (r"^Board of Estimates Recommendation for:", "bureau"),
    (r"^Source of Funds", "source header"),
    (r"^\d{3}\s", "source"),
    (r"^Description:", "description"),
    (r"^\d{3}-\d{3}", "project"),
    (r"^Location:", "location"),
    (r"^Total", "total"),
    (r"Print Date:\s", "page footer"),
    (r"^City of Fairhaven\s+", "page header"),
]
NOISE = {"", "Description:", "Amounts in Thousands"}
CONTRACT = r"(?:TR |Tr |TR|TR-|SWC|SWC |SWC-|WC|WC-|WC |SDC|SDC |SDC-|SC |SC|SC-|ER |ER-|ER)\d+"


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def squish(s):
    return None if s is None else " ".join(s.split())


def contract_norm(code):
    if code is None:
        return None
    up = code.upper()
    for i, ch in enumerate(up):
        if ch.isspace() or unicodedata.category(ch).startswith("P"):
            up = up[:i] + up[i + 1:]
            break
    return up.strip()


def first_contract(text):
    if text is None:
        return None
    m = re.search(CONTRACT, text)
    return contract_norm(m.group(0)) if m else None


def all_contracts(text):
    if text is None:
        return None
    return [contract_norm(m) for m in re.findall(CONTRACT, text)]


def key_of(text):
    for pattern, tag in LINE_RULES:
        if re.search(pattern, text):
            return tag
    return None


def dedupe(rows, keys):
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in keys)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


# -- text era -----------------------------------------------------------------

def text_lines(pages):
    by_file = defaultdict(list)
    for p in dedupe(pages, ["filename", "page"]):
        for i, piece in enumerate(p["text"].split("\n")):
            t = piece.strip()
            by_file[p["filename"]].append(dict(filename=p["filename"], page=p["page"], year=p["year"],
                                               line_no=i + 1, text=t, key=key_of(t)))
    out = []
    for f, lines in by_file.items():
        lines.sort(key=lambda r: (r["page"], r["line_no"]))
        k0 = [r["key"] for r in lines]
        k1 = [("description" if k0[i] is None and i + 1 < len(lines) and k0[i + 1] == "description" else k0[i])
              for i in range(len(lines))]
        kept = [(r, k1[i]) for i, r in enumerate(lines) if r["text"] not in NOISE]
        for j, (r, k) in enumerate(kept):
            prev = kept[j - 1][1] if j > 0 else None
            key = "description" if k is None and prev == "description" else k
            out.append(dict(r, key=key))
    return out


def text_details(pages, excluded=(("High Level Sewer Shed", "2010cp.pdf"),)):
    lines = text_lines(pages)
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["filename"]].append(r)
    out = []
    for f, rows in by_file.items():
        rows.sort(key=lambda r: (r["page"], r["line_no"]))
        bureau = cip = title = key_c = None
        for r in rows:
            t, k = r["text"], r["key"]
            d = dict(r)
            if k == "bureau":
                bureau = re.sub(r"^Board of Estimates Recommendation for:\s", "", t, count=1).strip()
            if k == "project":
                cip = re.match(r"^\d{3}-\d{3}", t).group(0)
                title = squish(t.replace(cip, "", 1))
            loc = imp = None
            if k == "location":
                m = re.search(r".+(?=\s{3,}Impact)", t)
                if m:
                    loc = squish(re.sub(r"^Location:\s", "", m.group(0), count=1))
                m = re.search(r"(?<=Budget:).+$", t)
                imp = m.group(0) if m else None
            if any(loc == a and f == b for a, b in excluded):
                continue
            if k is not None:
                key_c = k
            d.update(bureau_name=bureau, cip_num=cip, project_title=title, location=loc,
                     operating_impact_amt=imp, key_carried=key_c)
            out.append(d)
    return out


def text_info(details):
    groups = OrderedDict()
    attrs = defaultdict(set)
    for r in sorted(details, key=lambda r: (r["filename"], r["page"], r["line_no"])):
        g = (r["filename"], r["bureau_name"], r["cip_num"])
        if r["key_carried"] == "description":
            groups.setdefault(g, []).append(re.sub(r"^Description:\s", "", r["text"], count=1))
        if r["location"] is not None or r["operating_impact_amt"] is not None:
            attrs[g].add((r["project_title"], r["location"], r["operating_impact_amt"]))
    out = []
    for g, texts in groups.items():
        desc = squish(" ".join(texts))
        fy = int(re.match(r"^\d+", g[0]).group(0))
        matches = attrs.get(g) or {(None, None, None)}
        for title, loc, imp in matches:
            contract = first_contract(title) or first_contract(desc)
            out.append(dict(filename=g[0], bureau_name=g[1], cip_number=g[2], project_desc=desc,
                            project_title=title, location=loc, operating_impact_amt=imp, fiscal_year=fy,
                            cip_year_id=f"{g[2] if g[2] is not None else 'NA'}_{fy}", contract_number=contract))
    return out


def text_amount(tok):
    if tok is None:
        return None
    try:
        from decimal import Decimal
        d = Decimal(tok.strip())
        if not d.is_finite():
            return None
        return int(d * 1000)
    except Exception:
        return None


def funding_line(r):
    clean = squish(r["text"]).replace(",", "").replace("Zero", "0")
    m = re.match(r"^\d+", clean)
    code = int(m.group(0)) if m else None
    m = re.search(r"\D+", clean)
    name = m.group(0) if m else None
    if name is not None:
        name = re.sub(r"-$", "", name).strip()
    rest = re.sub(r"^\d+", "", clean)
    if name:
        rest = rest.replace(name, "", 1)
    rest = squish(rest)
    amt_type = "Total" if name == "Total" else "Source"
    if name is not None and name.startswith("Urban Development Action Grant"):
        name = "Urban Development Action Grant (UDAG) Repayments"
    tokens = rest.split(" ") if rest else []
    return dict(code=code, name=name, amt_type=amt_type, tokens=tokens, amount_text=rest)


def text_funding(details, info):
    by_id = defaultdict(list)
    for i in info:
        by_id[i["cip_year_id"]].append(i)
    sources = []
    for r in details:
        if r["key"] not in ("source", "total"):
            continue
        p = funding_line(r)
        if len(p["tokens"]) > 8 or p["amt_type"] != "Source":
            continue
        toks = p["tokens"] + [None] * 8
        fy = int(re.match(r"^\d+", r["filename"]).group(0))
        cid = f"{r['cip_num'] if r['cip_num'] is not None else 'NA'}_{fy}"
        base = dict(fiscal_year=fy, cip_number=r["cip_num"], filename=r["filename"], bureau_name=r["bureau_name"],
                    source_code=p["code"], source_name=p["name"], amt_type="Source",
                    appropriated_amt=text_amount(toks[0]), report_fy=fy, offset_fy=0, boe_amt=text_amount(toks[1]),
                    cip_year_id=cid)
        for i in by_id.get(cid) or [None]:
            row = dict(base)
            row.update(project_desc=i and i["project_desc"], project_title=i and i["project_title"],
                       location=i and i["location"],
                       operating_impact_amt=i and text_amount(i["operating_impact_amt"]),
                       contract_number=i and i["contract_number"])
            sources.append(row)
    totals = {}
    sums = defaultdict(lambda: [0, 0])
    desc_cols = ["fiscal_year", "cip_number", "filename", "bureau_name", "report_fy", "cip_year_id", "project_desc",
                 "project_title", "location", "operating_impact_amt", "contract_number"]
    for s in sources:
        sums[s["cip_year_id"]][0] += s["appropriated_amt"] or 0
        sums[s["cip_year_id"]][1] += s["boe_amt"] or 0
        totals[tuple(s[c] for c in desc_cols)] = True
    out = list(sources)
    for k in totals:
        row = dict(zip(desc_cols, k))
        a, b = sums[row["cip_year_id"]]
        row.update(source_code=None, source_name=None, amt_type="Total", offset_fy=None, appropriated_amt=a, boe_amt=b)
        out.append(row)
    return out


# -- grid era -----------------------------------------------------------------

BUDGET = {2: "key", 3: "value", 5: "operating_impact_amt", 7: "appropriated_amt", 8: "agency_amt", 9: "planning_amt",
          10: "bof_amt", 13: "boe_amt", 15: "budget_amt", 18: "total_amt"}
PROGRAM = {2: "key", 3: "value", 4: "agency_name", 6: "appropriated_amt", 7: "fy1_amt", 8: "fy2_amt",
           9: "operating_impact_amt", 10: "fy3_amt", 11: "fy4_amt", 13: "fy5_amt", 16: "fy6_amt", 17: "total_amt"}


def trim_cells(cells):
    out = []
    for c in cells:
        t = None if c is None else c.strip()
        out.append(t if t else None)
    return out


def grid_int(text):
    if text is None:
        return None
    t = text.replace("Zero", "0", 1).replace(",", "")
    if re.fullmatch(r"[+-]?\d+", t.strip()):
        v = int(t)
        if -2 ** 31 <= v < 2 ** 31:
            return v * 1000
    return None


def grid_rows(cells, folder="budget"):
    layout = BUDGET if folder == "budget" else PROGRAM
    sheets = defaultdict(list)
    for r in dedupe([c for c in cells if c["folder"] == folder], ["filename", "sheet_no", "row_no"]):
        sheets[(r["filename"], r["sheet_no"])].append(r)
    out = []
    for (f, s), rows in sheets.items():
        rows.sort(key=lambda r: r["row_no"])
        carry = dict.fromkeys(["location", "project_desc", "project_title", "cip_number", "amt_type",
                               "operating_impact_amt", "agency_name"])
        prev_key = None
        for r in rows:
            c = trim_cells(r["cells"])
            v = {name: (c[i - 1] if i - 1 < len(c) else None) for i, name in layout.items()}
            if "agency_name" in v and v["agency_name"] is not None:
                v["agency_name"] = re.sub(r"^Ordinance of Estimates Recommendation for: ", "", v["agency_name"], count=1)
            imp_m = re.search(r"\d+$", v["operating_impact_amt"]) if v["operating_impact_amt"] else None
            imp = int(imp_m.group(0)) if imp_m else None
            key = v["key"]
            cip = key if key is not None and re.search(r"\d{3}-\d{3}", key) else None
            key = key if imp is None else None
            new = dict(location=v["value"] if key == "Location:" else None,
                       project_desc=v["value"] if key == "Description:" else None,
                       project_title=v["value"] if cip is not None else None,
                       cip_number=cip,
                       amt_type=(cip if cip is not None else "Source" if prev_key == "Source of Funds"
                                 else "Total" if key == "Total" else None),
                       operating_impact_amt=imp,
                       agency_name=v.get("agency_name"))
            prev_key = key
            for k2, val in new.items():
                if val is not None:
                    carry[k2] = val
            if carry["amt_type"] not in ("Source", "Total") or key is None:
                continue
            row = dict(filename=f, sheet_no=s, row_no=r["row_no"], **{k2: carry[k2] for k2 in carry})
            if folder != "program":
                row.pop("agency_name")
            row["operating_impact_amt"] = None if carry["operating_impact_amt"] is None else carry["operating_impact_amt"] * 1000
            for name in layout.values():
                if name.endswith("_amt") and name != "operating_impact_amt":
                    row[name] = grid_int(v[name])
            src = key if carry["amt_type"] == "Source" else None
            m = re.match(r"^\d+", src) if src else None
            code = int(m.group(0)) if m else None
            row.update(source=src, source_code=code,
                       source_name=src.replace(m.group(0), "", 1).strip() if code is not None else None,
                       bureau_program=carry["cip_number"][:3] if carry["cip_number"] else None,
                       has_prior_appropriation=(True if (row["appropriated_amt"] or 0) > 0 and row["appropriated_amt"] is not None
                                                else False if row["appropriated_amt"] == 0 else None))
            out.append(row)
    return out


def grid_all_years(cells):
    rows = grid_rows(cells)
    files = sorted({c["filename"] for c in cells if c["folder"] == "budget"}, key=lambda s: s.encode())
    assert len(files) == 11
    fy = {f: f"FY{2014 + i}" for i, f in enumerate(files)}
    for r in rows:
        r["FY"] = fy[r["filename"]]
        r["fiscal_year"] = int(r["FY"][2:])
        r["contract_number"] = first_contract(r["project_title"]) or first_contract(r["project_desc"])
    return rows


def prose(items):
    items = ["NA" if i is None else i for i in items]
    if len(items) == 1:
        return items[0]
    if len(items) == 2:
        return f"{items[0]} and {items[1]}"
    return ", ".join(items[:-1]) + ", and " + items[-1]


def history(all_years):
    firsts = {}
    for r in sorted((r for r in all_years if r["source"] is None),
                    key=lambda r: (r["filename"].encode(), r["sheet_no"], r["row_no"])):
        firsts.setdefault((r["fiscal_year"], r["cip_number"]), r)
    per = defaultdict(list)
    for r in sorted(firsts.values(), key=lambda r: (r["filename"].encode(), r["sheet_no"], r["row_no"])):
        per[r["cip_number"]].append(r)
    out = {}
    for cip, rows in per.items():
        titles = list(OrderedDict.fromkeys(squish(r["project_title"]) for r in rows))
        years = list(OrderedDict.fromkeys(r["fiscal_year"] for r in rows))
        budgets = [r["budget_amt"] for r in rows]
        funded = [r["fiscal_year"] for r in rows if r["budget_amt"] is not None and r["budget_amt"] > 0]
        out[cip] = dict(cip_number=cip, project_titles=prose(titles), request_year_min=min(years),
                        request_year_max=max(years), request_year_list=years, n_request_year=len(set(years)),
                        total_budget_amt=None if any(b is None for b in budgets) else sum(budgets),
                        request_year_range=max(years) - min(years) + 1,
                        budget_year_min=min(funded) if funded else None, budget_year_max=max(funded) if funded else None,
                        n_budget_year=len(set(funded)))
    return out


def crosswalk(agency):
    best = {}
    for r in dedupe(agency, ["filename", "sheet_no", "row_no"]):
        if r["sheet_no"] != 1 or not 8 <= r["row_no"] <= 33:
            continue
        c = trim_cells(r["cells"])
        code, name = (c[1] if len(c) > 1 else None), (c[3] if len(c) > 3 else None)
        if name is None:
            continue
        k = (r["filename"].encode(), -r["row_no"])
        if code not in best or k > best[code][0]:
            best[code] = (k, name)
    return {code: v[1] for code, v in best.items()}


def enriched(all_years, hist, xwalk):
    out = []
    for r in all_years:
        h = hist.get(r["cip_number"]) if r["cip_number"] is not None else None
        h = h or dict.fromkeys(["project_titles", "request_year_min", "request_year_max", "request_year_list",
                                "n_request_year", "total_budget_amt", "request_year_range", "budget_year_min",
                                "budget_year_max", "n_budget_year"])
        row = dict(r, **{k: v for k, v in h.items() if k != "cip_number"})
        row["bureau_name"] = xwalk.get(r["bureau_program"]) if r["bureau_program"] is not None else None
        row["cip_year_id"] = f"{r['cip_number'] if r['cip_number'] is not None else 'NA'}_{r['fiscal_year']}"
        a, b = r["has_prior_appropriation"], (None if row["request_year_min"] is None
                                              else r["fiscal_year"] > row["request_year_min"])
        row["has_prior_request"] = True if (a is True or b is True) else (None if (a is None or b is None) else False)
        out.append(row)
    return out


# -- combined -------------------------------------------------------------------

COMBINED = ["fiscal_year", "cip_number", "cip_year_id", "filename", "project_title", "location", "project_desc",
            "amt_type", "operating_impact_amt", "appropriated_amt", "agency_amt", "planning_amt", "bof_amt", "boe_amt",
            "bureau_program", "bureau_name", "contract_number"]


def combined(enr, funding):
    rows = [r for r in enr if r["amt_type"] == "Total"] + [r for r in funding if r["amt_type"] == "Total"]
    return [{c: r.get(c) for c in COMBINED} for r in rows]


def corrected(comb, fixes):
    pairs = {(f["location"], f["location_corrected"]) for f in fixes if f["location_corrected"] is not None}
    m = {}
    for loc, cor in pairs:
        if loc in m:
            raise ValueError("conflicting corrections")
        m[loc] = cor
    return [dict(r, location=m.get(r["location"], r["location"])) for r in comb]


# -- locations --------------------------------------------------------------------

ALIASES = {
    "cip_number": ["CIP__", "CIPNo", "CIPno"], "project_title_map": ["Name", "Project_Ti", "Project_Title"],
    "location_map": ["Location"], "cip_year_id": ["Unique_Ide", "Unique_Identifier"],
    "new_request_flag": ["New_or_Exi", "New_or_Existing"],
    "general_funds": ["City_Gener", "General_Fu", "City_General_Funds"], "bond_funds": ["City_Bond_", "City_Bond_Funds"],
    "utility_funds": ["Utility_Fu", "Utility_Funds"], "county_grant_funds": ["County_Gra", "County_Grants"],
    "state_funds": ["State_Fund", "State_Funds"], "federal_funds": ["Federal_Fu", "Federal_Funds"],
}
FUNDS = ["general_funds", "bond_funds", "utility_funds", "county_grant_funds", "state_funds", "federal_funds"]
R = 6378137.0


def mercator(coords):
    if isinstance(coords[0], (int, float)):
        lon, lat = coords[0], coords[1]
        return [R * math.radians(lon), R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))] + list(coords[2:])
    return [mercator(c) for c in coords]


def harmonized(features):
    out = []
    for f in dedupe(features, ["feature_no"]):
        props = {}
        for k, v in (f["properties"] or []):
            s = squish(v) if v is not None else None
            props[k] = s if s else None
        layer = squish(f["layer_name"]) or None
        row = dict(feature_no=f["feature_no"], layer_no=f["layer_no"], layer_name=layer)
        for col, names in ALIASES.items():
            row[col] = next((props[n] for n in names if props.get(n) is not None), None)
        for c in FUNDS:
            v = row[c]
            row[c] = int(v) if v is not None and re.fullmatch(r"[+-]?\d+", v) else None
        row["FY"] = props.get("FY")
        if layer is not None and "FY14-21 Capital Improvement Projects" in layer and row["FY"] in ("2021", None):
            continue
        g = json.loads(f["geometry"]) if f["geometry"] is not None else None
        row["geom_type"] = g["type"].upper() if g else None
        row["geometry"] = dict(type=g["type"], coordinates=mercator(g["coordinates"])) if g else None
        out.append(row)
    return out


def clean(harm, key_fixes):
    fixes = defaultdict(set)
    for k in key_fixes:
        if k["cip_number_updated"] is not None:
            fixes[(k["fiscal_year"], k["cip_number"])].add(k["cip_number_updated"])
    out = []
    for h in harm:
        r = dict(h)
        if r["new_request_flag"] in ("new?", "new"):
            r["new_request_flag"] = "New"
        if r["FY"] is not None:
            fy = int(r["FY"]) if re.fullmatch(r"[+-]?\d+", r["FY"]) else None
        elif r["cip_year_id"] is not None:
            tail = r["cip_year_id"][-4:]
            fy = int(tail) if re.fullmatch(r"\d{4}", tail) else None
        elif r["layer_name"] is not None and r["layer_name"].startswith("FY24"):
            fy = 2024
        elif r["layer_name"] is not None and r["layer_name"].startswith("FY23"):
            fy = 2023
        else:
            fy = None
        r["fiscal_year"] = fy
        if r["cip_year_id"] is None:
            r["cip_year_id"] = f"{r['cip_number'] if r['cip_number'] is not None else 'NA'}_{fy if fy is not None else 'NA'}"
        new = fixes.get((fy, r["cip_number"]))
        if new:
            r["cip_number"] = min(new)
        for c in FUNDS:
            r.pop(c)
        out.append(r)
    return out
