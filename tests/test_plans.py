"""Physical-plan checks: no Python evaluation, windows partitioned, scans pruned."""

from __future__ import annotations

import re

import pytest

from capledger import jobs

JOBS = ["text_report_lines", "text_project_funding", "grid_budget_enriched", "locations_clean", "budgets_corrected",
        "data_dictionary", "feature_location_outliers", "co_located_projects", "top_projects_by_bureau",
        "bureau_from_project_text"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_partitioned_windows(spark, tables_root, name):
    plan = _plan(getattr(jobs, name)(spark, str(tables_root / "sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for m in re.finditer(r"Window \[(.*?)\], \[(.*?)\], \[", plan):
        partition = m.group(2)
        # The only unpartitioned windows number the workbook files, a list checked to hold eleven names.
        assert partition.strip() or "filename" in m.group(1), m.group(0)[:300]


def test_scans_read_only_needed_columns(spark, tables_root):
    plan = _plan(jobs.bureau_crosswalk(spark, str(tables_root / "sf0.01")))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "sheet:" not in schema
    plan = _plan(jobs.grid_report_rows(spark, str(tables_root / "sf0.01")))
    assert "EqualTo(folder,budget)" in plan
