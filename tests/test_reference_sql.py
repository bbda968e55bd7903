"""Jobs against their DuckDB restatements (``capledger/plans/<job>.sql``) over the raw tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from capledger import jobs
from capledger.plans import reference_sql
from tests.compare import assert_same_rows, rows_of

SQL = reference_sql()
EMPTY_ALLOWED = {"duplicate_project_years", "sheet_structure_check"}


def duck_rows(data_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, tables_root, folder, name):
    d = str(tables_root / folder)
    expected = duck_rows(d, SQL[name])
    actual = rows_of(getattr(jobs, name)(spark, d))
    if not expected:
        # Some checks find nothing in clean tables; then the job must find nothing either.
        assert name in EMPTY_ALLOWED and not actual
        return
    assert_same_rows(actual, expected, list(expected[0]))


def test_duplicate_project_years_on_repeated_sheets(spark, tables_root, scratch):
    """Made-up duplicates: one sheet printed again under a new sheet number, with one amount changed."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    src = tables_root / "sf0.001"
    for p in src.glob("*.parquet"):
        table = pq.read_table(p)
        if p.stem == "budget_cells":
            rows = table.to_pylist()
            first = next(r for r in rows if r["folder"] == "budget")
            copy = [dict(r, sheet_no=99) for r in rows
                    if r["filename"] == first["filename"] and r["sheet_no"] == first["sheet_no"]]
            for r in copy:
                if r["cells"] and r["cells"][1] == "Total" and len(r["cells"]) > 14:
                    r["cells"] = r["cells"][:14] + ["987"] + r["cells"][15:]
                    break
            table = pa.Table.from_pylist(rows + copy, schema=table.schema)
        pq.write_table(table, os.path.join(scratch, p.name))
    expected = duck_rows(scratch, SQL["duplicate_project_years"])
    assert expected and any(r["conflicting"] for r in expected)
    actual = rows_of(jobs.duplicate_project_years(spark, scratch))
    assert_same_rows(actual, expected, list(expected[0]))
