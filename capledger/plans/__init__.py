"""End-to-end jobs and reports built from the operators.

Some jobs have a DuckDB restatement beside their module as ``<job>.sql``:
plain SQL over the raw tables, registered as views under their names, that
shares no code with the Spark plan. Tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement, for every ``<job>.sql`` beside the plans."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
