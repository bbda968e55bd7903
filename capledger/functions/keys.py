"""Project keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capledger.functions.text import _c

# A project number: three digits, a hyphen, three digits.
PROJECT_NUMBER_PATTERN = r"\d{3}-\d{3}"


def composite_key(*cols) -> Column:
    """``a_b`` from its parts; a null part is printed ``NA``."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit("NA")) for c in cols]
    return F.concat_ws("_", *parts)


def code_prefix(col, n: int = 3) -> Column:
    """First ``n`` characters of a project number: its program code."""
    return F.substring(_c(col), 1, n)


def fy_year(col) -> Column:
    """The four digits after ``FY`` in a text, as an integer."""
    return F.regexp_extract(_c(col), r"FY(\d{4})", 1).try_cast("int")
