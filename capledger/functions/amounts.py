"""Parsing of printed money amounts.

Reports print money in thousands of dollars as text. Outputs are ``bigint``
dollars so that sums are exact in any order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capledger.functions.text import _c, replace_first_literal, trim_ws


def grid_amount_text(col) -> Column:
    """Spreadsheet amount text ready to parse: first 'Zero' as 0, commas removed."""
    return F.regexp_replace(replace_first_literal(_c(col), "Zero", "0"), ",", "")


def parse_grid_amount(col) -> Column:
    """Whole number of thousands to dollars; fractions and bad text give null."""
    return grid_amount_text(col).try_cast("int").cast("long") * F.lit(1000)


def parse_text_amount(col) -> Column:
    """Number of thousands (fractions allowed) to dollars; bad text gives null."""
    d = trim_ws(col).try_cast("decimal(30,6)")
    return (d * F.lit(1000)).try_cast("long")


def trailing_integer(col) -> Column:
    """The digit run that ends a cell, as an integer (``'Budget: 1,200'`` gives 200)."""
    return F.regexp_substr(_c(col), F.lit(r"\d+$")).try_cast("int")


def leading_integer(col) -> Column:
    """The digit run that starts a text, as an integer."""
    return F.regexp_substr(_c(col), F.lit(r"^\d+")).try_cast("int")


def sum_strict(col) -> Column:
    """Sum that is null as soon as any input is null."""
    c = _c(col)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))
