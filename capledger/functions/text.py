"""Text cleanup and pattern helpers built on Spark's regex functions.

Patterns use Java regex syntax. ``(?U)`` turns on Unicode character classes so
that ``\\s`` also matches a no-break space and ``\\d`` any decimal digit, the way
the printed reports need.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contract codes printed in titles and descriptions: agency prefix, an optional
# separator, then digits. Alternatives are tried left to right.
CONTRACT_CODE_PATTERN = (
    r"(?:TR |Tr |TR|TR-|SWC|SWC |SWC-|WC|WC-|WC |SDC|SDC |SDC-|SC |SC|SC-|ER |ER-|ER)\d+"
)
# One separator character dropped from a contract code: white space or punctuation.
CODE_SEPARATOR_PATTERN = r"(?U)\s|\p{P}"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col) -> Column:
    """Trim white space (any Unicode space, no-break space included) at both ends."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def squish(col) -> Column:
    """Collapse every white-space run to one space and trim both ends."""
    return F.trim(F.regexp_replace(_c(col), r"(?U)\s+", " "))


def blank_to_null(col) -> Column:
    c = _c(col)
    return F.when(c != "", c)


def first_match(col, pattern: str) -> Column:
    """First match of ``pattern``, or null when there is none.

    Spark computes ``regexp_substr`` for every row before it filters or
    branches; this is computed only where it is needed.
    """
    return blank_to_null(F.regexp_extract(_c(col), pattern, 0))


def remove_first_match(col, pattern: str) -> Column:
    """Remove the first match of ``pattern``; text without a match is unchanged.

    Splitting once at the first match and joining the two pieces reads the
    input a single time, which keeps nested uses of this helper small.
    """
    return F.array_join(F.split(_c(col), pattern, 2), "")


def _quoted(literal) -> Column:
    return F.concat(F.lit("\\Q"), F.coalesce(_c(literal), F.lit("")), F.lit("\\E"))


def remove_first_literal(col, literal) -> Column:
    """Remove the first occurrence of the text in column ``literal``.

    A null or empty ``literal`` leaves the text unchanged.
    """
    return F.array_join(F.split(_c(col), _quoted(literal), 2), "")


def replace_first_literal(col, old: str, new: str) -> Column:
    """Replace the first occurrence of ``old`` with ``new``."""
    return F.array_join(F.split(_c(col), re.escape(old), 2), new)


def normalize_contract_code(code) -> Column:
    """Upper-case a matched code and drop its first separator character."""
    return F.trim(remove_first_match(F.upper(_c(code)), CODE_SEPARATOR_PATTERN))


def contract_code(col, pattern: str = CONTRACT_CODE_PATTERN) -> Column:
    """First contract code in a text, normalised; null when there is none."""
    return normalize_contract_code(first_match(col, pattern))


def contract_number(title, desc, pattern: str = CONTRACT_CODE_PATTERN) -> Column:
    """Contract code from the title, else from the description."""
    return F.coalesce(contract_code(title, pattern), contract_code(desc, pattern))


def contract_codes_all(col, pattern: str = CONTRACT_CODE_PATTERN) -> Column:
    """Every non-overlapping contract code, left to right, normalised.

    Empty array when the text has none; null for null text.
    """
    return F.transform(F.regexp_extract_all(_c(col), F.lit(pattern), 0), normalize_contract_code)


def norm_location(col) -> Column:
    """Matching form of a location: lower case, no punctuation, single spaces."""
    return squish(F.regexp_replace(F.lower(_c(col)), r"\p{P}", ""))
