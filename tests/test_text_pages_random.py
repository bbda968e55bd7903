"""Cross-page context of the text tagging on randomly built reports with many short pages.

Every line kind, blank lines and untagged prose are mixed so that descriptions,
bureaus and projects run across page breaks; the result must equal the
row-by-row restatement whatever the page boundaries.
"""

from __future__ import annotations

import random

import pytest

from capledger.plans import text_era
from tests import brute
from tests.compare import assert_same_rows, rows_of

# Made-up report lines of every kind the tagging distinguishes.
LINES = [
    "Board of Estimates Recommendation for: Water Supply",
    "Board of Estimates Recommendation for: Parks",
    "Source of Funds   Appr.  2009",
    "302 Water Revenue Bonds  1,000  250",
    "Description:",
    "Description: replace the mains",
    "557-100  Main Renewal WC-1234",
    "558-200  Pier Repairs",
    "Location: Elm St     Impact on Operating Budget: 5",
    "Total  960  310",
    "Print Date: 01/01/2008",
    "City of Fairhaven  Capital Improvement Program",
    "Amounts in Thousands",
    "",
    "   ",
    "along the north corridor",
    "and repave.",
    "100 trees will be planted",
]


def _pages(seed: int, n_files: int = 3):
    rnd = random.Random(seed)
    pages = []
    for f in range(n_files):
        name = f"20{10 + f}cp_{seed:03d}.pdf"
        for p in range(1, rnd.randint(2, 9)):
            lines = [rnd.choice(LINES) for _ in range(rnd.randint(0, 4))]
            text = "\n".join(lines) + ("\n" if rnd.random() < 0.3 else "")
            pages.append(dict(filename=name, page=p, year=name[:4], text=text))
    return pages


@pytest.mark.parametrize("block_pages", [2, 65536])
@pytest.mark.parametrize("seed", range(6))
def test_random_pages_match_row_by_row(spark, seed, block_pages):
    pages = _pages(seed)
    df = spark.createDataFrame(pages, "filename string, page int, year string, text string").repartition(4)
    cols = ["filename", "page", "year", "line_no", "text", "key"]
    assert_same_rows(rows_of(text_era.text_report_lines(df, block_pages=block_pages)), brute.text_lines(pages), cols)
    # The location lines of one file are left out and must not end the description around them.
    excluded = [("Elm St", f"2010cp_{seed:03d}.pdf")]
    details = rows_of(text_era.text_project_details(df, excluded, block_pages)
                      .select(*text_era.DETAIL_COLUMNS, "key_carried"))
    expected = brute.text_details(pages, excluded)
    assert_same_rows(details, expected, text_era.DETAIL_COLUMNS + ["key_carried"])
