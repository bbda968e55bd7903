"""Line dedup: drop the lines that a site repeats on too many of its pages.

For each site, the pages that contain a line are divided by all pages of the
site. Menus, notices and licence lines have a high share; a line of the text
itself is rarely on a second page. Only a line on two pages or more counts as
repeated, so a site of one page loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capledger.llm.common import lookup, names_besides

MAX_SHARE = 0.1


def _lines(text_col: str) -> Column:
    return F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")


def _key(line: Column) -> Column:
    """A line's 64-bit hash without the blanks around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text",
                max_share: float = MAX_SHARE) -> DataFrame:
    """``(site, lines)``: per site the hashes of the lines on more than ``max_share`` of its pages, two at least.

    A site's list has at most its mean number of lines per page divided by
    ``max_share``, however many pages it has.
    """
    site = F.col(site_col).alias("site")
    # The number of pages counts along with the lines, as the line without a hash.
    keys = F.array_append(F.array_remove(F.array_distinct(F.transform(_lines(text_col), _key)), _key(F.lit(""))),
                          F.lit(None).cast("long"))
    counts = pages.select(site, F.explode(keys).alias("line")).groupBy("site", "line").count()
    sites = counts.where(F.col("line").isNull()).select(F.col("site").alias("of"), F.col("count").alias("pages"))
    common = counts.where(F.col("line").isNotNull() & (F.col("count") > 1))
    return (common.join(sites, F.col("site").eqNullSafe(F.col("of")))
            .where(F.col("count") > max_share * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text",
                     max_share: float = MAX_SHARE) -> DataFrame:
    """All rows and columns of ``pages``, the text without its site's boilerplate lines, and ``lines_dropped``.

    A null text stays null. Rows with a null site form a site of their own.
    Blank lines stay. Repeated rows count as so many pages and are all
    returned. A column of the name ``lines_dropped``, in any case, is
    replaced. An empty table gives an empty result. Long texts are split whole.
    """
    found = lookup(boilerplate(pages, site_col, text_col, max_share)
                   .select(F.col("site").alias("__site"), F.col("lines").alias("__lines")),
                   64 + 8 * F.size("__lines"))
    names = names_besides(pages, "lines_dropped")
    # One step after the other, so that each text is split and hashed once.
    joined = pages.join(found, F.col(site_col).eqNullSafe(F.col("__site")), "left")
    split = joined.withColumn("__all", F.when(F.col("__lines").isNotNull(), _lines(text_col)))
    left = split.withColumn("__kept", F.filter("__all", lambda x: ~F.array_contains("__lines", _key(x))))
    dropped = F.coalesce(F.size("__all") - F.size("__kept"), F.lit(0))
    text = F.when(dropped > 0, F.array_join("__kept", "\n")).otherwise(F.col(text_col))
    return left.select(*(text.alias(c) if c == text_col else F.col(c) for c in names), dropped.alias("lines_dropped"))
