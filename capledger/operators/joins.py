"""Joins with cardinality checks and null-safe matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_many_to_one(left: DataFrame, right: DataFrame, on: Sequence[str], what: str = "lookup") -> DataFrame:
    """Left join that fails when a left row matches several right rows.

    Null keys never match. Duplicated right keys that no left row uses are
    allowed. The check sits in a filter, which the optimizer never prunes.
    """
    on = list(on)
    counted = right.withColumn("__matches", F.count(F.lit(1)).over(Window.partitionBy(*on)))
    joined = left.join(counted, on=on, how="left")
    guard = F.when(
        F.col("__matches") > 1,
        F.raise_error(F.lit(f"{what}: a row matches several rows of the lookup on {on}")),
    ).otherwise(F.lit(True))
    return joined.where(guard).drop("__matches")


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``on`` where null keys match each other; keys come from the left side."""
    on = list(on)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in on],
                     *[F.col(c) for c in right.columns if c not in on])
    cond = None
    for k in on:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in on])
