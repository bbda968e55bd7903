"""Versioned history (slowly changing values) from yearly snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(df: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Collapse one row per (key, period) into versions of ``value``.

    A version starts at the key's first period and wherever ``value``
    differs (null-safely, exactly) from the previous period's. Output: keys,
    ``valid_from``, ``valid_to`` (last period before the next version),
    ``value``, ``n_years`` and ``is_current``. The window holds one key's
    periods, which is bounded by the span of periods.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period)
    starts = df.withColumn("__start", F.when(F.lag(F.col(value)).over(w).eqNullSafe(F.col(value))
                                             & F.lag(F.lit(1)).over(w).isNotNull(), 0).otherwise(1))
    starts = starts.withColumn("__version", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = starts.groupBy(*keys, "__version").agg(
        F.min(period).alias("valid_from"), F.max(period).alias("valid_to"),
        F.first(value, ignorenulls=False).alias("__v"), F.count(F.lit(1)).cast("int").alias("n_years"))
    latest = F.max("__version").over(Window.partitionBy(*keys))
    return versions.select(*keys, "valid_from", "valid_to", F.col("__v").alias(value), "n_years",
                           (F.col("__version") == latest).alias("is_current"))
