"""Exact per-group medians that stay balanced when one group is huge.

A median needs ranks. Instead of sorting each group inside one task, the rows
are range-partitioned on (group, value), so a large group spreads over many
partitions. Each partition numbers its rows per group; a small table of
per-(partition, group) counts turns those local numbers into ranks within the
group; the middle ranks are then picked and averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.sources.storage import computed_once


def group_median(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """One row per group with the exact median of ``value`` (mean of the two middle values for even counts).

    Null values are ignored; groups with no values are left out.
    """
    group = list(group)
    v = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("__v"))
    v = v.repartitionByRange(*group, "__v").withColumn("__pid", F.spark_partition_id())
    local = Window.partitionBy("__pid", *group).orderBy("__v")
    # Stored, since the ranks are right only if both uses below see the same partitions.
    v = computed_once(v.withColumn("__local", F.row_number().over(local)))
    counts = v.groupBy("__pid", *group).agg(F.count(F.lit(1)).alias("__c"))
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(*group)
    offsets = counts.select("__pid", *group,
                            F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__offset"),
                            F.sum("__c").over(total).alias("__n"))
    ranked = v.join(offsets, on=["__pid", *group], how="inner") \
        .withColumn("__rank", F.col("__offset") + F.col("__local"))
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    middle = ranked.where((F.col("__rank") == lo) | (F.col("__rank") == hi))
    return middle.groupBy(*group).agg(F.avg("__v").alias(out))
