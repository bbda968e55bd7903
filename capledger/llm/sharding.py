"""Sharding: a uniform random order of all rows, dealt out to shards, in two passes.

The first pass scatters the rows by a seeded hash into buckets that fit in
memory; the second shuffles each bucket (Spark's ``shuffle`` function is a
Fisher-Yates shuffle). The buckets end to end are a random order of all
rows, and each shard is a run of that order, so that a bucket's task can write
its rows to their one or two shards itself. Row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capledger.llm.common import lookup, names_besides

BUCKET_BYTES = 64 << 20
#: Buckets for each shuffle partition at least, so that partitions are about even.
BUCKETS_PER_PARTITION = 8


def bucket_count(rows: DataFrame, size: str | Column) -> int:
    """Buckets that hold at most about ``BUCKET_BYTES`` each, and enough to keep all tasks busy."""
    size = F.col(size) if isinstance(size, str) else size
    total = rows.agg(F.sum(size)).first()[0] or 0
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(-(-int(total) // BUCKET_BYTES), BUCKETS_PER_PARTITION * partitions)


def shuffled_shards(rows: DataFrame, n_shards: int, id_col: str = "doc_id", buckets: int = 256,
                    seed: int = 0) -> DataFrame:
    """All rows and columns with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Columns of those names are replaced. Rows are scattered by all their
    columns, so rows without an id, or with an id that others have too, spread
    like any others; only rows that are equal in every column share a bucket.
    An empty table gives an empty result.
    """
    rows = rows.select(names_besides(rows, "shard", "slot"))
    code = F.xxhash64(F.lit(seed), id_col, *[c for c in rows.columns if c != id_col])
    scattered = rows.select(F.struct("*").alias("row"), code.alias("code")).withColumn(
        "bucket", F.pmod("code", F.lit(buckets)))
    first = F.coalesce(F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))
    total = F.sum("count").over(Window.partitionBy())
    starts = lookup(scattered.groupBy("bucket").count().select("bucket", first.alias("first"), total.alias("total")), 40)
    # Sorted first, so that a task that runs again shuffles the same list.
    lists = (scattered.repartition("bucket").sortWithinPartitions("bucket", "code")
             .groupBy("bucket").agg(F.collect_list("row").alias("rows")))
    placed = lists.join(starts, "bucket").select("first", "total", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))
    place = placed.withColumn("position", F.col("first") + F.col("at"))
    shard = F.expr(f"position * {n_shards} div total")
    return place.select("row.*", shard.cast("int").alias("shard"),
                        (F.col("position") - F.expr(f"(position * {n_shards} div total * total + {n_shards - 1}) div {n_shards}"))
                        .alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write one subfolder per shard to ``folder``; each of its files has its rows in the order of their slots."""
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
