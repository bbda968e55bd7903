"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capledger.sources.storage import checkpoint_root, work_folder

#: What separates words: the space and the control characters from tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
#: A table below this size may be sent whole to every executor.
BROADCAST_BYTES = 32 << 20


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, with no lineage left."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def written(df: DataFrame) -> Iterator[DataFrame]:
    """The same rows as a compressed table in the shared checkpoint folder, which is removed at the end of the block."""
    spark = df.sparkSession
    folder = work_folder(spark, f"table-{uuid.uuid4().hex}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.parquet(folder)
        yield spark.read.parquet(folder)
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def all_tasks(df: DataFrame) -> int:
    """The session's number of shuffle partitions, for work that is large against its bytes and so not to be merged."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(small: DataFrame, row_bytes: int | Column) -> DataFrame:
    """A saved table, marked for broadcast if its rows of ``row_bytes`` each stay below ``BROADCAST_BYTES`` together.

    A larger table comes back unmarked: the join that uses it then shuffles,
    and adaptive execution splits its hot keys.
    """
    table = saved(small)
    size = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    return F.broadcast(table) if (table.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else table


def names_besides(df: DataFrame, *added: str) -> list[str]:
    """The columns of ``df`` except those that differ from an added one in case at most, as Spark can't tell them apart."""
    return [c for c in df.columns if c.lower() not in added]


def word_count(text: str | Column) -> Column:
    """Number of words of a text as a long; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def byte_slices(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows that hold at most ``limit`` bytes together, or a single larger row."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
