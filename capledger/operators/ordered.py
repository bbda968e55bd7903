"""Order-dependent building blocks.

Reports carry context downwards: a project number printed once applies to the
rows below it. Such rules need reading order, which the sources make explicit
as ordinals; nothing relies on the physical order of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first whole row of each key by ``order``.

    Written as a ``min_by`` aggregate so that Spark combines partial results
    before the shuffle; a key holding a large share of the rows costs one
    small row per map task, not one large sort.
    """
    keys, order = _names(keys), _names(order)
    cols = df.columns
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in cols]),
                                         F.struct(*[F.col(o) for o in order])).alias("__first"))
    return agg.select(*[F.col("__first").getField(c).alias(c) for c in cols])


# Rows per block of the blocked scans: a workbook sheet in the .xls format never exceeds it, so ordinary
# sheets are one block, while a sheet or document of any length spreads over many.
DEFAULT_BLOCK_ROWS = 65536
_BLK = "__blk"


def block_of(order: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """The block that a row with this ordinal belongs to."""
    return F.floor(F.col(order) / F.lit(block_rows)).cast("long")


def blocked_fill(df: DataFrame, part: Sequence[str], order: str, fills: dict[str, str],
                 block_rows: int = DEFAULT_BLOCK_ROWS, reverse: bool = False, inclusive: bool = True) -> DataFrame:
    """Carry the nearest non-null value of each source column along ``order`` within ``part``.

    ``fills`` maps output column -> source column. Forward (default): the last
    non-null value at or before the row (strictly before with
    ``inclusive=False``); with ``reverse``: the first non-null value at or
    after it (strictly after with ``inclusive=False``).

    The rows are cut into blocks of ``block_rows`` consecutive ordinals. A
    window per (part, block) fills within the block; a summary with one row
    per block carries values across blocks through a window over blocks; a
    join brings that carry back. A partition of any size -- one sheet holding
    a third of all rows -- therefore spreads over many tasks, and the only
    per-partition window runs over one row per block.
    """
    part = _names(part)
    df = df.withColumn(_BLK, block_of(order, block_rows))
    # Both directions look back over the rows, for a frame up to the last row would be read anew for every row.
    by, by_block = (F.desc(order), F.desc(_BLK)) if reverse else (F.col(order), F.col(_BLK))
    frame = Window.partitionBy(*part, _BLK).orderBy(by).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    nearest = F.min_by if reverse else F.max_by
    local = {f"__loc_{o}": F.last(F.col(s), ignorenulls=True).over(frame) for o, s in fills.items()}
    edge = {f"__edge_{o}": nearest(F.col(s), F.when(F.col(s).isNotNull(), F.col(order))) for o, s in fills.items()}
    bw = Window.partitionBy(*part).orderBy(by_block).rowsBetween(Window.unboundedPreceding, -1)
    carry = {f"__in_{o}": F.last(F.col(f"__edge_{o}"), ignorenulls=True).over(bw) for o in fills}
    df = df.withColumns(local)
    blocks = df.groupBy(*part, _BLK).agg(*[e.alias(n) for n, e in edge.items()])
    blocks = blocks.select(*part, _BLK, *[c.alias(n) for n, c in carry.items()])
    df = df.join(blocks, [*part, _BLK], "left")
    out = df.withColumns({o: F.coalesce(F.col(f"__loc_{o}"), F.col(f"__in_{o}")) for o in fills})
    return out.drop(_BLK, *[f"__loc_{o}" for o in fills], *[f"__in_{o}" for o in fills])


def blocked_carry(df: DataFrame, part: Sequence[str], order: str, values: dict[str, Callable[[Column], Column]],
                  before: Sequence[str], block: str) -> DataFrame:
    """Carry values down that depend on a row and the one before it, in one pass over the rows.

    ``values`` maps each output column to a function that gets the previous
    row's ``before`` columns as a struct (null on the first row of ``part``)
    and returns the row's own value; a null takes the last value above.
    Output columns may replace those that the functions read. ``block`` is a
    column that cuts ``part`` into runs of neighbouring rows, such as
    :func:`block_of`; rows already partitioned by both are not moved again.

    Within a block, one window finds the previous row and the carried values.
    A summary with one row per block holds what the next block needs: its last
    row, its last values, and its first row, whose own values depend on the
    block before it.
    """
    part = _names(part)
    rows = Window.partitionBy(*part, block).orderBy(order)
    prev = F.col("__prev")
    # The first row of a block has nothing before it here, so its own values wait for the summary.
    local = df.withColumn("__prev", F.lag(F.struct(*before)).over(rows))
    local = local.withColumns({f"__own_{o}": F.when(prev.isNotNull(), value(prev)) for o, value in values.items()})
    blocks = local.groupBy(*part, block).agg(
        F.min_by(F.struct(*[c for c in df.columns if c not in (*part, block)]), order).alias("__first"),
        F.max_by(F.struct(*before), order).alias("__last"),
        *[F.max_by(f"__own_{o}", F.when(F.col(f"__own_{o}").isNotNull(), F.col(order))).alias(f"__edge_{o}") for o in values])
    in_order = Window.partitionBy(*part).orderBy(block)
    above = in_order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__prev", F.lag("__last").over(in_order)).select(
        *part, block, "__prev", "__first.*", *[f"__edge_{o}" for o in values])
    blocks = blocks.withColumns({f"__head_{o}": value(prev) for o, value in values.items()})
    blocks = blocks.select(*part, block, *[
        F.coalesce(f"__head_{o}", F.last(F.coalesce(f"__edge_{o}", f"__head_{o}"), ignorenulls=True).over(above)).alias(f"__in_{o}")
        for o in values])

    upto = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.withColumns({f"__own_{o}": F.last(f"__own_{o}", ignorenulls=True).over(upto) for o in values})
    out = local.join(blocks, [*part, block], "left").withColumns(
        {o: F.coalesce(f"__own_{o}", f"__in_{o}") for o in values})
    return out.drop("__prev", *[f"__own_{o}" for o in values], *[f"__in_{o}" for o in values])
