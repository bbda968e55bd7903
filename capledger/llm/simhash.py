"""SimHash near-duplicates: fingerprints that differ in few bits are linked.

A 64-bit fingerprint is cut into segments of two bits, and each segment is
replaced by the number of its set bits. The Manhattan distance between two
such count vectors never exceeds the number of differing bits, so links can
be searched among the counts. The segments form bands. If two vectors are at
most ``k`` apart, all but ``k`` of their bands are equal, so every link meets
in a grid cell named by the counts of some choice of equal bands. Within a
cell the Manhattan distance is checked first, then the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.llm.common import all_tasks, saved
from capledger.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 32
#: Fingerprints in a usual grid cell at most.
CELL_PRINTS = 64
#: A cell with more fingerprints is compared in blocks of this size, by several tasks.
BLOCK = 8192

_LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None) -> int:
    """SimHash of the shingles of a text's words, ASCII letters in lower case; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    h = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                  for a, b in zip(starts, ends[SHINGLE_WORDS - 1:].tolist())]
                 or [xxhash.xxh64_intdigest(joined, 42)], np.uint64)
    # Eight bits at a time are added up in the eight bytes of a word, for at most 255 hashes.
    ones = np.zeros((8, 8), np.int64)
    for a in range(0, len(h), 255):
        part = h[a:a + 255]
        for bit in range(8):
            total = ((part >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum(dtype=np.uint64)
            ones[:, bit] += np.frombuffer(total.tobytes(), np.uint8)
    return int.from_bytes(np.packbits(2 * ones.ravel() > len(h), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, print)`` for every row: the fingerprint of the whole text as a signed long; a null counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["id", "print"])

    return rows.mapInArrow(compute, f"id {rows.schema[0].dataType.simpleString()}, print long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def equal_bands(n: int, max_bits: int) -> int:
    """Bands that name a grid cell, so that ``n`` fingerprints leave about ``CELL_PRINTS`` in a cell; two at least.

    More of them make smaller cells, but more cells for each fingerprint. A
    segment's count has one and a half bits of information.
    """
    bands = 2
    while n > CELL_PRINTS * 2 ** (1.5 * SEGMENTS * bands / (max_bits + bands)) and max_bits + bands < SEGMENTS // 2:
        bands += 1
    return bands


def _cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint once per grid cell that it lies in: ``(cell, print)``.

    The counts of the two-bit segments are written in unary (00, 01 or 11),
    so that the Manhattan distance of two vectors is the number of bits in
    which they differ.
    """
    counts = F.expr(f"shiftleft((print & shiftrightunsigned(print, 1)) & {_LOW_BITS}L, 1)"
                    f" | ((print | shiftrightunsigned(print, 1)) & {_LOW_BITS}L)")
    equal = equal_bands(prints.count(), max_bits)
    bands = np.array_split(np.arange(SEGMENTS), max_bits + equal)
    masks = [_signed(sum(3 << 2 * int(s) for band in chosen for s in band))
             for chosen in combinations(bands, equal)]
    cells = F.array(*(F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    return prints.select("print", counts.alias("counts")).select("print", F.explode(cells).alias("cell"))


def _split_crowded(cells: DataFrame, block: int) -> DataFrame:
    """Cells of more than ``block`` fingerprints become tiles, one for each pair of their blocks."""
    crowded = saved(cells.groupBy("cell").count().where(F.col("count") > block)
                    .select("cell", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    if crowded.isEmpty():
        return cells
    own = F.pmod(F.xxhash64("print", F.lit(1)), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own"))
    tiles = (cells.join(crowded, "cell").withColumn("own", own)
             .select("print", "cell", "own", F.explode(others).alias("other"))
             .select("print", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
    # Saved, for after a join adaptive execution could undo the partitioning that brings a cell's rows together.
    return saved(cells.join(crowded, "cell", "left_anti").select("print", "cell").unionByName(tiles))


def _unary(x: np.ndarray) -> np.ndarray:
    low, shifted = np.uint64(_LOW_BITS), x >> np.uint64(1)
    return ((x & shifted & low) << np.uint64(1)) | ((x | shifted) & low)


def links_within(cell: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same cell (rows sorted by cell), enough to connect all that any link connects."""
    counts, root = _unary(prints), np.arange(len(prints))
    left, right = [], []
    at, step = np.arange(len(prints)), 0
    while True:
        step += 1
        at = at[at + step < len(prints)]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        near = near[root[near] != root[near + step]]
        if len(near):
            left.append(prints[near])
            right.append(prints[near + step])
            a, b = root[near], root[near + step]
            while len(a):
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root != root[root]).any():
                    root = root[root]
                a, b = root[a], root[b]
                a, b = a[a != b], b[a != b]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``(a, b)``: links between distinct fingerprints of column ``print`` at most ``max_bits`` bits apart.

    Not every link is listed, but any two fingerprints that a chain of links
    joins are joined by links of the result.
    """
    tiles = _split_crowded(_cells(prints, max_bits), block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in _and_end(batches):
            if batch is not None:
                cell = np.r_[cell, batch.column("cell").to_numpy()]
                values = np.r_[values, batch.column("print").to_numpy().view(np.uint64)]
                done = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            else:
                done = len(cell)
            a, b = links_within(cell[:done], values[:done], max_bits)
            cell, values = cell[done:], values[done:]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (tiles.select("cell", "print").repartition(all_tasks(tiles), "cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "a long, b long").distinct())


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, print, component)`` for every row of ``docs``; other columns are left out.

    ``component`` is the smallest id that a chain of links reaches, the row's
    own included; it is null if none of the rows reached has an id. Texts
    without words share the fingerprint 0, which is linked like any other. A
    null text counts as empty. Repeated rows are all returned. An empty table
    gives an empty result. Long texts count whole.
    """
    rows = saved(fingerprints(docs, id_col, text_col))
    smallest = saved(rows.groupBy("print").agg(F.min("id").alias("smallest")))
    groups = connected_components(near_links(smallest.select("print"), max_bits), "a", "b")
    named = smallest.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "smallest", F.coalesce("component", "print").alias("group"))
    best = saved(named.groupBy("group").agg(F.min("smallest").alias("component")))
    names = saved(named.join(best, "group").select("print", "component"))
    return rows.join(names, "print").select(F.col("id").alias(id_col), "print", "component")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest id stays, with all its columns.

    Rows without an id come after all others, in the order of a hash of their
    text. Of equal texts with the same id, or all without one, one row stays.
    """
    name = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    named = docs.withColumn("__name", name)
    groups = near_duplicates(named, "__name", text_col)
    kept = saved(groups.where(F.col("__name") == F.col("component")).groupBy("__name").count())
    left = named.join(kept.select("__name"), "__name", "left_semi")
    if not kept.where(F.col("count") > 1).isEmpty():
        left = left.dropDuplicates(["__name"])
    return left.select(docs.columns)
