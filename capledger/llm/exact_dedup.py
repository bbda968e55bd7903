"""Exact dedup of incoming documents against immutable snapshots.

A snapshot keeps one row per different text, in buckets by digest, and a
static binary-fuse filter for each bucket: under ten bits per text that say
"surely new" or "probably known". Incoming digests are grouped among
themselves, then screened by the filters. Only the few positives are joined
with the snapshot's exact rows, and their texts compared byte by byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.llm.common import lookup, saved
from capledger.llm.text_arrays import mixed

#: Texts for each filter at most, about.
FILTER_KEYS = 200_000
FILTERS_PER_PARTITION = 8


class FuseFilter:
    """A static set of 64-bit keys with 8-bit fingerprints in three overlapping segments of an array.

    Every key of the set is found; one in 256 of the others is, too.
    """

    def __init__(self, seed: int, segment: int, fingerprints: np.ndarray):
        self.seed, self.segment, self.fingerprints = seed, segment, fingerprints

    @staticmethod
    def _slots(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        h = mixed(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
        starts = np.uint64(size - 2 * segment)
        first = (h >> np.uint64(32)) * starts >> np.uint64(32)
        mask = np.uint64(segment - 1)
        second = (first + np.uint64(segment)) ^ (h >> np.uint64(18) & mask)
        third = (first + np.uint64(2 * segment)) ^ (h & mask)
        return np.stack([first, second, third]).astype(np.int64), (h ^ h >> np.uint64(32)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(2, len(keys))
        segment = min(1 << 18, 1 << int(math.log(n) / math.log(3.33) + 2.25))
        room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        size = (max(1, math.ceil(room / segment) - 2) + 2) * segment
        seed = 0
        while True:
            slots, prints = cls._slots(keys, seed, segment, size)
            order = cls._peeled(slots, size)
            if order is not None:
                break
            seed += 1
        table = np.zeros(size, np.uint8)
        for keys_of_round, own in reversed(order):
            a, b, c = slots[:, keys_of_round]
            table[own] = 0
            table[own] = prints[keys_of_round] ^ table[a] ^ table[b] ^ table[c]
        return cls(seed, segment, table)

    @staticmethod
    def _peeled(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Rounds of keys that are alone in a slot once earlier rounds are gone; None if some never are."""
        count = np.bincount(slots.ravel(), minlength=size)
        which = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(which, row, np.arange(slots.shape[1]))
        rounds, gone, alone = [], 0, np.flatnonzero(count == 1)
        while len(alone):
            keys, at = np.unique(which[alone], return_index=True)
            rounds.append((keys, alone[at]))
            gone += len(keys)
            touched = slots[:, keys].ravel()
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(which, touched, np.tile(keys, 3))
            alone = np.unique(touched[count[touched] == 1])
        return rounds if gone == slots.shape[1] else None

    def has(self, keys: np.ndarray) -> np.ndarray:
        (a, b, c), prints = self._slots(keys, self.seed, self.segment, len(self.fingerprints))
        return self.fingerprints[a] ^ self.fingerprints[b] ^ self.fingerprints[c] == prints


@dataclass
class Snapshot:
    """``texts``: (digest, keep, copies) per different text; ``filters``: (bucket, seed, segment, fingerprints)."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest)``: the SHA-256 of every whole text; a null counts as empty."""
    return docs.select(F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest"))


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("id").alias("keep"), F.count(F.lit(1)).alias("copies"))


def _keys(buckets: int) -> list:
    """A digest's 64-bit key and its bucket."""
    key = F.xxhash64("digest")
    return [key.alias("key"), F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(buckets)).cast("int").alias("bucket")]


def snapshot(rows: DataFrame) -> Snapshot:
    """The different texts of ``rows`` (``id``, ``digest``) and a filter for each of their buckets."""
    texts = saved(_grouped(rows))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(FILTERS_PER_PARTITION * partitions, texts.count() // FILTER_KEYS)

    def build(table: pa.Table) -> pa.Table:
        made = FuseFilter.build(table["key"].to_numpy().view(np.uint64))
        return pa.table({"bucket": table["bucket"][:1], "seed": pa.array([made.seed], pa.int32()),
                         "segment": pa.array([made.segment], pa.int32()),
                         "fingerprints": pa.array([made.fingerprints.tobytes()], pa.binary())})

    filters = texts.select(*_keys(buckets)).groupBy("bucket").applyInArrow(
        build, "bucket int, seed int, segment int, fingerprints binary")
    return Snapshot(texts, saved(filters), buckets)


def screened(rows: DataFrame, known: Snapshot) -> DataFrame:
    """The rows of ``(digest, keep, copies)`` whose text the filters of the snapshot take for a known one."""
    def probe(wanted: pa.Table, made: pa.Table) -> pa.Table:
        if not len(made) or not len(wanted):
            return wanted.select(["digest", "keep", "copies"]).slice(0, 0)
        own = FuseFilter(made["seed"][0].as_py(), made["segment"][0].as_py(),
                         np.frombuffer(made["fingerprints"][0].as_py(), np.uint8))
        return wanted.select(["digest", "keep", "copies"]).filter(
            pa.array(own.has(wanted["key"].to_numpy().view(np.uint64))))

    return (rows.select("*", *_keys(known.buckets)).groupBy("bucket").cogroup(known.filters.groupBy("bucket"))
            .applyInArrow(probe, rows.select("digest", "keep", "copies").schema))


def _texts_of(docs: DataFrame, groups: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(digest, text)`` of the rows that the groups keep."""
    wanted = lookup(groups.select(F.col("keep").alias("__keep"), "digest"), 100)
    own = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    return (docs.join(wanted, F.col(id_col) == F.col("__keep"))
            .select("digest", F.coalesce(F.col(text_col), F.lit("")).alias("text"), own.alias("own"))
            .where(F.col("digest") == F.col("own")).select("digest", "text"))


def add_batch(known: Snapshot, known_docs: DataFrame, batch_docs: DataFrame, batch: DataFrame,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(digest, keep, copies)`` for the different texts of the snapshot and the batch together.

    ``batch`` holds the digests of ``batch_docs``. Of equal texts the largest
    id is kept; null ids count as copies but are never kept if there is
    another. A digest that both sides have counts as one text only if the two
    kept texts are equal byte by byte; otherwise the job fails, for then the
    digests can't be trusted.
    """
    new = saved(_grouped(batch))
    positives = screened(new, known)
    both = saved(positives.join(
        known.texts.select("digest", F.col("keep").alias("old"), F.col("copies").alias("old_copies")), "digest"))
    ours = _texts_of(batch_docs, both.select("digest", "keep"), id_col, text_col)
    theirs = _texts_of(known_docs, both.select("digest", F.col("old").alias("keep")), id_col, text_col)
    differing = ours.join(theirs.withColumnRenamed("text", "other"), "digest").where(F.col("text") != F.col("other"))
    if not differing.isEmpty():
        raise ValueError("different texts with the same SHA-256 digest")
    # Groups merge only where both sides met; the others pass as they are.
    met = lookup(both.select("digest"), 100)
    merged = both.select("digest", F.greatest("keep", "old").alias("keep"),
                         (F.col("copies") + F.col("old_copies")).alias("copies"))
    return (merged.unionByName(new.join(met, "digest", "left_anti"))
            .unionByName(known.texts.join(met, "digest", "left_anti")))


def exact_duplicates(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``(id, digest, keep, copies, kept)`` for every row of ``(id, digest)``.

    A text without copies is kept. So is a row without an id if none of its
    copies has one. Repeated rows of the id that stays are all marked kept.
    An empty table gives an empty result.
    """
    several = lookup(groups.where(F.col("copies") > 1).withColumnRenamed("digest", "of"), 120)
    joined = rows.join(several, F.col("digest") == F.col("of"), "left")
    keep = F.when(F.col("of").isNull(), F.col("id")).otherwise(F.col("keep"))
    return joined.select("id", "digest", keep.alias("keep"), F.coalesce("copies", F.lit(1)).alias("copies"),
                         keep.eqNullSafe(F.col("id")).alias("kept"))
