"""Benchmark decontamination: find the words of documents that also stand in benchmark items.

Every run of ten words of an item is a window. A document contains a window
only if it contains all of the window's shingles, so it is enough to look
for one of them, and the rarest is the cheapest: shingles are ordered by how
often the documents hold them, and each window is joined through its first
one. Where a document holds that shingle, its distance from the window's
start tells where the window would have to lie; if it fits into the document
there, the words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.llm.common import lookup, saved
from capledger.llm.text_arrays import lower_words, shingles, texts_of

WINDOW = 10
#: Words of a shingle; a shorter window is a shingle of its own.
SHINGLE = 3
#: Sizes of the screen in bits: 16 for each shingle, within these limits. A full screen costs time, never a match.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 27
_PAGE = 1 << 15


def _windows(items: DataFrame, window: int) -> DataFrame:
    """``(item, words, tokens)``: the words of every window and the hashes of its shingles."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, texts in texts_of(batch.column("text")):
                hashes, starts, ends, bounds, data = lower_words(texts)
                owner, words, tokens = [], [], []
                for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    size = max(1, min(SHINGLE, high - low))
                    own = shingles(hashes[low:high], np.array([0, high - low]), size)[0].view(np.int64)
                    names = [data[s:e].tobytes().decode() for s, e in zip(starts[low:high], ends[low:high], strict=True)]
                    for k in range(max(len(names) - window, 0) + 1 if names else 0):
                        owner.append(a + i)
                        words.append(names[k:k + window])
                        tokens.append(own[k:k + window - size + 1].tolist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(owner, pa.int64())), pa.array(words, pa.list_(pa.string())),
                     pa.array(tokens, pa.list_(pa.int64()))], ["item", "words", "tokens"])

    return items.mapInArrow(cut, "item string, words array<string>, tokens array<long>")


def _screen(tokens: DataFrame) -> np.ndarray:
    """A bitmap over the hashes in ``token``, of at most ``MOST_BITS`` bits, however many there are."""
    bits = LEAST_BITS
    wanted = 16 * tokens.count()
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    at = F.pmod("token", F.lit(bits))
    pages = tokens.groupBy(F.floor(at / _PAGE).alias("page")).agg(F.bitmap_construct_agg(at % _PAGE).alias("bits")).collect()
    screen = np.zeros((bits // _PAGE, _PAGE // 8), np.uint8)
    for row in pages:
        screen[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return screen.ravel()


def _passes(hashes: np.ndarray, screen: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(8 * len(screen) - 1)
    return (screen[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _frequencies(docs: DataFrame, screen: np.ndarray, sizes: list[int]) -> DataFrame:
    """``(token, n)``: how often the documents hold each shingle that passes the screen."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in texts_of(batch.column("text")):
                words, *_, bounds, _ = lower_words(texts)
                found = [shingles(words, bounds, size)[0] for size in sizes]
                found = np.concatenate([x[_passes(x, screen)] for x in found])
                tokens, n = np.unique(found.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(n.astype(np.int64))], ["token", "n"])

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, screen: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """``(row, id, n_words, near)``: for every document, the shingles that pass the screen and the words around them."""
    kind = docs.schema["id"].dataType.simpleString()
    near = pa.list_(pa.struct([("token", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("words", pa.list_(pa.string()))]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in texts_of(batch.column("text")):
                words, starts, ends, bounds, data = lower_words(texts)
                out = [[] for _ in range(b - a)]
                for size in sizes:
                    tokens, at = shingles(words, bounds, size)
                    hit = _passes(tokens, screen)
                    tokens, at = tokens[hit].view(np.int64), at[hit]
                    owner = np.searchsorted(bounds, at, "right") - 1
                    low, high = np.maximum(at - window + size, bounds[owner]), np.minimum(at + window, bounds[owner + 1])
                    for token, k, i, p, q in zip(*(x.tolist() for x in (tokens, at, owner, low, high)), strict=True):
                        out[i].append({"token": token, "at": k - int(bounds[i]), "before": k - p, "words": [
                            data[s:e].tobytes().decode() for s, e in zip(starts[p:q], ends[p:q], strict=True)]})
                own = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [own.column("row"), own.column("id"), pa.array(np.diff(bounds).astype(np.int64)), pa.array(out, near)],
                    ["row", "id", "n_words", "near"])

    return docs.select("row", "id", "text").mapInArrow(
        find, f"row long, id {kind}, n_words long, near array<struct<token long, at long, before int, words array<string>>>")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """``(id, n_words, n_hit, items)`` for every row of ``docs``; other columns are left out.

    Words are runs of ASCII letters, digits and all characters beyond ASCII;
    only A-Z are taken in lower case. ``n_hit`` counts the words inside any
    occurrence of a window, ``items`` lists the ids of the items with
    occurring windows, as strings in order. An item with fewer words than
    ``window`` is one window; one without words matches nothing.

    Null texts have no words. Repeated documents all get their row; items
    with the same id count as one, and an item without an id has the empty
    string as its id. Without documents the result is empty, without items no
    word is hit. Long texts are read whole.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    named = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text"))
    windows = saved(_windows(named, window).groupBy("words").agg(
        F.collect_set("item").alias("items"), F.first("tokens").alias("tokens")))
    size = F.least(F.size("words"), F.lit(SHINGLE)).alias("size")
    sizes = sorted(r["size"] for r in windows.select(size).distinct().collect()) or [SHINGLE]

    tokens = windows.select(F.explode("tokens").alias("token")).distinct()
    counts = _frequencies(rows, _screen(tokens), sizes)
    # A window with a shingle that no document has occurs nowhere.
    each = windows.select("words", F.posexplode("tokens").alias("offset", "token")).join(counts, "token", "left")
    rarest = each.groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "offset")).alias("first")).where("first.n > 0")
    prefix = saved(rarest.join(windows.select("words", "items"), "words").select(
        F.col("first.token").alias("token"), F.col("first.offset").alias("offset"), F.col("words").alias("window"), "items"))

    found = saved(_candidates(rows, _screen(prefix.select("token").distinct()), sizes, window))
    start = F.col("near.before") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.size("near.words"))
    hits = (found.select("row", F.explode("near").alias("near")).join(lookup(prefix, 400), F.col("near.token") == F.col("token"))
            .where(fits).where(F.slice("near.words", F.when(fits, start + 1).otherwise(1), F.size("window")) == F.col("window"))
            .select("row", F.struct((F.col("near.at") - F.col("offset")).alias("start"),
                                    F.size("window").cast("long").alias("n")).alias("span"), "items"))
    # Spans in order: each adds the words beyond the end of those before it.
    none = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(F.array_sort(F.collect_set("span")), none, lambda acc, x: F.struct(
        (acc["total"] + F.greatest(x["start"] + x["n"] - F.greatest(acc["end"], x["start"]), F.lit(0))).alias("total"),
        F.greatest(acc["end"], x["start"] + x["n"]).alias("end")))["total"]
    per_row = hits.groupBy("row").agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return found.select("row", "id", "n_words").join(per_row, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
