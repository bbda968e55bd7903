"""Suffix-array dedup: remove every byte covered by a long string that also starts elsewhere.

Sorting all suffixes of a corpus in one piece is out of reach, so equal
strings are first brought together. Every string of the minimum length is
filed under the smallest hash of its inner 40-byte grams: equal strings have
equal hashes. Neighbouring strings mostly share that hash and travel as one
segment. Segments whose hash occurs once are dropped without being sent.

In each task, the segments that are left form one text. Its suffixes are
sorted and its Burrows-Wheeler transform is taken. Backward extension then
derives the lengths of the common prefixes of neighbouring suffixes, breadth
first and by increasing value, and stops at the minimum length: neighbours
without a value by then share a string that long.

Where the different segments of a hash are too many for one task, as around a
passage that many texts quote, their strings are filed anew by the smallest
hash of longer grams, until every group fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.llm.common import all_tasks, lookup, saved, written
from capledger.llm.text_arrays import Spans, Texts, texts_of

MIN_BYTES = 200
GRAM = 40
#: Lengths of the grams by which the strings of a crowded hash are filed anew, as shares of the string's length. Grams
#: as long as the string leave only equal strings together.
LONGER_GRAMS = (0.6, 0.9, 1.0)
#: Different segments of one hash with more bytes than this are filed anew; the search takes about 70 times as much memory.
CROWDED_BYTES = 1 << 20
#: Segments searched at once; small texts keep the sorting within a processor's cache.
SEARCH_BYTES = 200_000
#: Ends each segment; no UTF-8 text contains this byte.
SEPARATOR = 0xFF


def window_runs(texts: Texts, length: int = MIN_BYTES, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with the same smallest gram hash.

    Returns the text, the first start in the slice, the number of starts and
    the hash of each run, and whether a string may start in it twice.
    """
    n = len(texts.data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, bool))
    at = np.arange(len(texts.data) - gram + 1)
    grams = least = Spans(texts.data).hashes(at, at + gram)
    width, wide = length - gram + 1, 1
    while 2 * wide <= width:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    if wide < width:
        least = np.minimum(least[:wide - width], least[width - wide:])
    # Strings that reach into the next text belong to no run.
    edges = np.zeros(n + 1, np.int64)
    begins, stops = texts.offsets[:-1], texts.offsets[1:] - length + 1
    long = stops > begins
    np.add.at(edges, begins[long], 1)
    np.add.at(edges, stops[long], -1)
    inside = np.cumsum(edges[:-1]) > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[begins[long]] = True
    first = np.flatnonzero(new)
    owner = np.searchsorted(texts.offsets, first, "right") - 1
    count = np.minimum(np.r_[first[1:], n], stops[owner]) - first
    # A string that starts twice, some bytes apart, holds the last gram of the run's first string twice, too.
    twice, at = count > width, np.flatnonzero((count > 1) & (count <= width))
    for step in range(1, width):
        at = at[count[at] > step]
        last = first[at] + width - 1
        twice[at[grams[last] == grams[last + step]]] = True
    return owner, first, count, least[first].view(np.int64), twice


def _sorted_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes or more, by doubling the bytes compared."""
    n = len(data)
    key = data.astype(np.uint64)
    for step in (1, 2, 4):
        key = (key << np.uint64(8 * step)) | np.r_[key[step:], np.zeros(min(step, n), np.uint64)][:n]
    order = np.argsort(key)
    ranked = key[order]
    at, done = np.arange(n), 8
    rank = np.zeros(n, np.int64)  # where the suffixes begin that are equal so far
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    rank[order] = np.maximum.accumulate(np.where(first, at, 0))
    while done < depth:
        alone = first & np.r_[first[1:], True]
        at = at[~alone]
        if not len(at):
            break
        s = order[at]
        further = np.where(s + done < n, rank[np.minimum(s + done, n - 1)] + 1, 0)
        key = (rank[s] << 32) | further
        by = np.argsort(key)
        order[at], key = s[by], key[by]
        first = np.r_[True, key[1:] != key[:-1]]
        rank[order[at]] = np.maximum.accumulate(np.where(first, at, 0))
        done *= 2
    return order


def common_prefixes_below(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each sorted suffix: whether it differs from the one before it within ``length`` bytes.

    Two neighbours that begin with the same byte differ one byte later than
    what follows that byte in them, wherever that stands in the order.
    """
    n = len(data)
    before = data[order - 1]
    source = np.argsort(before, kind="stable")  # the suffix at place t is one byte longer than the one at source[t]
    target = np.empty(n, np.int64)
    target[source] = np.arange(n)
    sizes = np.bincount(before, minlength=256)
    differs = np.zeros(n + 1, bool)
    new = (np.cumsum(sizes) - sizes)[sizes > 0]
    differs[new] = differs[n] = True
    low = high = None
    for step in range(1, length):
        if not len(new):
            break
        if len(new) * 32 > n or step < 8:
            # Many new partings: look at all pairs that are not parted yet.
            still = np.flatnonzero(~differs)
            parts = np.cumsum(differs[:n], dtype=np.int32)
            new = still[parts[source[still]] > parts[source[still - 1]]]
            low = None
        else:
            # Few: extend only the suffixes around them, on the side where fewer are still together.
            if low is None or step % 16 == 0:
                # As it was before the last step, for a pair may have several of its partings in between.
                at, earlier = np.arange(n + 1), differs.copy()
                earlier[new] = False
                low = np.maximum.accumulate(np.where(earlier, at, 0))
                high = np.minimum.accumulate(np.where(earlier, at, n)[::-1])[::-1]
            right, left = high[np.minimum(new + 1, n)] - new, new - low[new - 1]
            by_right = right <= left
            size = np.where(by_right, right, left)
            start = np.where(by_right, new, new - left)
            own = np.repeat(np.arange(len(new)), size)
            at = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size) + start[own]
            place = target[at] + ~by_right[own]
            open_places = ~differs[place]
            place, parting = place[open_places], new[own[open_places]]
            new = np.unique(place[(source[place - 1] < parting) & (parting <= source[place])])
        differs[new] = True
    return differs[:n]


def repeated_starts(segments: list[bytes], length: int = MIN_BYTES) -> list[np.ndarray]:
    """Per segment, the starts of strings of ``length`` bytes that start elsewhere in the segments, too."""
    data = np.frombuffer(b"".join(s + bytes([SEPARATOR]) for s in segments), np.uint8)
    order = _sorted_suffixes(data, length)
    differs = common_prefixes_below(data, order, length)
    again = ~differs
    again[:-1] |= ~differs[1:]
    ends = np.cumsum([len(s) + 1 for s in segments])
    starts = np.sort(order[again])
    owner = np.searchsorted(ends, starts, "right")
    fits = starts + length < ends[owner]
    starts, owner = starts[fits], owner[fits]
    bounds = np.searchsorted(owner, np.arange(len(segments) + 1))
    first = np.r_[0, ends[:-1]]
    return [starts[a:b] - first[i] for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]


def _as_ranges(starts: np.ndarray, length: int) -> list[int]:
    """The bytes that strings of ``length`` bytes cover, as alternating starts and ends, for sorted starts of theirs."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return np.stack([starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]] + length], 1).ravel().tolist()


def _by_text(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the list (``values``) that the table has for their text, if any."""
    table = table.select(F.col("id").alias("of"), F.col("key").alias("of_key"), "values")
    return rows.join(table, F.col("id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("of_key")), "left").drop(
        "of", "of_key")


def _runs(rows: DataFrame, length: int) -> DataFrame:
    """``(id, key, hash, start, n, twice)``: the runs of every text."""
    kind = rows.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in texts_of(batch.column("text"), 1 << 18):
                owner, first, n, least, twice = window_runs(texts, length)
                own = batch.slice(a, b - a).select(["id", "key"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(least), pa.array((first - texts.offsets[owner]).astype(np.int64)),
                     pa.array(n.astype(np.int64)), pa.array(twice.astype(np.int64))],
                    ["id", "key", "hash", "start", "n", "twice"])

    return rows.mapInArrow(find, f"id {kind}, key long, hash long, start long, n long, twice long")


def _segments(rows: DataFrame, length: int) -> DataFrame:
    """``(id, key, hash, start, twice, segment)`` for the runs that ``values`` lists."""
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 200):
                owner, hashes, starts, twice, segments = [], [], [], [], []
                part = batch.slice(a, 200)
                for i, (text, values) in enumerate(zip(part.column("text"), part.column("values"), strict=True)):
                    text, values = text.as_py(), values.as_py()
                    for h, start, n in zip(values[::3], values[1::3], values[2::3], strict=True):
                        owner.append(i)
                        hashes.append(h)
                        starts.append(start)
                        twice.append(n % 2)
                        segments.append(text[start:start + n // 2 + length - 1])
                own = part.select(["id", "key"]).take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *(pa.array(x, pa.int64()) for x in (hashes, starts, twice)),
                     pa.array(segments, pa.binary())], ["id", "key", "hash", "start", "twice", "segment"])

    return rows.select("id", "key", "text", "values").mapInArrow(
        cut, f"id {kind}, key long, hash long, start long, twice long, segment binary")


def _repeats(different: DataFrame, length: int, search_bytes: int = SEARCH_BYTES) -> DataFrame:
    """``(name, ranges)`` for segments: the bytes of strings that start again in a segment of their hash.

    ``different`` must not be partitioned by ``hash`` already, as after a join
    on it: adaptive execution could then undo the partitioning that brings a
    hash's segments together.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, segments, size = [], [], 0
        for group in _groups(batches):
            if len(group) > 1 or group[0][3]:  # else there is nothing to compare
                names += [name for _, name, _, _ in group]
                segments += [segment for _, _, segment, _ in group]
                size += sum(len(segment) for _, _, segment, _ in group)
            if size > search_bytes:
                yield found(names, segments)
                names, segments, size = [], [], 0
        yield found(names, segments)

    def found(names: list[str], segments: list[bytes]) -> pa.RecordBatch:
        ranges = [_as_ranges(s, length) for s in repeated_starts(segments, length)] if segments else []
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(ranges, pa.list_(pa.int64()))],
                                          ["name", "ranges"])

    return (different.select("hash", "name", "segment", "twice").repartition(all_tasks(different), "hash").sortWithinPartitions("hash")
            .mapInArrow(search, "name string, ranges array<long>"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each value of the first column, for batches sorted by it."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, group in groupby(rows, key=lambda row: row[0]):
        yield list(group)


def _filed_anew(different: DataFrame, length: int, gram: int) -> DataFrame:
    """The strings of segments by a hash of theirs and of longer grams; ``whole`` names the segment they were cut from."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in texts_of(batch.column("segment"), 1 << 18):
                owner, first, n, least, twice = window_runs(texts, length, gram)
                own = batch.slice(a, b - a).select(["name", "hash"]).take(pa.array(owner))
                pieces = [texts.data[i:i + k + length - 1].tobytes() for i, k in zip(first.tolist(), n.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(least), pa.array((first - texts.offsets[owner]).astype(np.int64)),
                     pa.array(twice.astype(np.int64)), pa.array(pieces, pa.binary())],
                    ["whole", "hash", "least", "start", "twice", "segment"])

    pieces = different.select("name", "hash", "segment").mapInArrow(
        cut, "whole string, hash long, least long, start long, twice long, segment binary")
    return _named(pieces.withColumn("hash", F.xxhash64("hash", "least")).drop("least"))


def _named(segments: DataFrame) -> DataFrame:
    return segments.select("*", F.md5("segment").alias("name"), F.length("segment").alias("size"))


def _one_row_each(found: DataFrame) -> DataFrame:
    """``(name, ranges)`` with all ranges of a name in one row, merged.

    A join on the name then gives every copy of a segment one row, however
    many pieces the segment was searched in.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [v if len(v) == 2 else [x for span in merged(v) for x in span] for v in batch.column("ranges").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(ranges, pa.list_(pa.int64()))], ["name", "ranges"])

    return (found.groupBy("name").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
            .mapInArrow(merge, "name string, ranges array<long>"))


def _ranges(segments: DataFrame, length: int, crowded_bytes: int, grams: list[int]) -> DataFrame:
    """``(name, ranges)``, one row for each segment with repeats: the bytes of strings that start again in one of its hash."""
    # Equal segments count as one: all their strings are repeats of each other.
    copied = segments.groupBy("name").agg(F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"))
    whole = copied.where(F.col("copies") > 1).select(
        "name", F.array(F.lit(0).cast("long"), F.col("size").cast("long")).alias("ranges"))
    # Only hashes with different segments, or with one that may repeat within, are left to search.
    mixed = segments.groupBy("hash").agg(F.min("name").alias("low"), F.max("name").alias("high"),
                                         F.max("twice").alias("twice"))
    mixed = lookup(mixed.where((F.col("low") != F.col("high")) | (F.col("twice") > 0)).select("hash"), 32)
    different = segments.join(mixed, "hash").groupBy("hash", "name").agg(
        F.first("segment").alias("segment"), F.max("twice").alias("twice"))
    crowded = saved(segments.join(mixed, "hash").select("hash", "name", "size").distinct()
                    .groupBy("hash").agg(F.sum("size").alias("bytes"))
                    .where(F.col("bytes") > crowded_bytes).select("hash"))
    if not grams or crowded.isEmpty():
        return saved(_one_row_each(_repeats(different, length).where(F.size("ranges") > 0).unionByName(whole)))
    few = _repeats(saved(different.join(crowded, "hash", "left_anti")), length)
    with written(_filed_anew(different.join(crowded, "hash"), length, grams[0])) as pieces:
        inner = _ranges(pieces, length, crowded_bytes, grams[1:])
        many = pieces.join(inner, "name").select(
            F.col("whole").alias("name"), F.transform("ranges", lambda x: x + F.col("start")).alias("ranges"))
        return saved(_one_row_each(few.where(F.size("ranges") > 0).unionByName(many).unionByName(whole)))


def repeated_spans(docs: DataFrame, length: int = MIN_BYTES, crowded_bytes: int = CROWDED_BYTES) -> DataFrame:
    """``(id, key, values)`` for the texts with repeats: alternating starts and ends of the bytes that repeats cover.

    ``docs`` holds ``id``, ``text`` (binary) and ``key`` (a hash of both).
    """
    runs = _runs(docs, length)
    shared = saved(runs.groupBy("hash").agg(F.sum(F.col("twice") + 1).alias("n")).where(F.col("n") > 1).select("hash"))
    lists = saved(runs.join(shared, "hash").groupBy("id", "key").agg(
        F.flatten(F.collect_list(F.array("hash", "start", F.col("n") * 2 + F.col("twice")))).alias("values")))
    found = _by_text(lists, docs).where(F.col("values").isNotNull())
    with written(_named(_segments(found, length))) as segments:
        ranges = _ranges(segments, length, crowded_bytes, [round(share * length) for share in LONGER_GRAMS])
        covered = segments.select("id", "key", "start", "name").join(ranges, "name").select(
            "id", "key", F.transform("ranges", lambda x: x + F.col("start")).alias("ranges"))
        return saved(covered.groupBy("id", "key").agg(F.flatten(F.collect_list("ranges")).alias("values")))


def merged(values: list[int]) -> list[tuple[int, int]]:
    """Maximal ranges covered by ranges given as alternating starts and ends."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(zip(values[::2], values[1::2], strict=True)):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = MIN_BYTES) -> DataFrame:
    """``(id, n_bytes, spans, kept)`` for every row of ``docs``; other columns are left out.

    ``spans`` lists the maximal removed ranges of the text's UTF-8 bytes as
    alternating starts and ends, and ``kept`` is what is left, as binary,
    since a cut may part a character. A byte is removed if a string of
    ``length`` bytes over it also starts anywhere else, in the same text or
    another; all strings are judged on the texts as given. A null text counts
    as empty; texts shorter than ``length`` stay whole. Repeated rows are
    repeats of each other, so both lose their text. An empty table gives an
    empty result. A very long text is searched in slices, but cut in one piece.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("text"),
                       F.xxhash64(F.col(id_col), text).alias("key"))
    joined = _by_text(repeated_spans(rows, length), rows).select("id", "text", "values")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                texts = part.column("text").to_pylist()
                spans = [merged(v or []) for v in part.column("values").to_pylist()]
                kept = [t if not s else b"".join(t[i:j] for (_, i), (j, _) in zip(
                    [(0, 0), *s], [*s, (len(t), 0)], strict=True)) for t, s in zip(texts, spans, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([[x for span in s for x in span] for s in spans], pa.list_(pa.int64())),
                     pa.array(kept, pa.binary())], [id_col, "n_bytes", "spans", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(remove, f"`{id_col}` {kind}, n_bytes long, spans array<long>, kept binary")
