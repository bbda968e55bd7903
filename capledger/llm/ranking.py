"""Ranked lexical search: the best documents for each query by the words they share.

A document's score is a sum of impacts, one for each of the query's terms in
it. MaxScore knows the largest impact of every term, so terms that can't lift
a document into the best ones together need no search of their own. Here two
terms of a query also form a pair, whose documents are intersected ahead to
find the largest impact of both together. That is often far below the sum of
the two maxima, so more terms can be left aside, and documents are given up
earlier.

The documents' terms are first turned into a table of term numbers and
counts, which holds only terms that a query asks for. All later steps read
that table: each task keeps the lists of its own documents and searches them
for all queries of a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.llm.common import saved, written
from capledger.llm.text_arrays import bare_words, texts_of

BEST = 50
#: Distinct terms of the queries that are searched together; they are sent to every task.
BLOCK_TERMS = 200_000
#: Stands for a missing id, which comes last among equal scores.
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Statistics:
    """What the weights depend on: all documents with terms, all their terms, and the documents that have each term."""

    n_docs: int
    n_terms: int
    df: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n + 1))) for n in self.df.tolist()], np.int64)


@dataclass
class Postings:
    """The documents of one batch by term: their places in the batch, in order, and impacts, term after term."""

    docs: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray
    n_docs: int

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.bounds[term], self.bounds[term + 1]
        return self.docs[a:b], self.impacts[a:b]


@dataclass
class Query:
    """A query's pairs of terms in rising order of their largest joint impacts, and a score that ``BEST`` documents reach."""

    item: int
    pairs: list[tuple[int, int]]
    most: list[int]
    reached: int


def postings(batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> Postings:
    """The inverted lists of a batch of the term table."""
    terms = batch.column("terms")
    owner = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
    term, tf = terms.flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
    length = 100 - 50 + 50 * batch.column("n").to_numpy() * n_docs // max(n_terms, 1)
    impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[owner]))
    order = np.argsort(term, kind="stable")
    return Postings(owner[order], impact[order], np.searchsorted(term[order], np.arange(len(weights) + 1)), len(batch))


def paired(terms: np.ndarray, df: np.ndarray) -> list[tuple[int, int]]:
    """A query's terms two by two, rare ones first, since those have high impacts but seldom meet; an odd one is alone."""
    order = terms[np.lexsort((terms, df[terms]))].tolist()
    return [(order[i], order[min(i + 1, len(order) - 1)]) for i in range(0, len(order), 2)]


def joint_impacts(lists: Postings, pair: tuple[int, int], scratch: np.ndarray) -> np.ndarray:
    """What the pair adds to the score of every document that has one of its terms or both."""
    docs, impacts = lists.of(pair[0])
    if pair[0] == pair[1]:
        return impacts
    others, more = lists.of(pair[1])
    scratch[docs] = -1 - impacts
    both = scratch[others] < 0
    scratch[others[both]] -= more[both]
    joint = np.concatenate([-1 - scratch[docs], more[~both]])
    scratch[docs] = 0
    return joint


def search(lists: Postings, query: Query, reached: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that score ``reached`` or more, and their scores.

    Documents that have only terms of the first pairs, whose joint maxima
    together stay below ``reached``, are never looked at.
    """
    aside = int(np.searchsorted(np.cumsum(query.most), reached))
    scores = np.zeros(lists.n_docs, np.int64)
    for pair in query.pairs[aside:]:
        for term in {*pair}:
            docs, impacts = lists.of(term)
            scores[docs] += impacts
    found = np.flatnonzero(scores)
    scores = scores[found]
    left = sum(query.most[:aside])
    for pair, most in zip(query.pairs[:aside][::-1], query.most[:aside][::-1], strict=True):
        hopeful = scores + left >= reached
        found, scores = found[hopeful], scores[hopeful]
        left -= most
        for term in {*pair}:
            docs, impacts = lists.of(term)
            if len(docs) and len(found):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores += np.where(docs[at] == found, impacts[at], 0)
    enough = scores >= max(reached, 1)
    return found[enough], scores[enough]


def _terms(items: DataFrame) -> DataFrame:
    """``(item, term)``: the hashes of each item's terms."""
    kind = items.schema["item"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in texts_of(batch.column("text")):
                words, bounds = bare_words(texts)
                owner = np.repeat(np.arange(a, b), np.diff(bounds))
                yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owner)), pa.array(words.view(np.int64))],
                                                 ["item", "term"])

    return items.mapInArrow(split, f"item {kind}, term long").distinct()


def _term_table(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``(id, n, terms, counts)``: every document's number of terms, and the places in ``terms`` of those it has."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in texts_of(batch.column("text")):
                words, bounds = bare_words(texts)
                place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                known = np.flatnonzero(terms[place] == words)
                owner = np.searchsorted(bounds, known, "right") - 1
                both, counts = np.unique(owner * len(terms) + place[known], return_counts=True)
                owner, term = np.divmod(both, len(terms))
                offsets = pa.array(np.searchsorted(owner, np.arange(b - a + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))], ["id", "n", "terms", "counts"])

    return docs.mapInArrow(build, "id long, n long, terms array<int>, counts array<int>")


def _statistics(table: DataFrame, size: int) -> Statistics:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            n = batch.column("n").to_numpy()
            total += np.r_[np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size), np.count_nonzero(n), n.sum()]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    total = np.zeros(size + 2, np.int64)
    for row in table.select("n", "terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row["term"]] = row["n"]
    return Statistics(int(total[size]), int(total[size + 1]), total[:size])


def _pair_maxima(table: DataFrame, pairs: list[tuple[int, int]], stats: Statistics, best: int) -> np.ndarray:
    """For each pair: its largest joint impact, and an impact that ``best`` documents reach (0 if too few have it)."""
    weights, n_docs, n_terms = stats.weights(), stats.n_docs, stats.n_terms

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((len(pairs), best), np.int64)  # rows in rising order
        for batch in batches:
            lists = postings(batch, weights, n_docs, n_terms)
            scratch = np.zeros(len(batch), np.int64)
            for k, pair in enumerate(pairs):
                joint = joint_impacts(lists, pair, scratch)
                joint = joint[joint > top[k, 0]]
                if len(joint):
                    top[k] = np.sort(np.concatenate([top[k], joint]))[-best:]
        some = np.flatnonzero(top[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(top[some, -1]), pa.array(top[some, 0])], ["pair", "most", "reached"])

    out = np.zeros((len(pairs), 2), np.int64)
    for row in (table.mapInArrow(intersect, "pair long, most long, reached long").groupBy("pair")
                .agg(F.max("most").alias("most"), F.max("reached").alias("reached")).collect()):
        out[row["pair"]] = row["most"], row["reached"]
    return out


def _searched(table: DataFrame, queries: list[Query], stats: Statistics, best: int) -> DataFrame:
    """``(item, id, score)``: the best documents of every task for each query, by its number."""
    weights, n_docs, n_terms = stats.weights(), stats.n_docs, stats.n_terms

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            lists = postings(batch, weights, n_docs, n_terms)
            ids = batch.column("id").fill_null(_NO_ID).to_numpy()
            for k, query in enumerate(queries):
                held, earlier = top[k]
                reached = max(query.reached, int(earlier[-1])) if len(earlier) == best else query.reached
                docs, scores = search(lists, query, reached)
                if len(docs):
                    held, scores = np.concatenate([held, ids[docs]]), np.concatenate([earlier, scores])
                    order = np.lexsort((held, -scores))[:best]
                    top[k] = held[order], scores[order]
        item = np.repeat([q.item for q in queries], [len(ids) for ids, _ in top])
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int64)), *(pa.array(np.concatenate(x)) for x in zip(*top, strict=True))],
                                         ["item", "id", "score"])

    return table.mapInArrow(find, "item long, id long, score long")


def _first(found: DataFrame, best: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def best_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item, rank, id, score)``: the ``best`` documents for each item, or all with a score if they are fewer.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII;
    only A-Z are taken in lower case. With N documents that have terms, L
    terms in them, and ``df`` documents that have a term, the term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. It adds that times
    ``10**9 * tf // (1000 * tf + 20 * m)`` to the score of a document of ``n``
    terms that has it ``tf`` times, where ``m = 50 + 50 * n * N // L``.

    Ids of documents must be integers. Equal scores rank by id, those without
    an id last; repeated rows all take part. Items with the same id count as
    one with the terms of all. Null texts have no terms; items without terms,
    an empty table of items and one of documents give no rows. Long texts
    count whole. The items are searched in blocks of about ``block_terms``
    terms, and each block reads the documents once.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = saved(_terms(items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")))
                  .groupBy("item").agg(F.collect_set("term").alias("terms")))
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    found = docs.sparkSession.createDataFrame([], asked.select("item").schema.add("id", "long").add("score", "long"))
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        if not part:
            continue
        wanted = [np.array(r["terms"], np.int64).view(np.uint64) for r in part]
        terms = np.unique(np.concatenate(wanted))
        with written(_term_table(rows, terms)) as table:
            stats = _statistics(table, len(terms))
            chosen = [paired(np.searchsorted(terms, own), stats.df) for own in wanted]
            pairs = list(dict.fromkeys(pair for own in chosen for pair in own))
            maxima = dict(zip(pairs, _pair_maxima(table, pairs, stats, best).tolist(), strict=True))
            queries = []
            for k, own in enumerate(chosen):
                own = sorted(own, key=maxima.get)
                queries.append(Query(k, own, [maxima[p][0] for p in own], max(maxima[p][1] for p in own)))
            names = docs.sparkSession.createDataFrame(
                [(k, r["item"]) for k, r in enumerate(part)], f"k long, item {asked.schema['item'].dataType.simpleString()}")
            # First among a part of the documents, so that no task ranks what all others found.
            few = _first(_first(_searched(table, queries, stats, best).withColumn("part", F.pmod(F.hash("id"), F.lit(64))),
                                best, "item", "part"), best, "item")
            found = found.unionByName(saved(few.withColumnRenamed("item", "k").join(names, "k").select("item", "id", "score")))
    return _first(found, best, "item").select(
        F.col("item").alias(item_col), "rank", F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_col), "score")
