"""Toxicity: a small convolutional text classifier over hashed word embeddings.

Each word is looked up in two hashed embedding tables, so that two words are
confused only if they collide in both. Filters one to three words wide slide
over the text, each keeps its largest response anywhere in it, and a
logistic layer turns those into a score. Every labelled text is learned from:
they are dealt into shards, each epoch trains one copy of the network per
shard in numpy, and the next epoch begins with the mean of the copies. A
threshold per language, chosen on rows that the network was not trained on,
says from which score a text of that language is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capledger.llm.common import byte_slices, lookup, saved
from capledger.llm.text_arrays import bare_words, texts_of

BUCKETS = 1 << 17
SIZE = 4
WIDTHS = (1, 2, 3)
FILTERS = 6
TABLES = 2
#: Labelled texts per shard. There are at most ``MAX_SHARDS``, which then hold more, so that the copies stay few.
SHARD_ROWS = 4096
MAX_SHARDS = 256
#: Words trained on at once, or a single longer text.
STEP_WORDS = 1 << 17
#: Copies are averaged as whole numbers of this unit, whose sums do not depend on their order.
UNIT = 2.0**-32
#: Thresholds are chosen among scores rounded to this share.
SCORE_STEPS = 10_000


@dataclass
class ToxicityModel:
    """Embeddings of both tables, filters by width, output layer, and thresholds by language."""

    tables: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    out: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.5

    def embedded(self, words: np.ndarray) -> np.ndarray:
        return np.concatenate([self.tables[t][k] for t, k in enumerate(_buckets(words))], axis=1)

    def pooled(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each text, not below 0, and the word where it begins (-1: none)."""
        n = len(bounds) - 1
        best = np.zeros((n, len(WIDTHS) * FILTERS), np.float32)
        where = np.full(best.shape, -1, np.int64)
        x = self.embedded(words)
        for k, width in enumerate(WIDTHS):
            size = len(words) - width + 1
            long = np.flatnonzero(np.diff(bounds) >= width)
            if not len(long):
                continue
            step = TABLES * SIZE
            response = self.biases[width] + sum(
                x[j:j + size] @ self.filters[width][j * step:(j + 1) * step] for j in range(width))
            # Windows that reach into the next text never win.
            crossing = (bounds[long + 1][:, None] - np.arange(1, width)).ravel()
            response[crossing[crossing < size]] = -np.inf
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            top = np.maximum.reduceat(response, bounds[long], axis=0)
            best[long, columns] = np.maximum(top, 0)
            if self.training:
                for i, a, b in zip(long, bounds[long], bounds[long + 1] - width + 1, strict=True):
                    where[i, columns] = np.where(best[i, columns] > 0, a + response[a:b].argmax(axis=0), -1)
        return best, where

    training = False

    def scores(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        best, _ = self.pooled(words, bounds)
        return 1 / (1 + np.exp(-np.clip(best @ self.out + self.intercept, -30, 30).astype(np.float64)))


def _buckets(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A word's bucket in each table, from both ends of the upper half of its hash."""
    return (words >> np.uint64(47)).astype(np.int64), (words >> np.uint64(32)).astype(np.int64) & (BUCKETS - 1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts as the upper halves of their words' hashes."""
    for batch in batches:
        for a, b, texts in texts_of(batch.column("text")):
            words, bounds = bare_words(texts)
            halves = (words >> np.uint64(32)).astype(np.uint32).view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(halves))
            yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).select(["at", "label", "lang"]).columns, lists],
                                             ["at", "label", "lang", "words"])


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the index of each text's first word, and labels."""
    lists = batch.column("words")
    words = lists.flatten().to_numpy().view(np.uint32).astype(np.uint64) << np.uint64(32)
    offsets = lists.offsets.to_numpy()
    return words, (offsets - offsets[0]).astype(np.int64), batch.column("label").to_numpy().astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", label_col: str = "toxic", epochs: int = 6,
                 shard_rows: int = SHARD_ROWS) -> ToxicityModel:
    """Train on every labelled text, whole.

    A fifth of the texts, chosen by hash, is kept from training and sets the
    thresholds. Labels other than 0 and 1, null ids and null texts are passed
    over. With one class only, or no labelled row, every text gets the share
    of label 1 that was seen, or 0. Reruns give the same model. The driver
    holds the network and counts per bucket, but no texts.
    """
    label = F.col(label_col).cast("int")
    picked = lookup(labels.where(label.isin(0, 1) & F.col(id_col).isNotNull())
                    .groupBy(F.col(id_col).alias("id")).agg(F.max(label).alias("label")), 16)
    shards = min(MAX_SHARDS, picked.count() // shard_rows + 1)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(lang_col).cast("string").alias("lang"))
            .where(F.col("text").isNotNull()).join(picked, "id")
            .select(F.xxhash64("id", "text").alias("at"), "label", "lang", "text")
            .mapInArrow(_hashed, "at long, label int, lang string, words array<int>"))
    # A saved table keeps its partitions, so each of them stays one shard.
    rows = saved(rows.repartitionById(shards, F.pmod(F.shiftright("at", 8), F.lit(shards)).cast("int"))
                 .sortWithinPartitions("at"))
    is_held = F.pmod("at", F.lit(5)) == 0
    counts = {(r.held, r.label): r.n for r in rows.groupBy(is_held.alias("held"), "label").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    share = sum(k for (_, y), k in counts.items() if y == 1) / n if n else 0.0
    rng = np.random.default_rng(3)
    model = ToxicityModel(
        np.zeros((TABLES, BUCKETS, SIZE), np.float32),
        {w: rng.normal(0, 0.3, (w * TABLES * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS},
        {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
        np.zeros(len(WIDTHS) * FILTERS, np.float32), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    if not 0 < share < 1:
        return model
    trained = rows.where(~is_held).select("label", "words")
    _start(model, trained, {y: max(1, counts.get((False, y), 0)) for y in (0, 1)}, rng)
    for epoch in range(epochs):
        _train_shards(model, trained, epoch)
    _set_thresholds(model, rows.where(is_held))
    return model


def _start(model: ToxicityModel, trained: DataFrame, total: dict[int, int], rng) -> None:
    """Begin with embeddings whose first number says how much more often label 1 has the word's bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, TABLES * BUCKETS), np.int64)
        for batch in batches:
            words, bounds, y = _arrays(batch)
            for a, b in byte_slices(np.diff(bounds).tolist(), STEP_WORDS):
                owner = np.repeat(np.arange(a, b), np.diff(bounds[a:b + 1]))
                for t, bucket in enumerate(_buckets(words[bounds[a]:bounds[b]])):
                    pairs = np.unique(owner * BUCKETS + bucket)
                    np.add.at(seen, (y[pairs // BUCKETS].astype(np.int64), pairs % BUCKETS + t * BUCKETS), 1)
        at = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0, at]), pa.array(seen[1, at])], ["place", "n0", "n1"])

    found = trained.mapInArrow(count, "place long, n0 long, n1 long").groupBy("place").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow()
    seen = np.zeros((2, TABLES * BUCKETS), np.int64)
    seen[:, found["place"].to_numpy()] = found["n0"].to_numpy(), found["n1"].to_numpy()
    odds = np.log((seen[1] + 0.5) / total[1]) - np.log((seen[0] + 0.5 * total[0] / total[1]) / total[0])
    model.tables[:] = rng.normal(0, 0.02, model.tables.shape)
    model.tables[:, :, 0] = (np.where(seen.sum(axis=0) > 2, np.clip(odds, -3, 3), 0) / 3).reshape(TABLES, BUCKETS)
    for width in WIDTHS:
        first = np.zeros((width * TABLES, SIZE), np.float32)
        first[:, 0] = 1
        model.filters[width] *= 0.3
        model.filters[width] += first.reshape(-1, 1) / width
        model.biases[width] -= 0.5


def _numbers(model: ToxicityModel) -> np.ndarray:
    """All that is trained, in rows of ``SIZE`` numbers; each embedding is one row."""
    rest = np.concatenate([*(model.filters[w].ravel() for w in WIDTHS), *(model.biases[w] for w in WIDTHS),
                           model.out, [model.intercept]])
    return np.concatenate([model.tables.reshape(-1, SIZE), np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def _set_numbers(model: ToxicityModel, numbers: np.ndarray) -> None:
    tables, rest = numbers[:TABLES * BUCKETS], numbers[TABLES * BUCKETS:].ravel()
    model.tables[:] = tables.reshape(model.tables.shape)
    for part in [*(model.filters[w] for w in WIDTHS), *(model.biases[w] for w in WIDTHS), model.out]:
        part[:] = rest[:part.size].reshape(part.shape)
        rest = rest[part.size:]
    model.intercept = float(rest[0])


def _train_shards(model: ToxicityModel, trained: DataFrame, epoch: int) -> None:
    """One epoch: each shard trains a copy, and each row of numbers becomes its mean over the copies that changed it."""
    sent = trained.sparkSession.sparkContext.broadcast(model)
    columns = [f"v{i}" for i in range(SIZE)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, squares = deepcopy(sent.value), np.random.default_rng(epoch), _no_squares(sent.value)
        for batch in batches:
            _train(own, *_arrays(batch), rng, squares)
        before, after = _numbers(sent.value), _numbers(own)
        at = np.flatnonzero((before != after).any(axis=1))
        values = np.rint(after[at] / UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(v) for v in values.T.copy())], ["place", *columns])

    means = trained.mapInArrow(train, ", ".join(f"{c} long" for c in ["place", *columns])).groupBy("place").agg(
        *(F.avg(c).alias(c) for c in columns)).toArrow()
    numbers = _numbers(model)
    numbers[means["place"].to_numpy()] = np.stack([means[c].to_numpy() for c in columns], 1) * UNIT
    _set_numbers(model, numbers)
    sent.destroy()


def _no_squares(model: ToxicityModel) -> dict:
    """Sums of squared gradients, as they are before the first step."""
    return {"out": np.ones(len(WIDTHS) * FILTERS), "intercept": 1.0, "tables": np.ones((TABLES, BUCKETS), np.float32),
            **{w: np.ones_like(f) for w, f in model.filters.items()}}


def _train(model: ToxicityModel, words, bounds, y, rng, squares: dict, rate: float = 0.05, size: int = 64) -> None:
    """Adagrad on the log loss; only the words under a filter's largest response carry a gradient back."""
    step, n_filters = TABLES * SIZE, len(WIDTHS) * FILTERS
    model.training = True
    for group in np.array_split(rng.permutation(len(y)), max(1, len(y) // size)):
        for first, end in byte_slices(np.diff(bounds)[group].tolist(), STEP_WORDS):
            chosen = group[first:end]
            lengths = np.diff(bounds)[chosen]
            own = np.r_[0, np.cumsum(lengths)]
            text = words[np.repeat(bounds[chosen] - own[:-1], lengths) + np.arange(own[-1])]
            best, where = model.pooled(text, own)
            off = 1 / (1 + np.exp(-np.clip(best @ model.out + model.intercept, -30, 30))) - y[chosen]
            back = off[:, None] * (model.out if model.out.any() else np.full(n_filters, 0.1, np.float32))
            gradient = best.T @ off / len(chosen) + 1e-4 * model.out
            squares["out"] += gradient**2 * 50
            squares["intercept"] += off.mean() ** 2 * 50
            model.out -= (rate * 10 * gradient / np.sqrt(squares["out"])).astype(np.float32)
            model.intercept -= rate * 10 * float(off.mean()) / squares["intercept"] ** 0.5
            for k, width in enumerate(WIDTHS):
                i, f = np.nonzero(where[:, k * FILTERS:(k + 1) * FILTERS] >= 0)
                if not len(i):
                    continue
                at, signal = where[i, k * FILTERS + f], back[i, k * FILTERS + f]
                seen = np.concatenate([model.embedded(text[at + j]) for j in range(width)], axis=1)
                weights = model.filters[width].T[f]
                change = np.zeros((FILTERS, width * step), np.float32)
                np.add.at(change, f, signal[:, None] * seen)
                squares[width] += (change.T / len(chosen)) ** 2 * 50
                model.filters[width] -= rate * change.T / len(chosen) / np.sqrt(squares[width])
                model.biases[width] -= (rate * np.bincount(f, signal, FILTERS) / len(chosen)).astype(np.float32)
                for j in range(width):
                    for t, bucket in enumerate(_buckets(text[at + j])):
                        part = signal[:, None] * weights[:, j * step + t * SIZE:j * step + (t + 1) * SIZE]
                        np.add.at(squares["tables"][t], bucket, (part**2).sum(axis=1))
                        np.add.at(model.tables[t], bucket, -rate * part / np.sqrt(squares["tables"][t][bucket])[:, None])
    model.training = False


def _set_thresholds(model: ToxicityModel, held: DataFrame, least: int = 20) -> None:
    """Per language the threshold with the best F1; languages with few labelled rows share one."""
    sent = held.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds, _ = _arrays(batch)
            scores = [sent.value.scores(words[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
                      for a, b in byte_slices(np.diff(bounds).tolist(), STEP_WORDS)]
            steps = np.rint(np.concatenate([np.zeros(0), *scores]) * SCORE_STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("label"), pa.array(steps)],
                                             ["lang", "label", "step"])

    # Every row counts for its language and, under null, for the common threshold.
    both = F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), "lang")))
    steps = (held.mapInArrow(score, "lang string, label int, step int").select(both.alias("lang"), "label", "step")
             .groupBy("lang", "step").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits")))
    own = Window.partitionBy("lang")
    down = own.orderBy(F.desc("step"))
    f1 = 2 * F.sum("hits").over(down) / (F.sum("n").over(down) + F.sum("hits").over(own))
    limit = (F.col("step") + F.lead("step", 1, 0).over(down)) / (2 * SCORE_STEPS)
    best = (steps.select("lang", "step", "n", "hits", f1.alias("f1"), limit.alias("limit")).groupBy("lang")
            .agg(F.max_by("limit", F.struct("f1", "step")).alias("limit"), F.sum("n").alias("n"), F.sum("hits").alias("hits"))
            .where((F.col("hits") > 0) & (F.col("lang").isNull() | (F.col("n") >= least))))
    limits = {r.lang: r.limit for r in best.collect()}
    model.default_threshold = limits.pop(None, model.default_threshold)
    model.thresholds.update(limits)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """``(id, lang, toxicity, threshold, flagged)`` for every row of ``docs``; other columns are left out.

    ``toxicity`` lies between 0 and 1 and depends on the text alone; the
    language only chooses the ``threshold`` from which a text is flagged. A
    null or empty text scores as one without words; a null or unseen language
    has the common threshold. Repeated rows are scored alike and all returned.
    An empty table gives an empty result. Long texts are scored whole.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            for a, b, texts in texts_of(batch.column(2), 1 << 20):
                s = m.scores(*bare_words(texts))
                langs = batch.column(1)[a:b]
                limit = np.array([m.thresholds.get(x, m.default_threshold) for x in langs.to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], langs, pa.array(s), pa.array(limit), pa.array(s >= limit)],
                    [id_col, "lang", "toxicity", "threshold", "flagged"])

    rows = docs.select(F.col(id_col), F.col(lang_col).cast("string").alias("lang"), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_col}` {kind}, lang string, toxicity double, threshold double, flagged boolean")
