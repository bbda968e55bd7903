"""Quality rules: a hashed n-gram classifier behind a few fixed limits.

A logistic regression over hashed words and hashed character 4-grams learns
from labelled rows which texts are worth keeping. Its probability is
calibrated on rows that it was not fitted on, and texts are scored in Arrow
batches against a fixed threshold. Texts with too few words, or made mostly
of repeated word windows, are rejected before the classifier is asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capledger.llm.text_arrays import Spans, Texts, mixed, repeated, runs, sums_between, texts_of

BUCKETS = 1 << 15
#: Characters that mark up a text rather than form its words.
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
KEEP_FROM = 0.5

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_LINE_END = np.zeros(256, bool)
_LINE_END[10] = True


@dataclass
class QualityModel:
    """Weights per hashed word, then per hashed 4-gram; the intercept; slope and shift of the calibration."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float

    def probability(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (raw + self.intercept) + self.shift, -30, 30)))


def _word_buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(49)).astype(np.int64)


def _gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes that begin at each position but the last three."""
    d = data.astype(np.uint32)
    four = d[:-3] | d[1:-2] << np.uint32(8) | d[2:-1] << np.uint32(16) | d[3:] << np.uint32(24)
    return (four * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int64) + BUCKETS


def _gram_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of each text's 4-grams."""
    return texts.offsets[:-1], np.maximum(texts.offsets[1:] - 3, texts.offsets[:-1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as buckets and their shares: words sum to 1, and so do 4-grams."""
    for batch in batches:
        for a, b, texts in texts_of(batch.column("text")):
            starts, ends, bounds = runs(texts)
            words = _word_buckets(Spans(texts.data).hashes(starts, ends))
            grams = _gram_buckets(texts.data)
            buckets, shares = [], []
            for i, (g, h) in enumerate(zip(*_gram_bounds(texts), strict=True)):
                k, n = np.unique(words[bounds[i]:bounds[i + 1]], return_counts=True)
                m, c = np.unique(grams[g:h], return_counts=True)
                buckets.append(np.r_[k, m].astype(np.int32))
                shares.append(np.r_[n / max(1, n.sum()), c / max(1, c.sum())].astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label")[a:b], pa.array(buckets, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32()))], ["label", "buckets", "shares"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = 4000, max_chars: int = 50_000) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled texts of at most ``max_chars`` characters.

    The rows are those whose ids hash lowest, so reruns pick the same ones.
    Labels other than 0 and 1, null ids and null texts are passed over. With
    one class only, or no labelled row, the model gives every text the share
    of good labels it saw, or 1 without any.
    """
    label = F.col(label_col).cast("int")
    picked = (labels.where(label.isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where(F.length("text") <= max_chars).join(F.broadcast(picked), "id")
            .orderBy(F.xxhash64("id", "text")).limit(max_rows).select("label", "text")
            .mapInArrow(_features, "label int, buckets array<int>, shares array<float>").toArrow())
    y = rows["label"].to_numpy().astype(np.float64)
    if len(y) == 0 or y.min() == y.max():
        share = y.mean() if len(y) else 1.0
        return QualityModel(np.zeros(2 * BUCKETS), 0.0, 1.0, 30.0 if share >= 0.5 else -30.0)
    parts = [(r.column("buckets").offsets.to_numpy(), r.column("buckets").flatten().to_numpy(),
              r.column("shares").flatten().to_numpy()) for r in rows.to_batches(max_chunksize=128)]
    fold = np.arange(len(y)) % 4 == 0
    weights, intercept = _descend(parts, y, ~fold)
    raw = _raw_scores(parts, weights) + intercept
    slope, shift = _calibrate(raw[fold], y[fold])
    return QualityModel(weights, intercept, slope, shift)


def _raw_scores(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    """The weighted sum of every row's shares, part by part, so that only one part's products are in memory."""
    return np.concatenate([
        np.add.reduceat(np.append(shares * weights[buckets], 0), offsets[:-1] - offsets[0]) * (np.diff(offsets) > 0)
        for offsets, buckets, shares in parts])


def _descend(parts, y, mine, steps: int = 120, rate: float = 0.05, decay: float = 1e-4, scale: float = 50):
    """Full-batch Adam on the log loss over shares times ``scale``, both classes weighing the same."""
    balance = np.where(y == 1, 0.5 / max(1, (y[mine] == 1).sum()), 0.5 / max(1, (y[mine] == 0).sum())) * mine
    firsts = np.cumsum([0, *(len(offsets) - 1 for offsets, _, _ in parts)])
    w, m, v = (np.zeros(2 * BUCKETS + 1) for _ in range(3))
    for t in range(1, steps + 1):
        raw = _raw_scores(parts, w[:-1] * scale) + w[-1]
        off = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y) * balance
        gradient = np.r_[decay * w[:-1], off.sum()]
        for first, (offsets, buckets, shares) in zip(firsts[:-1], parts, strict=True):
            own = np.repeat(off[first:first + len(offsets) - 1] * scale, np.diff(offsets))
            gradient[:-1] += np.bincount(buckets, shares * own, 2 * BUCKETS)
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w[:-1] * scale, w[-1]


def _calibrate(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities, by Newton steps with smoothed targets."""
    if len(y) == 0 or y.min() == y.max():
        return 1.0, 0.0
    good, bad = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, theta = np.stack([raw, np.ones_like(raw)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (target - p))
        theta += np.clip(step, -1, 1)
    return max(float(theta[0]), 1e-3), float(theta[1])


def _counts(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts per text, the hashes of its words and the index of its first word."""
    starts, ends, bounds = runs(texts)
    spans = Spans(texts.data)
    words, n = spans.hashes(starts, ends), len(texts)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    begins_character = (texts.data & 0xC0) != 0x80
    characters = np.concatenate([[0], np.cumsum(begins_character)])
    # Windows of five words: a word counts if any window over it is found twice.
    size = max(0, len(words) - WINDOW + 1)
    key = np.zeros(size, np.uint64)
    for k in range(WINDOW):
        key = mixed(key + words[k:k + size])
    whole = owner[:size] == owner[WINDOW - 1:]
    twice = np.zeros(size, bool)
    twice[whole], _ = repeated(key[whole], owner[:size][whole])
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(twice), 1)
    np.add.at(covered, np.flatnonzero(twice) + WINDOW, -1)
    in_repeat = np.cumsum(covered)[:-1] > 0
    # Lines with a word.
    line_starts, line_ends, line_bounds = runs(texts, _LINE_END)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = np.repeat(np.arange(n), np.diff(line_bounds))
    copies = np.zeros(len(line_starts), bool)
    _, copies[has_word] = repeated(spans.hashes(line_starts, line_ends)[has_word], line_owner[has_word])
    return {
        "n_words": np.diff(bounds), "word_chars": sums_between(characters[ends] - characters[starts], bounds),
        "n_symbols": sums_between(_IS_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": sums_between(copies, line_bounds), "n_repeat_words": sums_between(in_repeat, bounds),
    }, words, bounds


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  keep_from: float = KEEP_FROM) -> DataFrame:
    """All rows and columns of ``docs`` with their counts, the probability of good quality and the verdict.

    Added columns replace columns of the same name: ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in 5-word windows found twice or more), ``base_failed``, ``quality_score``
    and ``kept``. A null text counts as empty and fails the base limits, as
    does any text of fewer than ``MIN_WORDS`` words. Repeated rows are scored
    alike and all returned. An empty table gives an empty result. Long texts
    are counted and scored whole.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    added = [*COUNTS, "base_failed", "quality_score", "kept"]
    rest = docs.select([c for c in docs.columns if c.lower() not in added])
    types = ["long"] * 5 + ["boolean", "double", "boolean"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
                       + [f"{c} {t}" for c, t in zip(added, types, strict=True)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            for a, b, texts in texts_of(batch.column(text_col)):
                counts, words, bounds = _counts(texts)
                raw = sums_between(m.weights[_word_buckets(words)], bounds) / np.maximum(1, np.diff(bounds))
                first, end = _gram_bounds(texts)
                if len(texts.data) > 3:
                    sums = np.concatenate([[0], np.cumsum(m.weights[_gram_buckets(texts.data)])])
                    end = np.minimum(end, len(sums) - 1)
                    first = np.minimum(first, end)
                    raw = raw + (sums[end] - sums[first]) / np.maximum(1, end - first)
                chance = m.probability(raw)
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
                columns = [*batch.slice(a, b - a).columns, *(pa.array(counts[c], pa.int64()) for c in COUNTS),
                           pa.array(failed), pa.array(chance), pa.array(~failed & (chance >= keep_from))]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    return rest.mapInArrow(score, schema)
