"""The corpus queries, compared with plain Python on the small tables that hold nulls, repeated rows and repeated keys."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from capledger.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BARE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def folder(tables_root):
    return str(tables_root / "odd")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def items(folder):
    return pq.read_table(f"{folder}/benchmark.parquet").to_pylist()


def bare_words(text: str | None) -> list[str]:
    return BARE_WORD.findall((text or "").translate(LOWER))


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_shuffled_shards(spark, folder, docs):
    got = queries.shuffled_shards(spark, folder).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (d["doc_id"], len((d["text"] or "").encode()) + 8, zlib.crc32((d["text"] or "").encode())) for d in docs)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(24))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_simhash_groups(spark, folder, docs):
    def fingerprint(text: str | None) -> int:
        words = WORD.findall((text or "").translate(LOWER))
        parts = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        h = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in parts], np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((h >> np.uint64(b) & np.uint64(1)).sum()) > len(h))

    prints = np.array([fingerprint(d["text"]) for d in docs], np.uint64)
    ids = [d["doc_id"] for d in docs]
    group = np.arange(len(docs))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    while True:
        smaller = np.where(near, group, len(docs)).min(1)
        if (smaller == group).all():
            break
        group = smaller
    least = {g: min(i for i, own in zip(ids, group, strict=True) if own == g) for g in set(group.tolist())}
    want = Counter((i, f"{p:016x}", least[g]) for i, p, g in zip(ids, prints.tolist(), group.tolist(), strict=True))
    assert rows_of(queries.simhash_groups(spark, folder)) == want


def test_repeated_passages(spark, folder, docs):
    texts = [(d["text"] or "").encode() for d in docs]
    starts = [np.array([hash(t[i:i + 200]) for i in range(len(t) - 199)], np.int64) for t in texts]
    values, counts = np.unique(np.concatenate(starts), return_counts=True)
    want = Counter()
    for d, t, own in zip(docs, texts, starts, strict=True):
        edges = np.zeros(len(t) + 2, int)
        again = np.flatnonzero(counts[np.searchsorted(values, own)] > 1)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + 200, -1)
        gone = np.cumsum(edges)[:len(t)] > 0
        spans = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want[d["doc_id"], len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert rows_of(queries.repeated_passages_removed(spark, folder)) == want


def test_packed_sequences(spark, folder, docs):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    want, total = Counter(), 0
    for d in docs:
        ids = [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        for k in range(0, len(ids), 4096):
            part = np.array(ids[k:k + 4096], "<u4")
            want[d["doc_id"], k // 4096, k, len(part), zlib.crc32(part.tobytes())] += 1
    got = queries.packed_sequences(spark, folder).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(places) <= 1.02 * total / 4096 + 1


def test_mixed_sources(spark, folder, docs):
    sizes, got = Counter(), queries.mixed_sources(spark, folder).collect()
    for d in docs:
        sizes[d["source"]] += len(WORD.findall(d["text"] or ""))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [3, 1, 2] * len(sizes), strict=False))
    targets, left = {}, set(sizes)
    while left:
        share = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in left)
        full = {s for s in left if share * weights[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] if full else share * weights[s] for s in full or left}
        left -= full or left
    assert Counter((r.doc_id, r.size) for r in got) == Counter((d["doc_id"], len(WORD.findall(d["text"] or ""))) for d in docs)
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 50 for s in targets)


def test_toxicity_scores(spark, folder, docs):
    got = queries.toxicity_scores(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in got) == Counter(
        (d["doc_id"], zlib.crc32(str(d["doc_id"]).encode()) % 5 == 0) for d in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_exact_duplicates(spark, folder, docs):
    groups = defaultdict(list)
    for d in docs:
        groups[d["text"] or ""].append(d["doc_id"])
    got = queries.exact_duplicates(spark, folder).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
        (i, max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)


def test_quality_verdicts(spark, folder, docs):
    def counts(text: str | None) -> tuple:
        text = text or ""
        words, seen, lines = WORD.findall(text), Counter(), Counter()
        for i in range(len(words) - 4):
            seen[tuple(words[i:i + 5])] += 1
        repeats = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines.update(x for x in text.split("\n") if WORD.search(x))
        failed = len(words) < 10 or 100 * len(repeats) > 20 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                sum(n - 1 for n in lines.values()), len(repeats), failed)

    got = queries.quality_verdicts(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in got) == Counter((d["doc_id"], *counts(d["text"])) for d in docs)
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


def test_benchmark_overlap(spark, folder, docs, items):
    windows = defaultdict(set)
    for item in items:
        words = bare_words(item["text"])
        for k in range(max(len(words) - 10, 0) + 1 if words else 0):
            windows[tuple(words[k:k + 10])].add(str(item["item_id"]))
    want = Counter()
    for d in docs:
        words, hit, found = bare_words(d["text"]), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= own
        want[d["doc_id"], len(words), len(hit), len(found),
             hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)] += 1
    assert rows_of(queries.benchmark_overlap(spark, folder)) == want
    assert any(row[-1] for row in want)


def test_whitened_embeddings(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    fit = [(r["vec_id"], r["embedding"]) for r in table
           if r["embedding"] is not None and all(c is not None and math.isfinite(c) for c in r["embedding"])]
    x = np.floor(64 * np.array([v for _, v in fit], float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    got = queries.whitened_embeddings(spark, folder).toPandas()
    assert Counter(got.vec_id) == Counter(i for i, _ in fit for _ in range(32))
    deviation = dict(zip([i for i, _ in fit], ((n * x - total) ** 2).sum(1).tolist(), strict=True))
    assert (got.deviation == got.vec_id.map(deviation)).all() and (got.n == n).all()
    assert got.identity_error.max() < 1e-9
    for k, own in got.groupby("component"):
        expected = dict(zip([i for i, _ in fit], centred @ axes[:, k - 1] / np.sqrt(values[k - 1]), strict=True))
        expected = own.vec_id.map(expected).to_numpy()
        assert min(np.abs(own.whitened - expected).max(), np.abs(own.whitened + expected).max()) < 1e-7
        assert own.explained.to_numpy() == pytest.approx(values[k - 1] / values.sum())


def test_documents_for_benchmark(spark, folder, docs, items):
    table = [(d["doc_id"], Counter(bare_words(d["text"]))) for d in docs if bare_words(d["text"])]
    n_docs, n_terms = len(table), sum(sum(c.values()) for _, c in table)
    df = Counter(t for _, c in table for t in c)
    want = []
    for item in items:
        scores = []
        for i, c in table:
            m = 100 - 50 + (50 * sum(c.values()) * n_docs) // n_terms
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(bare_words(item["text"])) & c.keys()), i))
        want += [(item["item_id"], k, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0])[:50], 1)]
    assert sorted(map(tuple, queries.documents_for_benchmark(spark, folder).collect())) == want
