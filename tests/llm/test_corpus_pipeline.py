"""Every stage of the corpus pipeline on rows made up for hard cases: nulls, repeats, no rows, clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, `Kept` string, n_words string, "
          "Lines_Dropped string, component string, copies string, `Offset` string")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [f"menu\n{' '.join(rng.choices(words, k=rng.randint(15, 90)))}" for _ in range(60)]
    texts += [texts[0], None, "", " ".join(rng.choices(words, k=20_000))]
    out = [(i, t, "en", f"s{i % 2}", len(t or ""), "mine", *"abcde") for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[7], *[None] * 9)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    return scratch


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stages_return_the_columns_they_were_given(spark, docs, folder, name):
    got = STAGES[name](spark, docs, folder)
    assert got.columns == docs.columns
    assert {r.Kept for r in got.collect()} <= {"mine", None}
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0


def test_boilerplate_goes_and_lengths_follow(spark, docs, rows, folder):
    got = STAGES["line dedup"](spark, docs, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_chars is None or r.n_chars == len(r.text or "")
        assert r.source is None or not (r.text or "").startswith("menu")


def test_one_near_duplicate_stays(spark, docs, rows, folder):
    left = Counter(r.text or "" for r in STAGES["near duplicates"](spark, docs, folder).collect())
    assert left == Counter({r[1] or "" for r in rows})


def test_packing_places_every_document(spark, docs, rows, folder):
    got = STAGES["packing"](spark, docs, folder).where("piece = 0").collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert STAGES["packing"](spark, docs.limit(0), folder).count() == 0
