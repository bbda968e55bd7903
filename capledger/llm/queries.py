"""The corpus operators, applied to a folder of tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame over
all rows of the folder's ``documents`` table.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capledger.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    mixing,
    packing,
    pii,
    quality,
    ranking,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
    whitening,
)
from capledger.llm.common import saved, word_count
from capledger.sources.storage import work_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "quality_score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the labels of the held-out fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "threshold", "flagged")


def site_boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on more than a tenth of its documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs).select("doc_id", "source", "lines_dropped", "text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order, written as 24 shards; size, checksum and place of each as read from there.

    The shards stay in the shared checkpoint folder.
    """
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = sharding.shuffled_shards(docs, 24, buckets=sharding.bucket_count(docs, F.octet_length(text) + 8))
    folder = work_folder(spark, f"shards-{uuid.uuid4().hex}")
    sharding.write_shards(placed, folder)
    return spark.read.schema(placed.schema).parquet(folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, its sources weighing 3, 1 and 2 in turn."""
    docs = saved(_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size")))
    return mix_in_turn(docs).select("doc_id", "source", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix_in_turn(docs: DataFrame) -> DataFrame:
    """Copies of each document (``doc_id``, ``source``, ``size``) for that mix; at most two.

    Longer documents are preferred: 1000 words have about twice the chance of 30.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.when(turn == 1, 3).when(turn == 2, 1).otherwise(2))
    preferred = docs.withColumn("preference", F.log2(F.col("size") + 2))
    return mixing.pareto_mix(preferred, mixing.source_targets(sources, 1.5, 2.0), preference_col="preference")


def tokenizer_definition() -> str:
    """The definition of the tokenizer ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in as few sequences of 4096 tokens as best fit finds."""
    pieces = packing.tokenized_pieces(_table(spark, data_dir, "documents"), tokenizer_definition())
    placed = packing.packed(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: bytes = b"capledger") -> DataFrame:
    """Every document with pseudonyms for the personal data in it. Pass a secret key for real use."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymized(docs, key).select("doc_id", "text", "replaced")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of every group of equal texts.

    The documents with the lower half of the ids form the snapshot, the others the batch that comes in.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    earlier = F.coalesce(F.col("id") <= ((low or 0) + (high or 0)) // 2, F.lit(False))
    rows = saved(exact_dedup.digests(docs))
    groups = exact_dedup.add_batch(exact_dedup.snapshot(rows.where(earlier)), docs, docs, rows.where(~earlier))
    return exact_dedup.exact_duplicates(rows, saved(groups)).select(
        F.col("id").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"), "kept",
        F.col("digest").alias("text_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that also start elsewhere."""
    left = suffix_dedup.without_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.floor(F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in runs of ten words that benchmark items hold, too."""
    found = decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading 32 components of every embedding, uncorrelated and with variance one."""
    return whitening.whitened(_table(spark, data_dir, "embeddings"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranking.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
