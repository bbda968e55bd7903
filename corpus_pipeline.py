"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``
and returns a DataFrame, which is written as Parquet and read again as the
next one's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capledger.llm import line_dedup, packing, quality, simhash
from capledger.llm.common import saved, word_count
from capledger.llm.queries import mix_in_turn, tokenizer_definition
from capledger.sources.storage import work_folder


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbers for column names, which no operator's own columns can clash with, and the number of each."""
    names = {c: f"__{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows, names = _numbered(docs)
    return quality.score_quality(rows, model, names["text"]).where("kept").select(rows.columns).toDF(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the lines that their source repeats."""
    rows, names = _numbered(docs)
    size = names["n_chars"]
    length = F.when(F.col("lines_dropped") > 0, F.length(names["text"])).otherwise(F.col(size))
    return (line_dedup.drop_boilerplate(rows, names["source"], names["text"])
            .withColumn(size, length.cast(rows.schema[size].dataType)).select(rows.columns).toDF(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them; a document taken twice is there twice."""
    sizes = saved(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "source", word_count("text").alias("size")))
    copies = mix_in_turn(sizes).where("copies > 0").groupBy(F.col("doc_id").alias("__id")).agg(
        F.max("copies").alias("__copies"))
    return (docs.join(saved(copies), F.xxhash64("doc_id", "text") == F.col("__id"))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096 tokens, with the token ids."""
    pieces = packing.tokenized_pieces(docs, tokenizer_definition())
    return packing.packed(saved(pieces))


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; the result of each is kept in the shared checkpoint folder."""
    folder = work_folder(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
