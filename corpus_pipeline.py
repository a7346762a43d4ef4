"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, sf_dir), where docs are the documents the stage
before has kept and sf_dir holds the source tables. Its result is written as
Parquet and read again as the next stage's documents. All but the last return
the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm import byte_repeats, packing, quality, simhash
from pricelab.llm.texts import read_corpus
from pricelab.session import tables_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = quality.fit(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.filter(quality.score(F.col("text"), weights, spark) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of SimHash near-duplicates."""
    copies = simhash.near_duplicates(docs).filter("doc_id > component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the strings of 50 bytes and more that an earlier document has too.

    A character that a cut has split goes as a whole. Documents stay, even
    those of which nothing is left.
    """
    spans = byte_repeats.repeated_spans(docs)
    rows = docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == F.col("id"), "left")
    text = F.col("doc.text")
    cut = F.when(F.col("spans").isNull(), text).otherwise(byte_repeats.cut_text(text, "spans"))
    return (rows.select(cut.alias("text"), *(F.col("doc")[c].alias(c) for c in docs.columns if c != "text"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = f"{tables_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
