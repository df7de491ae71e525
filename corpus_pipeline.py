"""From raw documents to packed training sequences, one written table a stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import exact_duplicates, mixing, near_duplicates, packing, quality
from llm.storage import saved


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without those that ``decisions`` does not keep, all columns as they were."""
    return docs.join(decisions.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a quality classifier, fitted on the tables' labels, rejects."""
    model = quality.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.GOOD_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space."""
    return _kept(docs, exact_duplicates.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of each group of documents linked by near-equal text."""
    return _kept(docs, near_duplicates.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give each source its share of words, by repeating or leaving out documents.

    A document that is taken several times comes in as many rows. The one in which a source's
    budget ends is cut after its last word. Documents without words or
    without an id are not taken.
    """
    taken = mixing.mix_sources(docs).where("taken > 0").dropDuplicates(["doc_id"])
    whole, part = F.floor(F.col("taken") / F.col("size")).cast("int"), F.col("taken") % F.col("size")
    none = F.array().cast("array<bigint>")
    copies = F.concat(F.array_repeat(F.lit(None).cast("bigint"), whole), F.when(part > 0, F.array(part)).otherwise(none))
    rows = docs.join(taken.select("doc_id", copies.alias("_copies")), "doc_id").select(*docs.columns, F.explode("_copies").alias("_words"))
    cut = F.when(F.col("_words").isNull(), F.col("text")).otherwise(mixing.leading_words(F.col("text"), F.col("_words")))
    rows = rows.withColumn("text", cut)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(F.col("_words").isNull(), F.col("n_chars")).otherwise(length))
    return rows.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences; ``ids`` holds each piece's tokens."""
    return packing.pack(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"], with_ids=True))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``; each starts from what the last one wrote."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
