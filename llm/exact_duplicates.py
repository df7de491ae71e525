"""Exact duplicates by progressive refinement: length, then a hash of the start, then a full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.storage import saved

#: Characters of the normalised text that the second key covers.
PREFIX_CHARS = 200


def normalised(text: Column) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def _digest(text: Column) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """Group documents (``doc_id`` unique integer, ``text``) that are equal but for white space.

    NULL counts as the empty text. Returns ``doc_id``, ``keep_id`` (of the group's longest
    original text, then smallest id), ``group_size``, ``kept`` and ``text_sha256``. Rows without an id
    are groups of their own; rows that repeat a document count, and get its result.

    One scan takes each text's normalised length and the hash of its start. Only documents that
    share both with another go on to a hash of their full text, so ``text_sha256`` is NULL for the
    others unless ``digest_all`` asks for it; it is then taken in that first scan.
    """
    text = F.col("text")
    start = F.substring(normalised(text), 1, PREFIX_CHARS)
    profile = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.char_length(text.cast("string")), F.lit(0)).alias("chars"),
        F.char_length(normalised(text)).alias("length"),
        F.xxhash64(start).alias("start"),
        *([_digest(text).alias("text_sha256")] if digest_all else []),
    )
    profile = saved(profile, "profile")
    named = profile.where("doc_id IS NOT NULL")
    shared = named.groupBy("length", "start").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    shared = saved(shared, "shared")  # so that the join can split a key of very many copies
    contested = named.join(shared, ["length", "start"])
    if not digest_all:
        contested = saved(contested, "contested")
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(contested.select("doc_id"), "doc_id", "left_semi")
        digests = texts.select("doc_id", _digest(text).alias("text_sha256")).dropDuplicates(["doc_id"])
        contested = contested.join(digests, "doc_id")
    contested = saved(contested, "hashed")
    groups = (
        contested.groupBy("text_sha256")
        .agg(F.max(F.struct("chars", (-F.col("doc_id")).alias("id"))).alias("best"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    groups = saved(groups, "groups")
    copies = contested.join(groups, "text_sha256").select("doc_id", (-F.col("best.id")).alias("keep_id"), "group_size")
    copies = copies.dropDuplicates(["doc_id"])
    digest = F.col("text_sha256")
    if not digest_all:
        profile = profile.join(contested.select("doc_id", "text_sha256").dropDuplicates(["doc_id"]), "doc_id", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return profile.join(copies, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        digest,
    )


def document_exact_duplicates(spark, tables: str) -> DataFrame:
    """The groups of equal documents of ``tables``, with every document's digest."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), digest_all=True)
