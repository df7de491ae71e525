"""Mix the sources of a corpus to target weights, each cut at its exact word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.storage import saved

#: Most times a source may be repeated to reach its share.
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a document's random key that name its range within the source.
_RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def leading_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space as it was."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, n.cast("int")), "")


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, positive ``weight``).

    All sizes together are shared out by weight. No target exceeds ``max_epochs`` times its
    source's size; the excess goes to the others by weight, until none is above. With sources in
    order of the level at which they are full, that is one pass of running sums. The table has
    one row a source, the only thing here that one task sees whole.
    """
    full = F.col("source_size") * max_epochs
    order = Window.orderBy("full_at", "source")
    total = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    taken = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("full_at", full / F.col("weight"))
        .withColumn("level", (total - taken) / left)
        .withColumn("level", F.first(F.when(F.col("full_at") >= F.col("level"), F.col("level")), True).over(everywhere))
        .withColumn("target", F.coalesce(F.least(full.cast("double"), F.col("level") * F.col("weight")), full.cast("double")))
        .drop("full_at", "level")
    )


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add weights 1, 2, ..., ``cycle``, 1, ... to sources in code point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    return sources.withColumn("weight", ((rank - 1) % cycle + 1).cast("double"))


def mix_sources(docs: DataFrame, weigh=cyclic_weights, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Decide how many words of each document (``doc_id``, ``source``, ``text``) the mix takes.

    ``weigh`` adds a positive ``weight`` to a table of sources. Returns ``doc_id``, ``size`` (the
    document's words), ``source_size``, ``target`` and ``taken``. A source's documents stand in
    the order of a hash of their ids, so reruns agree. Whole epochs of the source come first; the
    document in which the rest of its budget ends is taken in part. NULL is a source like others.

    The running sums are distributed: the random keys are cut into ranges of equal width, each
    range is summed and sorted on its own, and starts where the sums before it end.
    """
    key = F.xxhash64("doc_id")
    sized = saved(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            word_count(F.col("text")).alias("size"),
            key.alias("key"),
            F.shiftrightunsigned(key, 64 - _RANGE_BITS).alias("range"),
        ),
        "sizes",
    )
    ranges = saved(sized.groupBy("source", "range").agg(F.sum("size").alias("words")), "ranges")
    targets = source_targets(weigh(ranges.groupBy("source").agg(F.sum("words").alias("source_size"))), max_epochs)
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.source", "r.range", "before", "source_size", "target")
    )
    within = Window.partitionBy("s.source", "s.range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", budget - epochs * F.col("source_size") - F.col("start")))
    return (
        sized.alias("s")
        .join(
            starts.alias("b"),
            F.col("s.source").eqNullSafe(F.col("b.source")) & (F.col("s.range") == F.col("b.range")),
        )
        .select("doc_id", "size", "source_size", "target", start.alias("start"))
        .select("doc_id", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))
    )


def document_mix(spark, tables: str) -> DataFrame:
    """The mix of all documents of ``tables``, sources weighing 1, 2, 3 in turn."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
