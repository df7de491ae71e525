"""Near-duplicate documents, found by min-max hashing of word shingles and confirmed exactly.

Each hash function over a document's shingles yields two signature values, the smallest and the
largest hash, so half the hash evaluations of plain MinHash give a signature of the same length.
Documents that agree on a whole band of the signature are candidates. Every link between two
documents is then decided on their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.components import component_labels
from llm.storage import saved
from llm.words import hash_words, mix, text_blocks

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Two documents are linked from this similarity (intersection over union), in percent.
SIMILARITY = 75
#: Bands and signature values in a band. Of pairs at 75 % similarity, one in 50,000 shares no band.
BANDS, BAND_VALUES = 40, 5
#: Documents of one bucket that are compared in one task; larger buckets are cut into blocks.
BLOCK = 500

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**31, BANDS * BAND_VALUES // 2, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, BANDS * BAND_VALUES // 2, np.uint32)[:, None]
_STEP = np.uint64(0xFF51AFD7ED558CCD)


def _chain(hashes: list[np.ndarray]) -> np.ndarray:
    """Combine arrays of hashes, in order, into one."""
    total = np.full_like(hashes[0], len(hashes))
    for h in hashes:
        total = total * _STEP + h
    return mix(total)


def shingle_sets(texts: pa.Array):
    """The set of hashed shingles of each text, as a sorted array.

    A text with fewer words than a shingle has one element, its whole word sequence; a text
    without words, or NULL, has none.
    """
    for _, data, bounds in text_blocks(texts):
        words, spans = hash_words(data, bounds)
        n = len(words) - SHINGLE_WORDS + 1
        shingles = _chain([words[k : k + n] for k in range(SHINGLE_WORDS)]) if n > 0 else words[:0]
        for lo, hi in zip(spans[:-1], spans[1:]):
            if hi - lo >= SHINGLE_WORDS:
                yield np.unique(shingles[lo : hi - SHINGLE_WORDS + 1])
            else:
                yield _chain([words[i : i + 1] for i in range(lo, hi)]) if hi > lo else words[:0]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key a band of the min-max signature of a non-empty shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(_FACTORS), 2**32 - 1, np.uint32), np.zeros(len(_FACTORS), np.uint32)
    for start in range(0, len(short), 2048):
        hashed = _FACTORS * short[start : start + 2048]
        hashed += _OFFSETS
        np.minimum(low, hashed.min(1), out=low)
        np.maximum(high, hashed.max(1), out=high)
    values = np.concatenate([low, high]).astype(np.uint64).reshape(BANDS, BAND_VALUES)
    return _chain([np.arange(BANDS, dtype=np.uint64), *values.T])


#: Columns that name a shingle set: its size and two independent sums over its shingles.
_SET = ["n_shingles", "set_id", "set_id_2"]


def _set_sum(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum(dtype=np.uint64).view(np.int64))


def _signatures(batches):
    for batch in batches:
        sizes, sets, seconds, bands = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            sets.append(_set_sum(shingles * _STEP) if len(shingles) else None)
            seconds.append(_set_sum(shingles ^ _STEP) if len(shingles) else None)
            bands.append(band_keys(shingles).view(np.int64) if len(shingles) else None)
        numbers = [pa.array(c, pa.int64()) for c in (sizes, sets, seconds)]
        columns = [batch.column(0), *numbers, pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_SET, "bands"])


def _sets(batches):
    for batch in batches:
        sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc_id", "shingles"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return pairs.join(right, "b").join(left, "a").where(both * 100 >= union * SIMILARITY).select("a", "b")


def _links_between_components(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the documents of one block of a bucket across components, on their full sets.

    Looks up, for each document outside the largest component, how many of its shingles every
    other document has. Yields at most one link per document and component it reaches.
    """
    rows = rows.drop_duplicates("doc_id").reset_index(drop=True)
    component = rows["component"].to_numpy()
    sizes = rows["shingles"].map(len).to_numpy()
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, code = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
    mark = np.zeros(code.max() + 1, np.int64)
    largest = rows["component"].mode()[0]
    found = []
    for i in np.flatnonzero(component != largest):
        own = code[starts[i] : starts[i] + sizes[i]]
        mark[own] = 1
        both = np.add.reduceat(mark[code], starts)
        mark[own] = 0
        close = (both * 100 >= (sizes + sizes[i] - both) * SIMILARITY) & (component != component[i])
        reached = np.flatnonzero(close)
        for j in reached[np.unique(component[reached], return_index=True)[1]]:
            found.append((rows["doc_id"][i], rows["doc_id"][j]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _remaining_links(buckets: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join components which ``links`` leaves apart although they share a bucket.

    Only buckets with documents of several components are looked at. A bucket of more than
    ``BLOCK`` documents is dealt into blocks, and each pair of blocks is one group of its own.
    Buckets with the same documents are compared once.
    """
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labels = component_labels(links)
    rows = (
        buckets.join(labels, F.col("doc_id") == F.col("node"), "left")
        .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    mixed = (
        rows.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"),
            F.min("component").alias("lo"),
            F.max("component").alias("hi"),
        )
        .where("lo < hi")
        .dropDuplicates(["n", "members"])
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    return (
        rows.join(mixed, "bucket")
        .select("bucket", "doc_id", "component", F.explode(cells).alias("cell"))
        .join(sets, "doc_id")
        .repartition(tasks, "bucket", "cell")
        .groupBy("bucket", "cell")
        .applyInPandas(_links_between_components, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents (``doc_id`` unique integer, ``text``) that are linked by similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links,
    itself included) and ``kept`` (true for that one). Documents without words or without an id are
    linked with nothing; rows that repeat a document get its result. Documents with equal shingle sets are one class, of which one member is compared.
    Within a bucket all are first compared with its smallest member; buckets that still hold
    several components are then compared in full.
    """
    signed = saved(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_signatures, "doc_id long, n_shingles long, set_id long, set_id_2 long, bands array<long>"),
        "signatures",
    )
    classes = signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy(*_SET).agg(F.min("doc_id").alias("first"))
    classes = saved(classes, "classes")  # so that the join below can split a class of very many copies
    members = saved(
        signed.select("doc_id", *_SET).join(classes, _SET, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("first")),
        "members",
    )
    firsts = classes.select(F.col("first").alias("doc_id"))
    keys = signed.select("doc_id", "bands").join(firsts, "doc_id").select("doc_id", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    shared = saved(shared.select("bucket", "a"), "shared_buckets")
    buckets = saved(keys.join(shared, "bucket"), "buckets")

    wanted = buckets.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted, "doc_id", "left_semi")
    sets = saved(texts.mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingles")

    pairs = buckets.select("a", F.col("doc_id").alias("b")).where("a < b").distinct()
    links = saved(_linked(pairs, sets), "links")
    links = links.union(_remaining_links(buckets.select("bucket", "doc_id"), links, sets))
    labels = component_labels(links)
    component = F.coalesce("component", "first")
    return members.join(labels, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def document_near_duplicates(spark, tables: str) -> DataFrame:
    """The near-duplicate groups of all documents of ``tables``."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
