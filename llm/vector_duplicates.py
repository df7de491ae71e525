"""Near-duplicate vectors, found with an inverted multi-index and confirmed by exact cosine.

The two halves of the unit vectors have a codebook each, and the pairs of codewords form a grid
of cells. Every vector lies in one cell and visits the cells nearest to it, in order of the sum of
its distances to both codewords. How many cells it visits is measured on query vectors that are
compared with all others: enough for each of them to reach the target share of its true neighbours.
Of two cells that see each other, only one sends its vectors, so every pair meets once. Equal
vectors are placed and compared as one, with their number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.components import component_labels
from llm.storage import bounded_sample, saved

#: Two vectors are linked from this cosine.
COSINE = 0.9
#: Vectors that the codebooks are fitted on, and vectors with neighbours that measure the recall.
CODEBOOK_ROWS, RECALL_QUERIES = 20_000, 1000
#: Vectors that are compared with all others, at most, to find those with neighbours.
MOST_DRAWN = 8 * RECALL_QUERIES
#: Share of its true neighbours that the cells a vector visits must hold.
TARGET_RECALL = 0.999
#: Aim for a cell's vectors. Comparing them is cheap next to sending a vector to one more cell.
CELL_ROWS = 1024
#: Most vectors that live in a cell, and most visitors, that are compared in one group.
HOME_BLOCK, VISITOR_BLOCK = 2000, 8000


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum(0, (rows**2).sum(1)[:, None] - 2 * rows @ words.T + (words**2).sum(1))


def _codebook(rows: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """``size`` centres of ``rows`` by Lloyd's algorithm."""
    words = rows[np.random.default_rng(3).choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(rows, words).argmin(1)
        for k in range(len(words)):
            if (nearest == k).any():
                words[k] = rows[nearest == k].mean(0)
    return words


@dataclass
class MultiIndex:
    """Codebooks for the two halves of unit vectors; cell numbers are ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    def nearest_cells(self, units: np.ndarray, count: int) -> np.ndarray:
        """For each vector its ``count`` nearest cells, nearest first.

        If a cell is the ``i``-th nearest in one half and the ``j``-th in the other, ``i * j``
        cells are at least as near. So only those with ``i * j <= count`` can be among the first.
        """
        half = self.first.shape[1]
        near, far = _distances(units[:, :half], self.first), _distances(units[:, half:], self.second)
        count = min(count, near.shape[1] * far.shape[1])
        near_order, far_order = near.argsort(1, kind="stable"), far.argsort(1, kind="stable")
        steps = [(i, j) for i in range(near.shape[1]) for j in range(min(far.shape[1], count // (i + 1)))]
        i, j = np.array(steps).T
        near_words, far_words = near_order[:, i], far_order[:, j]
        total = np.take_along_axis(near, near_words, 1) + np.take_along_axis(far, far_words, 1)
        chosen = total.argsort(1, kind="stable")[:, :count]
        return np.take_along_axis(near_words * far.shape[1] + far_words, chosen, 1)

    def cells_needed(self, unit: np.ndarray, homes: np.ndarray, counts: np.ndarray) -> int:
        """Nearest cells of a vector that hold ``TARGET_RECALL`` of its neighbours, ``counts`` in each of ``homes``."""
        half = self.first.shape[1]
        near, far = _distances(unit[None, :half], self.first)[0], _distances(unit[None, half:], self.second)[0]
        total = (near[:, None] + far).ravel()
        order = np.argsort(total[homes])
        last = np.searchsorted(np.cumsum(counts[order]), TARGET_RECALL * counts.sum())
        return int((total <= total[homes[order[last]]]).sum())


def fit_index(vectors: DataFrame, rows: int) -> MultiIndex:
    """Fit both codebooks on the ``CODEBOOK_ROWS`` vectors with the smallest hashes of their ids."""
    sample = bounded_sample(vectors, "vec_id", CODEBOOK_ROWS).select("embedding").toPandas()
    units = _units(sample["embedding"])
    half, words = (units.shape[1] + 1) // 2, max(1, int(np.sqrt(rows / CELL_ROWS)))
    return MultiIndex(_codebook(units[:, :half], words), _codebook(units[:, half:], words))


def _needs(vectors: DataFrame, index: MultiIndex, drawn: int) -> np.ndarray:
    """Compare ``drawn`` vectors with all; the cells that each one with neighbours needs."""
    queries = bounded_sample(vectors, "vec_id", drawn, "query").toPandas()
    ids, units = queries["vec_id"].to_numpy(), _units(queries["embedding"])
    cells = len(index.first) * len(index.second)

    def neighbours(batches):
        for batch in batches:
            for lo in range(0, len(batch), 256):
                rows = _units(batch["embedding"][lo : lo + 256])
                others = ids[:, None] != batch["vec_id"].to_numpy()[lo : lo + 256]
                q, r = np.nonzero((units @ rows.T >= COSINE) & others)
                found, counts = np.unique(q * cells + index.nearest_cells(rows, 1)[r, 0], return_counts=True)
                yield pd.DataFrame({"query": found // cells, "cell": found % cells, "n": counts})

    def needed(key, rows):
        need = index.cells_needed(units[key[0]], rows["cell"].to_numpy(), rows["n"].to_numpy())
        return pd.DataFrame({"need": [need]})

    found = vectors.mapInPandas(neighbours, "query long, cell long, n long").groupBy("query", "cell").agg(F.sum("n").alias("n"))
    return found.groupBy("query").applyInPandas(needed, "need long").toPandas()["need"].to_numpy(int)


def _needs_at_limit(vectors: DataFrame, index: MultiIndex, count: int) -> np.ndarray:
    """The cells that ``count`` vectors need to meet a made-up neighbour, in any direction, at cosine ``COSINE``."""
    units = _units(bounded_sample(vectors, "vec_id", count, "limit").toPandas()["embedding"])
    aside = np.random.default_rng(5).normal(size=units.shape)
    aside -= (aside * units).sum(1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    homes = index.nearest_cells(COSINE * units + np.sqrt(1 - COSINE**2) * aside, 1)
    return np.array([index.cells_needed(unit, home, np.ones(1)) for unit, home in zip(units, homes)])


def cells_to_visit(vectors: DataFrame, index: MultiIndex) -> int:
    """Number of nearest cells in which each measured vector has ``TARGET_RECALL`` of its neighbours.

    ``vectors`` are distinct. More are drawn until ``RECALL_QUERIES`` have neighbours. If neighbours
    are too rare for that, made-up ones that are as far away as a link allows take the missing places.
    """
    rows, drawn = vectors.count(), RECALL_QUERIES
    needs = _needs(vectors, index, drawn)
    while len(needs) < RECALL_QUERIES and drawn < min(rows, MOST_DRAWN):
        drawn = min(8 * drawn, MOST_DRAWN)
        needs = _needs(vectors, index, drawn)
    if len(needs) < RECALL_QUERIES and drawn < rows:
        needs = np.r_[needs, _needs_at_limit(vectors, index, RECALL_QUERIES - len(needs))]
    return max(min(len(index.first) * len(index.second), 8), needs.max(initial=0))


def _linked(visitors: np.ndarray, home: np.ndarray) -> np.ndarray:
    """Which visitors reach which vectors of the cell; the cosines themselves are held for a few rows at a time."""
    return np.concatenate([visitors[lo : lo + 500] @ home.T >= COSINE for lo in range(0, len(visitors), 500)])


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Compare the visitors of a block with the vectors that live there.

    Yields for every vector with a neighbour the number of vectors it links with (copies counted),
    and the smallest id that links inside the block connect it with. Vectors also visit their own
    cell; such pairs meet in both orders and count for the visitor alone.
    """
    home, visitors = rows[~rows["visits"]], rows[rows["visits"]]
    if home.empty or visitors.empty:
        return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
    h, v = home["vec_id"].to_numpy(), visitors["vec_id"].to_numpy()
    linked = _linked(_units(visitors["embedding"]), _units(home["embedding"])) & (v[:, None] != h)
    keep_v, keep_h = linked.any(1), linked.any(0)
    linked, v, h, home, visitors = linked[keep_v][:, keep_h], v[keep_v], h[keep_h], home[keep_h], visitors[keep_v]
    if not len(v):
        return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
    of_visitors = linked @ home["copies"].to_numpy(float)
    of_home = np.where(visitors["at_home"], 0, visitors["copies"]).astype(float) @ linked
    of_v, of_h = v.copy(), h.copy()
    while True:
        new_v = np.minimum(of_v, np.where(linked, of_h, np.iinfo(np.int64).max).min(1))
        new_h = np.minimum(of_h, np.where(linked, new_v[:, None], np.iinfo(np.int64).max).min(0))
        if (new_v == of_v).all() and (new_h == of_h).all():
            break
        of_v, of_h = new_v, new_h
    return pd.DataFrame({"a": np.r_[v, h], "b": np.r_[of_v, of_h], "links": np.r_[of_visitors, of_home].astype(np.int64)})


def _sends(home: Column, other: Column) -> Column:
    """Whether vectors of cell ``home`` visit ``other``: for any two cells true in one direction, and for
    every cell true with about half of the others."""
    return (other > home) != ((home + other) % 2 == 1)


def _links(distinct: DataFrame, rows: int) -> DataFrame:
    """Compare ``rows`` distinct vectors of one length; see ``_compare`` for the result. A crowded cell is cut
    into blocks on both sides."""
    index = fit_index(distinct, rows)
    visits = int(cells_to_visit(distinct, index))

    @F.pandas_udf("array<long>")
    def nearest(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(index.nearest_cells(_units(embedding), visits)))

    placed = saved(distinct.withColumn("cells", nearest("embedding")), "cells")
    own_cell = F.col("cells")[0]
    visited = F.filter("cells", lambda cell: (cell == own_cell) | _sends(own_cell, cell))
    columns = ["vec_id", "embedding", "copies"]
    visitors = placed.select(*columns, F.lit(True).alias("visits"), own_cell.alias("own_cell"), F.explode(visited).alias("cell"))
    home = placed.select(*columns, F.lit(False).alias("visits"), own_cell.alias("own_cell"), own_cell.alias("cell"))
    visitor, resident = F.col("visits").cast("int"), (~F.col("visits")).cast("int")
    sizes = (
        visitors.select("cell", "visits")
        .union(home.select("cell", "visits"))
        .groupBy("cell")
        .agg(F.ceil(F.sum(visitor) / VISITOR_BLOCK).alias("v_blocks"), F.ceil(F.sum(resident) / HOME_BLOCK).alias("h_blocks"))
        .where("h_blocks > 0")
    )
    own = F.xxhash64("vec_id")
    other_side = F.when(F.col("visits"), F.col("h_blocks")).otherwise(F.col("v_blocks"))
    blocks = visitors.union(home).join(sizes, "cell").select(
        *columns, "visits", "cell", (F.col("own_cell") == F.col("cell")).alias("at_home"),
        F.when(F.col("visits"), F.pmod(own, "v_blocks")).otherwise(F.pmod(own, "h_blocks")).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), other_side - 1)).alias("other"),
    )
    v_block = F.when(F.col("visits"), F.col("own")).otherwise(F.col("other"))
    h_block = F.when(F.col("visits"), F.col("other")).otherwise(F.col("own"))
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (
        blocks.select(*columns, "visits", "at_home", "cell", v_block.alias("v_block"), h_block.alias("h_block"))
        .repartition(tasks, "cell", "v_block", "h_block")
        .groupBy("cell", "v_block", "h_block")
        .applyInPandas(_compare, "a long, b long, links long")
    )
    return saved(compared, "compared")


def vector_duplicates(vectors: DataFrame) -> DataFrame:
    """Link the vectors (``vec_id`` unique integer, ``embedding`` array) with cosine >= ``COSINE``.

    Returns ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (smallest id
    reachable over links, itself included) and ``kept`` (true for that one). Vectors that are NULL,
    zero, or hold NULL or non-finite numbers are linked with nothing, and neither are those without an
    id. Vectors link only with others of their length; each length is searched on its own.
    Rows that repeat a vector under the same id count once and have the same result.
    """
    # Single-precision vectors travel as they are, in half the bytes.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    # Two hashes, 128 bits together, stand for a vector wherever only equality matters.
    keys = ["hash", "second_hash"]
    usable = sound & F.col("vec_id").isNotNull()
    hashes = F.xxhash64("embedding"), F.xxhash64(F.lit("second"), "embedding")
    hashed = vectors.select("*", *[F.when(usable, value).alias(name) for name, value in zip(keys, hashes)])
    alike = hashed.where("hash IS NOT NULL").select("vec_id", *keys).distinct().groupBy(keys)
    groups = saved(alike.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"), "equal_vectors")
    with_group = hashed.join(groups, keys, "left").withColumn("first_id", F.coalesce("first_id", "vec_id"))
    firsts = with_group.where("hash IS NOT NULL AND vec_id = first_id").dropDuplicates(["vec_id", *keys])
    copies = F.coalesce("copies", F.lit(1).cast("long")).alias("copies")
    distinct = saved(firsts.select("vec_id", "embedding", copies), "distinct_vectors")
    lengths = distinct.groupBy(F.size("embedding").alias("length")).count().orderBy("length").collect()
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    compared = reduce(DataFrame.union, [_links(distinct.where(F.size("embedding") == n["length"]), n["count"]) for n in lengths])
    links = compared.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    labels = component_labels(compared).withColumnRenamed("node", "first_id")
    component = F.coalesce("component", "first_id")
    return with_group.join(links, "first_id", "left").join(labels, "first_id", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_duplicates(spark, tables: str) -> DataFrame:
    """The near-duplicate groups of all vectors of ``tables``."""
    return vector_duplicates(spark.read.parquet(f"{tables}/embeddings.parquet"))
