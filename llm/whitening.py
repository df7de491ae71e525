"""Whiten embedding vectors: project them on their main directions, each scaled to unit variance.

The directions are eigenvectors of the covariance matrix, found by spectrum slicing. Factorising the
matrix less a shift as L D L' tells how many eigenvalues lie above the shift, so halving an interval
isolates each of the largest ones. Rayleigh quotient iteration then finds it to full precision, and
the counts at both ends of its interval prove which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import saved

#: Components that are kept, the largest first.
COMPONENTS = 16
#: Numbers are rounded down to a multiple of 1/GRID and counted from -OFFSET, so that sums are exact.
GRID, OFFSET = 64, 1_000_000
#: Numbers whose multiple is larger can't be summed exactly; no real embedding holds any.
LARGEST = 2.0**40


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``.

    By Sylvester's law it is the number of positive pivots of ``matrix - shift * I``. Pivots are
    chosen by the rule of Bunch and Kaufman; one of two rows holds one positive eigenvalue.
    """
    a = matrix - shift * np.eye(len(matrix))
    limit, above = (1 + np.sqrt(17)) / 8, 0
    while len(a):
        column = np.abs(a[1:, 0])
        largest = column.max(initial=0.0)
        if not largest:
            above, a = above + (a[0, 0] > 0), a[1:, 1:]
            continue
        size, pivot = 1, 0
        if abs(a[0, 0]) < limit * largest:
            row = 1 + int(column.argmax())
            beside = np.abs(np.delete(a[row], row)).max()
            if abs(a[0, 0]) * beside < limit * largest**2:
                size, pivot = (1, row) if abs(a[row, row]) >= limit * beside else (2, row)
        to = size - 1
        if pivot != to:
            a[[to, pivot]] = a[[pivot, to]]
            a[:, [to, pivot]] = a[:, [pivot, to]]
        above += size == 2 or a[0, 0] > 0
        below = a[size:, :size]
        a = a[size:, size:] - below @ np.linalg.solve(a[:size, :size], below.T)
    return int(above)


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept at right angles to the rows of ``found``."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))  # a new start for each, or equal eigenvalues clash
    value = shift
    for step in range(50):
        tiny = np.finfo(float).eps * scale
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + tiny) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        if step:  # the first step turns a random start towards the shift
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 8 * np.sqrt(len(matrix)) * tiny:
                break
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Stops early at directions without variance, where nothing could be scaled.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(1).max(initial=0.0)) * (1 + 1e-9)
    least = size * np.finfo(float).eps * top * 8
    values, vectors = [], np.zeros((0, size))
    if not top:
        return np.array(values), vectors
    above = {top: 0, least: eigenvalues_above(matrix, least)}
    for number in range(1, min(count, above[least]) + 1):
        while True:
            low = max(shift for shift, n in above.items() if n >= number)
            high = min(shift for shift, n in above.items() if n < number)
            middle, narrow = (low + high) / 2, high - low <= least
            if narrow or above[low] - above[high] == 1:
                value, vector = _refine(matrix, middle, vectors, top)
                slack = least if narrow else 0.0  # eigenvalues closer than that can't be told apart
                if low - slack < value <= high + slack:
                    break
                if narrow:
                    raise ArithmeticError(f"no eigenvector found for eigenvalue {number} near {middle}")
            above[middle] = eigenvalues_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass
class Whitening:
    """Centre and main directions of the distinct vectors of one length."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def transform(self, rows: np.ndarray) -> np.ndarray:
        """Whitened grid vectors, one column a component."""
        mean = self.sums // self.n
        centred = (rows - mean) - (self.sums - mean * self.n) / self.n
        return centred @ self.vectors.T / np.sqrt(self.values)

    def deviation(self, rows: np.ndarray) -> list[int]:
        """Exact sum over the places of ``(n * x - sum)`` squared, for each grid vector."""
        mean = self.sums // self.n
        small, rest = rows - mean, self.sums - mean * self.n  # n * x - sum = n * small - rest
        # three exact sums of small numbers, put together without a limit on size
        squares, mixed, fixed = self._dot(small, small), self._dot(small, rest), int(np.dot(rest.astype(object), rest))
        return [self.n**2 * s - 2 * self.n * m + fixed for s, m in zip(squares, mixed)]

    @staticmethod
    def _dot(a: np.ndarray, b: np.ndarray) -> list[int]:
        if a.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 2**62:
            a = a.astype(object)
        return [int(x) for x in (a * b).sum(1)]


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of all vectors of each length in a column of lists."""
    sizes = np.asarray(vectors.value_lengths())
    numbers, owner = np.asarray(vectors.flatten()), np.repeat(sizes, sizes)
    for size in np.unique(sizes):
        yield np.flatnonzero(sizes == size), numbers[owner == size].reshape(-1, size)


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector as whole numbers ``floor(GRID * c) + OFFSET``.

    Leaves out vectors that are NULL or empty, or hold NULL, non-finite or absurdly large numbers.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST / GRID)) & (F.size(vector) > 0)
    x = F.transform(vector, lambda c: F.floor(c * GRID).cast("long") + F.lit(OFFSET).cast("long"))
    return vectors.where(sound).select("vec_id", F.when(sound, x).alias("x"))


def _sum_cells(rows: DataFrame, cells, kind: str) -> DataFrame:
    """Sum up the numbers that ``cells`` makes of every matrix of vectors of one length."""

    def partial(batches):
        for batch in batches:
            for _, matrix in _by_length(batch.column(0)):
                numbers = cells(matrix)
                length = np.full(len(numbers), matrix.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(np.arange(len(numbers))), pa.array(numbers)], ["length", "cell", "number"])

    summed = rows.select("x").mapInArrow(partial, f"length long, cell long, number {kind}")
    return summed.groupBy("length", "cell").agg(F.sum("number").alias("number"))


def fit(distinct: DataFrame, count: int = COMPONENTS) -> dict[int, Whitening]:
    """Fit one whitening for each length of vector, on distinct grid vectors ``x``.

    The driver receives a few numbers for each place of a vector and component, never a vector.
    """
    moments = _sum_cells(distinct, lambda m: np.r_[len(m), m.sum(0)], "long").toPandas()
    totals = {int(k): g.sort_values("cell")["number"].to_numpy(np.int64) for k, g in moments.groupby("length")}
    means = {length: t[1:] / t[0] for length, t in totals.items()}

    def products(matrix):
        centred = matrix - means[matrix.shape[1]]
        return (centred.T @ centred).ravel()

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        length = int(rows["length"].iloc[0])
        matrix = rows.sort_values("cell")["number"].to_numpy().reshape(length, length) / totals[length][0]
        values, vectors = leading_components((matrix + matrix.T) / 2, count)
        return pd.DataFrame({"length": [length], "trace": [np.trace(matrix)], "values": [values], "vectors": [vectors.ravel()]})

    solved = _sum_cells(distinct, products, "double").groupBy("length").applyInPandas(
        solve, "length long, trace double, values array<double>, vectors array<double>"
    )
    models = {}
    for row in solved.collect():
        n, *sums = totals[row["length"]].tolist()
        vectors = np.array(row["vectors"], float).reshape(-1, row["length"])
        models[row["length"]] = Whitening(n, np.array(sums, np.int64), np.array(row["values"], float), vectors, row["trace"])
    return models


def identity_errors(distinct: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, at most, for each length."""

    def products(matrix):
        white = models[matrix.shape[1]].transform(matrix)
        white = np.c_[np.ones(len(white)), white]  # the first row of products holds the sums
        return (white.T @ white).ravel()

    errors = {}
    for length, cells in _sum_cells(distinct, products, "double").toPandas().groupby("length"):
        size = len(models[length].values) + 1
        second = cells.sort_values("cell")["number"].to_numpy().reshape(size, size) / models[length].n
        covariance = second[1:, 1:] - np.outer(second[0, 1:], second[0, 1:])
        errors[int(length)] = float(np.abs(covariance - np.eye(size - 1)).max(initial=0.0))
    return errors


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whiten ``embedding`` of ``vectors``, with every distinct vector counted once in the fit.

    Returns ``vec_id``, ``deviation`` (exact, see ``Whitening.deviation``), ``whitened`` and
    ``explained`` (one number a component), ``n`` and ``identity_error``. Unsound vectors (see
    ``grid_vectors``) are left out. Repeated rows and rows without an id all come back. Vectors of
    different lengths are whitened apart. There are fewer components than ``count`` where the vectors
    vary in fewer directions, and none for a single one.
    """
    rows = grid_vectors(vectors)
    distinct = saved(rows.select("x").distinct(), "grid_vectors")
    models = fit(distinct, count)
    errors = identity_errors(distinct, models)
    vec_id = rows.schema["vec_id"].dataType.simpleString()

    def project(batches):
        for batch in batches:
            for at, matrix in _by_length(batch.column(1)):
                model = models[matrix.shape[1]]
                explained = model.values / model.trace if model.trace else model.values
                columns = [
                    batch.column(0).take(pa.array(at)),
                    pa.array(model.deviation(matrix), pa.decimal128(38, 0)),
                    pa.array(list(model.transform(matrix)), pa.list_(pa.float64())),
                    pa.array([explained] * len(at), pa.list_(pa.float64())),
                    pa.array(np.full(len(at), model.n)),
                    pa.array(np.full(len(at), errors[matrix.shape[1]])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened", "explained", "n", "identity_error"])

    return rows.mapInArrow(
        project, f"vec_id {vec_id}, deviation decimal(38,0), whitened array<double>, explained array<double>, n long, identity_error double"
    )


def embedding_whitening(spark, tables: str) -> DataFrame:
    """All vectors of ``tables``, whitened, one row a vector and component.

    ``deviation`` is NULL where it exceeds a long.
    """
    white = whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
    each = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("of.whitened"), F.col("of.explained"), "identity_error",
    )
