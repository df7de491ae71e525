"""Text quality classifier learned from positive examples and unlabelled text.

Only documents known to be good are trusted as labels. Everything else is unlabelled text, a
mixture of good and bad in which good documents have a known share. The model minimises the
non-negative unbiased estimate of the classification risk under that mixture.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.storage import bounded_sample
from llm.words import hash_words, text_blocks

#: Most documents of each kind, trusted and unlabelled, that a model is fitted on.
TRAINING_ROWS = 20_000
#: Score from which a document counts as good.
GOOD_SCORE = 0.7

# Kinds of bytes: lower case and non-ASCII, upper case, digit, space, line break, sentence mark, other.
_KINDS = 7
_KIND = np.full(256, 6, np.intp)
_KIND[97:123] = _KIND[128:] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[32, 9]] = 3
_KIND[10:14] = 4
_KIND[[ord(c) for c in ".,;:'\"?-"]] = 5
FEATURES = _KINDS**2 + 2


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features a text: how often each kind of byte follows each other kind, the share
    of words that repeat the word before, and the share of distinct words (both 0 without words)."""
    rows = []
    for _, data, bounds in text_blocks(texts):
        n = len(bounds) - 1
        owner = np.repeat(np.arange(n), np.diff(bounds))
        kinds = _KIND[data]
        pair = (owner[:-1] * _KINDS + kinds[:-1]) * _KINDS + kinds[1:]
        counts = np.bincount(pair[owner[:-1] == owner[1:]], minlength=n * _KINDS**2).reshape(n, -1)
        words, spans = hash_words(data, bounds)
        extra = np.zeros((n, 2))
        for i, (lo, hi) in enumerate(zip(spans[:-1], spans[1:])):
            if hi > lo:
                own = words[lo:hi]
                extra[i] = np.count_nonzero(own[1:] == own[:-1]) / len(own), len(np.unique(own)) / len(own)
        rows.append(np.hstack([np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))), extra]))
    return np.vstack(rows) if rows else np.zeros((0, FEATURES))


@dataclass
class QualityModel:
    """A logistic model over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability, 0 to 1, that each text is good; NULL is scored as the empty text."""
        margin = (text_features(texts) - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05) -> QualityModel:
    """Minimise ``prior * E_good[l(+)] + max(0, E_unlabelled[l(-)] - prior * E_good[l(-)])``.

    ``l`` is the logistic loss and ``prior`` the share of good text among the unlabelled. When the
    bracket, an estimate of the risk on bad text, turns negative the model is overfitting, and the
    step goes against its gradient instead. Without any good example every text scores near 1.
    """
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 30.0)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (good - mean) / scale, (unlabelled - mean) / scale
    p, u = np.c_[p, np.ones(len(p))], np.c_[u, np.ones(len(u))]
    w, m, v = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for t in range(1, steps + 1):
        gp, gu = p @ w, u @ w
        bad_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        sp, su = 1 / (1 + np.exp(-gp)), 1 / (1 + np.exp(-gu))
        bad_gradient = su @ u / len(u) - prior * (sp @ p / len(p))
        gradient = prior * ((sp - 1) @ p / len(p)) + bad_gradient if bad_risk >= 0 else -bad_gradient
        gradient[:-1] += 1e-4 * w[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def _features_of(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents in ``ids``, a table of at most ``TRAINING_ROWS`` rows."""

    def rows(batches):
        for batch in batches:
            found = text_features(batch.column(0)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float32()))], ["features"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    table = chosen.mapInArrow(rows, "features array<float>").toArrow()
    return np.array(table["features"].to_pylist(), float).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, may_learn: Callable[[Column], Column] | None = None) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 1 or 0).

    Labels with quality 1 name the trusted documents; of the rest only their number is used, to
    estimate the share of good text. ``may_learn`` turns the id column into a condition for the
    rows that training may touch. At most ``TRAINING_ROWS`` trusted and as many unlabelled
    documents are used, those with the smallest hashes of their ids, so that reruns agree.
    """
    allowed = may_learn or (lambda c: F.lit(True))
    known = labels.where(allowed(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    prior = known.agg(F.avg("quality")).first()[0] or 0.0

    good = _features_of(docs, bounded_sample(known.where("quality = 1").select("doc_id"), "doc_id", TRAINING_ROWS))
    others = docs.where(allowed(F.col("doc_id"))).select("doc_id")
    unlabelled = _features_of(docs, bounded_sample(others, "doc_id", TRAINING_ROWS))
    return fit(good, unlabelled, prior)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The model's score of a text column, computed a batch at a time."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4


def document_quality(spark, tables: str) -> DataFrame:
    """Score every document of ``tables`` with a model fitted on three of four folds of the labels.

    ``held_out`` marks the fold that training never saw; ``predicted`` is 1 for good text.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = train(docs, labels, lambda doc_id: _fold(doc_id) != 2)
    return docs.select(
        "doc_id", (_fold(F.col("doc_id")) == 2).alias("held_out"), quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
