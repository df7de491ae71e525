"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts the class of the next token from the classes before it. The most frequent words
are classes of their own; the others are classed by their last letters, and within a class a word
has its share of the training counts. Both steps are normalised, so the score of a text is the log
probability of its tokens: its words in order, then one end mark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.storage import saved
from llm.words import find_words, hash_spans, text_blocks

#: Classes for single frequent words (the first is the end mark) and for endings of other words.
FREQUENT, ENDINGS = 192, 64
CLASSES = FREQUENT + ENDINGS
#: Tokens of context (the tables of totals are made for two), and numbers in the vector of a class.
CONTEXT, WIDTH = 2, 16
#: Words whose counts go to every task (12 bytes each); the counts of all others are joined.
LISTED_WORDS = 1 << 17
#: Tokens and noise samples in a training step.
STEP_TOKENS, NOISE = 4096, 32
#: A task with few tokens repeats its first batch until it has seen ``LEAST_TOKENS``, but so many times at most.
LEAST_TOKENS, MOST_PASSES = 1 << 20, 64

END = np.uint64(0)
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


@dataclass
class Tokens:
    """Token stream of a block of texts; every text ends with the end mark."""

    words: np.ndarray
    endings: np.ndarray
    text: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray) -> Tokens:
        starts, ends, spans = find_words(data, bounds)
        final = ends - 1
        for _ in range(2):  # punctuation after the word
            final -= ~_LETTER[data[final]] & (final > starts)
        pair = (data[final] | 32).astype(np.int64) * 37 + (data[np.maximum(final - 1, starts)] | 32)
        at = spans[1:]
        counts = np.diff(spans) + 1
        begin = np.cumsum(counts) - counts
        return cls(
            np.insert(hash_spans(data, starts, ends), at, END),
            np.insert(pair % ENDINGS, at, 0),
            np.repeat(np.arange(len(counts)), counts),
            np.arange(counts.sum()) - np.repeat(begin, counts),
        )

    def contexts(self, classes: np.ndarray) -> np.ndarray:
        """Classes of the ``CONTEXT`` tokens before each token, nearest first; end marks before a text."""
        rows = np.zeros((CONTEXT, len(classes)), np.int64)
        for k in range(1, CONTEXT + 1):
            rows[k - 1, k:] = np.where(self.position[k:] >= k, classes[:-k], 0)
        return rows


class LogBilinearModel:
    """Class vectors, one mixing matrix for each place in the context, and class biases."""

    def __init__(self, class_counts: np.ndarray):
        self.noise = (class_counts + 1) / (class_counts + 1).sum()
        random = np.random.default_rng(17)
        self.vectors = random.normal(0, 0.3, (CLASSES, WIDTH)).astype(np.float32)
        self.mixing = np.stack([np.eye(WIDTH, dtype=np.float32) * 0.1] * CONTEXT)
        self.bias = np.log(self.noise).astype(np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.mixing, self.bias]

    def load(self, numbers: np.ndarray) -> None:
        for own in self.parameters:
            own[...] = numbers[: own.size].reshape(own.shape)
            numbers = numbers[own.size :]

    def _predicted(self, contexts: np.ndarray) -> np.ndarray:
        """The vector that each context predicts for the next class."""
        tables = self.vectors @ self.mixing
        return sum(table[row] for table, row in zip(tables, contexts))

    def log_probabilities(self) -> list[np.ndarray]:
        """Tables from which the natural log probability of any class after any context is a sum.

        One table a place in the context, (class there, next class), the last with the biases in it;
        then, for every context, minus the log of its total over all next classes.
        """
        *far, near = self.vectors @ self.mixing @ self.vectors.T
        near = near + self.bias
        totals = np.empty((CLASSES, CLASSES))
        for first in range(CLASSES):
            scores = far[0][first] + near
            most = scores.max(1, keepdims=True)
            totals[first] = most[:, 0] + np.log(np.exp(scores - most).sum(1))
        return [*far, near, -totals]

    def train(self, contexts: np.ndarray, classes: np.ndarray, random: np.random.Generator, memory: list[np.ndarray]) -> None:
        """One pass of noise-contrastive steps: tell each class from ``NOISE`` samples of the class counts.

        ``memory`` holds the sums of squared gradients, which scale the steps (AdaGrad).
        """
        offset = np.log(NOISE * self.noise).astype(np.float32)
        for lo in range(0, len(classes), STEP_TOKENS):
            seen, right = contexts[:, lo : lo + STEP_TOKENS], classes[lo : lo + STEP_TOKENS]
            wrong = random.choice(CLASSES, NOISE, p=self.noise)
            predicted = self._predicted(seen)
            of_right = (predicted * self.vectors[right]).sum(1) + (self.bias - offset)[right]
            of_wrong = predicted @ self.vectors[wrong].T + (self.bias - offset)[wrong]
            miss = -1 / (1 + np.exp(np.clip(of_right, -30, 30)))
            hit = 1 / (1 + np.exp(-np.clip(of_wrong, -30, 30)))
            back = miss[:, None] * self.vectors[right] + hit @ self.vectors[wrong]

            vectors = _sum_by_class(right, miss[:, None] * predicted)
            np.add.at(vectors, wrong, hit.T @ predicted)
            bias = np.bincount(right, miss, CLASSES)
            np.add.at(bias, wrong, hit.sum(0))
            mixing = np.empty_like(self.mixing)
            for k, row in enumerate(seen):
                by_class = _sum_by_class(row, back)
                mixing[k] = self.vectors.T @ by_class
                vectors += by_class @ self.mixing[k].T
            for own, gradient, squares in zip(self.parameters, (vectors, mixing, bias), memory):
                gradient = gradient / len(right)
                squares += gradient**2
                own -= (0.1 * gradient / np.sqrt(squares + 1e-8)).astype(np.float32)


def _sum_by_class(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    cells = classes[:, None] * WIDTH + np.arange(WIDTH)
    return np.bincount(cells.ravel(), rows.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH)


@dataclass
class Vocabulary:
    """The most frequent training words by hash, with counts, and totals for every class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_counts: np.ndarray
    class_room: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Class and training count of each token; count -1 for words that are not listed."""
        at = np.minimum(np.searchsorted(self.words, tokens.words), len(self.words) - 1)
        listed = self.words[at] == tokens.words
        own = np.where(listed, self.classes[at], -1)
        return np.where(own >= 0, own, FREQUENT + tokens.endings), np.where(listed, self.counts[at], -1)


def count_words(texts: DataFrame) -> DataFrame:
    """Training counts of every token of ``text``: ``word`` (its hash), ``ending`` and ``count``."""

    def count(batches):
        for batch in batches:
            tokens = [Tokens.of(data, bounds) for _, data, bounds in text_blocks(batch.column(0))]
            if tokens:
                words, first, n = np.unique(np.concatenate([t.words for t in tokens]), return_index=True, return_counts=True)
                endings = np.concatenate([t.endings for t in tokens])[first]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (words.view(np.int64), endings, n)], ["word", "ending", "count"])

    counted = texts.select("text").mapInArrow(count, "word long, ending long, count long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("count").alias("count"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """List the end mark and all words above a count that at most ``LISTED_WORDS`` words reach."""
    level = F.floor(F.log2("count") * 16)
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).toPandas().sort_values("level", ascending=False)
    within = sizes["level"][sizes["words"].cumsum() < LISTED_WORDS]
    least = int(within.min()) if len(within) else int(sizes["level"].max()) + 1
    top = counts.where((level >= least) | (F.col("word") == int(END))).toPandas()
    top = top.assign(other=top["word"] != int(END)).sort_values(["other", "count", "word"], ascending=[True, False, True], ignore_index=True)
    totals = counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[FREQUENT + totals["ending"]], kinds[FREQUENT + totals["ending"]] = totals["tokens"], totals["words"]
    own = top[:FREQUENT]
    tokens[: len(own)] = own["count"]
    np.subtract.at(tokens, FREQUENT + own["ending"].to_numpy(int), own["count"].to_numpy(float))
    np.subtract.at(kinds, FREQUENT + own["ending"].to_numpy(int), 1)
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    classes = np.where(np.arange(len(top)) < FREQUENT, np.arange(len(top)), -1)
    return Vocabulary(words[order], top["count"].to_numpy(np.int64)[order], classes[order], tokens, tokens + kinds + 1)


def _train(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinearModel:
    """Every task trains a copy of the model on all its texts; the result is their weighted mean."""

    def fit(batches):
        model, random, seen = LogBilinearModel(vocabulary.class_counts), np.random.default_rng(23), 0
        memory = [np.zeros_like(own) for own in model.parameters]
        for batch in batches:
            blocks = []
            for _, data, bounds in text_blocks(batch.column(0)):
                tokens = Tokens.of(data, bounds)
                classes, _ = vocabulary.look_up(tokens)
                blocks.append((tokens.contexts(classes).astype(np.int16), classes.astype(np.int16)))
            size = sum(len(classes) for _, classes in blocks)
            for _ in range(min(MOST_PASSES, -(-LEAST_TOKENS // size)) if size and not seen else 1):
                for contexts, classes in blocks:
                    model.train(contexts.astype(np.int64), classes.astype(np.int64), random, memory)
            seen += size
        if seen:
            numbers = np.concatenate([own.ravel() for own in model.parameters]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(numbers))), pa.array(numbers), pa.array(np.full(len(numbers), float(seen)))],
                ["place", "number", "tokens"],
            )

    copies = texts.select("text").mapInArrow(fit, "place long, number double, tokens double")
    mean = copies.groupBy("place").agg((F.sum(F.col("number") * F.col("tokens")) / F.sum("tokens")).alias("number"))
    model = LogBilinearModel(vocabulary.class_counts)
    model.load(mean.orderBy("place").toPandas()["number"].to_numpy())
    return model


_SCORES = "row long, doc_id long, n_tokens long, n_known long, counts double, score double, others array<long>"


def score_texts(docs: DataFrame, may_learn: Callable[[Column], Column]) -> DataFrame:
    """Log10 probability of every document (``doc_id`` integer, ``text``), NULL being empty.

    The model learns from all documents for which ``may_learn`` of the id column holds. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in the training text),
    ``train_tokens``, ``base_score`` (from smoothed word counts alone) and ``score``. Without any
    training text all tokens are unknown and ``score`` equals ``base_score``. Repeated rows count each time
    and have equal scores; rows without an id are scored and never learned from.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lessons = docs.where(may_learn(F.col("doc_id")))
    counts = saved(count_words(lessons), "word_counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    room = float(np.log10(tokens + kinds + 1))
    if not tokens:
        n = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + F.lit(1).cast("long")
        zero = F.lit(0).cast("long")
        return docs.select("doc_id", n.alias("n_tokens"), zero.alias("n_known"), zero.alias("train_tokens"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    vocabulary = _vocabulary(counts)
    model = _train(lessons, vocabulary)
    class_room = np.log10(vocabulary.class_room)
    first, second, total = model.log_probabilities()

    def score(batches):
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(2)):
                tokens, texts = Tokens.of(data, bounds), len(bounds) - 1
                classes, count = vocabulary.look_up(tokens)
                one, two = tokens.contexts(classes)
                logs = (first[one, classes] + second[two, classes] + total[one, two]) / np.log(10)
                share = np.log10(np.maximum(count, 0) + 1.0)
                shared_class = classes >= FREQUENT
                logs[shared_class] += share[shared_class] - class_room[classes[shared_class]]
                open_words = np.flatnonzero(count < 0)
                cuts = np.searchsorted(tokens.text[open_words], np.arange(texts + 1)).astype(np.int32)
                columns = [
                    batch.column(0).slice(row, texts),
                    batch.column(1).slice(row, texts),
                    pa.array(np.bincount(tokens.text, minlength=texts)),
                    pa.array(np.bincount(tokens.text, count > 0, texts).astype(np.int64)),
                    pa.array(np.bincount(tokens.text, share, texts)),
                    pa.array(np.bincount(tokens.text, logs, texts)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens.words[open_words].view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "counts", "score", "others"])

    scored = saved(docs.mapInArrow(score, _SCORES), "scores")
    others = (
        scored.select("row", F.explode("others").alias("word"))
        .join(counts.select("word", "count"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1.0)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + more - F.col("n_tokens") * room).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_language_scores(spark, tables: str) -> DataFrame:
    """Scores of all documents of ``tables``; one of seven folds by id is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    scores = score_texts(spark.read.parquet(f"{tables}/documents.parquet"), lambda doc_id: F.crc32(doc_id.cast("string")) % 7 != 2)
    return scores.select("doc_id", (fold == 2).alias("held_out"), *scores.columns[1:])
