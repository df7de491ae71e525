"""Find passwords, keys and other secrets in texts.

Patterns find secrets of known forms. Character Markov models find the others: one model describes
random strings, one ordinary text, and a run of letters and digits is a secret when the first
explains it far better than the second. Both learn from the whole corpus: what the patterns find is
the sample of random strings, all the rest is the sample of ordinary text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.storage import saved
from llm.words import text_blocks

#: Kinds of findings, in the order in which those with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_SHORTEST_VALUE = 6
#: Runs that the models judge. Shorter ones say too little.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

#: Letters of the models: the characters of a run, and one for all others.
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_LETTERS = len(_ALPHABET) + 1
_LETTER = np.full(256, _LETTERS - 1)
_LETTER[np.frombuffer(_ALPHABET.encode(), np.uint8)] = np.arange(_LETTERS - 1)

#: Log-likelihood ratio from which a run is a secret. Text that follows the model of ordinary text
#: reaches a ratio of r with a probability of at most exp(-r).
LEAST_RATIO = float(np.log(1e9))


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret of a known form, by start."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= _SHORTEST_VALUE]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def other_runs(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Every run of ``_RUN`` that no known secret touches."""
    runs, at = [], 0
    last = 0  # end of the known secrets that start before the run's end
    for m in _RUN.finditer(text):
        while at < len(known) and known[at][1] < m.end():
            last = max(last, known[at][2])
            at += 1
        if last <= m.start():
            runs.append((m[0], *m.span()))
    return runs


def count_transitions(texts: DataFrame) -> np.ndarray:
    """How often each letter follows each other one in the texts of the table's only column."""

    def count(batches):
        for batch in batches:
            totals = np.zeros(_LETTERS**2, np.int64)
            for _, data, bounds in text_blocks(batch.column(0)):
                letters = _LETTER[data]
                pairs = letters[:-1] * _LETTERS + letters[1:]
                inside = np.ones(len(pairs), bool)
                edges = bounds[1:-1]
                inside[edges[(edges > 0) & (edges < data.size)] - 1] = False
                totals += np.bincount(pairs[inside], minlength=_LETTERS**2)
            cells = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals[cells])], ["cell", "count"])

    counted = texts.mapInArrow(count, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).toPandas()
    totals = np.zeros(_LETTERS**2, np.int64)
    totals[counted["cell"]] = counted["count"]
    return totals.reshape(_LETTERS, _LETTERS)


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of random strings to ordinary text for each pair of letters."""

    ratio: np.ndarray

    @classmethod
    def fit(cls, random: np.ndarray, ordinary: np.ndarray) -> RandomnessModel:
        """Fit both Markov models on transition counts of labelled samples.

        Random strings come in many alphabets, and the sample holds only some. So half of their
        model is the plain guess that any letter of a run follows with equal chance. In ordinary text,
        how common a letter is stands in for what is not known of it after a rare letter.
        """
        run = _LETTERS - 1
        random, ordinary = random[:run, :run], ordinary[:run, :run]
        seen = (random + 1 / run) / (random + 1 / run).sum(1, keepdims=True)
        common = (ordinary.sum(0) + 0.1) / (ordinary.sum(0) + 0.1).sum()
        usual = (ordinary + 5 * common) / (ordinary.sum(1, keepdims=True) + 5)
        return cls(np.log(0.5 * seen + 0.5 / run) - np.log(usual))

    def score(self, run: str) -> float:
        """Log-likelihood ratio of a string of run characters; above 0 it is likelier random."""
        letters = _LETTER[np.frombuffer(run.encode(), np.uint8)]
        return float(self.ratio[letters[:-1], letters[1:]].sum())


_SPAN = "struct<kind: string, start: int, end: int>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """All secrets in ``text`` of ``docs``: ``doc_id`` and ``secrets``, an array of kind, start and end.

    Places count code points, the end is exclusive, and findings are sorted by start, then by kind in
    the order of ``KINDS``. Findings of different kinds may overlap, but ``random`` ones touch no
    other. One row a row of ``docs``, also for repeated rows and rows without an id; NULL and empty
    texts have no secrets.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))

    def scan(batches):
        for batch in batches:
            known, runs, values = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = known_secrets(text)
                known.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                runs.append([dict(zip(("value", "start", "end"), s)) for s in other_runs(text, spans)])
                values.append([_ASSIGN.match(text, s)[1] if kind == "assign" else text[s:e] for kind, s, e in spans])
            columns = [pa.array(known, _SPANS), pa.array(runs, _RUNS), pa.array(values, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "known", "runs", "found"])

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    scanned = texts.mapInArrow(
        scan, f"doc_id {doc_id}, known array<{_SPAN}>, runs array<struct<value: string, start: int, end: int>>, found array<string>"
    )
    scanned = saved(scanned, "secrets")
    random = count_transitions(scanned.select(F.explode("found")))
    model = RandomnessModel.fit(random, np.maximum(count_transitions(texts.select("text")) - random, 0))

    @F.arrow_udf("array<boolean>")
    def is_random(runs: pa.Array) -> pa.Array:
        return pa.array([[model.score(run) >= LEAST_RATIO for run in row] for row in runs.to_pylist()], pa.list_(pa.bool_()))

    judged = F.filter(F.arrays_zip("runs", is_random(F.col("runs.value")).alias("random")), lambda r: r["random"])
    added = F.transform(judged, lambda r: F.struct(F.lit("random").alias("kind"), r["runs"]["start"].alias("start"), r["runs"]["end"].alias("end")))
    return scanned.select("doc_id", F.concat("known", added).alias("secrets")).withColumn("secrets", _by_place(F.col("secrets")))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_RUNS = pa.list_(pa.struct([("value", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _by_place(spans: Column) -> Column:
    rank = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def document_secrets(spark, tables: str) -> DataFrame:
    """Secrets of all documents of ``tables``: counts of each known kind, a digest of the known ones
    and the list of all as ``kind:start:end``."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
