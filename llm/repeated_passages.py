"""Remove passages that repeat earlier text, by grouping all suffixes on their first bytes.

Only the first ``WINDOW_BYTES`` bytes of a suffix count; suffixes that agree on them are exactly the
repeated passages. Hashes stand for the bytes. Each pass compares longer strings than the last, and
only suffixes that others still equal go on:

1. The first digit of a suffix is the ``DIGIT_BYTES``-byte string with the smallest hash among its
   first ``WINDOW_BYTES`` bytes. Equal suffixes share it, and so do runs of neighbouring suffixes,
   which travel as one record. A digit that occurs once ends here.
   Runs with the same digit are ordered by all the text they cover, and equal runs repeat as a whole.
2. Where different runs share a digit they may still overlap. Their suffixes are dealt anew in the
   same way, by a digit of ``LONG_DIGIT_BYTES`` bytes. So a line that very many documents hold, each
   between other lines, ends here unless it is nearly as long as a window.
3. What is left is sorted suffix by suffix, by two independent hashes of the whole window, 96 bits together.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.storage import saved
from llm.words import mix, power_tables, text_blocks

#: Length from which a repeated byte string is removed.
WINDOW_BYTES = 100
DIGIT_BYTES, LONG_DIGIT_BYTES = 32, 64
#: Longest stretch of one text that is sorted at a time; positions within it take 24 bits.
_STRETCH = 1 << 23

_VALUES, _SECOND_VALUES = np.random.default_rng(5).integers(1, 2**64, (2, 256), np.uint64)
_POSITION = np.uint64((1 << 24) - 1)


class _Hashes:
    """Hashes of arbitrary substrings of a block of bytes; other random ``values`` give independent ones."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _VALUES):
        up, self._down = power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by start."""
        sums = self._sums
        return mix((sums[length:] - sums[:-length]) * self._down[: len(sums) - length] + np.uint64(length))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima of blocks of that width."""
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _runs(data: np.ndarray, bounds: np.ndarray, digit_bytes: int, wanted: np.ndarray | None = None):
    """Runs of neighbouring ``wanted`` suffixes with the same digit: text number, start, number of
    suffixes, hash of the digit and hash of all text covered. No run crosses the end of a text."""
    hashes = _Hashes(data)
    digits = hashes.of_length(digit_bytes)
    keys = (digits & ~_POSITION) | np.arange(len(digits), dtype=np.uint64)
    at = (_sliding_minimum(keys, WINDOW_BYTES - digit_bytes + 1) & _POSITION).astype(np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = owner[: len(at)] == owner[WINDOW_BYTES - 1 :]
    if wanted is not None:
        whole &= wanted[: len(at)]
    change = at[1:] != at[:-1]
    first, last = whole.copy(), whole.copy()
    first[1:] &= change | ~whole[:-1]
    last[:-1] &= change | ~whole[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    text = owner[start]
    return text, start - bounds[text], end - start + 1, digits[at[start]], hashes.of(start, end + WINDOW_BYTES)


def _stretches(texts: pa.Array):
    """Blocks of whole texts; a very long text comes in stretches that overlap by a window less a byte."""
    for row, data, bounds in text_blocks(texts):
        for begin in range(0, max(1, len(data) - WINDOW_BYTES + 1), _STRETCH):
            part = data[begin : begin + _STRETCH + WINDOW_BYTES - 1]
            if len(part) >= WINDOW_BYTES:
                yield row, begin, part, bounds if len(part) == len(data) else np.array([0, len(part)])


_ROWS = "doc_id long, start int, suffixes int, digit long, covered long, again boolean"
_ROW_NAMES = ["doc_id", "start", "suffixes", "digit", "covered", "again"]


def _rows(doc_id, start, suffixes, digit, covered) -> pa.RecordBatch:
    """One record a run; ``again`` marks those that a run before them in the same batch equals.

    Those are settled already. So however common a passage is, at most one run a batch goes on to
    the group of its digit.
    """
    order = np.lexsort((start, doc_id, covered, digit))
    equal = [values[order][1:] == values[order][:-1] for values in (digit, covered, doc_id, start)]
    same = equal[0] & equal[1] & ~(equal[2] & equal[3])  # a repeated row is no earlier text
    again = np.zeros(len(order), bool)
    again[order[1:]] = same
    columns = [doc_id, start.astype(np.int32), suffixes.astype(np.int32), digit.view(np.int64), covered.view(np.int64), again]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _ROW_NAMES)


def _first_pass(batches):
    for batch in batches:
        ids = batch.column(0).to_numpy()
        found = []
        for row, begin, data, bounds in _stretches(batch.column(1)):
            text, start, *rest = _runs(data, bounds, DIGIT_BYTES)
            found.append((ids[row + text], start + begin, *rest))
        if found:
            yield _rows(*(np.concatenate(c) for c in zip(*found)))


def _inside(runs: pa.Array, offsets: np.ndarray, size: int) -> np.ndarray:
    """Marks the suffixes of ``runs``, one list a text, in a block where the texts begin at ``offsets``."""
    start, count = (runs.flatten().field(k).to_numpy() for k in (0, 1))
    start = start + np.repeat(offsets, runs.value_lengths().to_numpy())
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.clip(start, 0, size), 1)
    np.add.at(edges, np.clip(start + count, 0, size), -1)
    return np.cumsum(edges)[:-1] > 0


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``start``, ``start + 1`` and so on of every range, one range after the other."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _second_pass(batches):
    """Runs by the longer digit, of the suffixes in ``runs`` only; each brings the text it covers."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, begin, data, bounds in _stretches(batch.column(1)):
            wanted = _inside(batch.column(2).slice(row, len(bounds) - 1), bounds[:-1] - begin, len(data))
            text, start, count, digit, covered = _runs(data, bounds, LONG_DIGIT_BYTES, wanted)
            rows = _rows(ids[row + text], start + begin, count, digit, covered)
            size = np.where(rows.column("again"), 0, count + WINDOW_BYTES - 1)
            ends = np.r_[0, np.cumsum(size)].astype(np.int32)
            cover = data[_ranges(bounds[text] + start, size)]
            cover = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(cover)])
            yield pa.RecordBatch.from_arrays([*rows.columns, cover], [*_ROW_NAMES, "cover"])


def _last_pass(batches):
    """Single suffixes of runs, each with two hashes of its window."""
    for batch in batches:
        ids, first, suffixes = (batch.column(k).to_numpy() for k in range(3))
        found = []
        for row, data, bounds in text_blocks(batch.column(3)):
            count = suffixes[row : row + len(bounds) - 1].astype(np.int64)
            at = _ranges(bounds[:-1], count)
            hashed = _Hashes(data).of(at, at + WINDOW_BYTES)
            second = _Hashes(data, _SECOND_VALUES).of(at, at + WINDOW_BYTES) >> np.uint64(32)
            own = ids[row : row + len(count)], first[row : row + len(count)].astype(np.int64)
            found.append((np.repeat(own[0], count), _ranges(own[1], count), np.ones_like(at), hashed, second))
        if found:
            yield _rows(*(np.concatenate(c) for c in zip(*found)))


def _sort_groups(rows: DataFrame) -> DataFrame:
    """Order the rows of each digit by covered text, then position, and drop digits that occur once.

    ``repeats``: an equal run stands earlier. ``overlaps``: the first of its kind, but other runs
    share its digit; only these keep their ``cover``, if there is one. Settled rows are dealt by
    their document, each as a group of its own.
    """
    cover = [F.when(F.col("overlaps"), F.col("cover")).alias("cover")] if "cover" in rows.columns else []
    rows = rows.withColumn("group", F.when(F.col("again"), F.xxhash64("doc_id", "start")).otherwise(F.col("digit")))
    group = Window.partitionBy("group", "again")
    order = group.orderBy("covered", "doc_id", "start")
    covered, doc_id, start = (F.lag(c).over(order) for c in ("covered", "doc_id", "start"))
    other = (doc_id != F.col("doc_id")) | (start != F.col("start"))  # a repeated row is no earlier text
    earlier = (covered == F.col("covered")) & other
    several = F.min("covered").over(group) != F.max("covered").over(group)
    return (
        rows.withColumn("repeats", F.col("again") | F.coalesce(earlier, F.lit(False)))
        .withColumn("overlaps", several & ~F.col("repeats"))
        .where("repeats OR overlaps")
        .select("doc_id", "start", "suffixes", "repeats", *cover)
    )


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "suffixes")).alias("runs"))


def repeated_suffixes(docs: DataFrame) -> DataFrame:
    """All suffixes whose first ``WINDOW_BYTES`` bytes also start earlier, as runs of neighbours.

    Earlier means in a document with a smaller ``doc_id`` (a unique integer), or before it in the
    same ``text``. Returns ``doc_id`` and ``runs``, an array of (start, suffixes).
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = saved(_sort_groups(texts.mapInArrow(_first_pass, _ROWS)), "runs")
    partly = texts.join(_by_document(runs.where("NOT repeats")), "doc_id").select("doc_id", "text", "runs")
    fewer = saved(_sort_groups(partly.mapInArrow(_second_pass, f"{_ROWS}, cover binary")), "fewer_runs")
    open_runs = fewer.where("NOT repeats").select("doc_id", "start", "suffixes", "cover")
    single = saved(_sort_groups(open_runs.mapInArrow(_last_pass, _ROWS)), "suffixes")
    return _by_document(runs.union(fewer.drop("cover")).union(single).where("repeats"))


def _cut(batches):
    """Cut the covered bytes out of each text."""
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = np.frombuffer(text.cast(pa.binary()).as_py() or b"", np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if runs.is_valid:
                start, count = (runs.values.field(k).to_numpy() for k in (0, 1))
                np.add.at(edges, start, 1)
                np.add.at(edges, start + count - 1 + WINDOW_BYTES, -1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
            rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in spans.tolist()], data[~gone].tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _CUT)], schema=_CUT)


_CUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("kept", pa.binary()),
    ]
)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of ``WINDOW_BYTES`` bytes that also starts earlier.

    Strings are judged on the input, not on what is left, and never cross documents; NULL counts as
    empty. A row without an id stays whole and counts for no other; rows that repeat a document get
    its result. Returns ``doc_id``, ``n_bytes``, ``removed`` (spans of bytes, in order) and ``kept``
    (the remaining bytes; a cut may fall inside a character).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (
        texts.join(repeated_suffixes(docs), "doc_id", "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
    )


def document_repeated_passages(spark, tables: str) -> DataFrame:
    """What the removal of repeated passages leaves of each document of ``tables``."""
    cut = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
