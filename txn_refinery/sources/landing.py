"""Validated reading of landed batch files.

A landed file is a row ``(caminho, modificado_em, conteudo)``: the listing of the bronze root
with each file's body, as ``storage.folder_as_files`` reads it from a folder or as a landing
table stores it. ``parse_files`` turns every data file into items, one per record, line or
unreadable body, in one pass and with no schema inference:

* A body whose first non-blank character is ``[`` is one JSON array, on one line or many. If it
  does not parse as a whole it is one rejected item (``unidade = 'arquivo'``).
* Any other body is JSON Lines. A non-blank line that does not parse is rejected as
  ``'linha'``; blank lines are skipped.
* An array element or line that parses is a record when it is an object whose ``valor`` is a
  finite number, NaN or null, whose ``parcelas`` is a whole number or null and whose other fields are
  text or null. Spark writes NaN and infinities as quoted text; files that this library landed are read
  with ``own_files``, which takes that text as an amount. Otherwise it is rejected as ``'registro'``. Text that has no UTF-8 form, such as
  half of a surrogate pair, is no text; a body or line nested too deeply does not parse.

Rejected items keep their exact raw text, so quarantined text is always a substring of the
body. Splitting a body at exact byte offsets is the one step Spark's JSON functions cannot do,
so it runs as a small Python function inside ``mapInArrow``; files are spread over tasks and
everything downstream is Spark. A task passes items on a few at a time, so its memory does not grow with
the number of files.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_refinery.functions.keys import is_data_file
from txn_refinery.schema import BRONZE_FIELDS, RECORD_FIELDS

# Ship this module's parsing functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT = tuple(f for f in BRONZE_FIELDS if f != "valor")
_JSON_SPACE = " \t\n\r"

_ITEM_SCHEMA = (
    "caminho string, modificado_us bigint, posicao bigint, unidade string, valido boolean, texto string, "
    "campos array<string>, "
    + ", ".join(f"{f} string" for f in _TEXT)
    + ", valor_txt string, parcelas bigint"
)
_ITEM_TYPES = [
    pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.list_(pa.string()),
    *[pa.string()] * len(_TEXT), pa.string(), pa.int64(),
]


def _amount_text(v) -> str | None:
    if v is None:
        return None
    if math.isnan(v):
        return "NaN"
    return repr(float(v))


def _has_utf8(text: str) -> bool:
    try:
        text.encode()
    except UnicodeEncodeError:
        return False
    return True


#: How Spark's JSON writer spells amounts that JSON has no number for.
_WRITTEN_AMOUNTS = ("NaN", "Infinity", "-Infinity")


def _record(value, own_files: bool = False):
    """The record's fields when ``value`` follows the record rule, else None."""
    if not isinstance(value, dict):
        return None
    valor = value.get("valor")
    written = valor if own_files and valor in _WRITTEN_AMOUNTS else None
    if written:
        valor = None
    if valor is not None:
        if isinstance(valor, bool) or not isinstance(valor, (int, float)):
            return None
        try:
            valor = float(valor)
        except OverflowError:
            return None
        if math.isinf(valor):
            return None
    parcelas = value.get("parcelas")
    if parcelas is not None:
        if isinstance(parcelas, float) and parcelas.is_integer():
            parcelas = int(parcelas)
        if isinstance(parcelas, bool) or not isinstance(parcelas, int) or abs(parcelas) >= 2**63:
            return None
    texts = []
    for name in _TEXT:
        x = value.get(name)
        if x is not None and not (isinstance(x, str) and _has_utf8(x)):
            return None
        texts.append(x)
    return (*texts, written or _amount_text(valor), parcelas)


def _whole_number(digits: str) -> int | float:
    """A JSON integer; one too long for any field becomes a float, so that it costs only its own record."""
    return int(digits) if len(digits) < 400 else float(digits)


def _skip_space(body: str, i: int) -> int:
    n = len(body)
    while i < n and body[i] in _JSON_SPACE:
        i += 1
    return i


def _array_elements(body: str, start: int, decoder: json.JSONDecoder):
    """``[(offset, end, value), ...]`` of a JSON array starting at ``start``; None if it does not parse."""
    n = len(body)
    out = []
    i = _skip_space(body, start + 1)
    if i < n and body[i] == "]":
        return out if not body[i + 1 :].strip(_JSON_SPACE) else None
    while True:
        try:
            value, end = decoder.raw_decode(body, i)
        except (ValueError, RecursionError):
            return None
        out.append((i, end, value))
        i = _skip_space(body, end)
        if i >= n:
            return None
        if body[i] == ",":
            i = _skip_space(body, i + 1)
            continue
        if body[i] == "]":
            break
        return None
    return out if not body[i + 1 :].strip(_JSON_SPACE) else None


def _keys(value):
    return [k.encode(errors="replace").decode() for k in value] if isinstance(value, dict) else None


def record_lines(body: str) -> list[str] | None:
    """The body's items as JSON Lines, one a line, each as it was written; None if the body is an array
    that does not parse. Line breaks inside an array's element are white space and become spaces."""
    lead = len(body) - len(body.lstrip())
    if body[lead : lead + 1] != "[":
        return [line for line in body.split("\n") if line.strip()]
    elements = _array_elements(body, lead, json.JSONDecoder(parse_int=_whole_number))
    return None if elements is None else [re.sub(r"[\r\n]+", " ", body[lo:hi]) for lo, hi, _ in elements]


def split_body(body: str, own_files: bool = False):
    """Yield ``(offset, unit, ok, raw_text, keys, fields)`` for every item of one file body."""
    decoder = json.JSONDecoder(parse_int=_whole_number)
    lead = len(body) - len(body.lstrip())
    if body[lead : lead + 1] == "[":
        elements = _array_elements(body, lead, decoder)
        if elements is None:
            yield 0, "arquivo", False, body, None, None
            return
        for offset, end, value in elements:
            fields = _record(value, own_files)
            raw = None if fields else body[offset:end]
            yield offset, "registro", fields is not None, raw, _keys(value), fields
        return
    offset = 0
    for line in body.split("\n"):
        start, offset = offset, offset + len(line) + 1
        if not line.strip():
            continue
        try:
            value = decoder.decode(line)
        except (ValueError, RecursionError):
            yield start, "linha", False, line, None, None
            continue
        fields = _record(value, own_files)
        yield start, "registro", fields is not None, (None if fields else line), _keys(value), fields


#: Rows that a task holds before it passes them on.
_ROWS_AT_ONCE = 1000


def _in_batches(rows: Iterator[tuple], schema: str, types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a few rows each, made while ``rows`` is read."""
    names = [column.split(" ")[0] for column in schema.split(", ")]
    while held := list(islice(rows, _ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*held), types)], names)


def _file_lines(batch: pa.RecordBatch) -> Iterator[tuple]:
    for key, body in zip(*batch.columns):
        lines = record_lines(body.as_py())
        for line in [None] if lines is None else lines:
            yield key.as_py(), line


def files_as_lines(files: DataFrame) -> DataFrame:
    """Every record of the files as it was written, one a row: ``caminho``, ``linha``. An array that does
    not parse gives one row without a line."""
    schema = "caminho string, linha string"

    def lines(batches):
        for batch in batches:
            yield from _in_batches(_file_lines(batch), schema, [pa.string()] * 2)

    return files.select("caminho", "conteudo").mapInArrow(lines, schema)


_EMPTY = (None,) * (len(_TEXT) + 2)


def _file_items(batch: pa.RecordBatch, own_files: bool) -> Iterator[tuple]:
    for key, stamp, body in zip(*batch.columns):
        if body.is_valid:
            place = key.as_py(), stamp.as_py()
            for *item, fields in split_body(body.as_py(), own_files):
                yield *place, *item, *(fields or _EMPTY)


def _split_batches(batches: Iterator[pa.RecordBatch], own_files: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _in_batches(_file_items(batch, own_files), _ITEM_SCHEMA, _ITEM_TYPES)


#: Keys listed more than once that are sent to every task, at most: about 10 MB of text.
BROADCAST_KEYS = 100_000


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per key: a listing that names a key twice holds identical rows.

    Repeated keys are looked up first, which reads no file bodies. Then only the bodies of those files are
    shuffled, unless there are more than ``BROADCAST_KEYS`` of them.
    """
    repeated = files.groupBy("caminho").count().where("count > 1").select("caminho")
    found = repeated.limit(BROADCAST_KEYS + 1).count()
    if found == 0:
        return files
    if found > BROADCAST_KEYS:
        return files.dropDuplicates(["caminho"])
    keys = F.broadcast(repeated)
    single = files.join(keys, "caminho", "left_anti")
    return single.unionByName(files.join(keys, "caminho", "left_semi").dropDuplicates(["caminho"]))


def parse_files(files: DataFrame, own_files: bool = False) -> DataFrame:
    """Every item of every data file (keys ending ``.json``); see the module docstring.

    Columns: ``caminho``, ``modificado_em``, ``posicao`` (character offset of the item in the
    body), ``unidade``, ``valido``, ``texto`` (raw text of rejected items), ``campos`` (field
    names of an item that parsed as an object), the eight bronze fields and ``parcelas``.
    """
    data = files.where(is_data_file(F.col("caminho"))).select(
        "caminho", F.unix_micros("modificado_em").alias("modificado_us"), "conteudo"
    )
    items = data.mapInArrow(partial(_split_batches, own_files=own_files), _ITEM_SCHEMA)
    return items.select(
        "caminho",
        F.timestamp_micros("modificado_us").alias("modificado_em"),
        "posicao",
        "unidade",
        "valido",
        "texto",
        "campos",
        *[F.col("valor_txt").cast("double").alias("valor") if f == "valor" else F.col(f) for f in RECORD_FIELDS],
    )


def good_records(items: DataFrame) -> DataFrame:
    """Records that pass the record rule: the nine record fields and ``arquivo`` (the file key)."""
    return items.where("valido").select(*RECORD_FIELDS, F.col("caminho").alias("arquivo"))


def rejected_items(items: DataFrame) -> DataFrame:
    """Rejected items with their file and exact raw text: ``arquivo``, ``unidade``, ``texto``."""
    return items.where(~F.col("valido")).select(F.col("caminho").alias("arquivo"), "unidade", "texto")


def body_shape(body) -> F.Column:
    """'vazio' for an empty or blank body, 'array' when it starts with '[', else 'linhas'."""
    trimmed = F.regexp_replace(body, r"^\s+|\s+$", "")
    return (
        F.when(F.length(trimmed) == 0, F.lit("vazio"))
        .when(trimmed.startswith("["), F.lit("array"))
        .otherwise(F.lit("linhas"))
    )


def file_audit(files: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Per listed file: key, time, whether it holds data, its shape and good and rejected items."""
    files = files.dropDuplicates(["caminho"])
    if items is None:
        items = parse_files(files)
    counts = items.groupBy("caminho").agg(
        F.count_if("valido").alias("registros_bons"),
        F.count_if(~F.col("valido")).alias("registros_ruins"),
    )
    listing = files.select(
        "caminho",
        "modificado_em",
        is_data_file(F.col("caminho")).alias("dado"),
        F.when(is_data_file(F.col("caminho")), body_shape(F.col("conteudo"))).alias("formato"),
    )
    return listing.join(counts, "caminho", "left").select(
        F.col("caminho").alias("arquivo"),
        "modificado_em",
        "dado",
        "formato",
        F.coalesce("registros_bons", F.lit(0)).cast("bigint").alias("registros_bons"),
        F.coalesce("registros_ruins", F.lit(0)).cast("bigint").alias("registros_ruins"),
    )


def latest_file_records(files: DataFrame) -> DataFrame:
    """Good records of the newest data file only (greatest time, then greatest key)."""
    data = files.where(is_data_file(F.col("caminho")))
    newest = data.select(F.max_by("caminho", F.struct("modificado_em", "caminho")).alias("caminho"))
    chosen = data.join(F.broadcast(newest), "caminho", "left_semi")
    return good_records(parse_files(distinct_files(chosen)))

