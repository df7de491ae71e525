"""Reproducible synthetic bronze columns.

Every value is a pure function of ``(seed, row_id, field)`` through ``xxhash64``, so the same
seed gives the same rows on any cluster size or partitioning, and generation is one
``spark.range`` scan with no shuffle and no Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from txn_refinery.functions.times import epoch_micros

_MASK63 = 0x7FFFFFFFFFFFFFFF

# Syllables that name people and places; invented, Portuguese-sounding.
FIRST_SYLLABLES = ["Ma", "Jo", "Lu", "Ana", "Be", "Ca", "Da", "Fe", "Gu", "He", "Ra", "Tâ", "Sé", "Ví", "Le", "Pau"]
MIDDLE_SYLLABLES = ["ri", "lo", "ne", "ta", "ci", "me", "ço", "va", "ré", "li", "sa", "nó", "du", "ga", "ti", "bel"]
NAME_ENDINGS = ["a", "o", "ana", "ino", "ete", "ares", "eira", "inho", "ão", "ês", "ice", "ucia"]
PLACE_PREFIXES = ["São", "Santa", "Vila", "Porto", "Campo", "Nova", "Serra", "Barra", "Lagoa", "Santo"]
PLACE_SUFFIXES = ["", " do Sul", " do Norte", " da Serra", " dos Campos", " de Minas"]


def draw(seed: int, row_id: Column, name: str) -> Column:
    """A non-negative 63-bit integer drawn from ``(seed, row_id, name)``."""
    return F.xxhash64(F.lit(seed), row_id, F.lit(name)).bitwiseAND(F.lit(_MASK63))


def pick(options, seed: int, row_id: Column, name: str) -> Column:
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (F.pmod(draw(seed, row_id, name), F.lit(len(options))) + 1).cast("int"))


def amount(seed: int, row_id: Column) -> Column:
    """Whole cents from 10.00 to 5000.00, uniform."""
    cents = F.lit(1000) + F.pmod(draw(seed, row_id, "valor"), F.lit(499_001))
    return (cents / F.lit(100)).cast("double")


def uuid4(seed: int, row_id: Column) -> Column:
    """Lower-case UUID version 4 text. The last 12 hex digits are a bijection of ``row_id``, so ids
    are distinct for up to 2**48 rows."""
    a = F.lpad(F.lower(F.hex(draw(seed, row_id, "uuid-a"))), 16, "0")
    b = F.lpad(F.lower(F.hex(draw(seed, row_id, "uuid-b"))), 16, "0")
    salt = F.xxhash64(F.lit(seed), F.lit("uuid-node")).bitwiseAND(F.lit(0xFFFFFFFFFFFF))
    node = F.lpad(F.lower(F.hex(row_id.bitwiseXOR(salt))), 12, "0")
    variant = F.substring(F.lit("89ab"), (F.pmod(draw(seed, row_id, "uuid-v"), F.lit(4)) + 1).cast("int"), 1)
    return F.concat_ws(
        "-",
        F.substring(a, 1, 8),
        F.substring(a, 9, 4),
        F.concat(F.lit("4"), F.substring(a, 13, 3)),
        F.concat(variant, F.substring(b, 1, 3)),
        node,
    )


def _word(seed: int, row_id: Column, name: str) -> Column:
    return F.concat(
        pick(FIRST_SYLLABLES, seed, row_id, name + "-1"),
        pick(MIDDLE_SYLLABLES, seed, row_id, name + "-2"),
        pick(NAME_ENDINGS, seed, row_id, name + "-3"),
    )


def person_name(seed: int, row_id: Column) -> Column:
    """Two to four words."""
    words = F.pmod(draw(seed, row_id, "nome-n"), F.lit(3)) + 2
    parts = [_word(seed, row_id, f"nome-{i}") for i in range(4)]
    return F.array_join(F.slice(F.array(*parts), 1, words.cast("int")), " ")


def city(seed: int, row_id: Column) -> Column:
    return F.concat(
        pick(PLACE_PREFIXES, seed, row_id, "cidade-p"),
        F.lit(" "),
        _word(seed, row_id, "cidade"),
        pick(PLACE_SUFFIXES, seed, row_id, "cidade-s"),
    )


def _digits(seed: int, row_id: Column, name: str, count: int) -> list[Column]:
    return [F.pmod(draw(seed, row_id, f"{name}-{i}"), F.lit(10)) for i in range(count)]


def cpf(seed: int, row_id: Column) -> Column:
    """``ddd.ddd.ddd-dd`` with both CPF check digits valid."""
    d = _digits(seed, row_id, "cpf", 9)

    def check(ds):
        rem = sum(x * (len(ds) + 1 - i) for i, x in enumerate(ds)) % 11
        return F.when(rem < 2, F.lit(0)).otherwise(11 - rem)

    c1 = check(d)
    c2 = check(d + [c1])
    t = [x.cast("string") for x in d + [c1, c2]]
    return F.concat(*t[0:3], F.lit("."), *t[3:6], F.lit("."), *t[6:9], F.lit("-"), *t[9:11])


def card(seed: int, row_id: Column) -> Column:
    """16 digits whose last one is the Luhn check digit of the first 15."""
    d = _digits(seed, row_id, "cartao", 15)
    d[0] = F.lit(9)  # a leading 9 keeps every generated card out of real issuer ranges
    total = None
    for i, x in enumerate(reversed(d)):
        term = x if i % 2 else F.when(x * 2 > 9, x * 2 - 9).otherwise(x * 2)
        total = term if total is None else total + term
    check = F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10))
    return F.concat(*[x.cast("string") for x in d + [check]])


def event_text(seed: int, row_id: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` uniform in ``[start, end)`` on the local clock."""
    lo = F.lit(start.replace(tzinfo=None)).cast("timestamp_ntz")
    hi = F.lit(end.replace(tzinfo=None)).cast("timestamp_ntz")
    span = epoch_micros(hi) - epoch_micros(lo)
    ts = F.timestamp_add("MICROSECOND", F.pmod(draw(seed, row_id, "evento"), span), lo)
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
