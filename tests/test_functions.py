"""Column functions on hand-made values, including the odd ones."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from txn_refinery.functions import masks, times, validity
from txn_refinery.functions.keys import batch_epoch, batch_index, ingestion_date
from txn_refinery.operators import quality, summary

NAN = float("nan")
INF = float("inf")


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


@pytest.mark.parametrize(
    "value, default, strict",
    [
        ("246.813.579-01", "***.***.***-01", "***.***.***-01"),
        ("24681357901", "24681357901", "***.***.***-01"),
        ("a 246.813.579-01 b 135.792.468-02", "a ***.***.***-01 b ***.***.***-02", "***.***.***-**"),
        ("1246.813.5790", "1***.***.***0", "***.***.***-90"),
        ("", "", "***.***.***-**"),
        (None, None, None),
    ],
)
def test_tax_id_masks(spark, value, default, strict):
    row = one_column(spark, [value]).select(masks.mask_tax_id(F.col("v")), masks.mask_tax_id_strict(F.col("v"))).first()
    assert tuple(row) == (default, strict)


@pytest.mark.parametrize(
    "value, default, strict",
    [
        ("9876543210984321", "**** **** **** 4321", "**** **** **** 4321"),
        ("987654321098432", "**** **** **** 432", "**** **** **** 8432"),
        ("9876543210984321765", "**** **** **** 4321765", "**** **** **** 1765"),
        ("987654321098", "**** **** **** ", "**** **** **** 1098"),
        ("98765432109", "98765432109", "**** **** **** ****"),
        ("9876 5432 1098 4321", "9876 5432 1098 4321", "**** **** **** 4321"),
        (None, None, None),
    ],
)
def test_card_masks(spark, value, default, strict):
    row = one_column(spark, [value]).select(masks.mask_card(F.col("v")), masks.mask_card_strict(F.col("v"))).first()
    assert tuple(row) == (default, strict)


def test_amount_predicates(spark):
    values = [12.5, 0.0, -0.0, -0.01, -INF, None, NAN, INF]
    df = one_column(spark, values, "double")
    missing = {r.v for r in quality.filter_missing(df, "v").collect()}
    negative = sorted(r.v for r in quality.filter_negative(df, "v").collect())
    kept = [r.v for r in quality.keep_non_negative(df, "v").collect()]
    assert missing == {None}
    assert negative == [-INF, -0.01]
    assert len(kept) == 5 and any(math.isnan(v) for v in kept) and INF in kept
    assert len(kept) + len(negative) + len(missing) == len(values)


def test_text_missing_ignores_white_space(spark):
    df = one_column(spark, [None, "", " ", "a"])
    assert quality.filter_missing(df, "v").count() == 2


def test_negative_check_grades(spark):
    # one table with a negative amount and one without; the finding is a count, never an exception
    bad = spark.createDataFrame([("p", 7.25), ("q", -0.01), ("r", None), ("s", 0.0)], "id string, valor double")
    good = spark.createDataFrame([("p", 7.25), ("s", 0.0)], "id string, valor double")
    assert [tuple(r) for r in quality.check_negative(bad, ["valor"]).collect()] == [("valor", 1, "ERROR")]
    assert [tuple(r) for r in quality.check_negative(good, ["valor"]).collect()] == [("valor", 0, "INFO")]


def test_check_of_unknown_column_raises(spark):
    with pytest.raises(ValueError):
        quality.check_missing(one_column(spark, ["a"]), ["nope"])


def test_summary_semantics(spark):
    rows = [("a", "SP", 10.0), ("a", "SP", 10.0), (None, "SP", 5.0), ("b", None, 7.0), ("c", "RJ", 0.004), ("d", "RJ", 0.004)]
    df = spark.createDataFrame(rows, "id_transacao string, estado string, valor double")
    got = [tuple(r) for r in summary.sort_by_total(summary.sales_summary(df)).collect()]
    assert got == [("SP", 25.0, 2), (None, 7.0, 1), ("RJ", 0.01, 2)]


def test_exact_sum_is_order_free_and_rounds_half_up(spark):
    values = [0.1] * 10 + [2.675, 1.005]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    row = df.agg(summary.exact_sum(F.col("v")).alias("s"), summary.exact_sum(F.col("v"), 2).alias("r")).first()
    assert row.s == 4.68 and row.r == 4.68
    huge = spark.createDataFrame([(1e30,), (2.5,), (1e30,)], "v double").agg(summary.exact_sum(F.col("v"), 2)).first()[0]
    assert huge == 2e30
    nan = spark.createDataFrame([(1.0,), (NAN,)], "v double").agg(summary.exact_sum(F.col("v"))).first()[0]
    assert math.isnan(nan)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-05T10:00:00", dt.datetime(2024, 3, 5, 10)),
        ("2024-03-05 10:00:00.5", dt.datetime(2024, 3, 5, 10, 0, 0, 500000)),
        ("  2024-03-05T10:00:00.123456Z ", dt.datetime(2024, 3, 5, 10, 0, 0, 123456)),
        ("2024-03-05T10:00:00-03:00", dt.datetime(2024, 3, 5, 13)),
        ("2024-03-05T01:00:00+02:00", dt.datetime(2024, 3, 4, 23)),
        ("05/03/2024 10:00:00", dt.datetime(2024, 3, 5, 10)),
        ("2024-13-05T10:00:00", None),
        ("2024-02-30T10:00:00", None),
        ("2024-03-05T24:00:00", None),
        ("2024-03-05", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    assert one_column(spark, [text]).select(times.parse_event_time(F.col("v"))).first()[0] == expected


def test_batch_key_parts(spark):
    row = one_column(spark, ["raw/ano=2024/mes=03/dia=05/lote_1709632800_2.json"]).select(
        ingestion_date(F.col("v")), batch_epoch(F.col("v")), batch_index(F.col("v"))
    ).first()
    assert tuple(row) == (dt.date(2024, 3, 5), 1709632800, 2)


@pytest.mark.parametrize(
    "cpf, cls",
    [("529.982.247-25", "valido"), ("52998224725", "valido"), ("529.982.247-24", "digito_invalido"),
     ("111.111.111-11", "digito_invalido"), ("5299822472", "formato_invalido"), (" ", "ausente"), (None, "ausente")],
)
def test_tax_id_class(spark, cpf, cls):
    assert one_column(spark, [cpf]).select(validity.tax_id_class(F.col("v"))).first()[0] == cls


@pytest.mark.parametrize(
    "card, cls",
    [("4111111111111111", "valido"), ("4111 1111-1111 1111", "valido"), ("4111111111111112", "luhn_invalido"),
     ("41111111111", "formato_invalido"), ("", "ausente")],
)
def test_card_class(spark, card, cls):
    assert one_column(spark, [card]).select(validity.card_class(F.col("v"))).first()[0] == cls
