"""Profiles of the bronze layer: amount bands, folders, batch sizes, codes and validity classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_refinery.functions.keys import (
    batch_epoch,
    folder_day,
    folder_month,
    folder_year,
    ingestion_date,
    ingestion_month,
)
from txn_refinery.functions.masks import mask_card, mask_tax_id
from txn_refinery.functions.text import digits_only, normalize_state
from txn_refinery.functions.times import epoch_micros, ntz_from_epoch_seconds, parse_event_time
from txn_refinery.functions.validity import card_class, tax_id_class
from txn_refinery.operators.summary import exact_sum

_DAY_US = 86_400 * 1_000_000


def amount_band(c) -> F.Column:
    """Band of an amount: nulo, nan, negativo, zero, 0-100, 100-500, 500-1000, 1000-5000, acima_5000."""
    return (
        F.when(c.isNull(), F.lit("nulo"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c < 0, F.lit("negativo"))
        .when(c == 0, F.lit("zero"))
        .when(c <= 100, F.lit("0-100"))
        .when(c <= 500, F.lit("100-500"))
        .when(c <= 1000, F.lit("500-1000"))
        .when(c <= 5000, F.lit("1000-5000"))
        .otherwise(F.lit("acima_5000"))
    )


def amount_histogram(df: DataFrame, amount: str = "valor") -> DataFrame:
    """Rows and unrounded sum per amount band; bands with no row are absent."""
    return df.groupBy(amount_band(F.col(amount)).alias("faixa")).agg(
        F.count(F.lit(1)).alias("linhas"), exact_sum(F.col(amount)).alias("soma")
    )


def partition_row_counts(df: DataFrame, key: str = "arquivo") -> DataFrame:
    """Batch files and rows per ``ano=/mes=/dia=`` folder, as the folder text is stored."""
    k = F.col(key)
    return df.groupBy(
        folder_year(k).alias("ano"), folder_month(k).alias("mes"), folder_day(k).alias("dia")
    ).agg(F.count_distinct(key).alias("arquivos"), F.count(F.lit(1)).alias("linhas"))


def batch_size_check(df: DataFrame, size: int = 50, key: str = "arquivo") -> DataFrame:
    """Batch files whose record count differs from the producer's fixed batch size."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("registros"))
        .where(F.col("registros") != F.lit(size))
    )


def state_code_validation(df: DataFrame, states: DataFrame, column: str = "estado") -> DataFrame:
    """Each raw state value with its normalized code, whether that is a real state, and its rows."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("linhas"))
    codes = states.select(F.col("uf").alias("_uf"), F.lit(True).alias("_known")).distinct()
    normalized = counts.withColumn("estado_normalizado", normalize_state(F.col(column)))
    return normalized.join(codes, normalized["estado_normalizado"] == codes["_uf"], "left").select(
        column,
        "estado_normalizado",
        F.coalesce(F.col("_known"), F.lit(False)).alias("valido"),
        "linhas",
    )


def tax_id_validity_report(df: DataFrame, column: str = "cliente_cpf", key: str = "arquivo") -> DataFrame:
    """Rows per ingestion month and CPF class (format and check digits)."""
    return df.groupBy(
        ingestion_month(F.col(key)).alias("mes_ingestao"), tax_id_class(F.col(column)).alias("classe")
    ).agg(F.count(F.lit(1)).alias("linhas"))


def card_number_validity_report(df: DataFrame, column: str = "cartao", key: str = "arquivo") -> DataFrame:
    """Rows per ingestion month and card class (length, separators and Luhn check)."""
    return df.groupBy(
        ingestion_month(F.col(key)).alias("mes_ingestao"), card_class(F.col(column)).alias("classe")
    ).agg(F.count(F.lit(1)).alias("linhas"))


def mask_leak_report(df: DataFrame) -> DataFrame:
    """Per masked column: non-NULL values, values the default mask left unchanged, and masked
    values still showing more digits than allowed (2 for a CPF, 4 for a card)."""
    cpf, card = F.col("cliente_cpf"), F.col("cartao")
    cpf_m, card_m = mask_tax_id(cpf), mask_card(card)

    def exposed(masked, allowed):
        return F.count_if(F.length(digits_only(masked)) > allowed)

    counts = df.agg(
        F.count(cpf).alias("c_n"),
        F.count_if(cpf_m == cpf).alias("c_u"),
        exposed(cpf_m, 2).alias("c_e"),
        F.count(card).alias("k_n"),
        F.count_if(card_m == card).alias("k_u"),
        exposed(card_m, 4).alias("k_e"),
    )
    rows = [
        F.struct(F.lit(name).alias("coluna"), F.col(f"{p}_n").alias("nao_nulos"),
                 F.col(f"{p}_u").alias("inalterados"), F.col(f"{p}_e").alias("expostos"))
        for name, p in (("cliente_cpf", "c"), ("cartao", "k"))
    ]
    return counts.select(F.inline(F.array(*rows)))


def late_records(df: DataFrame, key: str = "arquivo") -> DataFrame:
    """Records whose ingestion date is one day or more after their UTC event date."""
    evento = parse_event_time(F.col("data_evento"))
    ingest = ingestion_date(F.col(key))
    return (
        df.select(
            "id_transacao",
            key,
            evento.alias("evento_utc"),
            ingest.alias("data_ingestao"),
            F.datediff(ingest, F.to_date(evento)).alias("atraso_dias"),
        )
        .where(F.col("atraso_dias") >= 1)
    )


def ingestion_lag_by_day(df: DataFrame, key: str = "arquivo") -> DataFrame:
    """Per ingestion date: rows, rows without a usable event time, rows a day or more late, and
    the largest lag in whole seconds (ingestion time is the epoch in the batch-file name)."""
    evento = parse_event_time(F.col("data_evento"))
    arrived = ntz_from_epoch_seconds(batch_epoch(F.col(key)))
    lag_us = epoch_micros(arrived) - epoch_micros(evento)
    return (
        df.select(ingestion_date(F.col(key)).alias("data_ingestao"), evento.alias("_evento"), lag_us.alias("_lag"))
        .groupBy("data_ingestao")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(F.col("_evento").isNull()).alias("sem_evento"),
            F.count_if(F.col("_lag") >= F.lit(_DAY_US)).alias("atrasados"),
            (F.max("_lag") / F.lit(1_000_000)).cast("bigint").alias("atraso_max_segundos"),
        )
    )
