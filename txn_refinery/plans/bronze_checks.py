"""Checks and profiles of the landed bronze records (``transacoes_brutas``).

Each function takes ``(spark, tables)`` and returns a DataFrame; ``tables`` is the folder that
holds the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_refinery.functions import masks, times
from txn_refinery.operators import dedup, profiling, quality, summary
from txn_refinery.operators.masking import apply_masks as apply_mask_rules
from txn_refinery.plans.lake import stamp
from txn_refinery.schema import BRONZE_FIELDS, RECORD_FIELDS
from txn_refinery.sources.tables import bronze_records, states

#: Columns of a bronze record checked for missing values by default.
CHECKED_FIELDS = BRONZE_FIELDS


def filter_missing(spark: SparkSession, tables: str, column: str = "cliente_nome") -> DataFrame:
    """Records whose column is NULL or '' (text only); white space alone is not missing."""
    return quality.filter_missing(bronze_records(spark, tables), column)


def filter_negative(spark: SparkSession, tables: str, column: str = "valor") -> DataFrame:
    """Records whose amount is below zero."""
    return quality.filter_negative(bronze_records(spark, tables), column)


def gate_non_negative(spark: SparkSession, tables: str, column: str = "valor") -> DataFrame:
    """Records that pass the silver gate: amount zero or more (NULL dropped, NaN kept)."""
    return quality.keep_non_negative(bronze_records(spark, tables), column)


def check_missing(spark: SparkSession, tables: str, columns=CHECKED_FIELDS) -> DataFrame:
    return quality.check_missing(bronze_records(spark, tables), list(columns))


def check_negative(spark: SparkSession, tables: str, columns=("valor", "parcelas")) -> DataFrame:
    return quality.check_negative(bronze_records(spark, tables), list(columns))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Missing checks on all nine record fields and negative checks on the numbers, one pass."""
    return quality.quality_report(bronze_records(spark, tables), RECORD_FIELDS, ("valor", "parcelas"))


def silver_rejections_by_reason(spark: SparkSession, tables: str) -> DataFrame:
    return quality.rejections_by_reason(bronze_records(spark, tables))


def amount_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.amount_histogram(bronze_records(spark, tables))


def partition_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.partition_row_counts(bronze_records(spark, tables))


def batch_size_check(spark: SparkSession, tables: str, size: int = 50) -> DataFrame:
    return profiling.batch_size_check(bronze_records(spark, tables), size)


def state_code_validation(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.state_code_validation(bronze_records(spark, tables), states(spark, tables))


def tax_id_validity_report(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.tax_id_validity_report(bronze_records(spark, tables))


def card_number_validity_report(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.card_number_validity_report(bronze_records(spark, tables))


def mask_leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """Leaks of the default masks over the rows that reach silver."""
    return profiling.mask_leak_report(quality.keep_non_negative(bronze_records(spark, tables)))


def mask_tax_id(spark: SparkSession, tables: str) -> DataFrame:
    c = F.col("cliente_cpf")
    return bronze_records(spark, tables).select(c, masks.mask_tax_id(c).alias("cpf_mascarado"))


def mask_card(spark: SparkSession, tables: str) -> DataFrame:
    c = F.col("cartao")
    return bronze_records(spark, tables).select(c, masks.mask_card(c).alias("cartao_tokenizado"))


def mask_tax_id_strict(spark: SparkSession, tables: str) -> DataFrame:
    c = F.col("cliente_cpf")
    return bronze_records(spark, tables).select(c, masks.mask_tax_id_strict(c).alias("cpf_mascarado"))


def mask_card_strict(spark: SparkSession, tables: str) -> DataFrame:
    c = F.col("cartao")
    return bronze_records(spark, tables).select(c, masks.mask_card_strict(c).alias("cartao_tokenizado"))


def apply_masks(spark: SparkSession, tables: str) -> DataFrame:
    """Default rules over every bronze column set; absent sources are skipped."""
    return apply_mask_rules(bronze_records(spark, tables))


def parse_event_time(spark: SparkSession, tables: str) -> DataFrame:
    return bronze_records(spark, tables).select(
        "id_transacao", "data_evento", times.parse_event_time(F.col("data_evento")).alias("evento_utc")
    )


def date_partition_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Zero-padded year, month, day text and epoch seconds of strictly ISO local event times."""
    df = bronze_records(spark, tables).select(
        "id_transacao", "data_evento", times.strict_local_time(F.col("data_evento")).alias("_t")
    )
    return times.with_date_parts(df, "_t").drop("_t")


def late_records_report(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.late_records(bronze_records(spark, tables))


def ingestion_lag_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.ingestion_lag_by_day(bronze_records(spark, tables))


def round_money(spark: SparkSession, tables: str) -> DataFrame:
    return bronze_records(spark, tables).select("valor", summary.round_money(F.col("valor")).alias("valor_arredondado"))


def stamp_processed_at(spark: SparkSession, tables: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Every bronze row with one processing time, fixed once for the run (by default its start)."""
    return stamp(bronze_records(spark, tables), run_time)


def duplicate_ids_report(spark: SparkSession, tables: str) -> DataFrame:
    return dedup.duplicate_ids_report(bronze_records(spark, tables))


def dedup_exact_records(spark: SparkSession, tables: str) -> DataFrame:
    return dedup.dedup_exact_records(bronze_records(spark, tables))


def dedup_latest_by_id(spark: SparkSession, tables: str) -> DataFrame:
    return dedup.dedup_latest_by_id(bronze_records(spark, tables))


def relanded_files_report(spark: SparkSession, tables: str) -> DataFrame:
    return dedup.relanded_files_report(bronze_records(spark, tables))
