"""Data-quality predicates, gates and reports.

Every report is a DataFrame computed in one pass: all counts go into a single aggregate, which
is then turned into one row per finding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_refinery.functions.keys import ingestion_date
from txn_refinery.operators.common import unpivot_rows


def _require(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")


def missing_value(df: DataFrame, column: str) -> Column:
    """NULL, or exactly '' for text columns; white space alone is not missing."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def negative_value(column: str) -> Column:
    """Below zero; NULL, NaN, 0.0 and -0.0 are not."""
    return F.col(column) < F.lit(0)


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    _require(df, [column])
    return df.where(missing_value(df, column))


def filter_negative(df: DataFrame, column: str = "valor") -> DataFrame:
    _require(df, [column])
    return df.where(negative_value(column))


def keep_non_negative(df: DataFrame, column: str = "valor") -> DataFrame:
    """The silver gate: ``column >= 0``, which drops NULL and keeps NaN and +Infinity."""
    _require(df, [column])
    return df.where(F.col(column) >= F.lit(0))


def _finding(name: str, check: str | None, count: Column, bad_level: str) -> Column:
    fields = [F.lit(name).alias("coluna")]
    if check is not None:
        fields.append(F.lit(check).alias("verificacao"))
    fields += [
        count.cast("bigint").alias("violacoes"),
        F.when(count > 0, F.lit(bad_level)).otherwise(F.lit("INFO")).alias("severidade"),
    ]
    return F.struct(*fields)


def check_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: missing values and 'WARNING' when any, else 'INFO'; one pass for all columns."""
    _require(df, columns)
    counts = df.agg(*[F.count_if(missing_value(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)])
    return counts.select(
        unpivot_rows([_finding(c, None, F.col(f"_m{i}"), "WARNING") for i, c in enumerate(columns)])
    )


def check_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: values below zero and 'ERROR' when any, else 'INFO'. Findings never raise."""
    _require(df, columns)
    counts = df.agg(*[F.count_if(negative_value(c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    return counts.select(
        unpivot_rows([_finding(c, None, F.col(f"_n{i}"), "ERROR") for i, c in enumerate(columns)])
    )


def quality_report(df: DataFrame, missing: Sequence[str] = (), negative: Sequence[str] = ()) -> DataFrame:
    """Missing and negative findings for many columns plus the row count, in a single pass."""
    _require(df, list(missing) + list(negative))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(missing_value(df, c)).alias(f"_m{i}") for i, c in enumerate(missing)]
    aggs += [F.count_if(negative_value(c)).alias(f"_n{i}") for i, c in enumerate(negative)]
    findings = [_finding(c, "ausente", F.col(f"_m{i}"), "WARNING") for i, c in enumerate(missing)]
    findings += [_finding(c, "negativo", F.col(f"_n{i}"), "ERROR") for i, c in enumerate(negative)]
    return df.agg(*aggs).select(unpivot_rows(findings), F.col("_rows").alias("linhas"))


def rejection_reason(amount: str = "valor") -> Column:
    """Why the silver gate drops a row: 'negativo', 'nulo', or NULL when it is kept."""
    c = F.col(amount)
    return F.when(c.isNull(), F.lit("nulo")).when(c < 0, F.lit("negativo"))


def rejections_by_reason(df: DataFrame, amount: str = "valor", key: str = "arquivo") -> DataFrame:
    """Rows the silver gate drops, per ingestion date and reason."""
    reason = rejection_reason(amount)
    return (
        df.where(reason.isNotNull())
        .groupBy(ingestion_date(F.col(key)).alias("data_ingestao"), reason.alias("motivo"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


def is_empty(df: DataFrame) -> bool:
    """True when the table has no row; stops at the first row found."""
    # isEmpty() would start every task to look for the first row
    return not df.select(F.lit(1)).take(1)
