"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txn_refinery.functions.text import normalize_state

def finite_non_negative(c: Column) -> Column:
    """``valor >= 0`` and finite: NULL, NaN and infinities excluded."""
    return (c >= 0) & ~F.isnan(c) & (c != float("inf"))


def valid_sales(df: DataFrame, amount: str = "valor") -> DataFrame:
    """Purchases with a finite amount of zero or more."""
    return df.where(finite_non_negative(F.col(amount)))


def with_known_state(df: DataFrame, states: DataFrame, source: str = "estado", target: str = "uf") -> DataFrame:
    """Keep rows whose state, trimmed and upper-cased, is a code of the state table; add it as ``uf``."""
    codes = states.select(F.col("uf").alias(target)).distinct()
    return df.withColumn(target, normalize_state(F.col(source))).join(codes, target, "left_semi")


def unpivot_rows(row_struct_list: list[Column]) -> Column:
    """Turn a list of same-shaped structs into rows, for one-row aggregates that report many findings."""
    return F.inline(F.array(*row_struct_list))
