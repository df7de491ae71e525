"""Grouped sums and counts, money rounding, ordering and previews.

Grouped aggregates run as a partial aggregate before the shuffle and a final one after it, so a
hot key (one state, one customer) is combined inside each task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def round_money(c: Column, scale: int = 2) -> Column:
    """Half away from zero on the shortest decimal text of the double; NaN and infinities stay."""
    return F.round(c, scale)


#: Exact type amounts are summed in: each double enters as its shortest decimal text.
EXACT_MONEY = "decimal(38,10)"
#: Amounts from here on are summed as doubles, which hold no cents at this size anyway; below it,
#: ten million million rows cannot overflow the exact type.
EXACT_BELOW = 1e15


def money_parts(c: Column) -> tuple[Column, Column]:
    """Aggregates that together hold the sum of finite amounts: an exact one, and one of the amounts
    too large for it. Both can be summed up again; ``whole_money`` puts them together."""
    large = F.abs(c) >= EXACT_BELOW
    return F.sum(F.when(~large, c.cast(EXACT_MONEY))), F.sum(F.when(large, c))


def whole_money(exact: Column, large: Column, scale: int | None = None) -> Column:
    """The sum that ``money_parts`` holds, as a double; rounded half away from zero with ``scale``."""
    exact = (exact if scale is None else F.round(exact, scale)).cast("double")
    return F.when(large.isNull(), exact).otherwise(large + F.coalesce(exact, F.lit(0.0)))


def exact_sum(c: Column, scale: int | None = None) -> Column:
    """Sum of doubles computed exactly in decimal, then returned as a double.

    A double sum depends on the order rows arrive in, so a total that lies on a half cent can
    round either way from one run to the next. Summing the amounts as decimals is exact and
    independent of partitioning (amounts below ``EXACT_BELOW``); with ``scale`` the exact total is rounded half away from zero.
    NaN anywhere gives NaN, infinities give infinity (NaN when both signs occur), and a group
    of only NULLs gives NULL.
    """
    total = F.sum(F.when(F.abs(c) < EXACT_BELOW, c.cast(EXACT_MONEY)))
    huge = F.sum(F.when((F.abs(c) >= EXACT_BELOW) & (F.abs(c) < float("inf")), c))
    if scale is not None:
        total = F.round(total, scale)
    has_nan = F.max(F.isnan(c)) | (F.max(c == F.lit(float("inf"))) & F.max(c == F.lit(float("-inf"))))
    return (
        F.when(has_nan, F.lit(float("nan")))
        .when(F.max(c == F.lit(float("inf"))), F.lit(float("inf")))
        .when(F.max(c == F.lit(float("-inf"))), F.lit(float("-inf")))
        .when(huge.isNotNull(), huge + F.coalesce(total.cast("double"), F.lit(0.0)))
        .otherwise(total.cast("double"))
    )


def sum_by_key(df: DataFrame, keys: Sequence[str], amount: str = "valor", out: str = "soma") -> DataFrame:
    """Unrounded sum per key; NULL keys form their own group and NaN propagates."""
    return df.groupBy(*keys).agg(exact_sum(F.col(amount)).alias(out))


def count_by_key(df: DataFrame, keys: Sequence[str], id_col: str = "id_transacao") -> DataFrame:
    """Non-NULL ids (each repeat counted) and all rows, per key."""
    return df.groupBy(*keys).agg(
        F.count(id_col).alias("qtd_transacoes"),
        F.count(F.lit(1)).alias("linhas"),
    )


def sales_summary(
    df: DataFrame,
    keys: Sequence[str] = ("estado",),
    amount: str = "valor",
    id_col: str = "id_transacao",
    scale: int = 2,
) -> DataFrame:
    """Total (rounded after summing) and non-NULL id count per key."""
    return df.groupBy(*keys).agg(
        exact_sum(F.col(amount), scale).alias("total_vendas"),
        F.count(id_col).alias("qtd_transacoes"),
    )


def total_order(total: str = "total_vendas", key: str = "estado") -> list[Column]:
    """Largest total first (NaN counts as largest), ties by key with NULL last."""
    return [F.col(total).desc(), F.col(key).asc_nulls_last()]


def sort_by_total(df: DataFrame, total: str = "total_vendas", key: str = "estado") -> DataFrame:
    return df.orderBy(*total_order(total, key))


def number_positions(df: DataFrame, total: str = "total_vendas", key: str = "estado") -> DataFrame:
    """Add ``posicao`` 1, 2, ... in total order, gap-free.

    The input is one row per group (a gold table), so the single ordered window stays small.
    """
    w = Window.orderBy(*total_order(total, key))
    return df.select(F.row_number().over(w).cast("bigint").alias("posicao"), *df.columns)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; after an ordering this plans as a top-k, not a full sort."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def show_preview(df: DataFrame, n: int = 5, title: str | None = None) -> None:
    """Print ``n`` rows untruncated for a person following the job."""
    if title:
        print(title)
    df.show(n, truncate=False)
