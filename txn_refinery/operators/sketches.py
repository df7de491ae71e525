"""Approximate distinct counts, percentiles and heavy hitters with bounded memory per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: HyperLogLog++ relative standard deviation; 1% keeps the error well inside 5% at 5 sigma.
DISTINCT_RSD = 0.01

#: Percentile sketch accuracy; rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys, value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per key, as a double."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def approx_percentiles(
    df: DataFrame, keys, value: str, quantiles=(0.5, 0.9, 0.99), names=("p50", "p90", "p99"),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Greenwald-Khanna style ``percentile_approx``: each result is a value of the input whose
    rank is within ``n / accuracy`` of the exact one, and results are non-decreasing."""
    arr = F.percentile_approx(value, list(quantiles), accuracy)
    return df.groupBy(*keys).agg(arr.alias("_p")).select(
        *keys, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, value: str, share: float = 0.01, out: str | None = None) -> DataFrame:
    """Values holding at least ``share`` of the non-NULL rows, with estimated counts and fractions.

    One aggregate builds a frequent-items sketch with ``40 / share`` counters per task and counts the
    rows. An estimate is never below the exact count and at most ``share / 11`` of all rows above
    it, so no value at the threshold is missed.
    """
    out = out or value
    present = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    top = F.expr(f"approx_top_k(_v, {math.ceil(2 / share)}, {math.ceil(40 / share)})")
    return (
        present.agg(top.alias("_top"), F.count(F.lit(1)).alias("_total"))
        .select(F.explode("_top").alias("_t"), "_total")
        .where(F.col("_t.count") >= F.lit(share) * F.col("_total"))
        .select(
            F.col("_t.item").alias(out),
            F.col("_t.count").cast("double").alias("linhas_aprox"),
            (F.col("_t.count") / F.col("_total")).alias("fracao_aprox"),
        )
    )


#: Size of stored sketches (log2 of their buckets): 0.8 % standard error in at most 16 KB.
STORED_SKETCH = 14


def distinct_sketches(df: DataFrame, keys, value: str, out: str = "resumo") -> DataFrame:
    """One mergeable sketch of the distinct non-NULL ``value`` per key; it holds hashes, not values."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, STORED_SKETCH).alias(out))


def rolling_distinct(sketches: DataFrame, day: str, spans: dict[str, int], sketch: str = "resumo") -> DataFrame:
    """Estimates of the distinct values in the days up to and including each stored day.

    ``spans`` maps an output column to its number of calendar days. Days without a sketch add nothing.
    """
    ends = F.explode(F.sequence(F.col(day), F.date_add(day, max(spans.values()) - 1))).alias("_fim")
    spread = sketches.select(F.col(day).alias("_dia"), sketch, ends)
    age = F.date_diff("_fim", "_dia")
    merged = [F.hll_union_agg(F.when(age < days, F.col(sketch))).alias(name) for name, days in spans.items()]
    estimates = [F.hll_sketch_estimate(name).cast("double").alias(name) for name in spans]
    days = sketches.select(F.col(day).alias("_fim"))
    return spread.join(days, "_fim", "left_semi").groupBy("_fim").agg(*merged).select(F.col("_fim").alias(day), *estimates)
