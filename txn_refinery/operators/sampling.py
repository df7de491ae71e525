"""Reproducible stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = float(2**63)


def stratified_sample(df: DataFrame, fraction: float, seed: int, columns=None) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of the seed and the row.

    The draw depends only on the row's values, never on partitioning or task order, so the same
    seed and input give the same sample on any cluster. Every stratum is sampled at the same
    rate, so each keeps about ``fraction`` of its rows; no row is repeated.
    """
    cols = [F.col(c) for c in (columns or df.columns)]
    u = (F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(_SCALE)
    return df.where(u < F.lit(fraction))
