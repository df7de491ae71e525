"""Intermediate tables, written where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_refinery.sources.storage import new_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from files that survive the loss of an executor, and read only the
    columns they use. The shuffle files behind ``df`` are no longer needed and go at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, id_column: str, rows: int, salt: str = "") -> DataFrame:
    """The ``rows`` rows with the smallest hashes of their ids, so that reruns agree.

    Only about twice as many rows take part in the final sort: the others are ruled out by the share
    of the hash range that so many rows fill.
    """
    share = min(1.0, 2 * rows / max(1, df.count()))
    rank = F.xxhash64(id_column, F.lit(salt))
    likely = df if share == 1.0 else df.where(rank < int(-(2**63) + share * 2**64))
    return likely.orderBy(rank, id_column).limit(rows)
