"""Versions of a transaction: which one is the newest, and which one was current when.

A record arrives at the second that its batch file's name states. Of several records of one id, the
order below decides; text is compared by code point, NULL is lowest and NaN highest. Each task first
reduces its own rows to one an id (and second), so an id that is re-sent endlessly never fills a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txn_refinery.functions.keys import batch_epoch, batch_index
from txn_refinery.schema import RECORD_FIELDS

#: Record fields from the most to the least telling one when versions are ordered.
ORDER_FIELDS = ("data_evento", "valor", "cliente_nome", "cliente_cpf", "cartao", "cidade", "estado", "parcelas")


def version_history(records: DataFrame, key: str = "arquivo") -> DataFrame:
    """Every version of each transaction with the period in which it was current.

    Of an id's records that arrive in one second only the greatest counts, by place in the run and
    then by ``ORDER_FIELDS``. A record that repeats the one before it in all fields is no new version.
    Adds ``versao`` (1, 2, ...), ``valido_de`` and ``valido_ate`` (NULL for the current version) to the record
    fields. Records without an id are left out; those whose file name has no time come first, with
    no ``valido_de``.
    """
    order = F.struct(batch_index(F.col(key)).alias("_i"), *ORDER_FIELDS)
    arrivals = (
        records.where(F.col("id_transacao").isNotNull())
        .groupBy("id_transacao", batch_epoch(F.col(key)).alias("_s"))
        .agg(F.max(order).alias("_r"))
        .select("id_transacao", "_s", "_r.*")
    )
    by_arrival = Window.partitionBy("id_transacao").orderBy("_s")
    record = F.struct(*ORDER_FIELDS)
    repeated = F.lag(record).over(by_arrival).eqNullSafe(record)
    versions = arrivals.withColumn("_repetido", repeated & (F.row_number().over(by_arrival) > 1)).where(~F.col("_repetido"))
    since = F.timestamp_seconds("_s")
    return versions.select(
        *RECORD_FIELDS,
        F.row_number().over(by_arrival).cast("bigint").alias("versao"),
        since.alias("valido_de"),
        F.lead(since).over(by_arrival).alias("valido_ate"),
    )


def as_of(history: DataFrame, when: dt.datetime) -> DataFrame:
    """The records that were current at an instant: at most one an id."""
    begun = F.col("valido_de").isNull() | (F.col("valido_de") <= F.lit(when))
    return history.where(begun & (F.col("valido_ate").isNull() | (F.col("valido_ate") > F.lit(when)))).select(*RECORD_FIELDS)


def _newer(origin: Column, key: str) -> Column:
    return F.struct(origin.alias("_o"), batch_epoch(F.col(key)).alias("_s"), batch_index(F.col(key)).alias("_i"), *ORDER_FIELDS, key)


def newest_versions(landed: DataFrame, fresh: DataFrame, key: str = "arquivo") -> DataFrame:
    """Each id's newest version before and after the ``fresh`` records were merged into the ``landed`` ones.

    One row an id with ``antes`` (NULL for ids that are new) and ``depois``, structs of all record fields and
    the file key. Only amounts of zero or more take part (NaN included), as in silver. A fresh record
    is newer than any landed one; then the file name's time and place in the run decide, then
    ``ORDER_FIELDS``. Both states come out of one aggregate.
    """
    both = landed.select(*RECORD_FIELDS, key, F.lit(0).alias("_o")).union(fresh.select(*RECORD_FIELDS, key, F.lit(1)))
    version = _newer(F.col("_o"), key)
    newest = (
        both.where((F.col("valor") >= 0) & F.col("id_transacao").isNotNull())
        .groupBy("id_transacao")
        .agg(F.max(F.when(F.col("_o") == 0, version)).alias("_a"), F.max(version).alias("_d"))
    )

    def whole(v: str) -> Column:
        record = F.struct("id_transacao", *[F.col(v)[c].alias(c) for c in (*ORDER_FIELDS, key)])
        return F.when(F.col(v).isNotNull(), record)

    return newest.select("id_transacao", whole("_a").alias("antes"), whole("_d").alias("depois"))
