"""Purchases that follow each other closely on one card.

A corporate card can hold a large share of all purchases, so no step sorts a whole card. Each hour
of a card is worked on apart, and only what may reach into the next hour is passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txn_refinery.functions.text import card_digits, normalize_state
from txn_refinery.functions.times import epoch_micros, parse_event_time
from txn_refinery.operators.common import valid_sales, with_known_state
from txn_refinery.operators.summary import money_parts, whole_money

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def card_purchases(records: DataFrame) -> DataFrame:
    """Valid sales with a usable card and event time, as ``cartao_digitos`` and ``evento``."""
    found = valid_sales(records).withColumns(
        {"cartao_digitos": card_digits(F.col("cartao")), "evento": parse_event_time(F.col("data_evento"))}
    )
    return found.where(F.col("cartao_digitos").isNotNull() & F.col("evento").isNotNull())


def purchase_bursts(purchases: DataFrame, gap: int = 10 * MINUTE) -> DataFrame:
    """Longest series of two or more purchases on a card, each at most ``gap`` microseconds after the last.

    First each hour of a card is cut into series; those are few, as more than ``gap`` lies between
    them, however many purchases they hold. Then series join across the hours. The states of a series are
    kept as a set until then.
    """
    hour = F.floor(epoch_micros(F.col("evento")) / max(HOUR, gap))
    timed = purchases.select("cartao_digitos", "evento", "valor", normalize_state(F.col("estado")).alias("_uf"), hour.alias("_hora"))

    def series(df: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        by_time = Window.partitionBy(*keys).orderBy(start, end)
        pause = epoch_micros(F.col(start)) - epoch_micros(F.lag(end).over(by_time))
        begins = df.withColumn("_novo", F.coalesce((pause > gap).cast("int"), F.lit(1)))
        return begins.withColumn("_serie", F.sum("_novo").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))

    exact, large = money_parts(F.col("valor"))
    within = (
        series(timed, ["cartao_digitos", "_hora"], "evento", "evento")
        .groupBy("cartao_digitos", "_hora", "_serie")
        .agg(
            F.min("evento").alias("inicio"), F.max("evento").alias("fim"), F.count(F.lit(1)).alias("compras"),
            exact.alias("_exato"), large.alias("_grande"), F.collect_set("_uf").alias("_ufs"),
        )
        .drop("_serie")
    )
    return (
        series(within, ["cartao_digitos"], "inicio", "fim")
        .groupBy("cartao_digitos", "_serie")
        .agg(
            F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.sum("compras").alias("compras"),
            whole_money(F.sum("_exato"), F.sum("_grande")).alias("total"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_ufs")))).cast("bigint").alias("estados"),
        )
        .where(F.col("compras") >= 2)
        .drop("_serie")
    )


def impossible_travel(purchases: DataFrame, states: DataFrame, limit: int = HOUR) -> DataFrame:
    """Purchases made at most ``limit`` microseconds after one on the same card in another state.

    The predecessor is the card's latest purchase in any other state that is not later; of several at
    that time, the one with the smallest state, then the smallest id. Each stretch of ``limit`` is
    searched apart and also sees the purchases of the one before. There, while a card stays in one state,
    all its purchases have the same predecessor: the last time before it came there.
    """
    stretch = F.floor(epoch_micros(F.col("evento")) / limit)
    known = with_known_state(purchases, states).select("id_transacao", "cartao_digitos", "evento", "uf", stretch.alias("_trecho"))
    # purchases of a card at one time in one state have the same predecessor
    moments = known.groupBy("cartao_digitos", "_trecho", "evento", "uf").agg(F.min("id_transacao").alias("_id"))
    times = moments.groupBy("cartao_digitos", "_trecho", "evento").agg(F.array_sort(F.collect_list(F.struct("uf", "_id"))).alias("_locais"))
    seen = times.withColumn("_trecho", F.explode(F.array(F.col("_trecho"), F.col("_trecho") + 1)))
    by_time = Window.partitionBy("cartao_digitos", "_trecho").orderBy("evento")
    here = F.struct("evento", "_locais")
    several = F.size("_locais") > 1
    came = several | (F.col("_anterior._locais.uf") != F.col("_locais.uf"))
    left = F.last(F.when(came, F.col("_anterior")), ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    flagged = (
        seen.withColumn("_anterior", F.lag(here).over(by_time))
        .withColumn("_antes", F.when(several, here).otherwise(left))
        .where(F.col("_trecho") == stretch)
        .where(epoch_micros(F.col("evento")) - epoch_micros(F.col("_antes.evento")) <= limit)
        .withColumn("uf", F.explode("_locais.uf"))
        .withColumn("_local", F.get(F.filter("_antes._locais", lambda p: p["uf"] != F.col("uf")), F.lit(0)))
        .select(
            "cartao_digitos", "_trecho", "evento", "uf",
            F.col("_local._id").alias("id_anterior"), F.col("_antes.evento").alias("evento_anterior"), F.col("_local.uf").alias("uf_anterior"),
        )
    )
    return known.join(flagged, ["cartao_digitos", "_trecho", "evento", "uf"]).select(
        "id_transacao", "cartao_digitos", "evento", "uf", "id_anterior", "evento_anterior", "uf_anterior"
    )
