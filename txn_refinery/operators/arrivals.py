"""Card purchases judged one by one in the order in which they arrive.

What a purchase is compared with depends on two orders at once: it must have arrived earlier, and its
event time must lie near. A card with very many purchases would need all of its pairs compared if
Spark joined them, so each stretch of a card's time is worked on with sorted halves instead.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txn_refinery.functions.times import EPOCH_NTZ, epoch_micros
from txn_refinery.operators.cards import HOUR, MINUTE, card_purchases

# Ship these functions to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Amounts are added up as whole numbers of this fraction, so that a total depends on no order.
_UNITS = 10**10

ALERTS = (
    "id_transacao string, cartao_digitos string, evento timestamp_ntz, chegada timestamp, "
    "compras bigint, total double, arquivo string"
)


def timely_purchases(records: DataFrame, limit: int = HOUR) -> DataFrame:
    """Valid sales with a usable card whose event time lies at most ``limit`` microseconds from their arrival.

    ``records`` have the record fields and ``arquivo``, ``modificado_em`` and ``posicao``.
    """
    event, arrival = epoch_micros(F.col("evento")), F.unix_micros("modificado_em")
    return (
        card_purchases(records)
        .where(F.abs(event - arrival) <= limit)
        .select("id_transacao", "cartao_digitos", event.alias("evento_us"), arrival.alias("chegada_us"), "valor", "arquivo", "posicao")
    )


def sums_so_far(event: np.ndarray, values: np.ndarray, reach: int) -> np.ndarray:
    """For each row, in order of arrival: the sum of ``values`` over it and all earlier rows whose
    ``event`` lies at most ``reach`` away.

    The rows are split into halves again and again. Each later half finds its sums in the earlier half
    beside it, sorted by event, so n rows take about n log² n steps however close their events lie.
    """
    event = event - event.min() + reach
    span = event.max() + reach + 1  # keeps the events of one half apart from those of the next
    total, row = values.copy(), np.arange(len(event))
    for level in range((len(event) - 1).bit_length()):
        half = row >> level
        key = half * span + event
        order = np.argsort(key, kind="stable")
        sums = np.concatenate([values[:1] * 0, np.cumsum(values[order])])
        later = half % 2 == 1
        beside = key[later] - span
        first = np.searchsorted(key[order], beside - reach)
        end = np.searchsorted(key[order], beside + reach, "right")
        total[later] += sums[end] - sums[first]
    return total


def _in_units(amounts: np.ndarray) -> np.ndarray:
    """Amounts as whole numbers: of 64 bits while their sum fits, else of any length."""
    if amounts.sum() < 2**62 / _UNITS:
        return np.rint(amounts * _UNITS).astype(np.int64)
    return np.array([int(v) * _UNITS if v >= 2**53 else round(v * _UNITS) for v in amounts.tolist()], object)


def _as_amount(units: int) -> float:
    try:
        return int(units) / _UNITS
    except OverflowError:
        return math.inf


def alerts_on_arrival(purchases: DataFrame, judged: str, reach: int = 10 * MINUTE, at_least: int = 3) -> DataFrame:
    """Purchases that make ``at_least`` on their card within ``reach`` microseconds when they arrive.

    ``purchases`` are those of ``timely_purchases`` with the micro-batch they came in, ``lote_stream``. Only
    rows for which the condition ``judged`` holds can give an alert; all count for those that arrive after them.
    Returns the columns of ``ALERTS``. ``compras`` and ``total`` include the purchase itself.
    """
    def judge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["lote_stream", "chegada_us", "arquivo", "posicao"], ignore_index=True)
        event = group["evento_us"].to_numpy()
        group["compras"] = sums_so_far(event, np.ones(len(event), np.int64), reach)
        units = sums_so_far(event, _in_units(group["valor"].to_numpy()), reach)
        alerts = group["_julgada"] & (group["compras"] >= at_least)
        found = group[alerts].copy()
        found["total"] = [_as_amount(u) for u in units[alerts.to_numpy()]]
        return found[["id_transacao", "cartao_digitos", "evento_us", "chegada_us", "compras", "total", "arquivo"]]

    stretch = F.floor(F.col("evento_us") / reach)
    near = purchases.withColumn("_trecho", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    near = near.withColumn("_julgada", F.expr(judged) & (F.col("_trecho") == stretch))
    group = Window.partitionBy("cartao_digitos", "_trecho")
    busy = near.withColumns({"_n": F.count("*").over(group), "_novas": F.max("_julgada").over(group)})
    found = (
        busy.where((F.col("_n") >= at_least) & F.col("_novas"))
        .groupBy("cartao_digitos", "_trecho")
        .applyInPandas(
            judge,
            "id_transacao string, cartao_digitos string, evento_us bigint, chegada_us bigint, compras bigint, total double, arquivo string",
        )
    )
    return found.select(
        "id_transacao",
        "cartao_digitos",
        F.timestamp_add("MICROSECOND", F.col("evento_us"), F.expr(EPOCH_NTZ)).alias("evento"),
        F.timestamp_micros("chegada_us").alias("chegada"),
        "compras",
        "total",
        "arquivo",
    )
