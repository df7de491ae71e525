"""Match customer names that are equal or differ by typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txn_refinery.functions.text import cpf_digits, with_normalized_city

#: Most characters to insert, delete or replace between two matching names.
MOST_EDITS = 2


def customer_names(records: DataFrame) -> DataFrame:
    """Distinct names with the usable taxpayer number of their rows (or NULL) and the number of rows.

    ``nome`` is in Unicode NFC, trimmed, with single spaces and in lower case; blank names are left out.
    """
    raw = records.groupBy("cliente_nome", cpf_digits(F.col("cliente_cpf")).alias("cpf_digitos")).agg(F.count(F.lit(1)).alias("linhas"))
    named = with_normalized_city(raw, "cliente_nome", "nome").where(F.col("nome").isNotNull())
    return named.groupBy("nome", "cpf_digitos").agg(F.sum("linhas").alias("linhas"))


def _shortened(names: Column) -> Column:
    """Every text of an array with one character deleted, in all ways."""

    def ways(name: Column) -> Column:
        places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))

    return F.array_distinct(F.flatten(F.transform(names, ways)))


def _traces(names: DataFrame) -> DataFrame:
    """Hashes of each name with up to ``MOST_EDITS`` characters deleted, one a row."""
    step = F.array("nome")
    steps = [step]
    for _ in range(MOST_EDITS):
        step = _shortened(step)
        steps.append(step)
    hashes = F.array_distinct(F.transform(F.flatten(F.array(*steps)), lambda t: F.xxhash64(t)))
    return names.select("nome", F.explode(hashes).alias("_traco"))


def name_candidates(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Customers whose name is at most ``MOST_EDITS`` edits from that of rows without a usable number.

    ``unknown`` has ``nome`` and ``linhas``, ``known`` has ``nome`` and ``cpf_digitos``. Returns every such pair
    once, with the smallest ``distancia`` to any name of the customer. Two names that close become equal
    when some of their characters are deleted, so an equi-join on what is left finds every
    pair; the edit distance then decides. Names are compared once, however many rows or customers have them.
    What is left of a name takes hundreds of times its own size, so that join is a merge, never a broadcast.
    """
    left = _traces(unknown.select("nome").distinct())
    right = _traces(known.select("nome").distinct()).withColumnRenamed("nome", "_outro")
    distance = F.levenshtein("nome", "_outro", MOST_EDITS)
    close = left.join(right.hint("merge"), "_traco").withColumn("distancia", distance).where(F.col("distancia") >= 0)
    pairs = close.select("nome", "_outro", "distancia").distinct()
    customers = known.select(F.col("nome").alias("_outro"), "cpf_digitos").distinct()
    found = pairs.join(customers, "_outro").groupBy("nome", "cpf_digitos").agg(F.min("distancia").alias("distancia"))
    rows = unknown.groupBy("nome").agg(F.sum("linhas").alias("linhas"))
    return found.join(rows, "nome").select("nome", "cpf_digitos", "distancia", "linhas")
