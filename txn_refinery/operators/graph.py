"""Connected components of the customer-card graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialise an iteration in the shared checkpoint folder so lineage stays short."""
    return df.checkpoint(eager=True)


def customer_components(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every customer with the smallest customer id of its connected component.

    ``customers`` has one column ``cliente``; ``edges`` has ``cliente`` and ``cartao`` (one row
    per distinct pair). Labels spread customer -> card -> customer by minimum, and each round
    also jumps a label to its own label, which shortens long chains. The loop runs until no
    label changes; every round is checkpointed. Each round's aggregates combine map-side, so a
    card shared by very many customers never gathers them in one task.
    """
    labels = _cut(customers.select("cliente", F.col("cliente").alias("rotulo")))
    while True:
        card_label = edges.join(labels, "cliente").groupBy("cartao").agg(F.min("rotulo").alias("rotulo"))
        via_cards = edges.join(card_label, "cartao").select("cliente", "rotulo")
        spread = labels.unionByName(via_cards).groupBy("cliente").agg(F.min("rotulo").alias("rotulo"))
        jumped = (
            spread.alias("a")
            .join(spread.alias("b"), F.col("a.rotulo") == F.col("b.cliente"), "left")
            .select(
                F.col("a.cliente").alias("cliente"),
                F.least(F.col("a.rotulo"), F.coalesce(F.col("b.rotulo"), F.col("a.rotulo"))).alias("rotulo"),
            )
        )
        jumped = _cut(jumped)
        changed = jumped.join(labels.withColumnRenamed("rotulo", "_old"), "cliente").where(
            F.col("rotulo") != F.col("_old")
        )
        if changed.isEmpty():
            return jumped
        labels = jumped


def card_customer_components(df: DataFrame) -> DataFrame:
    """Per customer: its component (smallest CPF), and the customers and cards in it.

    ``df`` holds ``cpf_digitos`` (NULL when unusable) and ``cartao_digitos`` (NULL when unusable).
    """
    customers = df.select(F.col("cpf_digitos").alias("cliente")).where(F.col("cliente").isNotNull()).distinct()
    edges = (
        df.where(F.col("cpf_digitos").isNotNull() & F.col("cartao_digitos").isNotNull())
        .select(F.col("cpf_digitos").alias("cliente"), F.col("cartao_digitos").alias("cartao"))
        .distinct()
    )
    edges = _cut(edges)
    labels = customer_components(_cut(customers), edges)
    sizes = labels.groupBy("rotulo").agg(F.count(F.lit(1)).alias("clientes"))
    cards = edges.join(labels, "cliente").groupBy("rotulo").agg(F.count_distinct("cartao").alias("cartoes"))
    return (
        labels.join(sizes, "rotulo")
        .join(cards, "rotulo", "left")
        .select(
            F.col("cliente").alias("cpf_digitos"),
            F.col("rotulo").alias("componente"),
            "clientes",
            F.coalesce("cartoes", F.lit(0)).cast("bigint").alias("cartoes"),
        )
    )
