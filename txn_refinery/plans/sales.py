"""Sales, customer and sketch reports over the bronze records.

"Valid" sales have a finite amount of zero or more; "valid states" are those whose code,
trimmed and upper-cased, is in the state table. Gold-style reports use the silver gate
(amount >= 0, NaN kept) and group states exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_refinery.functions.keys import ingestion_date
from txn_refinery.functions.text import card_digits, card_key, cpf_digits, with_normalized_city
from txn_refinery.operators import cards, customers, dedup, graph, sampling, sketches, summary, trends
from txn_refinery.operators.common import valid_sales, with_known_state
from txn_refinery.operators.quality import keep_non_negative
from txn_refinery.sources import storage
from txn_refinery.sources.tables import bronze_records, states


def _valid_in_states(spark: SparkSession, tables: str) -> DataFrame:
    return with_known_state(valid_sales(bronze_records(spark, tables)), states(spark, tables))


def _gold_rows(spark: SparkSession, tables: str) -> DataFrame:
    return summary.sales_summary(keep_non_negative(bronze_records(spark, tables)))


# --------------------------------------------------------------------------- gold-style


def sum_by_key(spark: SparkSession, tables: str, keys=("estado", "cidade")) -> DataFrame:
    return summary.sum_by_key(keep_non_negative(bronze_records(spark, tables)), list(keys))


def count_by_key(spark: SparkSession, tables: str, keys=("estado",)) -> DataFrame:
    return summary.count_by_key(keep_non_negative(bronze_records(spark, tables)), list(keys))


def sort_by_total(spark: SparkSession, tables: str) -> DataFrame:
    """Gold rows numbered 1, 2, ... in total order (largest first, ties by state, NULL last)."""
    return summary.number_positions(_gold_rows(spark, tables))


def preview_top_k(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The first ``k`` gold rows in total order."""
    return summary.preview(_gold_rows(spark, tables), k, summary.total_order())


# --------------------------------------------------------------------------- states and regions


def sales_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return trends.sales_by_region(valid_sales(bronze_records(spark, tables)), states(spark, tables))


def sales_share_by_state(spark: SparkSession, tables: str) -> DataFrame:
    return trends.sales_share(_valid_in_states(spark, tables))


def sales_by_state_and_event_day(spark: SparkSession, tables: str) -> DataFrame:
    return trends.sales_by_state_and_event_day(valid_sales(bronze_records(spark, tables)))


def daily_sales_running_total(spark: SparkSession, tables: str) -> DataFrame:
    return trends.daily_sales_running_total(_valid_in_states(spark, tables))


def monthly_state_rank(spark: SparkSession, tables: str) -> DataFrame:
    return trends.monthly_state_rank(_valid_in_states(spark, tables))


def month_over_month_state_sales(spark: SparkSession, tables: str) -> DataFrame:
    return trends.month_over_month(_valid_in_states(spark, tables))


def installment_mix_by_state(spark: SparkSession, tables: str) -> DataFrame:
    return trends.installment_mix(_valid_in_states(spark, tables))


def sales_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Rounded sales, rows and distinct cards per city, case, padding and accent form ignored.

    Purchases are added up per spelling and card first, so that few rows look up their city's name.
    """
    exact, large = summary.money_parts(F.col("valor"))
    spelled = (
        valid_sales(bronze_records(spark, tables))
        .groupBy("cidade", card_key(F.col("cartao")).alias("_cartao"))
        .agg(exact.alias("_exato"), large.alias("_grande"), F.count(F.lit(1)).alias("_linhas"))
    )
    return with_normalized_city(spelled).groupBy("cidade_normalizada").agg(
        summary.whole_money(F.sum("_exato"), F.sum("_grande"), 2).alias("total_vendas"),
        F.sum("_linhas").alias("linhas"),
        F.count_distinct("_cartao").alias("cartoes_distintos"),
    )


def sales_subtotals_by_place(spark: SparkSession, tables: str) -> DataFrame:
    """Sales and customers per city, state, region and country, written as a gold table and read back."""
    path = f"{storage.new_work_dir(spark, 'gold-places')}/vendas_por_lugar"
    storage.replace_table(trends.sales_subtotals(valid_sales(bronze_records(spark, tables)), states(spark, tables)), path)
    return spark.read.parquet(path)


def receivables_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """Money due per month and state from the instalments of each transaction's newest version."""
    return trends.receivables_schedule(valid_sales(dedup.dedup_latest_by_id(bronze_records(spark, tables))))


def customer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many customers of each first month buy again in later ones."""
    purchases = valid_sales(dedup.dedup_latest_by_id(bronze_records(spark, tables)))
    return trends.cohort_retention(customers.with_cpf_digits(purchases))


# --------------------------------------------------------------------------- fraud review


def card_purchase_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Series of purchases on one card with at most ten minutes between them. Shows card numbers."""
    return cards.purchase_bursts(cards.card_purchases(dedup.dedup_latest_by_id(bronze_records(spark, tables))))


def impossible_travel_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Purchases within an hour after one on the same card in another state. Shows card numbers."""
    purchases = cards.card_purchases(dedup.dedup_latest_by_id(bronze_records(spark, tables)))
    return cards.impossible_travel(purchases, states(spark, tables))


# --------------------------------------------------------------------------- sketches


def approx_distinct_customers_by_state(spark: SparkSession, tables: str) -> DataFrame:
    df = _valid_in_states(spark, tables).withColumn("_cpf", cpf_digits(F.col("cliente_cpf")))
    return sketches.approx_distinct(df, ["uf"], "_cpf", "clientes_aprox")


def approx_distinct_cards_by_day(spark: SparkSession, tables: str) -> DataFrame:
    df = bronze_records(spark, tables).select(
        ingestion_date(F.col("arquivo")).alias("data_ingestao"), card_digits(F.col("cartao")).alias("_card")
    )
    return sketches.approx_distinct(df, ["data_ingestao"], "_card", "cartoes_aprox")


def approx_amount_percentiles_by_state(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.approx_percentiles(_valid_in_states(spark, tables), ["uf"], "valor")


def heavy_hitter_cards(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    df = bronze_records(spark, tables).select(card_digits(F.col("cartao")).alias("cartao_digitos"))
    return sketches.heavy_hitters(df, "cartao_digitos", share)


def stratified_sample_by_state(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the silver-gated rows of every state stratum, reproducibly."""
    return sampling.stratified_sample(keep_non_negative(bronze_records(spark, tables)), fraction, seed)


# --------------------------------------------------------------------------- customers


def customer_spend_summary(spark: SparkSession, tables: str) -> DataFrame:
    df = customers.with_cpf_digits(valid_sales(bronze_records(spark, tables)))
    return customers.spend_summary(df)


def top_customers_per_state(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    return customers.top_customers(customers.with_cpf_digits(_valid_in_states(spark, tables)), k)


def shared_cards_report(spark: SparkSession, tables: str) -> DataFrame:
    return customers.shared_cards(bronze_records(spark, tables))


def amount_outlier_flags(spark: SparkSession, tables: str) -> DataFrame:
    df = valid_sales(bronze_records(spark, tables)).where(F.col("id_transacao").isNotNull())
    return customers.amount_outliers(customers.with_cpf_digits(df))


def customer_spend_segments(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    """Spending segments of customers (k-means on log count, total and average amount)."""
    df = customers.with_cpf_digits(valid_sales(bronze_records(spark, tables)))
    return customers.spend_segments(customers.customer_features(df), k)


def card_customer_components(spark: SparkSession, tables: str) -> DataFrame:
    df = bronze_records(spark, tables).select(
        cpf_digits(F.col("cliente_cpf")).alias("cpf_digitos"), card_digits(F.col("cartao")).alias("cartao_digitos")
    )
    return graph.card_customer_components(df)

