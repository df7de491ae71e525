"""Sales over time and across states: running totals, ranks, month-over-month and shares.

Each report first aggregates the facts to one row per (state, period); the windows then run
over those small aggregates, never over raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txn_refinery.functions.keys import ingestion_date
from txn_refinery.functions.text import cpf_digits, normalize_state, with_normalized_city
from txn_refinery.functions.times import parse_event_time
from txn_refinery.operators.summary import exact_sum, money_parts, whole_money


def daily_sales_running_total(df: DataFrame, key: str = "arquivo") -> DataFrame:
    """Per (uf, ingestion date): the day's sales and the cumulative sales of the uf up to it.

    Input amounts are finite; both totals are exact decimal sums returned as doubles.
    """
    exact, large = money_parts(F.col("valor"))
    daily = df.groupBy("uf", ingestion_date(F.col(key)).alias("data_ingestao")).agg(exact.alias("_exato"), large.alias("_grande"))
    w = Window.partitionBy("uf").orderBy("data_ingestao").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "uf",
        "data_ingestao",
        whole_money(F.col("_exato"), F.col("_grande")).alias("total_dia"),
        whole_money(F.sum("_exato").over(w), F.sum("_grande").over(w)).alias("total_acumulado"),
    )


def monthly_state_rank(df: DataFrame) -> DataFrame:
    """States ranked by sales within each month of the purchase; equal totals share a rank."""
    evento = parse_event_time(F.col("data_evento"))
    monthly = (
        df.withColumn("_evento", evento)
        .where(F.col("_evento").isNotNull())
        .groupBy(F.date_format("_evento", "yyyy-MM").alias("mes_evento"), "uf")
        .agg(exact_sum(F.col("valor")).alias("total_vendas"))
    )
    w = Window.partitionBy("mes_evento").orderBy(F.col("total_vendas").desc())
    return monthly.withColumn("posicao", F.rank().over(w).cast("int"))


def month_over_month(df: DataFrame, key: str = "arquivo") -> DataFrame:
    """Each (uf, ingestion month) with the sales of the calendar month just before."""
    month = F.trunc(ingestion_date(F.col(key)), "month")
    monthly = df.groupBy("uf", month.alias("_m")).agg(exact_sum(F.col("valor")).alias("total_vendas"))
    before = monthly.select(
        "uf", F.add_months("_m", 1).alias("_m"), F.col("total_vendas").alias("total_mes_anterior")
    )
    return monthly.join(before, ["uf", "_m"], "left").select(
        "uf",
        F.date_format("_m", "yyyy-MM").alias("mes"),
        "total_vendas",
        "total_mes_anterior",
        F.when(
            F.col("total_mes_anterior") != 0,
            (F.col("total_vendas") - F.col("total_mes_anterior")) / F.col("total_mes_anterior"),
        ).alias("variacao"),
    )


def sales_share(df: DataFrame) -> DataFrame:
    """Each uf's sales, its share of all sales and its gap-free rank (ties by uf)."""
    totals = df.groupBy("uf").agg(exact_sum(F.col("valor")).alias("total_vendas"))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("total_vendas").desc(), F.col("uf").asc())
    return totals.select(
        "uf",
        "total_vendas",
        (F.col("total_vendas") / F.sum("total_vendas").over(everything)).alias("participacao"),
        F.row_number().over(ranked).cast("bigint").alias("posicao"),
    )


def sales_by_region(df: DataFrame, states: DataFrame) -> DataFrame:
    """Rounded sales, non-NULL ids and rows per region; unknown or NULL states are 'desconhecida'."""
    regions = states.select(F.col("uf").alias("_uf"), "regiao")
    tagged = df.withColumn("_uf", normalize_state(F.col("estado"))).join(regions, "_uf", "left")
    return tagged.groupBy(F.coalesce("regiao", F.lit("desconhecida")).alias("regiao")).agg(
        exact_sum(F.col("valor"), 2).alias("total_vendas"),
        F.count("id_transacao").alias("qtd_transacoes"),
        F.count(F.lit(1)).alias("linhas"),
    )


def sales_by_state_and_event_day(df: DataFrame) -> DataFrame:
    """Rounded sales and non-NULL ids per normalized state and UTC event date."""
    return df.groupBy(
        normalize_state(F.col("estado")).alias("uf"),
        F.to_date(parse_event_time(F.col("data_evento"))).alias("dia_evento"),
    ).agg(exact_sum(F.col("valor"), 2).alias("total_vendas"), F.count("id_transacao").alias("qtd_transacoes"))


def installment_mix(df: DataFrame) -> DataFrame:
    """Rows, sales and share of the uf's rows per (uf, parcelas); NULL parcelas is its own group."""
    mix = df.groupBy("uf", "parcelas").agg(F.count(F.lit(1)).alias("linhas"), exact_sum(F.col("valor")).alias("total_vendas"))
    return mix.withColumn("fracao", F.col("linhas") / F.sum("linhas").over(Window.partitionBy("uf")))


#: Level of a subtotal by its ``grouping_id`` over (region, state, city).
PLACE_LEVELS = {0: "cidade", 1: "estado", 3: "regiao", 7: "pais"}


def sales_subtotals(df: DataFrame, states: DataFrame) -> DataFrame:
    """Sales, ids and distinct customers per city, state, region and country, in one scan.

    ``nivel`` tells a subtotal from a group whose state or city is NULL. Rows are first summed up per
    place and customer, so that the rollup expands those sums and not the sales.
    """
    exact, large = money_parts(F.col("valor"))
    parts = df.groupBy(normalize_state(F.col("estado")).alias("uf"), "cidade", cpf_digits(F.col("cliente_cpf")).alias("_cpf")).agg(
        exact.alias("_exato"), large.alias("_grande"), F.count("id_transacao").alias("_ids")
    )
    placed = with_normalized_city(parts).join(states.select("uf", F.col("regiao").alias("_regiao")), "uf", "left")
    placed = placed.withColumn("regiao", F.coalesce("_regiao", F.lit("desconhecida")))
    level = F.create_map(*[F.lit(x) for pair in PLACE_LEVELS.items() for x in pair])
    return (
        placed.rollup("regiao", "uf", "cidade_normalizada")
        .agg(
            F.grouping_id().cast("int").alias("_nivel"),
            whole_money(F.sum("_exato"), F.sum("_grande")).alias("total_vendas"),
            F.sum("_ids").alias("qtd_transacoes"),
            F.count_distinct("_cpf").alias("clientes"),
        )
        .select(level[F.col("_nivel")].alias("nivel"), "regiao", "uf", "cidade_normalizada", "total_vendas", "qtd_transacoes", "clientes")
    )


def receivables_schedule(purchases: DataFrame) -> DataFrame:
    """Money due per month and state when each purchase is paid in equal monthly parts from the next month on.

    ``parcelas`` is the number of parts; NULL means one. Purchases are summed up by month, state and
    number of parts first, so that only those sums are spread over the months.
    """
    evento = parse_event_time(F.col("data_evento"))
    parts = F.coalesce("parcelas", F.lit(1))
    exact, large = money_parts(F.col("valor"))
    sums = (
        purchases.where(evento.isNotNull() & parts.between(1, 12))
        .groupBy(F.trunc(evento.cast("date"), "month").alias("_mes"), normalize_state(F.col("estado")).alias("uf"), parts.cast("int").alias("_n"))
        .agg(whole_money(exact, large).alias("_total"), F.count(F.lit(1)).alias("_compras"))
    )
    due = sums.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_k"))
    month = F.date_format(F.add_months("_mes", F.col("_k")), "yyyy-MM")
    return due.groupBy(month.alias("mes_vencimento"), "uf").agg(
        F.sum(F.col("_total") / F.col("_n")).alias("a_receber"), F.sum("_compras").alias("partes")
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, those who bought again in each later month.

    ``purchases`` have ``cpf_digitos``. They are first summed up per customer and month, so each customer
    has few rows when the first month is looked up.
    """
    evento = parse_event_time(F.col("data_evento"))
    exact, large = money_parts(F.col("valor"))
    months = (
        purchases.where(evento.isNotNull())
        .groupBy("cpf_digitos", F.trunc(evento.cast("date"), "month").alias("_mes"))
        .agg(exact.alias("_exato"), large.alias("_grande"))
        .withColumn("_primeiro", F.min("_mes").over(Window.partitionBy("cpf_digitos")))
    )
    later = (F.months_between("_mes", "_primeiro")).cast("int")
    active = months.groupBy("_primeiro", later.alias("meses_depois")).agg(
        F.count(F.lit(1)).alias("ativos"), whole_money(F.sum("_exato"), F.sum("_grande")).alias("total_vendas")
    )
    size = F.max(F.when(F.col("meses_depois") == 0, F.col("ativos"))).over(Window.partitionBy("_primeiro"))
    return active.withColumn("clientes", size).select(
        F.date_format("_primeiro", "yyyy-MM").alias("coorte"), "meses_depois", "clientes", "ativos", (F.col("ativos") / F.col("clientes")).alias("retencao"), "total_vendas"
    )
