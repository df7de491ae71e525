"""What newly landed files change: versions of each transaction, the merged table, restated sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_refinery.functions.masks import mask_card, mask_tax_id
from txn_refinery.functions.text import normalize_state
from txn_refinery.functions.times import parse_event_time
from txn_refinery.operators import history
from txn_refinery.operators.common import finite_non_negative
from txn_refinery.operators.summary import money_parts, whole_money
from txn_refinery.schema import RECORD_FIELDS
from txn_refinery.sources import landing
from txn_refinery.sources.tables import bronze_records, landed_files


def _fresh_records(spark: SparkSession, tables: str) -> DataFrame:
    return landing.good_records(landing.parse_files(landing.distinct_files(landed_files(spark, tables))))


def transaction_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each transaction, landed or newly landed, with the period in which it was current."""
    columns = [*RECORD_FIELDS, "arquivo"]
    return history.version_history(bronze_records(spark, tables).select(columns).union(_fresh_records(spark, tables).select(columns)))


def merged_silver(spark: SparkSession, tables: str) -> DataFrame:
    """The silver table after all newly landed files were merged by id, stated as one query."""
    newest = history.newest_versions(bronze_records(spark, tables), _fresh_records(spark, tables)).select("depois.*")
    return newest.select(
        "id_transacao", "data_evento", "valor", "cliente_nome", "cidade", "estado", "parcelas",
        mask_tax_id(F.col("cliente_cpf")).alias("cpf_mascarado"), mask_card(F.col("cartao")).alias("cartao_tokenizado"), "arquivo",
    )


def restate_sales(versions: DataFrame) -> DataFrame:
    """Monthly sales per state before and after a merge, from ``history.newest_versions``.

    A correction leaves the month and state of the version it replaces and counts in its own. Each
    transaction gives one row a state of the table; NULL months and states are groups like any other.
    """

    def side(version: str, before: bool) -> Column:
        record = F.col(version)
        return F.struct(record["data_evento"].alias("quando"), record["estado"].alias("onde"), record["valor"].alias("valor"), F.lit(before).alias("antes"))

    sides = versions.select(F.inline(F.array(side("antes", True), side("depois", False)))).where(finite_non_negative(F.col("valor")))
    groups = sides.groupBy(F.date_format(parse_event_time(F.col("quando")), "yyyy-MM").alias("mes"), normalize_state(F.col("onde")).alias("uf"))
    parts = {name: money_parts(F.when(F.col("antes") == before, F.col("valor"))) for name, before in (("publicado", True), ("revisado", False))}
    totals = [F.coalesce(whole_money(*sums), F.lit(0.0)).alias(f"total_{name}") for name, sums in parts.items()]
    return groups.agg(*totals, F.count_if("antes").alias("qtd_publicada"), F.count_if(~F.col("antes")).alias("qtd_revisada"))


def gold_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Published and revised monthly sales per state, side by side."""
    return restate_sales(history.newest_versions(bronze_records(spark, tables), _fresh_records(spark, tables)))
