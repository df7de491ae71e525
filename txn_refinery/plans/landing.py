"""Reports over landed batch files (``lotes_json``: key, modification time, body)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_refinery.functions.keys import is_data_file
from txn_refinery.functions.masks import mask_card, mask_tax_id
from txn_refinery.operators import dedup
from txn_refinery.operators.quality import is_empty as has_no_rows
from txn_refinery.schema import BRONZE_FIELDS
from txn_refinery.sources import landing, storage
from txn_refinery.sources.tables import bronze_records, landed_files


def _items(spark: SparkSession, tables: str) -> DataFrame:
    return landing.parse_files(landing.distinct_files(landed_files(spark, tables)))


def bronze_json_validated_read(spark: SparkSession, tables: str) -> DataFrame:
    """Good records of every data file, with the fixed bronze schema and the file key."""
    return landing.good_records(_items(spark, tables))


def quarantine_bad_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every rejected body, line or record with its file and exact raw text."""
    return landing.rejected_items(_items(spark, tables))


def scan_latest_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Good records of the newest data file only."""
    return landing.latest_file_records(landed_files(spark, tables))


def duplicate_uploads_report(spark: SparkSession, tables: str) -> DataFrame:
    return dedup.duplicate_uploads_report(landed_files(spark, tables))


def landing_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per listed file: whether it is data, its shape, and good and rejected items."""
    return landing.file_audit(landed_files(spark, tables))


def landing_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Account for everything landed per day (UTC): data files, good and rejected items, good records
    by what the silver gate does with them, and sensitive values that the silver masks leave as they are."""
    files = landing.distinct_files(landed_files(spark, tables)).where(is_data_file(F.col("caminho")))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("modificado_em") / 86_400_000_000).cast("int"))
    kept = F.col("valido") & (F.col("valor") >= 0)
    counts = landing.parse_files(files).groupBy(day.alias("dia")).agg(
        F.count_if("valido").alias("bons"),
        F.count_if(~F.col("valido")).alias("rejeitados"),
        F.count_if(F.col("valido") & (F.col("valor") < 0)).alias("negativos"),
        F.count_if(F.col("valido") & F.col("valor").isNull()).alias("nulos"),
        F.count_if(kept).alias("silver"),
        F.count_if(kept & (mask_tax_id(F.col("cliente_cpf")) == F.col("cliente_cpf"))).alias("cpf_inalterados"),
        F.count_if(kept & (mask_card(F.col("cartao")) == F.col("cartao"))).alias("cartao_inalterados"),
    )
    listed = files.groupBy(day.alias("dia")).agg(F.count(F.lit(1)).alias("arquivos"))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]]
    return listed.join(counts, "dia", "left").select("dia", "arquivos", *numbers)


def schema_drift_report(spark: SparkSession, tables: str, expected=BRONZE_FIELDS) -> DataFrame:
    """Fields that parsed objects add ('extra') or omit ('ausente'), with objects, files and the
    earliest modification time of those files."""
    objects = _items(spark, tables).where(F.col("campos").isNotNull())
    wanted = F.array(*[F.lit(f) for f in expected])

    def findings(fields, kind: str):
        return F.transform(fields, lambda f: F.struct(f.alias("campo"), F.lit(kind).alias("tipo")))

    found = F.concat(findings(F.array_except("campos", wanted), "extra"), findings(F.array_except(wanted, "campos"), "ausente"))
    return objects.select("caminho", "modificado_em", F.inline(found)).groupBy("campo", "tipo").agg(
        F.count(F.lit(1)).alias("objetos"),
        F.count_distinct("caminho").alias("arquivos"),
        F.min("modificado_em").alias("primeira_vez"),
    )


def is_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Emptiness of a table, a filtered table, the good records of landed files and an empty
    folder; each test stops at the first row it finds."""
    bronze = bronze_records(spark, tables)
    folder = storage.new_work_dir(spark, "empty")
    storage.make_dirs(spark, folder)
    try:
        empty_folder = not storage.has_nonempty_file(spark, folder)
    finally:
        storage.remove_path(spark, folder)
    results = [
        ("transacoes_brutas", has_no_rows(bronze)),
        ("negativos_extremos", has_no_rows(bronze.where(F.col("valor") < F.lit(-10_000_000.0)))),
        ("lotes_json", has_no_rows(landing.good_records(landing.parse_files(landed_files(spark, tables))))),
        ("pasta_vazia", empty_folder),
    ]
    return spark.createDataFrame(results, "entrada string, vazia boolean")
