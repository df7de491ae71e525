"""Jobs over the input tables that write lake folders and read back what they wrote.

Each function takes ``(spark, tables)``; outputs go to a fresh folder below the shared folder
named by ``spark.checkpoint.dir``. The returned DataFrame reads the written files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_refinery.functions import synthetic
from txn_refinery.functions.keys import batch_epoch, batch_index
from txn_refinery.operators.summary import total_order
from txn_refinery.plans import lake
from txn_refinery.schema import BRONZE_FIELDS, DATE_FOLDERS, RECORD_FIELDS, RECORD_SCHEMA, SILVER_COLUMNS
from txn_refinery.sources import landing, storage
from txn_refinery.sources.tables import bronze_records, landed_files, states

#: Run time used when a job over the input tables is given none, so reruns are comparable.
DEFAULT_RUN_TIME = dt.datetime(2025, 1, 15, 0, 0, 0, tzinfo=dt.timezone.utc)

#: Run time of the first silver build in a backfill.
FIRST_RUN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

#: Ingestion dates a backfill recomputes by default.
BACKFILL_DATES = ("2024-03-05", "2024-07-19")


def _landed_bronze(spark: SparkSession, tables: str, name: str) -> str:
    root = storage.new_work_dir(spark, name)
    lake.ingest(lake.with_ingestion_folders(bronze_records(spark, tables)), root, show=False)
    return root


def bronze_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Land every bronze record under its ingestion-date folder and read the folder back."""
    root = storage.new_work_dir(spark, "bronze")
    lake.ingest(lake.with_ingestion_folders(bronze_records(spark, tables)), root, show=True)
    return storage.read_small_files(spark, f"{root}/raw", partition_cols=DATE_FOLDERS).drop("caminho")


def sink_json_batched(spark: SparkSession, tables: str, max_rows: int = storage.PRODUCER_BATCH_SIZE) -> DataFrame:
    """Write the records as JSON files of at most ``max_rows`` records; report the records read
    back and whether every file kept the cap."""
    folder = storage.new_work_dir(spark, "batched")
    storage.append_json(bronze_records(spark, tables), folder, max_records_per_file=max_rows)
    per_file = storage.read_small_files(spark, folder).groupBy("caminho").agg(F.count(F.lit(1)).alias("n"))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("linhas"),
        F.coalesce(F.max("n") <= F.lit(max_rows), F.lit(True)).alias("dentro_do_limite"),
    )


def scan_with_fallback(spark: SparkSession, tables: str, fallback: DataFrame | None = None) -> DataFrame:
    """Read the landed bronze folder, or the caller's ``fallback`` (by default no rows) when it is
    missing or holds no record."""
    root = _landed_bronze(spark, tables, "fallback")
    fallback = spark.createDataFrame([], RECORD_SCHEMA) if fallback is None else fallback
    records, used, _ = storage.read_with_fallback(spark, f"{root}/raw", fallback)
    print(f"fallback used: {used}")
    return records


def silver_refine(spark: SparkSession, tables: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Refine bronze into silver Parquet (overwritten) and read the table back."""
    path = f"{storage.new_work_dir(spark, 'silver')}/transacoes_seguras"
    lake.build_silver(bronze_records(spark, tables), path, run_time=run_time)
    return spark.read.parquet(path).select(*SILVER_COLUMNS)


def gold_sales_by_state(spark: SparkSession, tables: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Build silver, then gold per state (overwritten Parquet), and read gold back in order."""
    root = storage.new_work_dir(spark, "gold")
    silver_path, gold_path = f"{root}/silver", f"{root}/gold"
    lake.build_silver(bronze_records(spark, tables), silver_path, run_time=run_time, show=False)
    lake.build_gold(spark.read.parquet(silver_path), gold_path)
    return spark.read.parquet(gold_path).orderBy(*total_order())


def stage_row_counts(spark: SparkSession, tables: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Rows at each refinement stage, observed while silver and gold are written."""
    root = storage.new_work_dir(spark, "stages")
    report = lake.build_silver(bronze_records(spark, tables), f"{root}/silver", run_time=run_time, show=False)
    gold_rows = lake.build_gold(spark.read.parquet(f"{root}/silver"), f"{root}/gold", show=False)
    rows = [
        ("bronze", report.bronze_rows),
        ("valor_nulo", report.null_amounts),
        ("valor_negativo", report.negative_amounts),
        ("silver", report.silver_rows),
        ("gold", gold_rows),
    ]
    return spark.createDataFrame(rows, "etapa string, linhas bigint")


def audit_layers(spark: SparkSession, tables: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Land bronze, refine silver, summarise gold, then audit the three layers."""
    root = _landed_bronze(spark, tables, "audit")
    layers = lake.lake_layers(root)
    bronze = storage.read_small_files(spark, layers[0][1]).select(*RECORD_FIELDS)
    lake.build_silver(bronze, layers[1][1], run_time=run_time, show=False)
    lake.build_gold(spark.read.parquet(layers[1][1]), layers[2][1], show=False)
    return lake.audit_layers(spark, layers, {"bronze": RECORD_SCHEMA})


def medallion_run(spark: SparkSession, tables: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Ingest, silver, gold and audit over one fresh root; rows and seconds per stage."""
    root = storage.new_work_dir(spark, "medallion")
    return lake.run_medallion(spark, bronze_records(spark, tables), root, run_time)


def medallion_optional_stages(spark: SparkSession, tables: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Two runs over one growing lake: first the landed records without gold, then the newly landed
    files without audit. One row per run and stage; ``executada`` is false for a stage switched off."""
    root = storage.new_work_dir(spark, "medallion-stages")
    fresh = landing.good_records(landing.parse_files(landing.distinct_files(landed_files(spark, tables))))
    rows = []
    for run, (records, gold) in enumerate([(bronze_records(spark, tables), False), (fresh, True)], 1):
        done = lake.run_medallion(spark, records, root, run_time, gold=gold, audit=not gold)
        counts = {r.etapa: r.linhas for r in done.collect()}
        rows += [(run, stage, stage in counts, counts.get(stage)) for stage in ("bronze", "silver", "gold", "auditoria")]
    return spark.createDataFrame(rows, "execucao int, etapa string, executada boolean, linhas bigint")


def silver_from_landing(spark: SparkSession, tables: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Refine all newly landed files into silver through the validated read; read the table back."""
    root = storage.new_work_dir(spark, "silver-landing")
    lake.build_silver_from_landing(landed_files(spark, tables), f"{root}/silver", f"{root}/quarantine", run_time)
    return spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS)


def silver_by_event_date(spark: SparkSession, tables: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    path = f"{storage.new_work_dir(spark, 'silver-event')}/silver"
    lake.build_silver_by_event_date(bronze_records(spark, tables), path, run_time)
    return spark.read.parquet(path).select(*SILVER_COLUMNS, "dia_evento")


def silver_backfill_dates(
    spark: SparkSession, tables: str, dates=BACKFILL_DATES,
    first_run_time: dt.datetime = FIRST_RUN_TIME, run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build silver by ingestion date, then recompute only ``dates`` at ``run_time``."""
    path = f"{storage.new_work_dir(spark, 'silver-backfill')}/silver"
    bronze = bronze_records(spark, tables)
    lake.build_silver_by_ingestion_date(bronze, path, first_run_time)
    lake.build_silver_by_ingestion_date(bronze, path, run_time, dates=dates)
    return spark.read.schema(_silver_by_date_schema(spark, path)).parquet(path).select(*SILVER_COLUMNS, *DATE_FOLDERS)


def _silver_by_date_schema(spark: SparkSession, path: str):
    inferred = spark.read.parquet(path).schema
    fields = [f for f in inferred.fields if f.name not in DATE_FOLDERS]
    return T.StructType(fields + [T.StructField(d, T.StringType()) for d in DATE_FOLDERS])


def silver_block_critical_nulls(spark: SparkSession, tables: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Silver that blocks rows missing an id or a state; blocked rows go to a quarantine table."""
    root = storage.new_work_dir(spark, "silver-required")
    counts = lake.build_silver_blocking_nulls(
        bronze_records(spark, tables), f"{root}/silver", f"{root}/quarantine", run_time=run_time
    )
    counts.show(truncate=False)
    return spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS)


# --------------------------------------------------------------------------- merge by id

#: Rows that a hash bucket of a new id-keyed table holds on average.
BUCKET_ROWS = 1_000_000

#: Folders of an id-keyed table: its number of buckets, then the bucket.
BUCKET_FOLDERS = ["_buckets", "_bucket"]


def _in_buckets(df: DataFrame, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("id_transacao"), F.lit(buckets)).cast("int")
    placed = df.withColumns({"_buckets": F.lit(buckets), "_bucket": bucket})
    return placed.hint("rebalance", "_bucket")  # few files a bucket


def _versioned(df: DataFrame, origin: int) -> DataFrame:
    gated = df.where((F.col("valor") >= 0) & F.col("id_transacao").isNotNull())
    masked = lake.refine(gated, drop=(), run_time=DEFAULT_RUN_TIME).drop("data_processamento")
    return masked.select(
        "id_transacao", "data_evento", "valor", "cliente_nome", "cidade", "estado", "parcelas",
        "cpf_mascarado", "cartao_tokenizado", "arquivo",
        F.struct(
            F.lit(origin).alias("o"), batch_epoch(F.col("arquivo")).alias("e"), batch_index(F.col("arquivo")).alias("i"),
            F.col("data_evento").alias("t"), F.col("valor").alias("v"),
        ).alias("_versao"),
    )


def _newest(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c != "_versao"]
    return df.groupBy("id_transacao").agg(F.max_by(F.struct(*cols, "_versao"), F.col("_versao")).alias("_r")).select("_r.*")


def create_by_id(records: DataFrame, table: str, origin: int = 0, bucket_rows: int = BUCKET_ROWS) -> None:
    """Write refined records as a new silver table with the newest version of each id, in as many
    hash buckets as its size asks for. The number is part of the folder names, where merges find it."""
    buckets = max(1, -(-records.count() // bucket_rows))
    _in_buckets(_newest(_versioned(records, origin)), buckets).write.partitionBy(*BUCKET_FOLDERS).parquet(table)


def merge_by_id(spark: SparkSession, table: str, updates: DataFrame, origin: int) -> int:
    """Merge refined updates into a table made by ``create_by_id``.

    Matched ids take the newer version, new ids are inserted, and only the buckets the updates
    touch are rewritten, once. A rerun of the same merge changes nothing. Returns the update rows
    without an id, which are reported and not merged.
    """
    current = spark.read.parquet(table)
    buckets = current.select("_buckets").first()[0]
    without_id = Observation("sem_id")
    updates = updates.observe(without_id, F.count_if(F.col("id_transacao").isNull()).alias("n"))
    staging = storage.new_work_dir(spark, "merge")
    _in_buckets(_newest(_versioned(updates, origin)), buckets).write.parquet(staging)
    incoming = spark.read.parquet(staging)
    touched = [r[0] for r in incoming.select("_bucket").distinct().collect()]
    merged = _newest(current.where(F.col("_bucket").isin(touched)).unionByName(incoming).drop(*BUCKET_FOLDERS))
    # Spark puts the new partitions in place only after all of them are written
    storage.replace_partitions(_in_buckets(merged, buckets), table, BUCKET_FOLDERS)
    storage.remove_path(spark, staging)
    return without_id.get["n"]


def silver_upsert_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Start silver from the landed records, merge the newly landed files, read it back."""
    table = f"{storage.new_work_dir(spark, 'silver-upsert')}/silver"
    create_by_id(bronze_records(spark, tables), table)
    fresh = landing.good_records(landing.parse_files(landing.distinct_files(landed_files(spark, tables))))
    skipped = merge_by_id(spark, table, fresh, 1)
    print(f"records without id, not merged: {skipped}")
    return spark.read.parquet(table).select(
        "id_transacao", "data_evento", "valor", "cliente_nome", "cidade", "estado", "parcelas",
        "cpf_mascarado", "cartao_tokenizado", "arquivo",
    )


# --------------------------------------------------------------------------- compaction


def compact_date_folders(spark: SparkSession, root: str, target_file_bytes: int = 128 * 1024 * 1024) -> list[str]:
    """Rewrite each ``ano=/mes=/dia=`` folder that holds several files as few large files.

    Every record is copied as it was written, on a line of its own, so fields outside the bronze schema
    stay too; arrays, on one line or many, are taken apart. A folder without records, or with an array
    that does not parse, stays as it is. New files are written to a staging folder first;
    only when that job has succeeded is each old folder moved aside and the new one moved into its
    place. A move that fails raises, with the old files back in place. The old files stay in
    ``<root>/_replaced-...`` for their owner to delete. Returns the folders that were compacted.
    """
    raw = f"{root.rstrip('/')}/raw"
    folder = F.regexp_extract(F.col("path"), r"^(.*)/[^/]+$", 1)
    per_folder = (
        storage.files_below(spark, raw)
        .groupBy(folder.alias("pasta"))
        .agg(F.count(F.lit(1)).alias("arquivos"), F.sum("length").alias("bytes"))
        .where(F.col("arquivos") > 1)
        .collect()
    )
    if not per_folder:
        return []
    wanted = {}
    for row in per_folder:
        rel = row["pasta"].split("/raw/", 1)[1]
        wanted[rel] = max(1, min(row["arquivos"] - 1, -(-row["bytes"] // target_file_bytes)))
    run = uuid.uuid4().hex
    staging, retired = f"{root.rstrip('/')}/_compact-{run}", f"{root.rstrip('/')}/_replaced-{run}"
    files = storage.folder_as_files(spark, [row["pasta"] for row in per_folder])
    key = F.concat(F.lit("raw/"), F.substring_index("caminho", "/raw/", -1))
    taken_apart = storage.new_work_dir(spark, "lines")
    landing.files_as_lines(files.withColumn("caminho", key)).write.parquet(taken_apart)
    lines = lake.with_ingestion_folders(spark.read.parquet(taken_apart), "caminho")
    rel_col = F.concat(F.lit("ano="), "ano", F.lit("/mes="), "mes", F.lit("/dia="), "dia")
    found = lines.groupBy(rel_col.alias("pasta")).agg(F.count_if(F.col("linha").isNull()).alias("ilegiveis"))
    whole = {row["pasta"] for row in found.collect() if not row["ilegiveis"]}
    wanted = {rel: count for rel, count in wanted.items() if rel in whole}
    planned = spark.createDataFrame(list(wanted.items()), "pasta string, arquivos long")
    salt = F.pmod(F.xxhash64("linha"), F.col("arquivos"))
    (
        lines.join(planned, rel_col == F.col("pasta"))
        .repartition(max(1, sum(wanted.values())), "pasta", salt)
        .select("linha", *DATE_FOLDERS)
        .write.partitionBy(*DATE_FOLDERS)
        .text(staging)
    )
    storage.remove_path(spark, taken_apart)
    for rel in wanted:
        storage.change_suffix(spark, f"{staging}/{rel}", ".txt", ".json")
        storage.make_dirs(spark, f"{retired}/{rel}".rsplit("/", 1)[0])
        if not storage.rename_path(spark, f"{raw}/{rel}", f"{retired}/{rel}"):
            raise OSError(f"could not move {raw}/{rel} aside; it is unchanged, new files are in {staging}")
        if not storage.rename_path(spark, f"{staging}/{rel}", f"{raw}/{rel}"):
            back = storage.rename_path(spark, f"{retired}/{rel}", f"{raw}/{rel}")
            raise OSError(f"could not publish {staging}/{rel}; old files are in {raw if back else retired}/{rel}")
    storage.remove_path(spark, staging)
    return list(wanted)


# --------------------------------------------------------------------------- synthetic data


def generate_transactions(
    spark: SparkSession, n: int, seed: int, start: dt.datetime, end: dt.datetime, state_codes: list[str]
) -> DataFrame:
    """``n`` synthetic bronze records, a pure function of ``(seed, row id)``."""
    rid = F.col("id")
    return spark.range(n).select(
        synthetic.uuid4(seed, rid).alias("id_transacao"),
        synthetic.event_text(seed, rid, start, end).alias("data_evento"),
        synthetic.amount(seed, rid).alias("valor"),
        synthetic.person_name(seed, rid).alias("cliente_nome"),
        synthetic.cpf(seed, rid).alias("cliente_cpf"),
        synthetic.card(seed, rid).alias("cartao"),
        synthetic.city(seed, rid).alias("cidade"),
        synthetic.pick(state_codes, seed, rid, "estado").alias("estado"),
    )


def _state_codes(spark: SparkSession, tables: str) -> list[str]:
    # the state table is a fixed list of 27 codes; it is read whole to pick from it
    return sorted(r[0] for r in states(spark, tables).select("uf").distinct().collect())


def synthetic_transactions(
    spark: SparkSession, tables: str, n: int | None = None, seed: int = 42,
    start: dt.datetime = dt.datetime(2024, 1, 1), end: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """As many synthetic records as the bronze table has rows (or ``n``)."""
    n = bronze_records(spark, tables).count() if n is None else n
    return generate_transactions(spark, n, seed, start, end, _state_codes(spark, tables))


def synthetic_amounts(spark: SparkSession, tables: str, n: int | None = None, seed: int = 42) -> DataFrame:
    n = bronze_records(spark, tables).count() if n is None else n
    return spark.range(n).select(F.col("id").alias("row_id"), synthetic.amount(seed, F.col("id")).alias("valor"))


def synthetic_identities(spark: SparkSession, tables: str, n: int | None = None, seed: int = 42) -> DataFrame:
    n = bronze_records(spark, tables).count() if n is None else n
    codes = _state_codes(spark, tables)
    rid = F.col("id")
    return spark.range(n).select(
        rid.alias("row_id"),
        synthetic.uuid4(seed, rid).alias("id_transacao"),
        synthetic.person_name(seed, rid).alias("cliente_nome"),
        synthetic.cpf(seed, rid).alias("cliente_cpf"),
        synthetic.card(seed, rid).alias("cartao"),
        synthetic.city(seed, rid).alias("cidade"),
        synthetic.pick(codes, seed, rid, "estado").alias("estado"),
    )


def synthetic_bronze_ingest(
    spark: SparkSession, tables: str, n: int | None = None, seed: int = 42, run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Generate a run's records (events up to a minute before the run) and land them under the
    run date's folder in files of at most 50 records; read the landed folder back."""
    n = bronze_records(spark, tables).count() if n is None else n
    end = run_time.replace(tzinfo=None) + dt.timedelta(microseconds=1)
    records = generate_transactions(spark, n, seed, end - dt.timedelta(minutes=1), end, _state_codes(spark, tables))
    root = storage.new_work_dir(spark, "synthetic")
    lake.ingest(lake.with_run_date_folders(records, run_time), root, fields=BRONZE_FIELDS)
    landed = storage.read_small_files(spark, f"{root}/raw", partition_cols=DATE_FOLDERS)
    return landed.select(*BRONZE_FIELDS, *DATE_FOLDERS)
