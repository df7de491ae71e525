"""The lake jobs: bronze landing, silver refinement, gold summary, audit and their variants."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txn_refinery.functions.keys import folder_day, folder_month, folder_year, ingestion_date
from txn_refinery.functions.masks import DEFAULT_RULES
from txn_refinery.functions.times import parse_event_time
from txn_refinery.operators.masking import apply_masks
from txn_refinery.operators.quality import is_empty, keep_non_negative, missing_value
from txn_refinery.operators.summary import preview, sales_summary, show_preview, total_order
from txn_refinery.schema import DATE_FOLDERS, RECORD_FIELDS, RECORD_SCHEMA
from txn_refinery.sources import landing, storage


def run_time_literal(run_time: dt.datetime | None = None):
    """The run time as a literal, fixed once: the given value or the current UTC instant."""
    if run_time is None:
        run_time = dt.datetime.now(dt.timezone.utc)
    return F.lit(run_time).cast("timestamp")


def stamp(df: DataFrame, run_time: dt.datetime | None = None, column: str = "data_processamento") -> DataFrame:
    """Append one processing time to every row. It is a literal, so re-reading or previewing the
    result shows the same value, unlike ``current_timestamp()``, which each query re-evaluates."""
    return df.withColumn(column, run_time_literal(run_time))


def with_ingestion_folders(df: DataFrame, key: str = "arquivo") -> DataFrame:
    """Add ``ano``, ``mes``, ``dia`` text taken from each record's batch-file key."""
    k = F.col(key)
    return df.withColumns({"ano": folder_year(k), "mes": folder_month(k), "dia": folder_day(k)})


def with_run_date_folders(df: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Add ``ano``, ``mes``, ``dia`` text of the run date, for newly generated records."""
    return df.withColumns(
        {"ano": F.lit(f"{run_time:%Y}"), "mes": F.lit(f"{run_time:%m}"), "dia": F.lit(f"{run_time:%d}")}
    )


# --------------------------------------------------------------------------- bronze


def ingest(df: DataFrame, root: str, max_records_per_file: int | None = storage.PRODUCER_BATCH_SIZE,
           fields=RECORD_FIELDS, show: bool = True) -> str:
    """Append records (with ``ano``, ``mes``, ``dia`` text columns) as JSON under ``root``/raw.

    Nothing is validated, masked or de-duplicated. Returns the landing folder and, when asked,
    previews the newest file of the latest date folder among those just written to.
    """
    landed = Observation("pastas")
    latest = F.max(F.struct(*DATE_FOLDERS)).alias("ultima")
    records = df.select(*fields, *DATE_FOLDERS)
    folder = storage.land_json(records.observe(landed, latest) if show else records, root, DATE_FOLDERS, max_records_per_file)
    if show:
        spark = df.sparkSession
        day = landed.get["ultima"]
        newest = storage.latest_file(spark, "/".join([folder, *[f"{d}={day[d]}" for d in DATE_FOLDERS]])) if day and all(day) else None
        if newest:
            show_preview(spark.read.schema(RECORD_SCHEMA).json(newest), 5, f"latest batch: {newest}")
    return folder


# --------------------------------------------------------------------------- silver


def refine(df: DataFrame, rules=None, amount: str = "valor", required=(), run_time=None,
           drop=("arquivo",)) -> DataFrame:
    """Silver rules: keep ``amount >= 0`` (NULL dropped, NaN kept), optionally block rows whose
    required columns are missing, mask sensitive columns, stamp the run time, drop file metadata."""
    kept = keep_non_negative(df, amount)
    for column in required:
        kept = kept.where(~missing_value(kept, column))
    masked = apply_masks(kept, DEFAULT_RULES if rules is None else rules)
    return stamp(masked, run_time).drop(*[c for c in drop if c in df.columns])


@dataclass
class SilverReport:
    """What a silver run saw: rows read, drops by reason, rows written, sensitive values that the
    masks left as they were, and the negative finding."""

    bronze_rows: int
    null_amounts: int
    negative_amounts: int
    silver_rows: int
    unmasked_values: int
    severity: str = field(init=False)

    def __post_init__(self):
        self.severity = "ERROR" if self.negative_amounts > 0 else "INFO"


def build_silver(bronze: DataFrame, silver_path: str, run_time=None, rules=None, required=(),
                 partition_cols=(), show: bool = True) -> SilverReport:
    """Refine bronze into a Parquet table that is overwritten, in one pass over bronze.

    The bronze, NULL-amount and negative-amount counts are observed while the write runs, so
    reporting adds no pass of its own. The preview reads back what was written.
    """
    masks = DEFAULT_RULES if rules is None else rules
    unchanged = [((F.col("valor") >= 0) & (mask(F.col(c)) == F.col(c))).cast("int") for c, (_, mask) in masks.items() if c in bronze.columns]
    seen = Observation("bronze")
    observed = bronze.observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("valor").isNull()).alias("nulls"),
        F.count_if(F.col("valor") < 0).alias("negatives"),
        *[F.coalesce(F.sum(u), F.lit(0)).alias(f"unmasked_{i}") for i, u in enumerate(unchanged)],
    )
    written = Observation("silver")
    silver = refine(observed, rules=rules, required=required, run_time=run_time)
    silver = silver.observe(written, F.count(F.lit(1)).alias("rows"))
    storage.replace_table(silver, silver_path, partition_cols)
    b, s = seen.get, written.get
    report = SilverReport(b["rows"], b["nulls"], b["negatives"], s["rows"], sum(b[f"unmasked_{i}"] for i in range(len(unchanged))))
    if show:
        print(f"negative amounts: {report.negative_amounts} ({report.severity}); NULL amounts: {report.null_amounts}; "
              f"sensitive values left unmasked: {report.unmasked_values}")
        show_preview(bronze.sparkSession.read.parquet(silver_path), 5, "silver")
    return report


def build_silver_from_landing(files: DataFrame, silver_path: str, quarantine_path: str, run_time=None,
                              show: bool = True) -> SilverReport:
    """Refine a whole landing folder, given as its files with their bodies, into silver.

    Files go through the validated read, so a bad record never costs the good ones beside it;
    rejected items go to the quarantine table with their file and exact raw text. Without any good
    record this raises, and both tables stay as they were.
    """
    spark = files.sparkSession
    parsed = storage.new_work_dir(spark, "items")
    landing.parse_files(landing.distinct_files(files)).write.parquet(parsed)
    items = spark.read.parquet(parsed)
    good = landing.good_records(items)
    if is_empty(good):
        raise ValueError("the landing folder holds no good record")
    storage.replace_table(landing.rejected_items(items), quarantine_path)
    report = build_silver(good, silver_path, run_time=run_time, show=show)
    if show:
        print(f"good records: {report.bronze_rows}; rejected items: {spark.read.parquet(quarantine_path).count()}")
    storage.remove_path(spark, parsed)
    return report


# --------------------------------------------------------------------------- gold


def build_gold(silver: DataFrame, gold_path: str, keys=("estado",), show: bool = True) -> int:
    """Summarise silver per key into a Parquet table (overwritten), largest total first.

    Returns the number of gold rows, observed during the write.
    """
    written = Observation("gold")
    gold = sales_summary(silver, keys).orderBy(*total_order("total_vendas", keys[0]))
    storage.replace_table(gold.observe(written, F.count(F.lit(1)).alias("rows")), gold_path)
    if show:
        top = preview(silver.sparkSession.read.parquet(gold_path), 5, total_order("total_vendas", keys[0]))
        show_preview(top, 5, "gold: top five")
    return written.get["rows"]


# --------------------------------------------------------------------------- audit


def audit_layers(spark: SparkSession, layers, schemas=None, show: bool = True) -> DataFrame:
    """Read each ``(name, path, format)`` layer and report ``(camada, formato, status, linhas)``.

    ``status`` is 'ok' with rows, 'vazia' when readable but empty or the format is unknown, and
    'erro' when the path is missing or the read fails. A failing layer never stops the others.
    JSON layers are read at any folder depth.
    """
    schemas = schemas or {}
    rows = []
    for name, path, fmt in layers:
        status, count = "vazia", 0
        if fmt in ("json", "parquet"):
            try:
                if not storage.path_exists(spark, path):
                    raise FileNotFoundError(path)
                if fmt == "json":
                    df = storage.scan_json_recursive(spark, path, schema=schemas.get(name))
                else:
                    df = spark.read.parquet(path)
                count = df.count()
                status = "ok" if count > 0 else "vazia"
                if show and count:
                    show_preview(df, 5, f"{name} ({fmt})")
            except Exception as exc:  # the audit reports a broken layer instead of stopping
                status, count = "erro", 0
                if show:
                    print(f"{name}: {type(exc).__name__}: {exc}")
        rows.append((name, fmt, status, count if status == "ok" else 0))
    return spark.createDataFrame(rows, "camada string, formato string, status string, linhas bigint")


def lake_layers(root: str):
    """The three layers of a lake rooted at ``root``."""
    return [
        ("bronze", f"{root}/raw", "json"),
        ("silver", f"{root}/silver/transacoes_seguras", "parquet"),
        ("gold", f"{root}/gold/vendas_por_estado", "parquet"),
    ]


# --------------------------------------------------------------------------- whole run


def run_medallion(spark: SparkSession, records: DataFrame, root: str, run_time=None, show: bool = False,
                  gold: bool = True, audit: bool = True) -> DataFrame:
    """Ingest, refine, summarise and audit over one root, one run time shared by all stages.

    Records are added to those landed before, and silver is rebuilt from all of them. ``gold`` and
    ``audit`` switch their stage off, which then writes nothing and has no row in the result.

    A failure in ingest, silver or gold propagates; an audit failure becomes an 'erro' row.
    Returns ``(etapa, linhas, segundos)`` for each stage that ran.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    layers = lake_layers(root)
    stages = []

    t0 = time.perf_counter()
    landed = records.transform(with_ingestion_folders) if "ano" not in records.columns else records
    observed = Observation("ingest")
    ingest(landed.observe(observed, F.count(F.lit(1)).alias("rows")), root, show=show)
    stages.append(("bronze", observed.get["rows"], time.perf_counter() - t0))

    t0 = time.perf_counter()
    bronze = storage.read_small_files(spark, layers[0][1]).select(*RECORD_FIELDS)
    report = build_silver(bronze, layers[1][1], run_time=run_time, show=show)
    stages.append(("silver", report.silver_rows, time.perf_counter() - t0))

    if gold:
        t0 = time.perf_counter()
        gold_rows = build_gold(spark.read.parquet(layers[1][1]), layers[2][1], show=show)
        stages.append(("gold", gold_rows, time.perf_counter() - t0))

    if audit:
        t0 = time.perf_counter()
        try:
            audited = audit_layers(spark, layers, {"bronze": RECORD_SCHEMA}, show=show).count()
        except Exception:  # an audit failure is reported, never raised
            audited = 0
        stages.append(("auditoria", audited, time.perf_counter() - t0))
    return spark.createDataFrame(stages, "etapa string, linhas bigint, segundos double")


# --------------------------------------------------------------------------- silver variants


def build_silver_by_event_date(bronze: DataFrame, path: str, run_time=None) -> None:
    """Silver partitioned by the UTC purchase date; NULL dates land in their own partition and a
    filter on ``dia_evento`` reads only matching folders."""
    silver = refine(bronze, run_time=run_time).withColumn(
        "dia_evento", F.to_date(parse_event_time(F.col("data_evento")))
    )
    # few files a date; dates with very many rows are split over several tasks
    storage.replace_table(silver.hint("rebalance", "dia_evento"), path, ["dia_evento"])


def build_silver_by_ingestion_date(bronze: DataFrame, path: str, run_time=None, dates=None) -> None:
    """Silver partitioned by ingestion folders ``ano/mes/dia``. With ``dates`` only those dates
    are recomputed and replaced; every other partition keeps its files."""
    source = with_ingestion_folders(bronze)
    if dates is not None:
        wanted = [dt.date.fromisoformat(str(d)) for d in dates]
        source = source.where(ingestion_date(F.col("arquivo")).isin(wanted))
        silver = refine(source, run_time=run_time)
        storage.replace_partitions(silver, path, DATE_FOLDERS)
        # Spark replaces only partitions that get rows; a chosen date left without any becomes empty.
        filled = {f"{r.ano}-{r.mes}-{r.dia}" for r in silver.select(*DATE_FOLDERS).distinct().collect()}
        for day in wanted:
            folder = f"{path.rstrip('/')}/ano={day:%Y}/mes={day:%m}/dia={day:%d}"
            if day.isoformat() not in filled and storage.path_exists(silver.sparkSession, folder):
                storage.replace_table(silver.drop(*DATE_FOLDERS).limit(0), folder)
    else:
        storage.replace_table(refine(source, run_time=run_time), path, DATE_FOLDERS)


def build_silver_blocking_nulls(bronze: DataFrame, silver_path: str, quarantine_path: str,
                                required=("id_transacao", "estado"), run_time=None) -> DataFrame:
    """Silver that also blocks rows whose required columns are missing.

    Blocked rows go, with their reason, to a quarantine table beside silver. Each table is written
    by a filtered pass of its own, so nothing has to be held in memory. Returns the blocked
    counts per required column.
    """
    kept = keep_non_negative(bronze)
    reasons = F.array_compact(
        F.array(*[F.when(missing_value(kept, c), F.lit(c)) for c in required])
    )
    stamped = run_time_literal(run_time)
    tagged = kept.withColumn("_motivos", reasons)
    blocked = tagged.where(F.size("_motivos") > 0)
    storage.replace_table(
        blocked.select(*bronze.columns, F.concat_ws(",", "_motivos").alias("motivo"), stamped.alias("data_processamento")),
        quarantine_path,
    )
    storage.replace_table(refine(bronze, required=required).withColumn("data_processamento", stamped), silver_path)
    spark = bronze.sparkSession
    q = spark.read.parquet(quarantine_path)
    return q.select(F.explode(F.split("motivo", ",")).alias("coluna")).groupBy("coluna").agg(
        F.count(F.lit(1)).alias("bloqueadas")
    )
