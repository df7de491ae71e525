"""Streaming refinement, totals, de-duplication, alerts and file audit over landed files.

Each job takes a stream of files, one row ``(caminho, modificado_em, conteudo)`` a file: from a folder
by ``landed_file_stream``, or from a table that lists the files with their bodies.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txn_refinery.functions.text import normalize_state
from txn_refinery.functions.times import epoch_micros, parse_event_time
from txn_refinery.operators.arrivals import alerts_on_arrival, timely_purchases
from txn_refinery.operators.cards import HOUR
from txn_refinery.operators.common import finite_non_negative
from txn_refinery.operators.summary import money_parts, whole_money
from txn_refinery.plans.lake import refine
from txn_refinery.schema import RECORD_FIELDS
from txn_refinery.sources import landing, storage

#: Column holding the micro-batch id in tables written one partition per batch.
BATCH_COLUMN = "lote_stream"

#: Tasks for each core that write a micro-batch's purchases, at most, and the rows for which there is one more.
_WRITERS_A_CORE, _ROWS_A_WRITER = 4, 1_000_000


def landed_file_stream(
    spark: SparkSession, folder: str, max_bytes_per_trigger: int | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of new files below ``folder``: ``caminho`` (relative to the folder's parent),
    ``modificado_em`` (as exact as the file system keeps it) and ``conteudo``.

    Micro-batches are best sized by bytes. Files are taken however old they are.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "3650000d")
    )
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(folder).select(
        F.col("path").alias("caminho"),
        F.col("modificationTime").alias("modificado_em"),
        F.decode(F.col("content"), "UTF-8").alias("conteudo"),
    )
    return relative_keys(files, folder)


def relative_keys(files: DataFrame, folder: str) -> DataFrame:
    """Turn absolute file paths into keys relative to the landing folder's parent
    (``raw/ano=2025/mes=01/dia=02/lote_1735778200_0.json``)."""
    scheme = r"^[A-Za-z][A-Za-z0-9+.\-]*:/*"
    parent = re.sub(scheme, "", folder.rstrip("/").rsplit("/", 1)[0]).lstrip("/")
    plain = F.regexp_replace(F.col("caminho"), scheme, "")
    return files.withColumn(
        "caminho",
        F.when(plain.startswith(parent + "/"), F.substring(plain, len(parent) + 2, 1 << 30)).otherwise(F.col("caminho")),
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def _run(query_writer, available_now: bool) -> StreamingQuery:
    if available_now:
        query_writer = query_writer.trigger(availableNow=True)
    return query_writer.start()


def silver_incremental(
    files: DataFrame, silver_path: str, quarantine_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Refine newly landed files into silver (append) and quarantine their rejected items.

    Each micro-batch parses its files once; good records pass the silver gate, are masked and
    stamped with the batch's run time; rejected items go to the quarantine table.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        items = landing.parse_files(batch).persist()
        try:
            good = landing.good_records(items)
            silver = refine(good, run_time=dt.datetime.now(dt.timezone.utc), drop=())
            _write_batch(silver, silver_path, batch_id)
            _write_batch(landing.rejected_items(items), quarantine_path, batch_id)
        finally:
            items.unpersist()

    return _run(files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), available_now)


def state_sales(
    files: DataFrame, table: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Running rounded sales and non-NULL id counts per normalized state, kept in the stream's
    state store and rewritten whole into ``table`` after every micro-batch."""
    records = landing.good_records(landing.parse_files(files))
    exact, large = money_parts(F.col("valor"))
    totals = (
        records.where(finite_non_negative(F.col("valor")))
        .groupBy(normalize_state(F.col("estado")).alias("uf"))
        .agg(exact.alias("_exato"), large.alias("_grande"), F.count("id_transacao").alias("qtd_transacoes"))
    )
    total = whole_money(F.col("_exato"), F.col("_grande"), 2).alias("total_vendas")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("uf", total, "qtd_transacoes").write.mode("overwrite").parquet(table)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _first_of_each_id(files: DataFrame, *also: str) -> DataFrame:
    """The first-arriving record of each transaction id, in the micro-batch in which it arrives, with ``arquivo``
    and the item columns ``also``. Arrival goes by file time, key and offset."""
    items = landing.parse_files(files).where("valido AND id_transacao IS NOT NULL")
    record = F.struct(*[c for c in RECORD_FIELDS if c != "id_transacao"], F.col("caminho").alias("arquivo"), *also)
    return (
        items.withColumn("_lote", F.current_timestamp())  # one value a micro-batch, the same when it is repeated
        .groupBy("id_transacao")
        .agg(
            F.min_by(record, F.struct("_lote", "modificado_em", "caminho", "posicao")).alias("_r"),
            F.min("_lote").alias("_de"),
            F.max("_lote").alias("_ate"),
        )
        .where("_de = _ate")  # ids that an earlier micro-batch has passed span two of them
        .select("id_transacao", "_r.*")
        .select(*RECORD_FIELDS, "arquivo", *also)
    )


def dedup_by_id(
    files: DataFrame, table: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Pass each transaction id once: the first-arriving record (file time, key, offset) wins,
    later re-sends are dropped.

    Passed ids are kept in the stream's state store, so a micro-batch touches only its own ids and never
    reads the history. For a long history, choose Spark's RocksDB state store, which keeps them on disk.
    """
    first = _first_of_each_id(files)
    writer = first.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: _write_batch(batch, table, batch_id))
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def card_alerts(
    files: DataFrame, table: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Alert on each purchase that arrives as the third or later one on its card within ten minutes.

    Re-sent ids are passed once, as in ``dedup_by_id``. Every purchase is judged on arrival against those that
    arrived before it. For that, purchases are kept in ``<table>-compras``, in a folder for each hour of event
    time, and a micro-batch reads only the hours that it touches. Folders of hours for which no more files can
    come may be deleted. Both tables have a partition for each micro-batch, which a repeated one replaces, so
    a restart neither repeats nor loses an alert.
    """
    history = f"{table.rstrip('/')}-compras"
    storage.make_dirs(files.sparkSession, table)  # readers find an empty table before the first alert

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.floor(F.col("evento_us") / HOUR)
        new = timely_purchases(batch).withColumns({"hora": hour, BATCH_COLUMN: F.lit(batch_id)}).persist()
        try:
            rows, hours, first, last = new.agg(F.count("*"), F.count_distinct("hora"), F.min("hora"), F.max("hora")).first()
            # streams ignore the rebalance hint; ranges give few files an hour and split hours with very many rows
            tasks = max(1, min(hours, _WRITERS_A_CORE * spark.sparkContext.defaultParallelism)) + rows // _ROWS_A_WRITER
            placed = new.repartitionByRange(tasks, "hora", "cartao_digitos", "evento_us")
            storage.replace_partitions(placed, history, ["hora", BATCH_COLUMN])
        finally:
            new.unpersist()
        if first is None:
            return
        folders = [p for p in storage.child_paths(spark, history) if "/hora=" in p and first - 1 <= int(p.rsplit("=", 1)[1]) <= last + 1]
        kept = spark.read.schema(new.schema).option("basePath", history).parquet(*folders)
        alerts = alerts_on_arrival(kept.where(F.col(BATCH_COLUMN) <= batch_id), f"{BATCH_COLUMN} = {batch_id}")
        _write_batch(alerts, table, batch_id)

    first = _first_of_each_id(files, "modificado_em", "posicao")
    writer = first.writeStream.outputMode("update").foreachBatch(process)
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def late_arrivals(
    files: DataFrame, table: str, checkpoint: str, available_now: bool = True, min_lag_seconds: int = 86_400,
) -> StreamingQuery:
    """Alert on records whose UTC event time lies at least ``min_lag_seconds`` before their
    file's arrival. Stateless, so the file sink's log gives exactly-once alerts."""
    items = landing.parse_files(files).where("valido")
    evento = parse_event_time(F.col("data_evento"))
    lag_us = F.unix_micros("modificado_em") - epoch_micros(F.col("evento"))
    alerts = (
        items.withColumn("evento", evento)
        .where(F.col("evento").isNotNull())
        .select(
            F.col("caminho").alias("arquivo"),
            "id_transacao",
            "evento",
            F.col("modificado_em").alias("chegada"),
            (lag_us / F.lit(1_000_000)).cast("bigint").alias("atraso_segundos"),
        )
        .where(F.col("atraso_segundos") >= min_lag_seconds)
    )
    writer = alerts.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def file_audit(
    files: DataFrame, table: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Append one audit row per arriving file: shape and good and rejected record counts."""
    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(landing.file_audit(batch), table, batch_id)

    return _run(files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), available_now)


def event_window_sales(
    files: DataFrame, table: str, checkpoint: str, lateness: str = "1 hour",
    window: str = "10 minutes", available_now: bool = True,
) -> StreamingQuery:
    """Sales per state in event-time windows, each updated as its records arrive.

    A window closes once the watermark (latest event minus ``lateness``) passes its end; records
    later than that are dropped. Records dated over a day after their file's arrival are left out, so
    that one wrong clock cannot close every window. ``latest_windows`` reads the table, with the
    windows still open at their totals so far.
    """
    instant = F.timestamp_micros(epoch_micros(parse_event_time(F.col("data_evento"))))
    exact, large = money_parts(F.col("valor"))
    records = landing.parse_files(files).where("valido").where(finite_non_negative(F.col("valor"))).withColumn("evento", instant)
    windowed = (
        records.where(F.col("evento") <= F.col("modificado_em") + F.expr("INTERVAL 1 DAY"))
        .withWatermark("evento", lateness)
        .groupBy(F.window("evento", window).alias("janela"), normalize_state(F.col("estado")).alias("uf"))
        .agg(exact.alias("_exato"), large.alias("_grande"), F.count(F.lit(1)).alias("linhas"))
        .select(
            F.col("janela.start").alias("inicio"),
            F.col("janela.end").alias("fim"),
            "uf",
            whole_money(F.col("_exato"), F.col("_grande"), 2).alias("total_vendas"),
            "linhas",
        )
    )
    writer = windowed.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: _write_batch(batch, table, batch_id))
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def latest_windows(spark: SparkSession, table: str) -> DataFrame:
    """The newest totals of every window and state that ``event_window_sales`` has written."""
    newest = F.max_by(F.struct("total_vendas", "linhas"), BATCH_COLUMN).alias("_v")
    return spark.read.parquet(table).groupBy("inicio", "fim", "uf").agg(newest).select("inicio", "fim", "uf", "_v.*")
