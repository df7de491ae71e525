"""Lake jobs keep every record and replace exactly what they are asked to."""

import datetime as dt
import glob
import gzip
import os
import re

import pytest
from pyspark.sql import functions as F

from txn_refinery.operators import dedup, trends
from txn_refinery.operators.quality import is_empty
from txn_refinery.plans import lake, landing, runs
from txn_refinery.schema import DATE_FOLDERS, RECORD_FIELDS, RECORD_SCHEMA
from txn_refinery.sources import landing as batch_files
from txn_refinery.sources import storage
from txn_refinery.sources.tables import bronze_records

KEY = "raw/ano=2024/mes=03/dia={:02d}/lote_{}_0.json"


def bronze(spark, rows):
    """Rows (id, amount, day); the other record fields are NULL."""
    records = [(i, None, v, None, None, None, None, None, None, KEY.format(day, n)) for n, (i, v, day) in enumerate(rows)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA) + ", arquivo string"
    return spark.createDataFrame(records, schema)


def test_backfill_empties_a_date_without_valid_rows(spark, scratch):
    path = f"{scratch}/silver"
    lake.build_silver_by_ingestion_date(bronze(spark, [("a", 1.0, 5), ("b", 2.0, 6), ("c", 3.0, 7)]), path)
    lake.build_silver_by_ingestion_date(bronze(spark, [("a", -1.0, 5), ("b", 9.0, 6), ("c", 9.0, 7)]), path, dates=["2024-03-05", "2024-03-06"])
    assert sorted((r.id_transacao, r.valor) for r in spark.read.parquet(path).collect()) == [("b", 9.0), ("c", 3.0)]


def test_landed_objects_name_their_null_fields(spark, scratch):
    lake.ingest(lake.with_ingestion_folders(bronze(spark, [("a", None, 5)])), scratch, show=False)
    (name,) = glob.glob(f"{scratch}/raw/*/*/*/*.json")
    with open(name) as fh:
        text = fh.read()
    assert all(f'"{field}":' in text for field in RECORD_FIELDS)


def test_medallion_silver_has_only_silver_columns(spark, scratch):
    stages = lake.run_medallion(spark, bronze(spark, [("a", 1.0, 5), ("b", -1.0, 5)]), scratch)
    assert {r.etapa: r.linhas for r in stages.collect()} == {"bronze": 2, "silver": 1, "gold": 1, "auditoria": 3}
    assert not set(DATE_FOLDERS) & set(spark.read.parquet(lake.lake_layers(scratch)[1][1]).columns)


def test_compaction_keeps_every_record(spark, scratch):
    rows = bronze(spark, [(str(i % 7), float(i), 1 + i % 3) for i in range(200)])
    lake.ingest(lake.with_ingestion_folders(rows).repartition(6), scratch, 10, show=False)
    before = storage.read_landed(spark, scratch).toPandas().sort_values(["valor"], ignore_index=True)
    files = len(glob.glob(f"{scratch}/raw/*/*/*/*.json"))
    assert len(runs.compact_date_folders(spark, scratch)) == 3
    after = storage.read_landed(spark, scratch).toPandas().sort_values(["valor"], ignore_index=True)
    assert before.equals(after[before.columns]) and len(glob.glob(f"{scratch}/raw/*/*/*/*.json")) < files
    (replaced,) = set(os.listdir(scratch)) - {"raw"}
    assert len(glob.glob(f"{scratch}/{replaced}/*/*/*/*.json")) == files


def test_compaction_writes_one_record_a_line_and_leaves_unreadable_folders(spark, scratch):
    good, bad = f"{scratch}/raw/ano=2024/mes=03/dia=05", f"{scratch}/raw/ano=2024/mes=03/dia=06"
    records = [f'{{"id_transacao": "{i}", "valor": {i}.50, "canal": "APP\u2028"}}' for i in range(9)]
    bodies = [  # JSON Lines, an array on one line, one with a record a line, a pretty-printed one, and no records
        "\n".join(records[:2]), f"[{records[2]}]", "[" + ",\n".join(records[3:6]) + "\n]", " [\n  " + ",\n  ".join(r.replace(", ", ",\n    ") for r in records[6:]) + "]", "[]",
    ]
    for folder, extra in ((good, []), (bad, ['[{"id_transacao": "d"'])):
        os.makedirs(folder)
        for i, body in enumerate(bodies + extra):
            with open(f"{folder}/lote_{i}_0.json", "w") as fh:
                fh.write(body)
    assert runs.compact_date_folders(spark, scratch) == ["ano=2024/mes=03/dia=05"]
    (name,) = glob.glob(f"{good}/*.json")
    with open(name) as fh:
        assert sorted(re.sub(" +", " ", line) for line in fh.read().split("\n") if line) == records
    assert len(glob.glob(f"{bad}/*.json")) == 6
    read = batch_files.parse_files(storage.folder_as_files(spark, good)).where("valido")
    assert {r.valor for r in read.collect()} == {i + 0.5 for i in range(9)}


def test_every_landed_amount_comes_back(spark, scratch):
    amounts = [1e300, float("inf"), float("-inf"), float("nan"), None, 0.1, -3.0]
    rows = bronze(spark, [(str(i), v, 5) for i, v in enumerate(amounts)])
    lake.ingest(lake.with_ingestion_folders(rows), scratch)
    records, used, rejected = storage.read_with_fallback(spark, f"{scratch}/raw", rows)
    assert not used and rejected.isEmpty()
    assert {r.id_transacao: str(r.valor) for r in records.collect()} == {str(i): str(v) for i, v in enumerate(amounts)}


def test_huge_amounts_do_not_stop_the_running_total(spark):
    rows = lake.with_ingestion_folders(bronze(spark, [("a", 1e30, 5), ("b", 0.1, 5), ("c", 0.2, 6)])).withColumn("uf", F.lit("SP"))
    days = trends.daily_sales_running_total(rows).orderBy("data_ingestao").collect()
    assert [(r.total_dia, r.total_acumulado) for r in days] == [(1e30, 1e30), (0.2, 1e30)]


def test_merge_replaces_inserts_and_can_be_repeated(spark, scratch):
    table = f"{scratch}/silver"
    runs.create_by_id(bronze(spark, [(str(i), float(i), 5) for i in range(20)] + [("3", 33.0, 6)]), table, bucket_rows=5)
    assert len(os.listdir(f"{table}/_buckets=5")) > 1
    updates = bronze(spark, [("1", 11.0, 7), ("new", 5.0, 7), (None, 1.0, 7), ("2", -1.0, 7)])
    want = {str(i): float(i) for i in range(20)} | {"3": 33.0, "1": 11.0, "new": 5.0}
    for _ in range(2):
        assert runs.merge_by_id(spark, table, updates, 1) == 1
        got = spark.read.parquet(table).collect()
        assert {r.id_transacao: r.valor for r in got} == want and len(got) == len(want)


def test_files_with_nulls_in_other_columns_are_not_copies(spark):
    rows = bronze(spark, [("a", 1.0, 5), ("a", 1.0, 5), ("a", 1.0, 5)])
    swapped = F.col("arquivo").contains("lote_1_")
    rows = rows.withColumn("cidade", F.when(swapped, "SP")).withColumn("estado", F.when(~swapped, "SP"))
    assert [(r.arquivo, r.copia_de) for r in dedup.relanded_files_report(rows).collect()] == [(KEY.format(5, 2), KEY.format(5, 0))]


def test_stamp_is_the_start_time_unless_given(spark):
    start = dt.datetime.now().astimezone()
    stamped = lake.stamp(spark.range(3)).select(F.unix_micros("data_processamento")).distinct().collect()
    assert len(stamped) == 1 and 0 <= stamped[0][0] / 1e6 - start.timestamp() < 60


def test_silver_from_landing_accounts_for_everything(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    days = landing.landing_reconciliation(spark, tables)
    total = days.agg(*[F.sum(c).alias(c) for c in days.columns[1:]]).first()
    good = landing.bronze_json_validated_read(spark, tables)
    assert total.bons == total.negativos + total.nulos + total.silver == good.count()
    assert total.rejeitados == landing.quarantine_bad_records(spark, tables).count()
    silver = runs.silver_from_landing(spark, tables)
    assert silver.count() == total.silver == good.where("valor >= 0").count()
    assert silver.where("cpf_mascarado NOT LIKE '%***.***.***%'").count() == total.cpf_inalterados > 0


def test_landing_without_good_records_changes_nothing(spark, scratch):
    files = spark.createDataFrame([("raw/lote_1_0.json", dt.datetime(2025, 1, 1), "[]")], "caminho string, modificado_em timestamp, conteudo string")
    with pytest.raises(ValueError, match="no good record"):
        lake.build_silver_from_landing(files, f"{scratch}/silver", f"{scratch}/quarantine")
    assert os.listdir(scratch) == []


def test_stages_can_be_switched_off(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = {(r.execucao, r.etapa): (r.executada, r.linhas) for r in runs.medallion_optional_stages(spark, tables).collect()}
    first, second = bronze_records(spark, tables), landing.bronze_json_validated_read(spark, tables)
    kept = first.select("estado", "valor").union(second.select("estado", "valor")).where("valor >= 0")
    assert rows == {
        (1, "bronze"): (True, first.count()), (1, "silver"): (True, first.where("valor >= 0").count()),
        (1, "gold"): (False, None), (1, "auditoria"): (True, 3),
        (2, "bronze"): (True, second.count()), (2, "silver"): (True, kept.count()),
        (2, "gold"): (True, kept.select("estado").distinct().count()), (2, "auditoria"): (False, None),
    }


def test_capped_files_hold_what_spark_would_write_without_its_costly_local_files(spark, scratch):
    rows = [(f"é\n{i}", float("nan") if i % 3 else None, [None, "", "a/b=c%", "ção d", "2024"][i % 5], i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "nome string, valor double, lugar string, parte int").repartition(3)
    df.write.partitionBy("lugar", "parte").json(f"{scratch}/spark")
    for _ in range(2):
        storage.append_json(df, f"{scratch}/own", ["lugar", "parte"], 4)
    want, got = (sorted(map(str, spark.read.json(f"{scratch}/{name}").collect())) for name in ("spark", "own"))
    assert got == sorted(want * 2)
    files = glob.glob(f"{scratch}/own/*/*/*.json")
    assert len(files) == len(glob.glob(f"{scratch}/own/**/*", recursive=True, include_hidden=True)) - 4 - 8
    for name in files:
        with open(name, encoding="utf-8") as file:
            assert 1 <= len(file.readlines()) <= 4


def test_a_failed_landing_changes_nothing(spark, scratch):
    failing = spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("made up for the test")).cast("long")).alias("n"))
    with pytest.raises(Exception, match="made up for the test"):
        storage.append_json(failing, f"{scratch}/own", max_records_per_file=5)
    assert not os.listdir(f"{scratch}/own")


def test_emptiness_is_told_from_the_first_part_with_a_row(spark):
    part = F.spark_partition_id()
    rows = spark.range(0, 100, 1, 10).where(F.when(part < 5, part == 0).otherwise(F.raise_error(F.lit("made up for the test")).cast("boolean")))
    assert not is_empty(rows)
    assert is_empty(spark.range(100).where("id < 0"))


def test_capped_files_are_moved_into_place_by_tasks(spark, scratch, monkeypatch):
    def refuse(*_):
        raise AssertionError("files are moved one by one outside the tasks")

    monkeypatch.setattr(os, "rename", refuse)
    storage.append_json(spark.range(20).repartition(3), f"{scratch}/own", max_records_per_file=4)
    assert spark.read.json(f"{scratch}/own").count() == 20


def test_silver_has_few_files_however_many_were_landed(spark, scratch):
    rows = bronze(spark, [(str(i), float(i), 5) for i in range(1600)])
    lake.ingest(lake.with_ingestion_folders(rows), scratch, 1, show=False)
    stages = lake.run_medallion(spark, bronze(spark, [("last", 1.0, 6)]), scratch)
    assert {r.etapa: r.linhas for r in stages.collect()}["silver"] == 1601
    assert len(glob.glob(f"{lake.lake_layers(scratch)[1][1]}/*.parquet")) <= 4 * spark.sparkContext.defaultParallelism


def test_small_files_give_the_rows_that_spark_reads(spark, scratch):
    """The texts are made up; one line is damaged on purpose."""
    folders = {
        "ano=2024/mes=03/dia=05": '{"id_transacao":"a","valor":"NaN","parcelas":3}\n\n{"id_transacao":"b\\u2028é\\n","valor":1.5}\r\n',
        "ano=2024/mes=a%2Fb+c/dia=__HIVE_DEFAULT_PARTITION__": '{"id_transacao":"c","valor":-0.0}\n{"id_transacao":\n',
        "ano=2024/mes=03/dia=06": "",
    }
    for folder, text in folders.items():
        os.makedirs(f"{scratch}/raw/{folder}")
        with gzip.open(f"{scratch}/raw/{folder}/b.json.gz", "wt", encoding="utf-8", newline="") as packed:
            packed.write(text)
        for name in ("a.json", "_hidden.json", ".hidden.json"):
            with open(f"{scratch}/raw/{folder}/{name}", "w", encoding="utf-8", newline="") as file:
                file.write(text)
    read = storage.read_small_files(spark, f"{scratch}/raw", partition_cols=DATE_FOLDERS)
    expected = storage.read_landed(spark, scratch)
    assert read.drop("caminho").columns == expected.columns
    assert sorted(map(str, read.drop("caminho").collect())) == sorted(map(str, expected.collect()))
    assert read.count() == expected.count() == 8 and read.select("caminho").distinct().count() == 4
    with pytest.raises(FileNotFoundError):
        storage.read_small_files(spark, f"{scratch}/missing")
