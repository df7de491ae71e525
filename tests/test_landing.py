"""The landed-file parser on made-up bodies, including every kind of dirt."""

import os
import datetime as dt
import math

import pyarrow as pa

from txn_refinery.sources import landing, storage
from txn_refinery.streaming import jobs

# All bodies below are made up for the test.
REC = '{"id_transacao": "a", "data_evento": "2024-01-01T00:00:00", "valor": 1.5, "cliente_nome": "Zé", "estado": "SP"}'
BODIES = {
    "raw/ano=2025/mes=01/dia=02/lote_1_0.json": "[" + REC + ', {"id_transacao": "b", "valor": NaN, "parcelas": 3}]',
    "raw/ano=2025/mes=01/dia=02/lote_2_1.json": REC + "\n{broken\n\n" + '{"id_transacao": "c", "valor": "812.40"}\n',
    "raw/ano=2025/mes=01/dia=02/lote_3_2.json": "[\n  " + REC + ",\n  {\"x\": 1\n",
    "raw/lote_4_0.json": "[]",
    "raw/ano=2025/mes=01/dia=03/lote_5_0.json": "",
    "raw/ano=2025/mes=01/dia=03/lote_6_0.json.tmp": REC,
    "raw/ano=2025/mes=01/dia=03/lote_7_0.done": "",
    "raw/ano=2025/mes=01/dia=03/lote_8_0.json": '[7, {"id_transacao": 5}, {"id_transacao": "d", "parcelas": 2.5}]',
}


def files_df(spark):
    rows = [(k, dt.datetime(2025, 1, 1, 0, 0, i), v) for i, (k, v) in enumerate(BODIES.items())]
    return spark.createDataFrame(rows, "caminho string, modificado_em timestamp, conteudo string")


def test_split_body_keeps_exact_text():
    body = BODIES["raw/ano=2025/mes=01/dia=03/lote_8_0.json"]
    items = list(landing.split_body(body))
    assert [i[1] for i in items] == ["registro"] * 3
    assert [i[2] for i in items] == [False, False, False]
    assert all(i[3] in body for i in items)


def test_items_are_passed_on_a_few_at_a_time():
    files = pa.RecordBatch.from_arrays([pa.array(["a.json", "b.json"]), pa.array([1, None], pa.int64()), pa.array(["\n".join([REC] * 2500)] * 2)], ["c", "m", "t"])
    sizes = [batch.num_rows for batch in landing._split_batches(iter([files]))]
    assert sum(sizes) == 5000 and max(sizes) <= 1000


def test_good_and_rejected_items(spark):
    items = landing.parse_files(files_df(spark)).cache()
    good = {r.id_transacao: r for r in landing.good_records(items).collect()}
    assert set(good) == {"a", "b"}
    assert math.isnan(good["b"].valor) and good["b"].parcelas == 3
    assert good["a"].cliente_nome == "Zé" and good["a"].parcelas is None
    bad = landing.rejected_items(items).collect()
    kinds = sorted((r.arquivo.rsplit("/", 1)[1], r.unidade) for r in bad)
    assert kinds == [
        ("lote_2_1.json", "linha"),
        ("lote_2_1.json", "registro"),
        ("lote_3_2.json", "arquivo"),
        ("lote_8_0.json", "registro"),
        ("lote_8_0.json", "registro"),
        ("lote_8_0.json", "registro"),
    ]
    for r in bad:
        assert r.texto in BODIES[r.arquivo]


def test_file_audit(spark):
    audit = {r.arquivo: r for r in landing.file_audit(files_df(spark)).collect()}
    assert len(audit) == len(BODIES)
    assert audit["raw/lote_4_0.json"].formato == "array" and audit["raw/lote_4_0.json"].registros_bons == 0
    assert audit["raw/ano=2025/mes=01/dia=03/lote_5_0.json"].formato == "vazio"
    assert audit["raw/ano=2025/mes=01/dia=03/lote_7_0.done"].dado is False
    assert audit["raw/ano=2025/mes=01/dia=02/lote_2_1.json"].registros_ruins == 2


def test_latest_file_only(spark):
    latest = landing.latest_file_records(files_df(spark)).collect()
    assert latest == []  # the newest data file holds no good record; no older file is used


def test_fallback_only_for_missing_or_empty(spark, scratch):
    fallback = spark.createDataFrame([("x",) + (None,) * 8], storage.RECORD_SCHEMA)
    rows, used, _ = storage.read_with_fallback(spark, f"{scratch}/missing", fallback)
    assert used and rows.count() == 1
    with open(f"{scratch}/none.json", "w") as fh:
        fh.write("[]")
    assert storage.read_with_fallback(spark, scratch, fallback)[1]
    with open(f"{scratch}/bad.json", "w") as fh:
        fh.write("not json\n")
    try:
        storage.read_with_fallback(spark, scratch, fallback)
        raise AssertionError("a folder with only unreadable files must raise")
    except ValueError:
        pass


def write_files(folder, names, stamp0=1_700_000_000):
    import os

    for i, name in enumerate(names):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(STREAM_BODIES[name])
        os.utime(path, (stamp0 + i, stamp0 + i))


# Made-up bodies for the streaming tests: 'x' is re-sent later with another amount.
STREAM_BODIES = {
    "raw/ano=2025/mes=01/dia=01/lote_1_0.json": '[{"id_transacao": "x", "valor": 10.0, "estado": " sp"}]',
    "raw/ano=2025/mes=01/dia=01/lote_2_0.json": '{"id_transacao": "y", "valor": 5.005, "estado": "SP"}\n',
    "raw/ano=2025/mes=01/dia=02/lote_3_0.json": '[{"id_transacao": "x", "valor": 99.0, "estado": "RJ"}]',
    "raw/ano=2025/mes=01/dia=02/lote_4_0.json": '[{"id_transacao": null, "valor": 1.0, "estado": "RJ"}]',
}


def test_streams_survive_restart(spark, scratch):
    names = list(STREAM_BODIES)
    out, check = f"{scratch}/dedup", f"{scratch}/dedup-ck"
    totals, tcheck = f"{scratch}/totals", f"{scratch}/totals-ck"
    for part in (names[:2], names[2:]):
        write_files(scratch, part)
        jobs.dedup_by_id(jobs.landed_file_stream(spark, f"{scratch}/raw", max_files_per_trigger=1), out, check).awaitTermination()
        jobs.state_sales(jobs.landed_file_stream(spark, f"{scratch}/raw", max_files_per_trigger=1), totals, tcheck).awaitTermination()
    passed = {r.id_transacao: (r.valor, r.arquivo) for r in spark.read.parquet(out).collect()}
    assert passed == {"x": (10.0, names[0]), "y": (5.005, names[1])}
    got = {r.uf: (r.total_vendas, r.qtd_transacoes) for r in spark.read.parquet(totals).collect()}
    assert got == {"SP": (15.01, 2), "RJ": (100.0, 1)}


# Made-up bodies that no parser should stop at: half a surrogate pair, deep nesting, an infinite amount.
HOSTILE = {
    "raw/lote_1_0.json": '[{"id_transacao": "a", "valor": 1.0}, {"id_transacao": "\\ud83d", "valor": 1.0}]',
    "raw/lote_2_0.json": "[" * 100_000,
    "raw/lote_3_0.json": '{"id_transacao": "b", "valor": Infinity}\n{"id_transacao": "c", "valor": NaN}\n{"\\ud83d": 1}\n' + '{"a":' * 100_000,
}


def test_hostile_bodies_cost_no_good_record(spark):
    stamp = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame([(k, stamp, v) for k, v in HOSTILE.items()], "caminho string, modificado_em timestamp, conteudo string")
    items = landing.parse_files(files)
    assert {r.id_transacao for r in landing.good_records(items).collect()} == {"a", "c", None}
    rejected = sorted((r.arquivo[9], r.unidade) for r in landing.rejected_items(items).collect())
    assert rejected == [("1", "registro"), ("2", "arquivo"), ("3", "linha"), ("3", "registro")]


def test_quoted_amounts_and_endless_numbers_cost_only_their_record(spark):
    body = '[{"id_transacao": "a", "valor": "NaN"}, {"id_transacao": "b", "valor": ' + "9" * 5000 + '}, {"id_transacao": "c", "valor": NaN}]'
    files = spark.createDataFrame([("raw/lote_1_0.json", dt.datetime(2025, 1, 1), body)], "caminho string, modificado_em timestamp, conteudo string")
    assert [r.id_transacao for r in landing.good_records(landing.parse_files(files)).collect()] == ["c"]
    assert {r.id_transacao for r in landing.good_records(landing.parse_files(files, own_files=True)).collect()} == {"a", "c"}


def test_huge_amounts_do_not_stop_streams(spark, scratch):
    body = '[{"valor": 1e30, "estado": "SP", "data_evento": "2025-01-01T11:00:00"}, {"valor": 2.5, "estado": "RJ", "data_evento": "2025-01-01T11:00:00"}]'
    files = spark.createDataFrame([("raw/lote_1_0.json", dt.datetime(2025, 1, 1, 12), body)], "caminho string, modificado_em timestamp, conteudo string")
    files.write.parquet(f"{scratch}/listing")
    for job, name in ((jobs.state_sales, "states"), (jobs.event_window_sales, "windows")):
        job(spark.readStream.schema(files.schema).parquet(f"{scratch}/listing"), f"{scratch}/{name}", f"{scratch}/{name}-check").awaitTermination()
        assert {r.uf: r.total_vendas for r in spark.read.parquet(f"{scratch}/{name}").collect()} == {"SP": 1e30, "RJ": 2.5}


def test_recursive_scan_gives_a_row_per_array_element(spark, scratch):
    os.makedirs(f"{scratch}/a/b")
    for name, body in {"a/1": '[{"x": 1},\n {"x": 2}]', "a/b/2": '{"x": 3}\n\n{"x": 4}\n', "a/b/3": "[]", "4": ' [{"x": 5}]'}.items():
        with open(f"{scratch}/{name}.json", "w") as fh:
            fh.write(body)
    scanned = storage.scan_json_recursive(spark, scratch, glob="*.json")
    assert sorted(r.x for r in scanned.collect()) == [1, 2, 3, 4, 5]
    assert "Python" not in scanned._jdf.queryExecution().toString()


def test_event_windows_hold_every_record_in_time(spark, scratch):
    stamp = dt.datetime(2025, 1, 1, 12)
    body = "\n".join(
        f'{{"id_transacao": "{i}", "valor": 1.5, "estado": "SP", "data_evento": "{day}T11:{i:02d}:00"}}'
        for i, day in enumerate(["2025-01-01"] * 25 + ["2031-01-01"])
    )
    files = spark.createDataFrame([("raw/lote_1_0.json", stamp, body)], "caminho string, modificado_em timestamp, conteudo string")
    files.write.parquet(f"{scratch}/listing")
    stream = spark.readStream.schema(files.schema).parquet(f"{scratch}/listing")
    jobs.event_window_sales(stream, f"{scratch}/out", f"{scratch}/check").awaitTermination()
    windows = jobs.latest_windows(spark, f"{scratch}/out").orderBy("inicio").collect()
    assert [(r.inicio.minute, r.total_vendas, r.linhas) for r in windows] == [(0, 15.0, 10), (10, 15.0, 10), (20, 7.5, 5)]


def test_only_files_listed_twice_are_shuffled(spark, scratch):
    stamp = dt.datetime(2025, 1, 1)
    listing = spark.createDataFrame([(f"raw/lote_{i}.json", stamp, f"[{i}]") for i in (1, 2, 2, 2, 3)], "caminho string, modificado_em timestamp, conteudo string")
    listing.write.parquet(f"{scratch}/listing")
    files = spark.read.parquet(f"{scratch}/listing")
    assert sorted(r.conteudo for r in landing.distinct_files(files).collect()) == ["[1]", "[2]", "[3]"]
    once = landing.distinct_files(files.where("conteudo <> '[2]'"))
    assert once.count() == 2 and "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
