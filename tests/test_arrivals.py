"""Alerts on purchases that arrive close together on one card."""

import datetime as dt
import json
import random
from pathlib import Path

import numpy as np

from txn_refinery.operators.arrivals import ALERTS, sums_so_far
from txn_refinery.streaming import jobs

NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
TEN_MINUTES = dt.timedelta(minutes=10)


def made_up_files(seed=3):
    """Made-up purchases on three cards; some are re-sent, unusable, far from their arrival or huge."""
    rng = random.Random(seed)
    files, sent = [], []
    for f in range(12):
        arrival = NOON + dt.timedelta(minutes=7 * f)
        records = []
        for _ in range(40):
            event = arrival + dt.timedelta(minutes=rng.choice([-61, -60, -20, -10, -5, 0, 0, 5, 60, 61]))
            records.append({
                "id_transacao": rng.choice([None, *sent]) if sent and rng.random() < 0.1 else f"t{len(sent)}",
                "data_evento": event.strftime("%Y-%m-%dT%H:%M:%S"),
                "valor": rng.choice([10.1, 0.0, 33.33, 5.005, 2.5e9, -1.0, None] + [1e300] * (f == 8)),
                "cartao": rng.choice(["4111 1111 1111 1111", "4111-1111-1111-1111", "5500000000000004", "12", None]),
            })
            sent.append(records[-1]["id_transacao"] or "t0")
        files.append((f"raw/lote_{f:02d}.json", arrival, json.dumps(records)))
    return files


def expected_alerts(files):
    """Compares each purchase with every earlier one."""
    ids, before, alerts = set(), [], {}
    for key, arrival, body in files:
        for r in json.loads(body):
            if r["id_transacao"] is None or r["id_transacao"] in ids:
                continue
            ids.add(r["id_transacao"])
            event = dt.datetime.fromisoformat(r["data_evento"] + "+00:00")
            card = (r["cartao"] or "").replace(" ", "").replace("-", "")
            if (r["valor"] if r["valor"] is not None else -1) < 0 or len(card) < 12 or abs(event - arrival) > dt.timedelta(hours=1):
                continue
            before.append((card, event, r["valor"]))
            near = [v for c, e, v in before if c == card and abs(e - event) <= TEN_MINUTES]
            if len(near) >= 3:
                alerts[r["id_transacao"]] = (card, event.replace(tzinfo=None), len(near), float(np.float64(sum(sorted(near)))), key)
    return alerts


def test_each_purchase_is_judged_once_on_arrival(spark, scratch):
    files = made_up_files()
    want = expected_alerts(files)
    assert len(want) > 10
    for name, parts in {"whole": [12], "restarted": [1, 5, 6, 12]}.items():
        done, table = 0, f"{scratch}/{name}"
        for end in parts:
            part = spark.createDataFrame(files[done:end], "caminho string, modificado_em timestamp, conteudo string")
            part.write.mode("append").parquet(f"{table}-listing")
            stream = spark.readStream.schema(part.schema).parquet(f"{table}-listing")
            jobs.card_alerts(stream, table, f"{table}-check").awaitTermination()
            done = end
        rows = spark.read.schema(ALERTS).parquet(table).collect()
        assert len(rows) == len(want)
        for r in rows:
            card, event, count, total, key = want[r.id_transacao]
            assert (r.cartao_digitos, r.evento, r.compras, r.arquivo) == (card, event, count, key)
            assert np.isclose(r.total, total, rtol=1e-12)


def test_no_alert_gives_an_empty_table(spark, scratch):
    files = spark.createDataFrame([("raw/lote_1.json", NOON, "[]")], "caminho string, modificado_em timestamp, conteudo string")
    files.write.parquet(f"{scratch}/listing")
    stream = spark.readStream.schema(files.schema).parquet(f"{scratch}/listing")
    jobs.card_alerts(stream, f"{scratch}/out", f"{scratch}/check").awaitTermination()
    assert spark.read.schema(ALERTS).parquet(f"{scratch}/out").count() == 0


def test_purchases_are_kept_in_few_files_an_hour(spark, scratch):
    files = spark.createDataFrame(made_up_files(), "caminho string, modificado_em timestamp, conteudo string")
    files.write.parquet(f"{scratch}/listing")
    stream = spark.readStream.schema(files.schema).parquet(f"{scratch}/listing")
    jobs.card_alerts(stream, f"{scratch}/out", f"{scratch}/check").awaitTermination()
    kept = list(Path(f"{scratch}/out-compras").rglob("*.parquet"))
    hours = {file.parent for file in kept}
    assert len(hours) > 2
    assert len(kept) < 2 * len(hours)


def test_sums_equal_those_over_all_pairs():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 64, 257):
        event, values = rng.integers(0, 50, n), rng.integers(0, 9, n)
        want = [values[: i + 1][abs(event[: i + 1] - event[i]) <= 4].sum() for i in range(n)]
        assert sums_so_far(event, values, 4).tolist() == want
