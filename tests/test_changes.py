"""Version history, the merged table and restated sales against plain Python over the same records."""

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pytest

from txn_refinery.operators import history
from txn_refinery.plans import changes
from txn_refinery.schema import RECORD_FIELDS
from txn_refinery.sources import landing
from txn_refinery.sources.tables import bronze_records, landed_files

FIELDS = [*RECORD_FIELDS, "arquivo"]
ORDER = history.ORDER_FIELDS


def rank(value):
    """Sort key of a field: NULL lowest, NaN highest, text by code point."""
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, value.encode() if isinstance(value, str) else value)


def arrival(row):
    return tuple(map(int, re.search(r"lote_(\d+)_(\d+)\.json$", row.arquivo).groups()))


def same(row):
    return tuple(rank(row[f]) for f in ORDER)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    landed = bronze_records(spark, folder).select(FIELDS).collect()
    files = landing.distinct_files(landed_files(spark, folder))
    return folder, landed, landing.good_records(landing.parse_files(files)).select(FIELDS).collect()


def test_history_matches_plain_python(spark, tables):
    folder, landed, fresh = tables
    by_id = defaultdict(lambda: defaultdict(list))
    for row in landed + fresh:
        if row.id_transacao is not None:
            by_id[row.id_transacao][arrival(row)[0]].append(row)
    want = {}
    for key, seconds in by_id.items():
        versions = []
        for second in sorted(seconds):
            row = max(seconds[second], key=lambda r: (arrival(r)[1], same(r)))
            if not versions or same(versions[-1][1]) != same(row):
                versions.append((second, row))
        for n, (second, row) in enumerate(versions):
            until = versions[n + 1][0] if n + 1 < len(versions) else None
            want[key, n + 1] = (second, until, same(row))
    rows = changes.transaction_version_history(spark, folder).selectExpr("*", "unix_seconds(valido_de) AS de", "unix_seconds(valido_ate) AS ate").collect()
    assert {(r.id_transacao, r.versao): (r.de, r.ate, same(r)) for r in rows} == want and len(rows) == len(want)


def newest(landed, fresh):
    best = {}
    for origin, rows in enumerate((landed, fresh)):
        for r in rows:
            if r.id_transacao is not None and r.valor is not None and not r.valor < 0:
                order = (origin, arrival(r), same(r), r.arquivo)
                if r.id_transacao not in best or best[r.id_transacao][0] < order:
                    best[r.id_transacao] = (order, r)
    return {key: row for key, (_, row) in best.items()}


def test_merged_silver_holds_the_newest_versions(spark, tables):
    folder, landed, fresh = tables
    want = newest(landed, fresh)
    rows = changes.merged_silver(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        source = want[r.id_transacao]
        assert all(rank(r[f]) == rank(source[f]) for f in ("data_evento", "valor", "cliente_nome", "cidade", "estado", "parcelas", "arquivo"))
        assert r.cpf_mascarado == (source.cliente_cpf and re.sub(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}", "***.***.***", source.cliente_cpf))


def test_restatement_compares_both_states(spark, tables):
    folder, landed, fresh = tables
    rows = changes.gold_restatement(spark, folder).collect()
    assert len({(r.mes, r.uf) for r in rows}) == len(rows)
    for total, count, state in (("total_publicado", "qtd_publicada", newest(landed, [])), ("total_revisado", "qtd_revisada", newest(landed, fresh))):
        sales = [r for r in state.values() if math.isfinite(r.valor)]
        assert sum(r[count] for r in rows) == len(sales)
        assert sum(r[total] for r in rows) == pytest.approx(sum(r.valor for r in sales))


def record(id_, valor=1.0, estado="SP", evento="2024-03-01T10:00:00", file="lote_100_0.json", **other):
    return tuple({**dict.fromkeys(FIELDS), "id_transacao": id_, "valor": valor, "estado": estado, "data_evento": evento, "arquivo": file, **other}[f] for f in FIELDS)


def table(spark, rows):
    schema = ", ".join(f"{f} {'double' if f == 'valor' else 'bigint' if f == 'parcelas' else 'string'}" for f in FIELDS)
    return spark.createDataFrame(rows, schema)


def test_a_correction_leaves_its_old_group(spark):
    landed, fresh = table(spark, [record("a", 5.0), record("b", 7.0, estado=None)]), table(spark, [record("a", 6.0, " rj ", "2024-04-01T00:00:00"), record("c", float("nan"))])
    rows = {(r.mes, r.uf): tuple(r)[2:] for r in changes.restate_sales(history.newest_versions(landed, fresh)).collect()}
    assert rows == {("2024-03", "SP"): (5.0, 0.0, 1, 0), ("2024-04", "RJ"): (0.0, 6.0, 0, 1), ("2024-03", None): (7.0, 7.0, 1, 1)}


def test_repeats_equal_seconds_and_past_states(spark):
    nan = float("nan")
    rows = [
        record("a", nan), record("a", nan, file="lote_200_0.json"),  # NaN equals NaN: no new version
        record("a", 1.0, file="lote_300_0.json"), record("a", None, file="lote_300_1.json"),  # the later place in the run counts
        record("a", nan, file="lote_400_0.json"), record(None), record("b", None, file="sem_hora.json"), record("b", 2.0, file="lote_300_0.json"),
    ]
    versions = history.version_history(table(spark, rows))
    got = {(r.id_transacao, r.versao): (str(r.valor), r.de) for r in versions.selectExpr("*", "unix_seconds(valido_de) AS de").collect()}
    assert got == {("a", 1): ("nan", 100), ("a", 2): ("None", 300), ("a", 3): ("nan", 400), ("b", 1): ("None", None), ("b", 2): ("2.0", 300)}
    past = history.as_of(versions, dt.datetime.fromtimestamp(399, dt.timezone.utc)).collect()
    assert {r.id_transacao: r.valor for r in past} == {"a": None, "b": 2.0}
