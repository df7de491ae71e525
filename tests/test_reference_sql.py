"""Each report with reference SQL gives the same rows in Spark and DuckDB."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from txn_refinery.plans import bronze_checks, landing, runs, sales
from txn_refinery.plans.sql import reference_sql

SQL = reference_sql()
MODULES = (bronze_checks, sales, runs, landing,)
#: The SQL states the stamp of a fixed run time.
OPTIONS = {"stamp_processed_at": {"run_time": runs.DEFAULT_RUN_TIME}}


def report(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        return "nan" if math.isnan(v) else str(v) if math.isinf(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in SQL if report(n) is not None))
def test_report_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("transacoes_brutas", "lotes_json", "estados"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    df = report(name)(spark, tables, **OPTIONS.get(name, {}))
    expected = con.sql(SQL[name])
    assert df.columns == expected.columns
    got = ordered([tuple(norm(v) for v in r) for r in df.collect()])
    want = ordered([tuple(norm(v) for v in r) for r in expected.fetchall()])
    assert len(got) == len(want)
    assert got == want
