"""Plan shape: one scan per report, pruned columns, no shuffle in silver, no Python in SQL-only paths."""

import os

from txn_refinery.operators import quality
from txn_refinery.plans import lake, sales
from txn_refinery.sources.tables import bronze_records


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_report_scans_once(spark, data_dir):
    df = bronze_records(spark, os.path.join(data_dir, "sf0.01"))
    text = plan(quality.quality_report(df, ["valor", "estado"], ["valor"]))
    assert text.count("FileScan") == 1


def test_heavy_hitters_take_one_scan(spark, data_dir):
    assert plan(sales.heavy_hitter_cards(spark, os.path.join(data_dir, "sf0.01"))).count("FileScan") == 1


def test_silver_has_no_shuffle_and_no_python(spark, data_dir):
    df = lake.refine(bronze_records(spark, os.path.join(data_dir, "sf0.01")))
    text = plan(df)
    assert "Exchange" not in text and "Python" not in text and "ArrowEval" not in text


def test_gold_reads_only_needed_columns(spark, data_dir):
    from txn_refinery.operators.summary import sales_summary

    df = sales_summary(quality.keep_non_negative(bronze_records(spark, os.path.join(data_dir, "sf0.01"))))
    text = plan(df)
    assert "cliente_nome" not in text and "PushedFilters" in text
