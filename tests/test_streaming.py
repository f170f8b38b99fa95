"""Incremental and streaming jobs equal their batch results, across restarts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean_lines
from ledgerlens.operators.sales import invoice_rollup, monthly_trend, sales_lines
from ledgerlens.sources.ledger import CURRENT_SCHEMA
from ledgerlens.streaming.clean_stream import start_valid_lines_sink
from ledgerlens.streaming.trend_stream import MonthlyTrendUpdater, start_monthly_trend


def _rows(spark):
    # Made-up extract rows: a repeat re-sent in a later file, a late line
    # that moves its invoice to an earlier month, and a padded copy.
    base = [
        ("1", "A", "Mug", "2", "2023-01-31 23:59:00", "5", "1", "UK", "ledger_20230201.csv", dt.datetime(2023, 2, 1)),
        ("2", "B", "Pen", "1", "2023-02-02 10:00:00", "2", "2", "FR", "ledger_20230203.csv", dt.datetime(2023, 2, 3)),
        ("1", "A", "Mug", "2", "2023-01-31 23:59:00", "5", "1", "UK", "ledger_20230310.csv", dt.datetime(2023, 3, 10)),
        ("2", "C", "Cup", "3", "2023-01-15 09:00:00", "4", "2", "FR", "ledger_20230310.csv", dt.datetime(2023, 3, 10)),
        ("2", "C", " Cup", "3", "2023-01-15 09:00:00", "4", "2", "FR", "ledger_20230311.csv", dt.datetime(2023, 3, 11)),
    ]
    return spark.createDataFrame(base, CURRENT_SCHEMA)


def _stage(df, landing, files):
    for f in files:
        df.filter(F.col("source_file") == f).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{f}")


def test_stream_cleaning_survives_restart(spark):
    df = _rows(spark)
    run = tempfile.mkdtemp(prefix="ledgerlens-test-")
    files = sorted(r[0] for r in df.select("source_file").distinct().collect())
    for part in (files[:2], files[2:]):
        _stage(df, f"{run}/landing", part)
        src = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/landing/*")
        start_valid_lines_sink(src, f"{run}/sink", f"{run}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{run}/sink").select(*clean_lines(df).columns).collect())
    assert got == sorted(tuple(r) for r in clean_lines(df).collect())
    assert len(got) == 4


def test_seen_rows_are_kept_on_disk(spark):
    df = _rows(spark)
    run = tempfile.mkdtemp(prefix="ledgerlens-test-")
    _stage(df, f"{run}/landing", sorted(r[0] for r in df.select("source_file").distinct().collect()))
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    query = start_valid_lines_sink(spark.readStream.schema(df.schema).parquet(f"{run}/landing/*"), f"{run}/sink", f"{run}/ckpt")
    query.awaitTermination()
    metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get(setting) == before


def test_stream_trend_revises_months(spark):
    df = _rows(spark)
    run = tempfile.mkdtemp(prefix="ledgerlens-test-")
    updater = MonthlyTrendUpdater(f"{run}/state", f"{run}/trend")
    files = sorted(r[0] for r in df.select("source_file").distinct().collect())
    for part in (files[:2], files[2:]):
        _stage(df, f"{run}/landing", part)
        src = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/landing/*")
        start_monthly_trend(src, updater, f"{run}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{run}/trend").collect())
    want = sorted(tuple(r) for r in monthly_trend(invoice_rollup(sales_lines(clean_lines(df)))).collect())
    assert got == want
    assert [r[0] for r in got] == ["2023-01"]
