"""Extracts under either header set, with missing columns and with long or padded values.
All lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.parse import customer_id_from_number, customer_id_from_text, parse_timestamp
from ledgerlens.plans import jobs

OLD = {"invoice": "invoice_no", "price": "unit_price"}


def write_extracts(spark, source, folder, change):
    spark.read.parquet(f"{source}/legacy_lines.parquet").write.parquet(f"{folder}/legacy_lines.parquet")
    change(spark.read.parquet(f"{source}/invoice_lines.parquet")).write.parquet(f"{folder}/invoice_lines.parquet")
    return str(folder)


def test_other_headers_give_the_same_lines(spark, data_dirs, tmp_path):
    source = data_dirs["sf0.001"]
    renamed = write_extracts(spark, source, tmp_path, lambda df: df.withColumnsRenamed(OLD | {"customer_id": "Customer ID"}))
    expected, found = jobs.ingest_ledgers(spark, source), jobs.ingest_ledgers(spark, renamed)
    assert found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty()


def test_missing_columns_are_named_in_order(spark, data_dirs, tmp_path):
    folder = write_extracts(spark, data_dirs["sf0.001"], tmp_path, lambda df: df.drop("stock_code", "country"))
    for job in (jobs.ingest_ledgers, jobs.clean_ledger_lines, jobs.merge_late_extracts):
        with pytest.raises(ValueError, match=r"\['country', 'stock_code'\]"):
            job(spark, folder)


def test_customer_ids_keep_all_digits(spark):
    texts = ["12345678901234567890", "9" * 41 + ".0", " 0012.0 ", "+7", "-05", "0", "A 1", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(customer_id_from_text("t")).collect()
    assert [r[0] for r in rows] == ["12345678901234567890", "9" * 41, "12", "7", "-5", "0", "A 1", None]
    assert spark.range(1).select(customer_id_from_number(F.lit(1e20))).first()[0] == "1" + "0" * 20


def test_timestamp_with_line_break_is_null(spark):
    times = spark.createDataFrame([("2023-01-02 03:04:05",), ("2023-01-02 03:04:05\n",)], "t string").select(parse_timestamp("t")).collect()
    assert times[0][0] is not None and times[1][0] is None
