"""Lines and orders are shuffled, and read, no more often than needed. All rows are made up for the tests."""

import datetime as dt
import re

import pytest

from ledgerlens.operators import risk
from ledgerlens.operators.changes import explain_revenue_change
from ledgerlens.plans import jobs
from ledgerlens.plans.ledger import LedgerData

RAW = "invoice_no string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, unit_price double, customer_id double, country string"


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    rows = [
        (f" {'C' if i % 7 == 0 else ''}{100 + i // 3}", f"S{i % 4}", "CUP", 1 + i % 5, dt.datetime(2024 + i // 12 % 2, 1 + i % 12, 5, 9), 2.0, float(i % 6), country)
        for i in range(90)
        for country in ((None, "France") if i % 10 == 0 else ("France",))
    ]
    folder = str(tmp_path_factory.mktemp("ledger"))
    for name in ("legacy_lines", "invoice_lines"):
        spark.createDataFrame(rows, RAW).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _shuffles(df) -> list[str]:
    return re.findall(r"Exchange (?:hash|range|single)\S*", df._jdf.queryExecution().executedPlan().toString(), re.I)


def test_order_events_shuffle_lines_by_invoice_only(spark, ledger):
    lines = spark.read.parquet(f"{ledger}/legacy_lines.parquet").selectExpr(
        "invoice_no", "stock_code", "quantity", "invoice_date as invoice_ts", "unit_price", "string(customer_id) as customer_id", "country", "false as is_cancelled", "2D as line_value"
    )
    events = risk.order_events(lines)
    assert len(_shuffles(events)) == 1
    codes = {}
    for r in lines.collect():
        codes.setdefault(r.invoice_no, set()).add(r.stock_code)
    assert {r.invoice_no: r.unique_products for r in events.collect()} == {i: len(c) for i, c in codes.items()}


def test_cleaning_shuffles_each_invoice_number_once(spark, ledger):
    plan = LedgerData.from_folder(spark, ledger).lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 2 and not re.search(r"hashpartitioning\(_invoice", plan)


def test_revenue_change_shuffles_lines_by_customer_once(spark, ledger):
    sales = LedgerData.from_folder(spark, ledger).sales.localCheckpoint()
    change = explain_revenue_change(sales)
    assert len([s for s in _shuffles(change) if "customer_id" in s]) == 1
    assert change.count() > 0


def test_merged_copies_are_written_where_they_are(spark, ledger):
    surplus = jobs.surviving_repeats(spark, ledger)
    assert surplus.count() > 0
    assert not any("year_month=" in f for f in surplus.inputFiles())


def test_medians_beside_a_model_use_its_table(spark, ledger, monkeypatch):
    r = jobs._Risk(LedgerData.from_folder(spark, ledger))
    expected = sorted(r.defaults().collect())
    r.labelled()
    monkeypatch.setattr(risk, "events_with_history", None)
    assert sorted(r.defaults().collect()) == expected


def test_time_split_writes_only_the_times_of_orders(spark, ledger):
    split = jobs.time_split(spark, ledger)
    assert spark.read.parquet(*split.inputFiles()).columns == ["invoice_no", "invoice_ts"]
    assert {r.split for r in split.collect()} == {"train", "test"}
