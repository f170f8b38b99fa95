"""Repurchase model, input drift and agreement of results on made-up figures."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from ledgerlens.operators import repurchase as rp
from ledgerlens.operators.risk import RAW_FEATURES

INVOICES = "invoice_no string, customer_id string, invoice_ts timestamp_ntz, revenue double"
END = dt.datetime(2023, 6, 1)


def made_up_invoices():
    rng = random.Random(3)
    rows = []
    for customer in range(300):
        eager = rng.random()
        for _ in range(1 + int(eager * 12)):
            rows.append((str(len(rows)), str(customer), END - dt.timedelta(days=rng.random() * 400), rng.randint(0, 500) / 1.0))
    return rows


def test_repurchase_without_two_kinds_of_customers(spark):
    one = spark.createDataFrame([("1", "a", END, 5.0)], INVOICES)
    assert rp.train_repurchase_model(rp.labelled_at(one, END)) is None
    after = rp.labelled_at(one, END + dt.timedelta(days=1))
    assert rp.repurchase_probability(rp.train_repurchase_model(after), after).first()["probability"] == 0.0


def small_results(spark):
    """Two invoices of one customer, told consistently by every table."""
    sales = spark.createDataFrame([(2, 30.0)], "orders long, revenue double")
    audit = [("raw_rows", 10), ("duplicate_rows", 2), ("valid_rows", 5), ("missing_customer", 4)]
    one = {name: sales for name in ("monthly_trend", "country_sales", "weekday_profile", "hourly_profile", "abc_summary")}
    return one | {
        "invoice_rollup": spark.createDataFrame([("a", 10.0), ("a", 20.0)], "customer_id string, revenue double"),
        "rfm_features": spark.createDataFrame([(30.0,)], "monetary double"),
        "cohort_counts": spark.createDataFrame([(0, 1), (1, 1)], "period int, customers long"),
        "product_totals": spark.createDataFrame([(30.0, 7)], "revenue double, quantity long"),
        "product_cancellations": spark.createDataFrame([(7,)], "sold_quantity long"),
        "cleaning_audit": spark.createDataFrame(audit, "check string, count long"),
        "rejected_lines": spark.range(3),
        "order_events": spark.range(4),
        "time_split": spark.range(4),
    }
