"""Fitted models: planted clusters, the logistic optimum, scoring parity."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import risk
from ledgerlens.plans import jobs
from ledgerlens.plans.ledger import LedgerData
from ledgerlens.sources.ledger import CURRENT_SCHEMA


def _newton(x, y, w, c):
    """Minimise c * sum w * logloss + 0.5 * |beta|^2 (intercept free)."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = c * xb.T @ (w * (p - y)) + reg @ beta
        hess = c * (xb * (w * p * (1 - p))[:, None]).T @ xb + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton_optimum(spark):
    rng = np.random.default_rng(11)
    n = 400
    cols = {f: rng.normal(0, 1, n) for f in risk.NUMERIC_FEATURES}
    score = 1.5 * cols["log_order_value"] - 2.0 * cols["prior_cancel_rate"] - 1.0
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-score))).astype(int)
    country = rng.choice(["A", "B", "C"], n)
    rows = [tuple(float(cols[f][i]) for f in risk.NUMERIC_FEATURES) + (str(country[i]), int(y[i])) for i in range(n)]
    schema = ", ".join(f"{f} double" for f in risk.NUMERIC_FEATURES) + ", country string, is_cancelled int"
    train = spark.createDataFrame(rows, schema)
    model = risk.train_risk_model(train, c=0.6, tol=1e-12)
    stats = risk.fit_scaler(train, risk.NUMERIC_FEATURES)
    z = np.column_stack([(cols[f] - stats[f][0]) / stats[f][1] for f in risk.NUMERIC_FEATURES])
    onehot = np.column_stack([(country == v).astype(float) for v in ["A", "B", "C"]])
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    beta = _newton(np.hstack([z, onehot]), y, w, 0.6)
    lr = model.stages[-1]
    assert np.allclose(lr.coefficients.toArray(), beta[:-1], atol=1e-4)
    assert math.isclose(lr.intercept, beta[-1], abs_tol=1e-4)


def test_exported_scoring_agrees_with_pipeline(spark, data_dirs):
    data = jobs._ledger(spark, data_dirs["sf0.001"])
    r = jobs._Risk(data)
    model = jobs._fit(spark, r)
    test = r.part("test")
    predicted = {row["invoice_no"]: row["probability"] for row in risk.predict_risk(model, test).collect()}
    full = risk.events_with_history(r.events, r.history).join(test.select("invoice_no"), "invoice_no")
    requests = full.select(
        F.col("invoice_no").alias("request_id"),
        "country",
        F.col("invoice_ts").alias("order_ts"),
        "order_value",
        F.col("total_quantity").cast("double"),
        "unique_products",
        "line_count",
        "avg_unit_price",
        "max_unit_price",
        "prior_orders",
        "prior_cancel_count",
        "prior_spend",
        "days_since_last",
    )
    defaults = risk.feature_defaults(risk.events_with_history(r.events, r.history))
    scored = {row["request_id"]: row["probability"] for row in risk.score_requests(requests, risk.model_coefficients(model), defaults).collect()}
    assert scored.keys() == predicted.keys()
    for k, p in predicted.items():
        assert math.isclose(scored[k], p, abs_tol=1e-9)


def test_scoring_fills_missing_inputs_with_medians(spark):
    coefficients = spark.createDataFrame(
        [("intercept", None, None, 0.0)]
        + [(f, 0.0, 1.0, 1.0 if f == "hour" else 0.0) for f in risk.NUMERIC_FEATURES]
        + [("country=Germany", None, None, 2.0)],
        "term string, mean double, scale double, coef double",
    )
    defaults = spark.createDataFrame([(f, 3.0) for f in risk.RAW_FEATURES], "feature string, median double")
    cols = "request_id bigint, country string, order_ts timestamp_ntz, order_value double, total_quantity double, unique_products bigint, line_count bigint, avg_unit_price double, max_unit_price double, prior_orders bigint, prior_cancel_count bigint, prior_spend double, days_since_last double"
    reqs = spark.createDataFrame([(1, " germany ", None) + (None,) * 10, (2, "Atlantis", None) + (None,) * 10], cols)
    got = {r["request_id"]: r["probability"] for r in risk.score_requests(reqs, coefficients, defaults).collect()}
    assert math.isclose(got[1], 1 / (1 + math.exp(-5.0)))
    assert math.isclose(got[2], 1 / (1 + math.exp(-3.0)))


def test_medians_are_taken_from_written_inputs(spark, monkeypatch):
    # Made-up extract rows: three orders of one customer.
    day = dt.datetime(2023, 2, 1)
    rows = [(str(n), "A", "Mug", str(n), f"2023-01-0{n} 10:00:00", "5", "1", "UK", "ledger_20230201.csv", day) for n in (1, 2, 4)]
    extract = spark.createDataFrame(rows, CURRENT_SCHEMA)
    written, stored = [], jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df, label: written.append(label) or stored(df, label))
    medians = jobs._Risk(LedgerData(spark, extract, extract.limit(0))).defaults()
    assert written == ["order-events", "order-inputs"]
    found = {r["feature"]: r["median"] for r in medians.collect()}
    assert (found["total_quantity"], found["prior_orders"]) == (2.0, 1.0)
