"""Small hand-built inputs for the edge cases of the cleaning and analysis rules."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import baskets as bk
from ledgerlens.operators import cleaning, products, risk, sales
from ledgerlens.operators.ordering import exact_medians
from ledgerlens.sources.ledger import CURRENT_SCHEMA

# A made-up ledger extract with every field as text, an empty field being
# null: repeats, padding, a lower-case credit note, a negative quantity, a
# missing country, unparsable quantity and date, zero quantity and price.
DIRTY = [
    ("1001", "A", " Mug ", "2", "2010-01-31 10:00:00", "5", "1.0", "UK"),
    ("1001", "A", " Mug ", "2", "2010-01-31 10:00:00", "5", "1.0", "UK"),
    ("1001", "A", "Mug", "2", "2010-01-31 10:00:00", "5", "1.0", "UK"),
    ("c1002", "A", "Mug", "1", "2010-02-01 22:00:00", "5", "1.0", "UK"),
    ("1003", "B", "Pen", "-3", "2010-02-02 09:00:00", "2", "2.0", None),
    ("1004", "B", "Pen", "x", "2010-02-03 09:00:00", "2", "2.0", "FR"),
    ("1005", "B", "Pen", "0", "2010-02-04 09:00:00", "2", "2.0", "FR"),
    ("1006", "B", "Pen", "1", "2010-02-05 09:00:00", "0", "2.0", "FR"),
    ("1007", "B", None, "1", "2010-02-06 09:00:00", "2", None, "FR"),
    ("1008", "B", "Pen", "1", "never", "2", "2.0", "FR"),
    ("1009", "B", "Pen", "4", "2010-03-01 08:00:00", "2", "1.0", "UK"),
]


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [r + ("ledger_20100301.csv", dt.datetime(2010, 3, 1, 3, 0)) for r in DIRTY]
    return spark.createDataFrame(rows, CURRENT_SCHEMA)


@pytest.fixture(scope="module")
def lines(dirty):
    return cleaning.clean_lines(dirty).cache()


def test_audit_counts(dirty):
    audit = {r["check"]: r["count"] for r in cleaning.cleaning_audit(dirty).collect()}
    assert audit == {
        "raw_rows": 11,
        "duplicate_rows": 1,
        "missing_customer": 1,
        "missing_description": 1,
        "valid_rows": 6,
    }


def test_lines_of_an_invoice_are_shuffled_once(dirty):
    events = risk.order_events(cleaning.clean_lines(dirty, dirty))
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one for each extract


def test_cancellations_and_values(lines):
    got = {(r["invoice_no"], r["line_value"], r["country"]) for r in lines.filter("is_cancelled").collect()}
    assert got == {("c1002", 5.0, "UK"), ("1003", 6.0, "Unknown")}


def test_padding_only_rows_both_stay(lines):
    assert lines.filter(F.col("invoice_no") == "1001").count() == 2


def test_rejected_rows_flag_each_check(dirty):
    rej = {r["invoice_no"]: r for r in cleaning.rejected_lines(dirty).collect()}
    assert set(rej) == {"1005", "1006", "1007", "1008"}
    assert rej["1005"]["zero_quantity"] and not rej["1005"]["bad_price"]
    assert rej["1006"]["bad_price"]
    assert rej["1007"]["missing_customer"] and rej["1007"]["missing_description"]
    assert rej["1008"]["missing_date"]


def test_invoice_revenue(lines):
    inv = {r["invoice_no"]: r["revenue"] for r in sales.invoice_rollup(sales.sales_lines(lines)).collect()}
    assert inv == {"1001": 20.0, "1004": 0.0, "1009": 8.0}


def test_kpis(lines):
    k = sales.sales_kpis(lines).first()
    assert (k["orders"], k["customers"], k["revenue"]) == (3, 2, 28.0)
    assert math.isclose(k["aov"], 28 / 3)
    assert k["repeat_rate"] == 0.5
    assert k["cancel_rate"] == 0.4
    assert k["valid_rows"] == 6 and k["best_k"] == 4


def test_product_cancellation_rates(lines):
    got = {
        r["stock_code"]: (r["sold_quantity"], r["cancel_quantity"], r["cancel_quantity_rate"])
        for r in products.product_cancellations(lines).collect()
    }
    assert got["A"] == (4, 1, 0.2)
    assert got["B"][:2] == (4, 3) and math.isclose(got["B"][2], 3 / 7)


def test_history_features(lines):
    events = risk.order_events(lines)
    hist = {r["invoice_no"]: r for r in risk.customer_order_history(events).filter(F.col("customer_id") == "1").collect()}
    assert (hist["1001"]["prior_orders"], hist["1001"]["prior_spend"], hist["1001"]["days_since_last"]) == (0, 0.0, 365.0)
    c = hist["c1002"]
    assert (c["prior_orders"], c["prior_cancel_count"], c["prior_cancel_rate"], c["prior_spend"]) == (1, 0, 0.0, 20.0)
    assert math.isclose(c["days_since_last"], 1.5)
    last = hist["1009"]
    assert (last["prior_orders"], last["prior_cancel_count"], last["prior_cancel_rate"], last["prior_spend"]) == (
        2,
        1,
        0.5,
        20.0,
    )
    assert math.isclose(last["days_since_last"], 27 + 10 / 24)


def test_history_slices_match_whole_customer_windows(lines):
    events = risk.order_events(lines)
    by_day = {tuple(r) for r in risk.customer_order_history(events, bucket_unit="day").collect()}
    by_year = {tuple(r) for r in risk.customer_order_history(events, bucket_unit="year").collect()}
    assert by_day == by_year


@pytest.mark.parametrize(
    "revenues, classes",
    [
        ([50, 25, 10, 8, 7], "AABBC"),
        ([60, 35, 5], "ABC"),
        ([95, 5], "BC"),
        ([70, 20, 10], "ABC"),
    ],
)
def test_abc_boundaries(spark, revenues, classes):
    totals = spark.createDataFrame(
        [(f"P{i}", "x", 1, float(v), 1, 1) for i, v in enumerate(revenues)],
        "stock_code string, description string, quantity bigint, revenue double, orders bigint, customers bigint",
    )
    got = products.product_abc_classes(totals).orderBy("rank").select("abc_class").collect()
    assert "".join(r[0] for r in got) == classes


@pytest.fixture(scope="module")
def small_baskets(spark):
    baskets = [["a", "b"], ["a", "b"], ["a", "b", "c"], ["a", "c"], ["c", "d"], ["c", "d"], ["a"]]
    rows = [(f"{i}", item) for i, b in enumerate(baskets) for item in b]
    df = spark.createDataFrame(rows, "invoice_no string, stock_code string")
    return bk.eligible_baskets(df)


def test_basket_counts_only_eligible(small_baskets):
    counts = {r["item"]: (r["baskets"], r["total_baskets"]) for r in bk.item_counts(small_baskets).collect()}
    assert counts == {"a": (4, 6), "b": (3, 6), "c": (4, 6), "d": (2, 6)}


@pytest.mark.parametrize("prune", [False, True])
def test_pair_metrics_and_rules(spark, small_baskets, prune):
    counts = bk.item_counts(small_baskets)
    pairs = bk.pair_counts(small_baskets, min_count=2, prune=prune, counts=counts)
    m = {(r["item_a"], r["item_b"]): r for r in bk.pair_metrics(pairs, counts).collect()}
    assert set(m) == {("a", "b"), ("a", "c"), ("c", "d")}
    assert m[("a", "b")]["support"] == 0.5 and math.isclose(m[("a", "b")]["lift"], 1.5)
    assert math.isclose(m[("a", "c")]["lift"], 0.75)
    names = spark.createDataFrame([], "stock_code string, description string")
    metrics_df = bk.pair_metrics(pairs, counts)
    rules = {(r["antecedent_code"], r["consequent_code"]): r["confidence"] for r in bk.association_rules(metrics_df, names).collect()}
    assert rules == {("b", "a"): 1.0, ("a", "c"): 0.5, ("d", "c"): 1.0}
    two = {(r["antecedent_code"], r["consequent_code"]): r["confidence"] for r in bk.two_way_rules(metrics_df, names).collect()}
    assert two == {("a", "b"): 0.75, ("b", "a"): 1.0, ("c", "d"): 0.5, ("d", "c"): 1.0}
    named = bk.two_way_rules(metrics_df, names).first()
    assert named["antecedent"] == named["antecedent_code"]


def test_basket_size_limits(spark):
    rows = [("big", f"i{j:03d}") for j in range(100)] + [("huge", f"i{j:03d}") for j in range(101)]
    baskets = bk.eligible_baskets(spark.createDataFrame(rows, "invoice_no string, stock_code string"))
    assert [r["invoice_no"] for r in baskets.collect()] == ["big"]
    assert bk.pair_counts(baskets, min_count=1).count() == 4950


def test_population_standardisation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    stats = risk.fit_scaler(df, ["x"])
    assert stats["x"][0] == 2.0 and math.isclose(stats["x"][1], 0.816496580927726)
    const = risk.fit_scaler(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"])
    assert const["x"] == (5.0, 1.0)


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    scores = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab.tolist()) if c != lab[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_exact_median_interpolates(spark):
    long = spark.createDataFrame(
        [("f", 1.0), ("f", 2.0), ("f", 3.0), ("f", 10.0), ("g", 7.0), ("g", None)], "feature string, value double"
    )
    got = {r["feature"]: r["median"] for r in exact_medians(long, "feature", "value", n_buckets=3).collect()}
    assert got == {"f": 2.5, "g": 7.0}


def test_running_totals_match_a_plain_sort_for_any_bucket_count(spark):
    """Positions and running sums over a composite order with repeated first
    keys, a null key and a descending numeric key, against Python's sort."""
    from ledgerlens.operators.ordering import running_totals

    rows = [(i % 7 if i % 11 else None, f"k{i:03d}", float(i % 5)) for i in range(120)]
    df = spark.createDataFrame(rows, "a int, b string, v double")
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    want = {}
    total = 0.0
    for pos, r in enumerate(expected, start=1):
        total += r[2]
        want[r[1]] = (pos, total)
    for buckets in (1, 2, 5, 16, 37):
        got = running_totals(df, ["a", "b"], {"cum": F.col("v")}, n_buckets=buckets).collect()
        assert {r["b"]: (r["position"], r["cum"]) for r in got} == want, buckets
    desc = sorted(rows, key=lambda r: (-r[2], r[1]))
    got = running_totals(df, [("v", False), "b"], n_buckets=9).collect()
    assert {r["b"]: r["position"] for r in got} == {r[1]: i for i, r in enumerate(desc, start=1)}


def test_stored_tables_round_trip_under_the_shared_folder(spark):
    from ledgerlens.plans.workspace import shared_root, stored

    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    first, second = stored(df, "round-trip"), stored(df, "round-trip")
    assert sorted(first.collect()) == sorted(df.collect())
    paths = [f.inputFiles()[0] for f in (first, second)]
    assert all(shared_root(spark) in p for p in paths)
    assert paths[0].rsplit("/", 1)[0] != paths[1].rsplit("/", 1)[0]


def _invoices(spark, rows):
    return spark.createDataFrame(
        [(f"i{n}", c, dt.datetime.fromisoformat(t), v) for n, (c, t, v) in enumerate(rows)],
        "invoice_no string, customer_id string, invoice_ts timestamp_ntz, revenue double",
    )
