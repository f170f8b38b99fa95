"""Invariants the results must satisfy, and properties of the plans."""

import math
from itertools import accumulate

from pyspark.sql import functions as F

from ledgerlens.operators import baskets as bk
from ledgerlens.operators import cleaning, products, risk, sales
from ledgerlens.operators.ordering import running_totals
from ledgerlens.plans import jobs
from ledgerlens.plans.ledger import LedgerData


def _data(spark, data_dirs, folder="sf0.001"):
    return LedgerData.from_folder(spark, data_dirs[folder])


def test_revenue_and_orders_agree_across_breakdowns(spark, data_dirs):
    data = _data(spark, data_dirs)
    inv = data.invoices
    totals = []
    for df in (sales.monthly_trend(inv), sales.weekday_profile(inv), sales.hourly_profile(inv)):
        r = df.agg(F.sum("revenue").alias("rev"), F.sum("orders").alias("orders")).first()
        totals.append((r["rev"], r["orders"]))
    abc = products.abc_summary(products.product_abc_classes(products.product_totals(data.sales)))
    abc_rev = abc.agg(F.sum("revenue")).first()[0]
    share = abc.agg(F.sum("revenue_share")).first()[0]
    assert all(math.isclose(t[0], totals[0][0], rel_tol=1e-12) for t in totals)
    assert len({t[1] for t in totals}) == 1
    assert math.isclose(share, 1.0, rel_tol=1e-12)
    assert abc_rev <= totals[0][0] + 1e-6


def test_pair_count_over_support_is_basket_total(spark, data_dirs):
    data = _data(spark, data_dirs)
    baskets = bk.eligible_baskets(data.sales)
    counts = bk.item_counts(baskets)
    metrics = bk.pair_metrics(bk.pair_counts(baskets, min_count=2), counts)
    n = baskets.count()
    ratios = {round(r["pair_orders"] / r["support"], 6) for r in metrics.collect()}
    assert ratios == {float(n)}


def test_pruning_rare_items_keeps_every_frequent_pair(spark, data_dirs):
    data = _data(spark, data_dirs)
    baskets = bk.eligible_baskets(data.sales)
    plain = {tuple(r) for r in bk.pair_counts(baskets, min_count=5).collect()}
    pruned = {tuple(r) for r in bk.pair_counts(baskets, min_count=5, prune=True).collect()}
    assert plain == pruned and plain


def test_train_size_is_floor_of_fraction(spark, data_dirs):
    events = risk.order_events(_data(spark, data_dirs).lines)
    n = events.count()
    split = risk.time_split(events)
    assert split.filter(F.col("split") == "train").count() == (n * 4) // 5
    assert sorted(r[0] for r in split.select("position").collect()) == list(range(1, n + 1))


def test_results_do_not_depend_on_partitioning(spark, data_dirs):
    data = _data(spark, data_dirs)
    shuffled = LedgerData(spark, data.legacy.repartition(7), data.current.repartition(3))
    for build in (
        lambda d: products.product_abc_classes(products.product_totals(d.sales)),
        lambda d: risk.time_split(risk.order_events(d.lines)),
        lambda d: sales.monthly_trend(d.invoices),
    ):
        assert sorted(map(tuple, build(data).collect()), key=str) == sorted(map(tuple, build(shuffled).collect()), key=str)


def test_later_invoices_never_change_earlier_history(spark, data_dirs):
    lines = _data(spark, data_dirs).lines
    cut = lines.select(F.expr("percentile_approx(unix_micros(cast(invoice_ts as timestamp)), 0.6)")).first()[0]
    early = lines.filter(F.expr(f"unix_micros(cast(invoice_ts as timestamp)) <= {cut}"))
    events_all = risk.order_events(lines)
    events_early = risk.order_events(early)
    complete = events_early.join(events_all, list(events_all.columns), "left_semi").select("invoice_no")
    h_all = risk.customer_order_history(events_all).join(complete, "invoice_no")
    h_early = risk.customer_order_history(events_early).join(complete, "invoice_no")
    assert sorted(map(tuple, h_all.collect())) == sorted(map(tuple, h_early.collect()))


def test_valid_rows_plus_rejected_equal_distinct_rows(spark, data_dirs):
    data = _data(spark, data_dirs, "odd")
    audit = {r["check"]: r["count"] for r in cleaning.cleaning_audit(data.legacy, data.current).collect()}
    rejected = cleaning.rejected_lines(data.legacy, data.current).count()
    assert rejected + audit["valid_rows"] == audit["raw_rows"] - audit["duplicate_rows"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_dirs):
    plan = _plan(jobs.monthly_trend(spark, data_dirs["sf0.001"]))
    assert "loaded_at" not in plan and "source_file" not in plan


def test_global_order_is_exact_for_any_number_of_buckets(spark):
    # Made-up rows with ties, nulls and a quote in the keys.
    name = F.when(F.col("id") % 9 > 0, F.concat(F.lit("o'\\"), F.col("id") % 50))
    rows = spark.range(3000).select("id", (F.xxhash64("id") % 100 / 7).alias("x"), name.alias("name"))
    expected = [r["id"] for r in rows.orderBy(F.desc("x"), "name", "id").collect()]
    for buckets in (1, 8, 600):
        placed = running_totals(rows, [("x", False), "name", "id"], {"total": F.col("id")}, n_buckets=buckets)
        found = sorted((r["position"], r["id"], r["total"]) for r in placed.collect())
        assert found == list(zip(range(1, 3001), expected, accumulate(expected), strict=True))
