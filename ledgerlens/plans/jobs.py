"""Runnable jobs: each takes a SparkSession and a data folder.

A data folder holds the ledger extracts ``legacy_lines.parquet`` and
``invoice_lines.parquet`` and, for the jobs that need them, the request and
label tables ``recommend_requests``, ``risk_requests`` and ``segment_names``.
Every job reads the whole tables and returns a lazy DataFrame; jobs whose
purpose is to store a table also write it under the session's shared folder.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import baskets as bk
from ledgerlens.operators import cleaning, lookup, sales
from ledgerlens.operators import changes as cg
from ledgerlens.operators import cohorts as ch
from ledgerlens.operators import insights as ins
from ledgerlens.operators import metrics as mt
from ledgerlens.operators import products as pr
from ledgerlens.operators import rfm as rf
from ledgerlens.operators import reorders as ro
from ledgerlens.operators import repurchase as rp
from ledgerlens.operators import returns as rt
from ledgerlens.operators import risk as rk
from ledgerlens.operators import suggestions as sg
from ledgerlens.operators.drift import input_drift
from ledgerlens.operators.silhouette import compare_cluster_counts
from ledgerlens.sources.models import load_model, save_model
from ledgerlens.plans.ledger import LedgerData
from ledgerlens.plans.reconcile import reconcile
from ledgerlens.plans.workspace import new_run_dir, stored
from ledgerlens.sources.ledger import ingest_ledgers as _ingest, read_ledger_tables
from ledgerlens.sources.tables import read_tables, write_table, write_tables
from ledgerlens.streaming.extracts import merge_late_extracts as _merge_extracts


def _ledger(spark: SparkSession, data_dir: str) -> LedgerData:
    return LedgerData.from_folder(spark, data_dir)


# ---------------------------------------------------------------- ingest, clean


def ingest_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align, coerce and union both extracts; write the unified line table."""
    legacy, current = read_ledger_tables(spark, data_dir)
    path = write_table(_ingest(legacy, current), new_run_dir(spark, "unified-lines"))
    return spark.read.parquet(path)


def clean_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of both extracts; written as the valid-lines table."""
    path = write_table(_ledger(spark, data_dir).lines, new_run_dir(spark, "valid-lines"), partition_by=["year_month"])
    return spark.read.parquet(path).select(*cleaning.LINE_COLUMNS)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    legacy, current = read_ledger_tables(spark, data_dir)
    return cleaning.cleaning_audit(legacy, current)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows with their failed checks; written to a quarantine table."""
    legacy, current = read_ledger_tables(spark, data_dir)
    path = write_table(cleaning.rejected_lines(legacy, current), new_run_dir(spark, "quarantine"))
    return spark.read.parquet(path)


def surviving_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cleaning still counts twice, as their copies were written differently.

    Writes the valid lines with each of them once. Cleaning leaves the lines of
    an invoice together, so they are merged and written where they are; folders
    by month would shuffle them all again.
    """
    merged = cleaning.merge_rewritten_copies(_ledger(spark, data_dir).lines)
    path = write_table(merged, new_run_dir(spark, "merged-copies"))
    return cleaning.surplus_of_copies(spark.read.parquet(path))


def rejected_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    legacy, current = read_ledger_tables(spark, data_dir)
    return cleaning.rejected_line_summary(cleaning.rejected_lines(legacy, current))


# ---------------------------------------------------------------- sales


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_cancellations(_ledger(spark, data_dir).lines)


def invoice_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).invoices


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_trend(_ledger(spark, data_dir).invoices)


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_sales(_ledger(spark, data_dir).invoices)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_countries(_ledger(spark, data_dir).invoices)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_profile(_ledger(spark, data_dir).invoices)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.hourly_profile(_ledger(spark, data_dir).invoices)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_kpis(_ledger(spark, data_dir).lines)


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue against the year before, by customers, products, volume and price."""
    columns = ["customer_id", "stock_code", "quantity", "line_value", "invoice_ts", "year_month"]
    return cg.explain_revenue_change(stored(_ledger(spark, data_dir).sales.select(*columns), "sold-lines"))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_monthly_customers(_ledger(spark, data_dir).invoices)


# ---------------------------------------------------------------- products


def due_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers are due to order again; written as the reminder table."""
    columns = ["customer_id", "stock_code", "description", "quantity", "invoice_ts"]
    sold = stored(_ledger(spark, data_dir).sales.select(*columns), "sold-lines")
    return spark.read.parquet(write_table(ro.due_reorders(sold, pr.product_names(sold)), new_run_dir(spark, "reminders")))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.product_totals(_ledger(spark, data_dir).sales)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.top_products(pr.product_totals(_ledger(spark, data_dir).sales))


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.product_names(_ledger(spark, data_dir).sales)


def _abc_classes(data: LedgerData) -> DataFrame:
    """ABC classes; the totals are written first, as the ranking reads them several times."""
    return pr.product_abc_classes(stored(pr.product_totals(data.sales), "product-totals"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product ABC classes; written as the class table."""
    classes = _abc_classes(_ledger(spark, data_dir))
    return spark.read.parquet(write_table(classes, new_run_dir(spark, "abc-classes")))


def abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.abc_summary(_abc_classes(_ledger(spark, data_dir)))


def product_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.product_cancellations(_ledger(spark, data_dir).lines)


def top_cancelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.top_cancelled_products(pr.product_cancellations(_ledger(spark, data_dir).lines))


# ---------------------------------------------------------------- baskets


class _Baskets:
    """Basket relations of one ledger, shared. The eligible baskets are
    written once: item counts, the basket total and pair counts all read them.
    With ``named``, so are the sales lines' few columns that baskets and product
    names are made of, so that the ledger is cleaned once for both."""

    def __init__(self, data: LedgerData, min_count: int = 20, named: bool = False):
        sold = data.sales.select("invoice_no", "stock_code", "description", "invoice_ts")
        if named:
            sold = stored(sold, "sold-lines")
        self.baskets = stored(bk.eligible_baskets(sold), "eligible-baskets")
        self.counts = bk.item_counts(self.baskets)
        self.pairs = bk.pair_counts(self.baskets, min_count=min_count, prune=True, counts=self.counts)
        self.metrics = bk.pair_metrics(self.pairs, self.counts)
        self.names = pr.product_names(sold)

    def two_way(self) -> DataFrame:
        return bk.two_way_rules(self.metrics, self.names)

    def recommendations(self) -> DataFrame:
        return bk.recommendations(self.two_way())


def eligible_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.eligible_baskets(_ledger(spark, data_dir).sales)


def basket_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Baskets(_ledger(spark, data_dir)).counts


def basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Baskets(_ledger(spark, data_dir)).pairs


def basket_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Baskets(_ledger(spark, data_dir)).metrics.drop("total_baskets")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _Baskets(_ledger(spark, data_dir), named=True)
    return bk.association_rules(b.metrics, b.names)


def two_way_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Baskets(_ledger(spark, data_dir), named=True).two_way()


def top_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _Baskets(_ledger(spark, data_dir), named=True)
    return bk.top_associations(b.metrics, b.names)


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five co-purchases per product; written as the recommendation table."""
    recs = _Baskets(_ledger(spark, data_dir), named=True).recommendations()
    return spark.read.parquet(write_table(recs, new_run_dir(spark, "recommendations")))


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _ledger(spark, data_dir)
    b = _Baskets(data, named=True)
    requests = data.table("recommend_requests")
    return lookup.recommend_for_requests(
        requests, b.names, b.counts, b.recommendations(), term_lengths=lookup.term_lengths(requests)
    )


# ---------------------------------------------------------------- customers


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.rfm_features(_ledger(spark, data_dir).invoices)


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.rfm_standardized(rf.rfm_features(_ledger(spark, data_dir).invoices))


def cohort_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.cohort_assignments(_ledger(spark, data_dir).invoices)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.cohort_counts(ch.cohort_assignments(_ledger(spark, data_dir).invoices))


def repeat_customer_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's buying customers who bought in an earlier month."""
    return ch.repeat_customer_trend(ch.cohort_assignments(_ledger(spark, data_dir).invoices))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per cohort; the small counts are written first, as they are read twice."""
    return ch.cohort_retention(stored(cohort_counts(spark, data_dir), "cohort-counts"))


def cohort_retention_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.cohort_retention_wide(cohort_retention(spark, data_dir))


def k_selection(spark: SparkSession, data_dir: str, ks=range(2, 8), n_init: int = 20) -> DataFrame:
    """Inertia and silhouette of the best of ``n_init`` k-means starts per k."""
    z = rf.rfm_standardized(rf.rfm_features(_ledger(spark, data_dir).invoices))
    points = stored(z.select("customer_id", F.array(*rf.Z_COLUMNS).alias("features")), "rfm-points")
    return compare_cluster_counts(points, ks, n_init)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with cluster and segment; writes the segment and summary tables."""
    data = _ledger(spark, data_dir)
    customers, summary = rf.segment_customers(stored(rf.rfm_features(data.invoices), "rfm-features"), data.table("segment_names"))
    run = new_run_dir(spark, "segments")
    path = write_table(customers, f"{run}/customer_segments")
    write_table(spark.read.parquet(path).transform(_summary_from(data)), f"{run}/segment_summary")
    return spark.read.parquet(path)


def _summary_from(data: LedgerData):
    def build(customers: DataFrame) -> DataFrame:
        return rf.segment_summary(customers.drop("segment"), data.table("segment_names"))

    return build


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _ledger(spark, data_dir)
    _, summary = rf.segment_customers(stored(rf.rfm_features(data.invoices), "rfm-features"), data.table("segment_names"))
    return summary


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month moves of customers between the RFM segments; the
    invoices are written once, as the fit and the snapshots both read them."""
    data = _ledger(spark, data_dir)
    invoices = stored(data.invoices, "invoices")
    return rf.segment_transitions(invoices, data.table("segment_names"))


# ---------------------------------------------------------------- risk model


class _Risk:
    """Events, history, features and split of one ledger.

    The order events are written once: the history windows, the split, the
    medians and the model all read them, and each would otherwise repeat the
    cleaning and rollup of the whole ledger. The labelled table (events with
    their history and split) is written too; training, scoring, evaluation and
    the medians beside a model read it.
    """

    def __init__(self, data: LedgerData):
        self.events = stored(rk.order_events(data.lines), "order-events")
        self.history = rk.customer_order_history(self.events)
        self.features = rk.risk_features(self.events, self.history)
        self.split = rk.time_split(self.events)
        self._labelled = None

    def labelled(self) -> DataFrame:
        if self._labelled is None:
            full = rk.events_with_history(self.events, self.history)
            self._labelled = stored(full.join(self.split.select("invoice_no", "split"), "invoice_no"), "model-table")
        return self._labelled

    def defaults(self) -> DataFrame:
        """Medians of the unlogged features, from the labelled table if there is one; else their inputs are written first."""
        if self._labelled is not None:
            return rk.feature_defaults(self._labelled)
        inputs = rk.events_with_history(self.events, self.history).select(*rk.RAW_FEATURES)
        return rk.feature_defaults(stored(inputs, "order-inputs"))

    def part(self, name: str) -> DataFrame:
        return rk.model_features(self.labelled().filter(F.col("split") == name))


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.order_events(_ledger(spark, data_dir).lines)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.customer_order_history(rk.order_events(_ledger(spark, data_dir).lines))


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model dataset; written as a table."""
    r = _Risk(_ledger(spark, data_dir))
    return spark.read.parquet(write_table(r.features, new_run_dir(spark, "model-dataset")))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split by time; the events are written first, as the split
    counts, samples and windows over them."""
    events = rk.order_events(_ledger(spark, data_dir).lines).select("invoice_no", "invoice_ts")
    return rk.time_split(stored(events, "order-times"))


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Risk(_ledger(spark, data_dir)).defaults()


def approx_feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _Risk(_ledger(spark, data_dir))
    return rk.approx_feature_defaults(rk.events_with_history(r.events, r.history))


def _fit(spark: SparkSession, r: _Risk):
    train = r.part("train").persist()
    model = rk.train_risk_model(train)
    train.unpersist()
    return model


def country_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _Risk(_ledger(spark, data_dir))
    return rk.country_one_hot(_fit(spark, r), r.labelled())


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save the pipeline and write the coefficient table."""
    r = _Risk(_ledger(spark, data_dir))
    model = _fit(spark, r)
    run = new_run_dir(spark, "risk-model")
    save_model(model, f"{run}/pipeline")
    return spark.read.parquet(write_table(rk.model_coefficients(model), f"{run}/coefficients"))


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _Risk(_ledger(spark, data_dir))
    return rk.predict_risk(_fit(spark, r), r.part("test"))


def risk_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes and dates, base rate and test metrics; written as a table."""
    r = _Risk(_ledger(spark, data_dir))
    model = _fit(spark, r)
    test = r.part("test")
    evaluation = mt.model_evaluation(r.part("train"), test, rk.predict_risk(model, test))
    return spark.read.parquet(write_table(evaluation, new_run_dir(spark, "model-evaluation")))


def score_risk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _ledger(spark, data_dir)
    r = _Risk(data)
    model = _fit(spark, r)
    return rk.score_requests(data.table("risk_requests"), rk.model_coefficients(model), r.defaults())


# ---------------------------------------------------------------- insights


def headline_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _ledger(spark, data_dir).store()
    b = _Baskets(data)
    return ins.headline_insights(
        pr.abc_summary(_abc_classes(data)),
        sales.weekday_profile(data.invoices),
        sales.hourly_profile(data.invoices),
        bk.top_associations(b.metrics, b.names),
        pr.top_cancelled_products(pr.product_cancellations(data.lines)),
    )


# ---------------------------------------------------------------- incremental


def merge_late_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the older extract, then the current extract's files in load
    order, into a stored valid-lines table; stop midway and resume, as a
    nightly job does after an interruption."""
    legacy, current = read_ledger_tables(spark, data_dir)
    store = new_run_dir(spark, "merged-lines")
    _merge_extracts(spark, legacy, current, store, stop_after=4)
    return _merge_extracts(spark, legacy, current, store)


# ---------------------------------------------------------------- full report


def _report(spark: SparkSession, data_dir: str, run: str):
    from ledgerlens.plans.report import ReportTables

    data = _ledger(spark, data_dir)
    return ReportTables(data, data.table("segment_names")).build(model_dir=f"{run}/model")


def full_retail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean once, build every result table and write them all; returns
    the list of written tables with their row counts."""
    from ledgerlens.plans.report import write_report

    run = new_run_dir(spark, "report")
    listing = write_report(_report(spark, data_dir, run), f"{run}/tables")
    counts = [(r["table"], r["path"], spark.read.parquet(r["path"]).count()) for r in listing.collect()]
    return spark.createDataFrame(counts, "table string, path string, rows bigint")


def export_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every result table as headed CSV (overwriting) and read each
    back with its declared schema; returns table, rows and schema."""
    from ledgerlens.plans.report import read_report, write_report

    run = new_run_dir(spark, "export")
    tables = _report(spark, data_dir, run)
    schemas = {name: df.schema for name, df in tables.items()}
    listing = write_report(tables, f"{run}/csv", fmt="csv")
    back = read_report(spark, listing, schemas, fmt="csv")
    rows = [(name, df.count(), df.schema.simpleString()) for name, df in back.items()]
    return spark.createDataFrame(rows, "table string, rows bigint, schema string")


def result_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report, read it back and check it: tables present, row
    counts, KPI and AUC floors, audit total against the raw row count."""
    from ledgerlens.plans.report import check_report, write_report

    run = new_run_dir(spark, "checked-report")
    tables = _report(spark, data_dir, run)
    listing = write_report(tables, f"{run}/tables")
    written = {r["table"]: spark.read.parquet(r["path"]) for r in listing.collect()}
    legacy, current = read_ledger_tables(spark, data_dir)
    raw_rows = legacy.count() + current.count()
    return check_report(spark, written, raw_rows)


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested, rounded JSON document for a dashboard (one row); also
    written as a text file."""
    from ledgerlens.plans.report import dashboard_payload as payload, source_info, write_report

    run = new_run_dir(spark, "dashboard")
    listing = write_report(_report(spark, data_dir, run), f"{run}/tables")
    written = {r["table"]: spark.read.parquet(r["path"]) for r in listing.collect()}
    doc = payload(written, source_info(data_dir))
    doc.coalesce(1).write.mode("overwrite").text(f"{run}/dashboard_json")
    return spark.read.text(f"{run}/dashboard_json").withColumnRenamed("value", "payload")


# ---------------------------------------------------------------- follow-up


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sale each cancelled unit reverses, per customer and product."""
    return rt.match_cancellations(stored(rt.unit_events(_ledger(spark, data_dir).lines), "unit-events"))


def refund_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's sales will still be cancelled."""
    events = stored(rt.unit_events(_ledger(spark, data_dir).lines), "unit-events")
    return rt.refund_reserve(events, stored(rt.match_cancellations(events), "matches"))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five new products per customer; written as the mailing table."""
    data = _ledger(spark, data_dir).store()
    suggested = sg.customer_recommendations(data.sales, _Baskets(data).two_way())
    return spark.read.parquet(write_table(suggested, new_run_dir(spark, "customer-recommendations")))


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations learned from earlier baskets, tried on later ones."""
    data = _ledger(spark, data_dir).store()
    baskets = stored(bk.eligible_baskets(data.sales), "eligible-baskets")
    earlier, later = [stored(part, "baskets") for part in sg.split_baskets(baskets, data.invoices)]
    return sg.backtest(sg.recommendations_from(earlier), later)


def predict_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to buy again within 90 days.

    Saves the model, and reports how well one trained only on earlier data
    foretold the last 90 days (``repurchase-model/evaluation``).
    """
    invoices = stored(_ledger(spark, data_dir).invoices, "invoices")
    end = rp.end_of_ledger(invoices)
    if end is None:
        return spark.createDataFrame([], "customer_id string, probability double")
    labelled = stored(rp.labelled_at(invoices, end - rp.HORIZON), "labelled-customers")
    earlier = rp.train_repurchase_model(rp.labelled_at(invoices, end - 2 * rp.HORIZON).cache())
    run = new_run_dir(spark, "repurchase-model")
    auc = mt.ranking_metrics(rp.repurchase_probability(earlier, labelled), label="bought").select("roc_auc")
    write_table(auc, f"{run}/evaluation")
    model = rp.train_repurchase_model(labelled)
    if isinstance(model, PipelineModel):
        model = load_model(save_model(model, f"{run}/pipeline"))
    return rp.repurchase_probability(model, rp.features_at(invoices, end)).select("customer_id", "probability")


def risk_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs of the submitted requests left the range the risk model was trained on."""
    data = _ledger(spark, data_dir)
    r = _Risk(data)
    trained = r.split.filter("split = 'train'").select("invoice_no")
    events = rk.events_with_history(r.events, r.history).join(trained, "invoice_no")
    requests = data.table("risk_requests").select(*[c.alias(name) for name, c in rk.request_inputs().items()])
    return input_drift(stored(events.select(*rk.RAW_FEATURES), "training-inputs"), requests)


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result tables, read them back and check that they agree."""
    data = _ledger(spark, data_dir).store()
    events = stored(rk.order_events(data.lines), "order-events")
    totals = stored(pr.product_totals(data.sales), "product-totals")
    tables = {
        "invoice_rollup": data.invoices,
        "monthly_trend": sales.monthly_trend(data.invoices),
        "country_sales": sales.country_sales(data.invoices),
        "weekday_profile": sales.weekday_profile(data.invoices),
        "hourly_profile": sales.hourly_profile(data.invoices),
        "rfm_features": rf.rfm_features(data.invoices),
        "cohort_counts": ch.cohort_counts(ch.cohort_assignments(data.invoices)),
        "product_totals": totals,
        "abc_summary": pr.abc_summary(pr.product_abc_classes(totals)),
        "product_cancellations": pr.product_cancellations(data.lines),
        "cleaning_audit": cleaning.cleaning_audit(data.legacy, data.current),
        "rejected_lines": cleaning.rejected_lines(data.legacy, data.current),
        "order_events": events,
        "time_split": rk.time_split(events),
    }
    paths = write_tables(tables, new_run_dir(spark, "results"))
    return reconcile(spark, read_tables(spark, paths, {name: df.schema for name, df in tables.items()}))
