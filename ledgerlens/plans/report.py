"""The full retail report: every result table from one cleaning pass.

``ReportTables`` cleans the ledger once, writes the valid lines, the sales
invoices and each table that others are made of, and derives every analysis from them.
``write_report`` stores all tables; ``check_report`` verifies what was
written; ``dashboard_payload`` nests the small tables into one JSON document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import ledgerlens
from ledgerlens.operators import baskets as bk
from ledgerlens.operators import cleaning, sales
from ledgerlens.operators import cohorts as ch
from ledgerlens.operators import insights as ins
from ledgerlens.operators import metrics as mt
from ledgerlens.operators import products as pr
from ledgerlens.operators import rfm as rf
from ledgerlens.operators import risk as rk
from ledgerlens.operators.silhouette import compare_cluster_counts
from ledgerlens.plans.ledger import LedgerData
from ledgerlens.plans.workspace import stored
from ledgerlens.sources.models import save_model
from ledgerlens.sources.tables import read_table, write_tables


@dataclass
class ReportConfig:
    """Thresholds of the analyses; defaults are the business rules."""

    top_countries: int = 12
    top_products: int = 15
    abc_a: float = 0.70
    abc_b: float = 0.90
    cancel_min_quantity: int = 20
    basket_min_count: int = 20
    rule_min_count: int = 50
    min_lift: float = 1.2
    top_rules: int = 20
    recommendations_per_item: int = 5
    ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7)
    k_selection_starts: int = 20
    segments_k: int = 4
    segment_starts: int = 30
    train_fraction: float = 0.8
    c: float = 0.6
    min_orders: int = 1
    min_customers: int = 1
    min_auc: float = 0.7


@dataclass
class ReportTables:
    data: LedgerData
    segment_names: DataFrame
    config: ReportConfig = field(default_factory=ReportConfig)

    def build(self, model_dir: str | None = None) -> dict[str, DataFrame]:
        """All result tables (lazy, except the fitted models)."""
        cfg = self.config
        data = self.data.store()
        lines, invoices, sales_ = data.lines, data.invoices, data.sales
        t: dict[str, DataFrame] = {}
        t["cleaning_audit"] = cleaning.cleaning_audit(data.legacy, data.current)
        t["monthly_trend"] = sales.monthly_trend(invoices)
        t["country_sales"] = sales.country_sales(invoices)
        t["top_countries"] = sales.top_countries(invoices, cfg.top_countries)
        totals = stored(pr.product_totals(sales_), "product-totals")
        t["product_totals"] = totals
        t["top_products"] = pr.top_products(totals, cfg.top_products)
        t["product_abc_classes"] = stored(pr.product_abc_classes(totals, cfg.abc_a, cfg.abc_b), "abc-classes")
        t["abc_summary"] = pr.abc_summary(t["product_abc_classes"])
        t["weekday_profile"] = sales.weekday_profile(invoices)
        t["hourly_profile"] = sales.hourly_profile(invoices)
        cancels = stored(pr.product_cancellations(lines), "product-cancellations")
        t["product_cancellations"] = cancels
        t["top_cancelled_products"] = pr.top_cancelled_products(cancels, cfg.cancel_min_quantity)
        names = stored(pr.product_names(sales_), "product-names")
        baskets = stored(bk.eligible_baskets(sales_), "eligible-baskets")
        counts = stored(bk.item_counts(baskets), "item-counts")
        pairs = bk.pair_counts(baskets, cfg.basket_min_count, prune=True, counts=counts)
        metrics = stored(bk.pair_metrics(pairs, counts), "pair-metrics")
        t["association_rules"] = bk.association_rules(metrics, names)
        t["top_associations"] = bk.top_associations(metrics, names, cfg.rule_min_count, cfg.min_lift, cfg.top_rules)
        two_way = bk.two_way_rules(metrics, names, cfg.min_lift)
        t["basket_recommendations"] = bk.recommendations(two_way, cfg.recommendations_per_item)
        rfm = stored(rf.rfm_features(invoices), "rfm-features")
        t["rfm_features"] = rfm
        t["k_selection"] = self._k_selection(rfm)
        customers, summary = rf.segment_customers(
            rfm, self.segment_names, cfg.segments_k, n_init=cfg.segment_starts
        )
        t["customer_segments"] = customers
        t["segment_summary"] = summary
        t["cohort_retention"] = ch.cohort_retention(ch.cohort_counts(ch.cohort_assignments(invoices)))
        t["sales_kpis"] = sales.sales_kpis(lines, cfg.segments_k)
        t["headline_insights"] = ins.headline_insights(
            t["abc_summary"], t["weekday_profile"], t["hourly_profile"], t["top_associations"],
            t["top_cancelled_products"],
        )
        t.update(self._risk(lines, model_dir))
        return t

    def _k_selection(self, rfm: DataFrame) -> DataFrame:
        points = stored(rf.rfm_standardized(rfm).select("customer_id", F.array(*rf.Z_COLUMNS).alias("features")), "rfm-points")
        return compare_cluster_counts(points, self.config.ks, self.config.k_selection_starts)

    def _risk(self, lines: DataFrame, model_dir: str | None) -> dict[str, DataFrame]:
        cfg = self.config
        events = stored(rk.order_events(lines), "order-events")
        full = stored(rk.events_with_history(events, rk.customer_order_history(events)), "model-table")
        features = rk.model_features(full)
        split = stored(rk.time_split(events, cfg.train_fraction), "time-split")
        train = features.join(split.filter(F.col("split") == "train").select("invoice_no"), "invoice_no")
        test = features.join(split.filter(F.col("split") == "test").select("invoice_no"), "invoice_no")
        model = rk.train_risk_model(train, cfg.c)
        if model_dir:
            save_model(model, model_dir)
        return {
            "risk_features": features,
            "risk_coefficients": rk.model_coefficients(model),
            "feature_defaults": stored(rk.feature_defaults(full), "feature-defaults"),
            "risk_model_evaluation": mt.model_evaluation(train, test, rk.predict_risk(model, test)),
        }


def write_report(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write every table to ``folder/<name>`` (overwriting) and list them."""
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(list(write_tables(tables, folder, fmt).items()), "table string, path string")


def read_report(spark: SparkSession, listing: DataFrame, schemas: dict[str, T.StructType], fmt: str = "parquet"):
    """Read written tables back, each with its declared schema."""
    return {r["table"]: read_table(spark, r["path"], schemas[r["table"]], fmt) for r in listing.collect()}


# Rules checked on a written report: (table, exact row count or None).
EXPECTED_ROWS = {
    "weekday_profile": 7,
    "hourly_profile": 24,
    "cleaning_audit": 5,
    "sales_kpis": 1,
    "risk_model_evaluation": 1,
}


def check_report(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    raw_rows: int,
    config: ReportConfig | None = None,
) -> DataFrame:
    """One pass/fail row per rule over written result tables."""
    cfg = config or ReportConfig()
    checks = []
    for name in REPORT_TABLES:
        present = name in tables
        checks.append((f"present:{name}", present, "written" if present else "missing"))
    for name, df in tables.items():
        n = df.count()
        want = EXPECTED_ROWS.get(name)
        if want is not None:
            checks.append((f"rows:{name}", n == want, f"{n} rows, expected {want}"))
    if "k_selection" in tables:
        n = tables["k_selection"].count()
        checks.append(("rows:k_selection", n == len(cfg.ks), f"{n} rows, expected {len(cfg.ks)}"))
    if "segment_summary" in tables:
        n = tables["segment_summary"].count()
        checks.append(("rows:segment_summary", n == cfg.segments_k, f"{n} rows, expected {cfg.segments_k}"))
    if "abc_summary" in tables:
        n = tables["abc_summary"].count()
        checks.append(("rows:abc_summary", 1 <= n <= 3, f"{n} classes"))
    if "headline_insights" in tables:
        n = tables["headline_insights"].count()
        checks.append(("rows:headline_insights", n <= 4, f"{n} findings"))
    if "sales_kpis" in tables:
        k = tables["sales_kpis"].first()
        checks.append(("kpi:orders", k is not None and k["orders"] >= cfg.min_orders, f"orders {k and k['orders']}"))
        checks.append(
            ("kpi:customers", k is not None and k["customers"] >= cfg.min_customers, f"customers {k and k['customers']}")
        )
        checks.append(("kpi:best_k", k is not None and k["best_k"] == cfg.segments_k, f"best_k {k and k['best_k']}"))
    if "risk_model_evaluation" in tables:
        e = tables["risk_model_evaluation"].first()
        auc = e["roc_auc"] if e else None
        checks.append(("model:roc_auc", auc is not None and auc > cfg.min_auc, f"roc_auc {auc}"))
    if "cleaning_audit" in tables:
        audit = {r["check"]: r["count"] for r in tables["cleaning_audit"].collect()}
        got = audit.get("raw_rows")
        checks.append(("audit:raw_rows", got == raw_rows, f"audit {got}, tables {raw_rows}"))
    return spark.createDataFrame(checks, "check string, passed boolean, detail string")


REPORT_TABLES = [
    "cleaning_audit",
    "monthly_trend",
    "country_sales",
    "top_countries",
    "product_totals",
    "top_products",
    "product_abc_classes",
    "abc_summary",
    "weekday_profile",
    "hourly_profile",
    "product_cancellations",
    "top_cancelled_products",
    "association_rules",
    "top_associations",
    "basket_recommendations",
    "rfm_features",
    "k_selection",
    "customer_segments",
    "segment_summary",
    "cohort_retention",
    "sales_kpis",
    "headline_insights",
    "risk_features",
    "risk_coefficients",
    "feature_defaults",
    "risk_model_evaluation",
]


def _rounded(df: DataFrame, places: int | None) -> DataFrame:
    if places is None:
        return df
    return df.select(
        *[F.bround(F.col(c), places).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    )


def _records(df: DataFrame, places: int | None, order: list[str]):
    """All rows of a small table as one array of structs (a scalar)."""
    r = _rounded(df, places)
    return r.select(F.sort_array(F.collect_list(F.struct(*order, *[c for c in r.columns if c not in order])))).scalar()


def dashboard_payload(tables: dict[str, DataFrame], source: dict[str, str]) -> DataFrame:
    """One row holding the JSON document for the dashboard.

    Money and counts are rounded to 2 places, shares and rule measures to 4;
    KPIs, the k sweep and the model are not rounded. Every nested table is
    small (top-k lists, 7 weekdays, 24 hours, months, segments) except the
    recommendations, which are bounded by five per catalogue product.
    """
    spark = next(iter(tables.values())).sparkSession
    retention = tables["cohort_retention"]
    per_cohort = retention.groupBy("cohort").agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct(F.col("period").cast("string"), F.bround("retention", 4))))
        ).alias("m")
    )
    retention_map = per_cohort.select(F.map_from_entries(F.collect_list(F.struct("cohort", "m")))).scalar()
    coef = tables["risk_coefficients"]
    numeric = coef.filter(F.col("mean").isNotNull()).select(
        F.map_from_entries(F.collect_list(F.struct("term", F.struct("mean", "scale", "coef"))))
    ).scalar()
    countries = coef.filter(F.col("term").startswith(rk.COUNTRY_TERM)).select(
        F.map_from_entries(
            F.collect_list(F.struct(F.substring("term", len(rk.COUNTRY_TERM) + 1, 1 << 20), F.col("coef")))
        )
    ).scalar()
    intercept = coef.filter(F.col("term") == "intercept").select(F.first("coef")).scalar()
    defaults = tables["feature_defaults"].select(
        F.map_from_entries(F.collect_list(F.struct("feature", "median")))
    ).scalar()
    evaluation = tables["risk_model_evaluation"].select(F.first(F.struct("*"))).scalar()
    kpis = tables["sales_kpis"].select(F.first(F.struct("*"))).scalar()
    doc = F.struct(
        F.struct(*[F.lit(v).alias(k) for k, v in source.items()]).alias("source"),
        kpis.alias("kpis"),
        _records(tables["monthly_trend"], 2, ["month"]).alias("monthly"),
        _records(tables["top_countries"], 2, ["rank"]).alias("country"),
        _records(tables["top_products"], 2, ["rank"]).alias("products"),
        _records(tables["k_selection"], None, ["k"]).alias("k_selection"),
        _records(tables["segment_summary"], 2, ["cluster"]).alias("segments"),
        _records(tables["abc_summary"], 4, ["abc_class"]).alias("abc_summary"),
        _records(tables["weekday_profile"], 2, ["weekday"]).alias("weekday"),
        _records(tables["hourly_profile"], 2, ["hour"]).alias("hourly"),
        _records(tables["top_cancelled_products"], 4, ["rank"]).alias("cancel_products"),
        _records(tables["top_associations"], 4, ["rank"]).alias("associations"),
        _records(tables["basket_recommendations"], 4, ["antecedent_code", "rank"]).alias("recommendations"),
        _records(tables["headline_insights"], None, ["finding"]).alias("insights"),
        F.struct(
            intercept.alias("intercept"),
            numeric.alias("numeric"),
            countries.alias("countries"),
            defaults.alias("defaults"),
            evaluation.alias("metrics"),
            F.lit(", ".join([*rk.RAW_FEATURES, "country"])).alias("feature_note"),
        ).alias("cancellation_model"),
        retention_map.alias("retention"),
    )
    return spark.range(1).select(F.to_json(doc).alias("payload"))


def source_info(data_dir: str) -> dict[str, str]:
    return {
        "data": data_dir,
        "tables": "legacy_lines, invoice_lines",
        "generated_by": f"ledgerlens {ledgerlens.__version__}",
    }
