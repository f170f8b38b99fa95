"""Order events, customer history and the cancellation-risk model.

An order event is one invoice over all its valid lines, sales and
cancellations; its label says whether the invoice *is* a cancellation. The
model sees the order's own measures and the customer's history strictly
before it, so adding later invoices never changes an earlier row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import fractional_days_between, weekday0
from ledgerlens.functions.money import MONEY, money_sum
from ledgerlens.functions.text import strip_ws
from ledgerlens.operators.ordering import exact_medians, running_totals
from ledgerlens.operators.sales import first_by_time

# Model inputs, in the order of the coefficient table.
NUMERIC_FEATURES = [
    "log_order_value",
    "log_total_quantity",
    "unique_products",
    "line_count",
    "avg_unit_price",
    "max_unit_price",
    "month",
    "weekday",
    "hour",
    "prior_orders",
    "prior_cancel_count",
    "prior_cancel_rate",
    "log_prior_spend",
    "days_since_last",
]
# The same fourteen before the log transform; their medians fill gaps.
RAW_FEATURES = [
    "order_value",
    "total_quantity",
    "unique_products",
    "line_count",
    "avg_unit_price",
    "max_unit_price",
    "month",
    "weekday",
    "hour",
    "prior_orders",
    "prior_cancel_count",
    "prior_cancel_rate",
    "prior_spend",
    "days_since_last",
]
# Features entered as ln(1 + max(x, 0)): model name -> raw name.
LOGGED = {"log_order_value": "order_value", "log_total_quantity": "total_quantity", "log_prior_spend": "prior_spend"}

FIRST_ORDER_DAYS = 365.0
MAX_GAP_DAYS = 730.0
COUNTRY_TERM = "country="


def order_events(lines: DataFrame) -> DataFrame:
    """One event per invoice over all valid lines, with order measures.

    The stock codes are collected as a set, so that one aggregation does: a
    distinct count would first shuffle every line with all its measures.
    """
    return lines.groupBy("invoice_no").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        first_by_time("customer_id").alias("customer_id"),
        first_by_time("country").alias("country"),
        F.max(F.col("is_cancelled").cast("int")).alias("is_cancelled"),
        money_sum("line_value").alias("order_value"),
        F.coalesce(F.sum(F.abs("quantity")), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.size(F.collect_set("stock_code")).cast("bigint").alias("unique_products"),
        F.count(F.lit(1)).alias("line_count"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def customer_order_history(events: DataFrame, bucket_unit: str = "day") -> DataFrame:
    """Each event's customer history from strictly earlier events.

    Order per customer is (invoice_ts, invoice_no). A window over a whole
    customer would put the largest account into one task, so events are cut
    into (customer, ``bucket_unit``) slices: totals per slice are
    accumulated with a window over a customer's slices (at most one row per
    day of the ledger's span), and the window over a slice's own events adds
    the part before each event.
    """
    ev = events.select(
        "invoice_no",
        "invoice_ts",
        "customer_id",
        "is_cancelled",
        F.when(F.col("is_cancelled") == 0, F.col("order_value")).otherwise(F.lit(0.0)).cast(MONEY).alias("_spend"),
        F.date_trunc(bucket_unit, "invoice_ts").cast("timestamp_ntz").alias("_slice"),
    )
    slices = ev.groupBy("customer_id", "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("is_cancelled").alias("_c"),
        F.sum("_spend").alias("_s"),
        F.max("invoice_ts").alias("_last"),
    )
    earlier = Window.partitionBy("customer_id").orderBy("_slice")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "customer_id",
        "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off_c"),
        F.coalesce(F.sum("_s").over(before), F.lit(0).cast(MONEY)).alias("_off_s"),
        F.lag("_last").over(earlier).alias("_off_last"),
    )
    inside = Window.partitionBy("customer_id", "_slice").orderBy("invoice_ts", "invoice_no")
    inside_before = inside.rowsBetween(Window.unboundedPreceding, -1)
    within = ev.select(
        "invoice_no",
        "invoice_ts",
        "customer_id",
        "_slice",
        (F.row_number().over(inside) - 1).alias("_in_n"),
        F.coalesce(F.sum("is_cancelled").over(inside_before), F.lit(0)).alias("_in_c"),
        F.coalesce(F.sum("_spend").over(inside_before), F.lit(0).cast(MONEY)).alias("_in_s"),
        F.lag("invoice_ts").over(inside).alias("_in_last"),
    )
    joined = within.join(offsets, ["customer_id", "_slice"])
    prior_orders = (F.col("_in_n") + F.col("_off_n")).cast("bigint")
    prior_cancel = (F.col("_in_c") + F.col("_off_c")).cast("bigint")
    prev_ts = F.coalesce(F.col("_in_last"), F.col("_off_last"))
    gap = F.coalesce(fractional_days_between(prev_ts, F.col("invoice_ts")), F.lit(FIRST_ORDER_DAYS))
    return joined.select(
        "invoice_no",
        "customer_id",
        prior_orders.alias("prior_orders"),
        prior_cancel.alias("prior_cancel_count"),
        F.when(prior_orders > 0, prior_cancel.cast("double") / prior_orders).otherwise(F.lit(0.0)).alias(
            "prior_cancel_rate"
        ),
        (F.col("_in_s") + F.col("_off_s")).cast("double").alias("prior_spend"),
        F.least(F.greatest(gap, F.lit(0.0)), F.lit(MAX_GAP_DAYS)).alias("days_since_last"),
    )


def _log1p_pos(c) -> F.Column:
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def events_with_history(events: DataFrame, history: DataFrame) -> DataFrame:
    """Order events with history and calendar parts, before any log."""
    return events.join(history.drop("customer_id"), "invoice_no").withColumns(
        {
            "month": F.month("invoice_ts"),
            "weekday": weekday0("invoice_ts").cast("int"),
            "hour": F.hour("invoice_ts"),
        }
    )


def risk_features(events: DataFrame, history: DataFrame) -> DataFrame:
    """The model's table: fourteen numeric features, country and label."""
    return model_features(events_with_history(events, history))


def model_features(full_events: DataFrame) -> DataFrame:
    """``risk_features`` from events that have their history."""
    return full_events.select(
        "invoice_no",
        "invoice_ts",
        "customer_id",
        "country",
        "is_cancelled",
        _log1p_pos(F.col("order_value")).alias("log_order_value"),
        _log1p_pos(F.col("total_quantity")).alias("log_total_quantity"),
        "unique_products",
        "line_count",
        "avg_unit_price",
        "max_unit_price",
        "month",
        "weekday",
        "hour",
        "prior_orders",
        "prior_cancel_count",
        "prior_cancel_rate",
        _log1p_pos(F.col("prior_spend")).alias("log_prior_spend"),
        "days_since_last",
    )


def time_split(events: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Position in (invoice_ts, invoice_no) order; the first floor(f·n) train."""
    ranked = running_totals(events.select("invoice_no", "invoice_ts"), ["invoice_ts", "invoice_no"])
    n = events.select(F.count(F.lit(1))).scalar()
    share = Fraction(fraction).limit_denominator(1_000_000)
    num, den = F.lit(share.numerator).cast("long"), F.lit(share.denominator).cast("long")
    # floor(n * fraction) in integer arithmetic.
    cut = (n * num - F.pmod(n * num, den)) / den
    return ranked.select(
        "invoice_no",
        "position",
        F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def feature_defaults(full_events: DataFrame) -> DataFrame:
    """Exact median of each unlogged feature over all events, nulls skipped."""
    return exact_medians(long_features(full_events), "feature", "value")


def approx_feature_defaults(full_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians (rank error about n/accuracy) in one pass."""
    return (
        long_features(full_events)
        .groupBy("feature")
        .agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    )


def long_features(full_events: DataFrame) -> DataFrame:
    """One row (``feature``, ``value``) per event and unlogged feature."""
    return full_events.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"))
                    for name in RAW_FEATURES
                ]
            )
        )
    )


# ---------------------------------------------------------------- model


def fit_scaler(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per column (0 counts as 1).

    One aggregate over the training rows; only 2·len(cols) numbers return.
    """
    row = train.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    out = {}
    for i, c in enumerate(cols):
        mean = float(row[f"m_{i}"]) if row[f"m_{i}"] is not None else 0.0
        sd = float(row[f"s_{i}"]) if row[f"s_{i}"] is not None else 0.0
        out[c] = (mean, sd if sd != 0.0 else 1.0)
    return out


def scaler_stage(stats: dict[str, tuple[float, float]]) -> SQLTransformer:
    parts = ", ".join(
        f"(CAST({c} AS DOUBLE) - {mean!r}) / {scale!r} AS z_{c}" for c, (mean, scale) in stats.items()
    )
    return SQLTransformer(statement=f"SELECT *, {parts} FROM __THIS__")


# Training rows per partition: the solver makes one pass per iteration, so
# partitions are sized to the data rather than left at the shuffle default,
# and small enough for all cores to share a pass over a few hundred thousand rows.
ROWS_PER_PARTITION = 50_000


def train_risk_model(train: DataFrame, c: float = 0.6, max_iter: int = 1500, tol: float = 1e-9) -> PipelineModel:
    """Class-balanced L2 logistic regression on scaled numerics and countries.

    Minimises C·Σ wᵢ·logloss + ½‖β‖² with wᵢ = n / (2·n_class): MLlib
    averages the weighted loss (Σ wᵢ = n) and penalises λ/2·‖β‖², so
    λ = 1/(C·n). Scaling is fitted here and stored in the pipeline, so
    MLlib's own standardisation is off and the intercept is unpenalised.
    """
    counts = {r["is_cancelled"]: r["n"] for r in train.groupBy("is_cancelled").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weight = F.lit(0.0)
    for label, cnt in counts.items():
        weight = F.when(F.col("is_cancelled") == label, F.lit(n / (2.0 * cnt))).otherwise(weight)
    weighted = train.withColumns({"_w": weight, "_label": F.col("is_cancelled").cast("double")}).repartition(
        max(1, -(-n // ROWS_PER_PARTITION))
    )
    stats = fit_scaler(train, NUMERIC_FEATURES)
    pipeline = Pipeline(
        stages=[
            scaler_stage(stats),
            StringIndexer(
                inputCol="country", outputCol="_country_idx", handleInvalid="keep", stringOrderType="alphabetAsc"
            ),
            OneHotEncoder(inputCol="_country_idx", outputCol="country_vec", dropLast=True),
            VectorAssembler(inputCols=[f"z_{f}" for f in NUMERIC_FEATURES] + ["country_vec"], outputCol="_x"),
            LogisticRegression(
                featuresCol="_x",
                labelCol="_label",
                weightCol="_w",
                regParam=1.0 / (c * n),
                elasticNetParam=0.0,
                standardization=False,
                fitIntercept=True,
                maxIter=max_iter,
                tol=tol,
                family="binomial",
            ),
        ]
    )
    return pipeline.fit(weighted)


def model_vocabulary(model: PipelineModel) -> list[str]:
    return list(model.stages[1].labels)


def model_scaler(model: PipelineModel) -> dict[str, tuple[float, float]]:
    """Mean and scale per numeric feature, read back from the scaler stage."""
    import re

    stmt = model.stages[0].getStatement()
    out = {}
    for m in re.finditer(r"\(CAST\((\w+) AS DOUBLE\) - ([^)]+)\) / ([^ ,]+) AS z_", stmt):
        out[m.group(1)] = (float(m.group(2)), float(m.group(3)))
    return out


def model_coefficients(model: PipelineModel) -> DataFrame:
    """Intercept; mean, scale and coefficient per numeric feature; a
    coefficient per training country."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    stats = model_scaler(model)
    rows = [("intercept", None, None, float(lr.intercept))]
    for i, f in enumerate(NUMERIC_FEATURES):
        mean, scale = stats[f]
        rows.append((f, mean, scale, float(coefs[i])))
    for j, country in enumerate(model_vocabulary(model)):
        rows.append((COUNTRY_TERM + country, None, None, float(coefs[len(NUMERIC_FEATURES) + j])))
    return spark.createDataFrame(rows, "term string, mean double, scale double, coef double")


def country_one_hot(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each event's country as 0/1 entries over the training vocabulary
    (sorted); an unseen country is all zeros."""
    encoded = model.stages[2].transform(model.stages[1].transform(features.select("invoice_no", "country")))
    return encoded.select(
        "invoice_no", "country", vector_to_array("country_vec").cast("array<int>").alias("country_vector")
    )


def predict_risk(model: PipelineModel, events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Cancellation probability and a positive flag at ``threshold`` (>=)."""
    scored = model.transform(events)
    p = vector_to_array("probability")[1]
    return scored.select(
        "invoice_no",
        "is_cancelled",
        p.alias("probability"),
        F.when(p >= threshold, F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
    )


# ---------------------------------------------------------------- scoring requests


def request_inputs() -> dict[str, Column]:
    """The unlogged features of a submitted order, as columns over the requests; missing ones are null."""
    order_ts = F.col("order_ts")
    prior_rate = F.when(F.col("prior_orders") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("prior_cancel_count").cast("double"), F.col("prior_orders").cast("double"))
    )
    return {
        "order_value": F.col("order_value"),
        "total_quantity": F.col("total_quantity"),
        "unique_products": F.col("unique_products"),
        "line_count": F.col("line_count"),
        "avg_unit_price": F.col("avg_unit_price"),
        "max_unit_price": F.col("max_unit_price"),
        "month": F.month(order_ts),
        "weekday": weekday0(order_ts),
        "hour": F.hour(order_ts),
        "prior_orders": F.col("prior_orders"),
        "prior_cancel_count": F.col("prior_cancel_count"),
        "prior_cancel_rate": prior_rate,
        "prior_spend": F.col("prior_spend"),
        "days_since_last": F.col("days_since_last"),
    }


def score_requests(requests: DataFrame, coefficients: DataFrame, defaults: DataFrame) -> DataFrame:
    """Score submitted orders with exported parameters.

    Missing inputs (or ones that cannot be derived) take the feature's
    median before any log; the country term applies when the stripped
    country matches a training country ignoring case. The parameter tables
    are small (one row per feature and per training country); the numeric
    terms become literals and the country terms a broadcast lookup.
    """
    terms = {r["term"]: r for r in coefficients.collect()}
    medians = {r["feature"]: r["median"] for r in defaults.collect()}
    raw = request_inputs()
    filled = {
        name: F.coalesce(expr.cast("double"), F.lit(medians.get(name)).cast("double")) for name, expr in raw.items()
    }
    score = F.lit(float(terms["intercept"]["coef"]))
    for f in NUMERIC_FEATURES:
        x = _log1p_pos(filled[LOGGED[f]]) if f in LOGGED else filled[f]
        t = terms[f]
        score = score + F.lit(float(t["coef"])) * (x - F.lit(float(t["mean"]))) / F.lit(float(t["scale"]))
    country_terms = coefficients.filter(F.col("term").startswith(COUNTRY_TERM)).select(
        F.lower(F.substring(F.col("term"), len(COUNTRY_TERM) + 1, 1 << 20)).alias("_ckey"),
        F.col("coef").alias("_ccoef"),
        F.substring(F.col("term"), len(COUNTRY_TERM) + 1, 1 << 20).alias("_cname"),
    )
    # Countries differing only in case: the alphabetically first wins.
    lookup = country_terms.groupBy("_ckey").agg(F.min_by("_ccoef", "_cname").alias("_ccoef"))
    keyed = requests.withColumn("_ckey", F.lower(strip_ws("country")))
    joined = keyed.join(F.broadcast(lookup), "_ckey", "left")
    total = score + F.coalesce(F.col("_ccoef"), F.lit(0.0))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
    return joined.select("request_id", prob.alias("probability"), (prob >= 0.5).alias("predicted"))
