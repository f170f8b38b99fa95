"""How likely each customer is to buy again within the next 90 days.

A logistic regression on recency, frequency and monetary value as of a date in
the past, with purchases in the 90 days after it as the label. Nothing after
that date enters the features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import whole_days_between
from ledgerlens.functions.money import money_sum
from ledgerlens.operators.risk import fit_scaler, scaler_stage

HORIZON = dt.timedelta(days=90)
FEATURES = ["recency", "frequency", "monetary"]


def end_of_ledger(invoices: DataFrame) -> dt.datetime | None:
    """One day after the latest invoice; None without invoices."""
    latest = invoices.agg(F.max("invoice_ts")).first()[0]
    return latest and latest + dt.timedelta(days=1)


def _moment(ts: dt.datetime):
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def features_at(invoices: DataFrame, ts: dt.datetime) -> DataFrame:
    """Each customer's ln(1 + v) of recency, frequency and monetary value, from invoices before ``ts`` only."""
    raw = invoices.filter(F.col("invoice_ts") < _moment(ts)).groupBy("customer_id")
    measures = raw.agg(
        whole_days_between(F.max("invoice_ts"), _moment(ts)).alias("recency"),
        F.count("*").alias("frequency"),
        money_sum("revenue").alias("monetary"),
    )
    return measures.select("customer_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def labelled_at(invoices: DataFrame, ts: dt.datetime) -> DataFrame:
    """Features at ``ts`` and ``bought``: 1.0 for customers with an invoice in the 90 days from then on."""
    after = invoices.filter((F.col("invoice_ts") >= _moment(ts)) & (F.col("invoice_ts") < _moment(ts + HORIZON)))
    buyers = after.select("customer_id", F.lit(1.0).alias("bought")).distinct()
    return features_at(invoices, ts).join(buyers, "customer_id", "left").fillna(0.0, ["bought"])


def train_repurchase_model(labelled: DataFrame, c: float = 0.6) -> PipelineModel | float | None:
    """Fit the model; minimises C·Σ logloss + ½‖β‖² with a free intercept.

    Where all labels are equal, that label itself is returned, and None where
    there are no rows.
    """
    rows, lowest, highest = labelled.agg(F.count("*"), F.min("bought"), F.max("bought")).first()
    if lowest == highest:
        return lowest
    regression = LogisticRegression(
        featuresCol="x", labelCol="bought", regParam=1.0 / (c * rows), standardization=False, maxIter=500, tol=1e-10
    )
    assembled = VectorAssembler(inputCols=[f"z_{f}" for f in FEATURES], outputCol="x")
    return Pipeline(stages=[scaler_stage(fit_scaler(labelled, FEATURES)), assembled, regression]).fit(labelled)


def repurchase_probability(model: PipelineModel | float | None, features: DataFrame) -> DataFrame:
    """``probability`` beside the columns of ``features``."""
    if not isinstance(model, PipelineModel):
        return features.withColumn("probability", F.lit(model).cast("double"))
    return model.transform(features).select(*features.columns, vector_to_array("probability")[1].alias("probability"))
