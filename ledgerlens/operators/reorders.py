"""Products that customers buy regularly and are due to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Gaps between purchase days from which a customer has a rhythm.
LEAST_GAPS = 3


def due_reorders(sales: DataFrame, names: DataFrame) -> DataFrame:
    """Customers and products whose usual gap has passed, but not yet their longest.

    A purchase day is a date on which the customer bought the product, however
    many lines or invoices it took. Codes that don't start with a digit are
    services, and lines without a quantity don't count. ``names`` has a
    ``description`` per ``stock_code``. Lines are summed per day first, so the
    window over a customer's product holds at most one row per day.
    """
    today = sales.select(F.to_date(F.max("invoice_ts"))).scalar()
    goods = sales.filter(F.col("quantity").isNotNull() & F.col("stock_code").rlike("^[0-9]"))
    days = goods.groupBy("customer_id", "stock_code", F.to_date("invoice_ts").alias("day")).agg(F.sum("quantity").alias("units"))
    own = Window.partitionBy("customer_id", "stock_code").orderBy("day")
    rhythm = (
        days.withColumn("gap", F.date_diff("day", F.lag("day").over(own)))
        .groupBy("customer_id", "stock_code")
        .agg(
            F.count("*").alias("purchase_days"),
            F.max("day").alias("last_purchase"),
            F.median("gap").alias("usual_gap"),
            F.max("gap").alias("longest_gap"),
            F.median("units").alias("usual_units"),
        )
        .filter(F.col("purchase_days") > LEAST_GAPS)
        .withColumn("days_since", F.date_diff(today, "last_purchase").cast("bigint"))
    )
    due = rhythm.filter(F.col("days_since").between(F.col("usual_gap"), F.col("longest_gap")))
    return due.join(names, "stock_code", "left").select(
        "customer_id", "stock_code", "description", "purchase_days", "last_purchase", "days_since", "usual_gap", "usual_units"
    )
