"""Sales measures: invoice rollup and breakdowns by time and country.

"Sales measures" are revenue (sum of invoice revenue), orders (number of sales
invoices) and customers (distinct customer ids). All breakdowns start from the
invoice rollup, so an invoice counts once, at its earliest line time.
Revenue is gross: cancelled lines are never netted against sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_label, weekday0
from ledgerlens.functions.money import MONEY, money_sum

# English weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def sales_lines(lines: DataFrame) -> DataFrame:
    """Valid lines that are not cancellations."""
    return lines.filter(~F.col("is_cancelled"))


def cancelled_lines(lines: DataFrame) -> DataFrame:
    """Valid lines that are cancellations."""
    return lines.filter(F.col("is_cancelled"))


def first_by_time(value: str, ts: str = "invoice_ts"):
    """The value of the earliest line; among lines at that time, the smallest.

    ``min_by`` over a (time, value) struct is a partial aggregate, so it
    combines map-side like ``min`` instead of collecting the group.
    """
    return F.min_by(F.col(value), F.struct(F.col(ts), F.col(value)))


def invoice_rollup(sales: DataFrame) -> DataFrame:
    """One row per sales invoice: customer, country, time, revenue and units."""
    return sales.groupBy("invoice_no").agg(
        first_by_time("customer_id").alias("customer_id"),
        first_by_time("country").alias("country"),
        F.min("invoice_ts").alias("invoice_ts"),
        money_sum("line_value").alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("items"),
    )


def _sales_measures():
    return [
        money_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    ]


def monthly_trend(invoices: DataFrame) -> DataFrame:
    """Sales measures per calendar month of the invoice; empty months absent."""
    return invoices.groupBy(month_label("invoice_ts").alias("month")).agg(*_sales_measures())


def country_sales(invoices: DataFrame) -> DataFrame:
    """Sales measures for every country value of the invoices."""
    return invoices.groupBy("country").agg(*_sales_measures())


def top_countries(invoices: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` countries with the highest revenue, ties by name, ranked."""
    ranked = country_sales(invoices).orderBy(F.desc("revenue"), F.asc("country")).limit(n)
    return ranked_rows(ranked, [F.desc("revenue"), F.asc("country")]).select(
        "rank", "country", "revenue", "orders", "customers"
    )


def ranked_rows(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already limited top-k result 1..k in ``order``.

    The input is at most k rows (after ``orderBy().limit(k)``, which Spark
    runs as a distributed TakeOrderedAndProject), so the single-partition
    window here only ever sees those k rows.
    """
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _domain(spark: SparkSession, name: str, size: int) -> DataFrame:
    return spark.range(size).select(F.col("id").cast("int").alias(name))


def weekday_profile(invoices: DataFrame) -> DataFrame:
    """Sales measures per weekday (Monday = 0), always seven named rows."""
    spark = invoices.sparkSession
    agg = invoices.groupBy(weekday0("invoice_ts").cast("int").alias("weekday")).agg(*_sales_measures())
    names = spark.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "weekday int, weekday_name string")
    return (
        F.broadcast(names)
        .join(agg, "weekday", "left")
        .select(
            "weekday",
            "weekday_name",
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        )
    )


def hourly_profile(invoices: DataFrame) -> DataFrame:
    """Sales measures per hour of day, always 24 rows (zeros where none)."""
    spark = invoices.sparkSession
    agg = invoices.groupBy(F.hour("invoice_ts").cast("int").alias("hour")).agg(*_sales_measures())
    return (
        F.broadcast(_domain(spark, "hour", 24))
        .join(agg, "hour", "left")
        .select(
            "hour",
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        )
    )


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row.

    The frames are stacked (each has its own columns, null elsewhere) and
    folded with ``max``, which skips the nulls. No join is needed.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols.extend(f.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def sales_kpis(lines: DataFrame, best_k: int = 4) -> DataFrame:
    """Headline figures in one row, from one pass over the valid lines.

    Lines are rolled up to invoices, those to customers, and those to one row.
    Cancel rate is cancelled invoices over sales plus cancelled invoices; an
    invoice with both kinds of line counts on both sides. The date range
    covers every valid line, cancellations included.
    """
    sold = ~F.col("is_cancelled")
    invoices = lines.groupBy("invoice_no").agg(
        F.min_by(F.when(sold, F.col("customer_id")), F.when(sold, F.struct("invoice_ts", "customer_id"))).alias("customer_id"),
        F.max(sold.cast("int")).alias("sales"),
        F.max(F.col("is_cancelled").cast("int")).alias("cancelled"),
        money_sum(F.when(sold, F.col("line_value"))).alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    customers = invoices.groupBy("customer_id").agg(
        F.sum("sales").alias("orders"),
        F.sum("cancelled").alias("cancelled"),
        F.sum(F.col("revenue").cast(MONEY)).alias("revenue"),
        F.sum("n_lines").alias("n_lines"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    row = customers.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("valid_rows"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.count_if(F.col("orders") >= 1).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("cancelled_invoices"),
        money_sum("revenue").alias("revenue"),
        F.to_date(F.min("first_ts")).alias("date_start"),
        F.to_date(F.max("last_ts")).alias("date_end"),
    )
    return row.select(
        F.col("valid_rows").cast("bigint"),
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        F.col("revenue").cast("double"),
        F.try_divide(F.col("revenue"), F.col("orders").cast("double")).alias("aov"),
        F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers").cast("double")).alias(
            "repeat_rate"
        ),
        F.try_divide(
            F.col("cancelled_invoices").cast("double"),
            (F.col("orders") + F.col("cancelled_invoices")).cast("double"),
        ).alias("cancel_rate"),
        "date_start",
        "date_end",
        F.lit(best_k).cast("int").alias("best_k"),
    )


def approx_monthly_customers(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct customers per month.

    The sketch has a fixed size per month, so the aggregation needs no
    shuffle of distinct (month, customer) pairs, unlike an exact count.
    """
    return invoices.groupBy(month_label("invoice_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd=rsd).cast("double").alias("customers_est"),
    )


def monthly_cancellations(lines: DataFrame) -> DataFrame:
    """Cancelling invoices, cancelled units and cancelled value per month of
    the cancelled lines, to read next to the gross sales trend."""
    return cancelled_lines(lines).groupBy(F.col("year_month").alias("month")).agg(
        F.count_distinct("invoice_no").alias("cancelled_invoices"),
        F.coalesce(F.sum(F.abs("quantity")), F.lit(0)).cast("bigint").alias("cancelled_units"),
        money_sum("line_value").alias("cancelled_value"),
    )
