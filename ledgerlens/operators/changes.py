"""Why a month's revenue differs from the year before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY

AMOUNTS = ["revenue", "revenue_before", "gained_customers", "lost_customers", "added_products", "dropped_products", "volume", "price"]


def explain_revenue_change(sales: DataFrame) -> DataFrame:
    """Each month against the same month a year earlier, as six effects that add up to the difference.

    Customers who bought in one of the two months only are gained or lost. For
    the others, products are added, dropped, or changed in volume and price.
    The latest month may be cut short, so the month before it is cut at the
    same day. ``sales`` is read twice; lines without a quantity don't count.

    Lines are summed per month, customer and product first. The window over a
    customer's month then holds one row per product, however many lines it had.
    A month and the same month a year later share their ``season``, so lines
    are shuffled once, by customer and season, before they count for both.
    """
    sold = sales.filter(F.col("quantity").isNotNull())
    latest = sold.select(F.max("invoice_ts")).scalar()
    next_year = F.date_format(F.add_months(F.to_date("invoice_ts"), 12), "yyyy-MM")
    value, none = F.col("line_value").cast(MONEY), F.lit(0).cast(MONEY)
    nothing = F.lit(0).cast("bigint")
    now = F.struct(F.col("year_month").alias("month"), value.alias("now"), none.alias("before"), F.col("quantity").alias("units"), nothing.alias("units_before"))
    before = F.struct(next_year.alias("month"), none.alias("now"), value.alias("before"), nothing.alias("units"), F.col("quantity").alias("units_before"))
    counts = (next_year != F.date_format(latest, "yyyy-MM")) | (F.dayofmonth("invoice_ts") <= F.dayofmonth(latest))
    together = sold.withColumn("season", F.month("invoice_ts")).repartition("customer_id", "season")
    sides = together.select("customer_id", "season", "stock_code", F.inline(F.array_compact(F.array(now, F.when(counts, before)))))

    measures = ["now", "before", "units", "units_before"]
    bought = sides.groupBy("customer_id", "season", "month", "stock_code").agg(*[F.sum(m).cast(sides.schema[m].dataType).alias(m) for m in measures])
    own = Window.partitionBy("customer_id", "season", "month")
    bought = bought.withColumn("gained", F.sum("units_before").over(own) == 0).withColumn("lost", F.sum("units").over(own) == 0)

    def total(measure: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(measure))), F.lit(0))

    stayed = ~F.col("gained") & ~F.col("lost")
    codes = bought.groupBy("month", "stock_code").agg(
        F.sum("now").alias("revenue"),
        F.sum("before").alias("revenue_before"),
        total("now", F.col("gained")).alias("gained_customers"),
        (-total("before", F.col("lost"))).alias("lost_customers"),
        *[total(m, stayed).alias(m) for m in measures],
    )
    both = (F.col("units") > 0) & (F.col("units_before") > 0)
    change = F.col("now") - F.col("before")
    volume = (F.col("units") - F.col("units_before")) * (F.col("before").cast("double") / F.col("units_before"))
    codes = codes.withColumn("volume", F.when(both, volume).otherwise(0.0).cast(MONEY))
    codes = codes.withColumn("price", F.when(both, change - F.col("volume")).otherwise(0))
    codes = codes.withColumn("added_products", F.when(F.col("units_before") == 0, F.col("now")).otherwise(0))
    codes = codes.withColumn("dropped_products", F.when(F.col("units") == 0, -F.col("before")).otherwise(0))
    months = codes.groupBy("month").agg(*[F.sum(a).alias(a) for a in AMOUNTS])
    compared = months.filter("revenue > 0 and revenue_before > 0")
    return compared.select("month", *[F.round(F.col(a).cast("double"), 4).alias(a) for a in AMOUNTS])
