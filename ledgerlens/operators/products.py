"""Product rankings, display names, ABC classes and cancellations.

Rankings, ABC classes and cancellations treat a product as a (stock code,
description) pair, so a renamed code splits into several products. Baskets
use the code alone, named by ``product_names``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import money_sum
from ledgerlens.operators.ordering import running_totals
from ledgerlens.operators.sales import first_by_time, ranked_rows

PRODUCT_KEY = ["stock_code", "description"]
# Exact type for running revenue totals; wide enough for any ledger.
EXACT_MONEY = "decimal(38,10)"


def product_totals(sales: DataFrame) -> DataFrame:
    """Quantity, revenue, orders and customers per (code, description)."""
    return (
        sales.filter(F.col("stock_code").isNotNull())
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            money_sum("line_value").alias("revenue"),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def top_products(totals: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products with the highest revenue, ties by code then name."""
    order = [F.desc("revenue"), F.asc("stock_code"), F.asc("description")]
    top = totals.orderBy(*order).limit(n)
    return ranked_rows(top, order).select("rank", "stock_code", "description", "quantity", "revenue", "orders")


def product_names(sales: DataFrame) -> DataFrame:
    """One name per stock code: the description of its earliest sales line
    (smallest description among lines at that time)."""
    return (
        sales.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(first_by_time("description").alias("description"))
    )


def product_abc_classes(totals: DataFrame, a: float = 0.70, b: float = 0.90) -> DataFrame:
    """Class A, B or C by cumulative revenue share in descending revenue order.

    With ``prev`` the share before a row and ``cum`` the share including it:
    A if prev < a and cum < b; else B if prev < b; else C. So the row that
    reaches ``a`` stays A and a row crossing both thresholds is B. Thresholds
    are compared on exact decimal totals (70, 20, 10 gives A, B, C).
    """
    exact = F.col("revenue").cast(EXACT_MONEY)
    ranked = running_totals(
        totals, [("revenue", False), "stock_code", "description"], {"_cum": exact}, position="rank"
    )
    total = totals.select(F.sum(F.col("revenue").cast(EXACT_MONEY))).scalar()
    a_cut = total * F.lit(Decimal(str(a)))
    b_cut = total * F.lit(Decimal(str(b)))
    prev = F.col("_cum") - exact
    cls = (
        F.when((prev < a_cut) & (F.col("_cum") < b_cut), F.lit("A"))
        .when(prev < b_cut, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select(
        "rank",
        "stock_code",
        "description",
        "quantity",
        "revenue",
        "orders",
        "customers",
        F.try_divide(F.col("revenue"), total.cast("double")).alias("revenue_share"),
        F.try_divide(F.col("_cum").cast("double"), total.cast("double")).alias("cumulative_share"),
        cls.alias("abc_class"),
    )


def abc_summary(classified: DataFrame) -> DataFrame:
    """Per class: products, revenue, quantity, product-orders, revenue share.

    ``orders`` sums the products' order counts, so an invoice counts once per
    product in it.
    """
    total = classified.select(money_sum("revenue")).scalar()
    return classified.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("products"),
        money_sum("revenue").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.try_divide(money_sum("revenue"), total).alias("revenue_share"),
    )


def product_cancellations(lines: DataFrame) -> DataFrame:
    """Sold and cancelled units, cancellation rate and cancelling invoices.

    One grouped pass over all valid lines replaces a full outer join of a
    sales and a cancellation aggregate.
    """
    cancelled = F.col("is_cancelled")
    agg = (
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.coalesce(F.sum(F.when(~cancelled, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold_quantity"),
            F.coalesce(F.sum(F.when(cancelled, F.abs(F.col("quantity")))), F.lit(0)).cast("bigint").alias(
                "cancel_quantity"
            ),
            F.count_distinct(F.when(cancelled, F.col("invoice_no"))).alias("cancelled_invoices"),
        )
    )
    return agg.select(
        *PRODUCT_KEY,
        "sold_quantity",
        "cancel_quantity",
        F.try_divide(
            F.col("cancel_quantity").cast("double"), (F.col("sold_quantity") + F.col("cancel_quantity")).cast("double")
        ).alias("cancel_quantity_rate"),
        F.col("cancelled_invoices").cast("bigint"),
    )


def top_cancelled_products(cancellations: DataFrame, min_quantity: int = 20, n: int = 15) -> DataFrame:
    """The ``n`` most-cancelled products with at least ``min_quantity`` units."""
    order = [F.desc("cancel_quantity"), F.desc("cancel_quantity_rate"), F.asc("stock_code"), F.asc("description")]
    top = cancellations.filter(F.col("cancel_quantity") >= min_quantity).orderBy(*order).limit(n)
    return ranked_rows(top, order).select(
        "rank",
        "stock_code",
        "description",
        "sold_quantity",
        "cancel_quantity",
        "cancel_quantity_rate",
        "cancelled_invoices",
    )
