"""Which sales a customer's cancellations reverse, and what is still to come.

Cancelled units go back to the latest sale of the same product that still has
units left. Think of the units a customer holds as a stack whose height rises
with sales and falls with cancellations: a cancelled unit reverses the sale
that last raised the stack to that unit's height. Every height is therefore
settled by itself, and the events are dealt out by customer, product and a
span of heights. Heights are running totals over days and within each day, so
an account with millions of orders is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import money_sum

# Units of height that one group of events covers.
SPAN = 50_000

KEY = ["customer_id", "stock_code"]
MATCH_COLUMNS = [*KEY, "cancel_invoice", "cancelled_at", "sale_invoice", "sold_at", "units"]
_MATCHES = (
    "customer_id string, stock_code string, cancel_invoice string, cancelled_at timestamp_ntz, "
    "sale_invoice string, sold_at timestamp_ntz, units bigint"
)


def unit_events(lines: DataFrame) -> DataFrame:
    """Units sold and units cancelled per customer, product and invoice.

    Takes valid lines; those without a product or a quantity are left out. An
    invoice with both kinds of lines gives two events.
    """
    known = lines.filter(F.col("stock_code").isNotNull() & F.col("quantity").isNotNull())
    return known.groupBy(*KEY, "invoice_no", "is_cancelled").agg(
        F.min("invoice_ts").alias("event_ts"),
        F.sum(F.abs("quantity")).alias("units"),
        money_sum("line_value").alias("revenue"),
    )


def _with_heights(events: DataFrame) -> DataFrame:
    """The heights between which each event moves its stack: above ``low``, up to ``high``."""
    signed = F.when(F.col("is_cancelled"), -F.col("units")).otherwise(F.col("units"))
    moves = events.withColumns({"day": F.to_date("event_ts"), "move": signed})
    per_day = moves.groupBy(*KEY, "day").agg(F.sum("move").alias("day_move"), F.max("is_cancelled").alias("any_cancelled"))
    days = Window.partitionBy(*KEY).orderBy("day")
    starts = per_day.select(
        *KEY,
        "day",
        (F.sum("day_move").over(days) - F.col("day_move")).alias("start"),
        F.max("any_cancelled").over(Window.partitionBy(*KEY)).alias("matters"),
    )
    # At equal times, sales come first.
    inside = Window.partitionBy(*KEY, "day").orderBy("event_ts", "is_cancelled", "invoice_no")
    after = F.col("start") + F.sum("move").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = moves.join(starts.filter("matters"), [*KEY, "day"]).withColumn("after", after)
    return placed.withColumns(
        {"low": F.least("after", F.col("after") - F.col("move")), "high": F.greatest("after", F.col("after") - F.col("move"))}
    )


def _take_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted events, group by group, with a stack of open sales."""
    group, open_sales = None, []
    for batch in batches:
        matches = []
        for customer, code, span, cancelled, invoice, at, units in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if (customer, code, span) != group:
                group, open_sales = (customer, code, span), []
            if not cancelled:
                open_sales.append((invoice, at, units))
                continue
            while units and open_sales:
                sale, sold_at, left = open_sales.pop()
                taken = min(units, left)
                matches.append((customer, code, invoice, at, sale, sold_at, taken))
                units -= taken
                if left > taken:
                    open_sales.append((sale, sold_at, left - taken))
            if units:
                matches.append((customer, code, invoice, at, None, None, units))
        types = [pa.string(), pa.string(), pa.string(), pa.timestamp("us"), pa.string(), pa.timestamp("us"), pa.int64()]
        columns = zip(*matches, strict=True) if matches else [[]] * len(types)
        yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=MATCH_COLUMNS)


def match_cancellations(events: DataFrame, span: int = SPAN) -> DataFrame:
    """One row per cancellation and sale it takes units from.

    ``events`` are ``unit_events``. Each cancellation takes units from the
    latest earlier sale that has some left, then from the next latest. Units
    that find no sale form a row without one.
    """
    bucket = F.explode(F.sequence(F.floor(F.col("low") / span), F.floor((F.col("high") - 1) / span)))
    pieces = _with_heights(events).withColumn("span", bucket)
    units = F.least("high", (F.col("span") + 1) * span) - F.greatest("low", F.col("span") * span)
    cut = pieces.select(*KEY, "span", "is_cancelled", "invoice_no", "event_ts", units.alias("units"))
    # Spans of heights that no cancellation reaches have nothing to match.
    reached = F.max("is_cancelled").over(Window.partitionBy(*KEY, "span"))
    dealt = cut.repartition(*KEY, "span").withColumn("reached", reached).filter("reached").drop("reached")
    ordered = dealt.sortWithinPartitions(*KEY, "span", "event_ts", "is_cancelled", "invoice_no")
    matches = ordered.mapInArrow(_take_back, _MATCHES)
    return matches.groupBy(*MATCH_COLUMNS[:-1]).agg(F.sum("units").alias("units"))


def refund_reserve(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Per month of sale: revenue, the part cancelled so far and the part still expected to be.

    The share of revenue cancelled at each age, in months, comes from all
    months old enough to have seen it. A month's reserve adds up the shares of
    the ages it has yet to reach. One row per month and per age is all that
    the last steps handle.
    """

    def month_number(ts: str):
        return F.year(ts) * 12 + F.month(ts) - 1

    sales = events.filter("not is_cancelled").withColumn("month_no", month_number("event_ts"))
    sold = sales.groupBy("month_no").agg(money_sum("revenue").alias("revenue"))
    latest = events.agg(F.max(month_number("event_ts")).alias("latest"))
    sale = sales.select(*KEY, F.col("invoice_no").alias("sale_invoice"), "month_no", F.col("units").alias("sale_units"), "revenue")
    undone = (
        matches.filter("sale_invoice is not null")
        .join(sale, [*KEY, "sale_invoice"])
        .groupBy("month_no", (month_number("cancelled_at") - F.col("month_no")).alias("age"))
        .agg(money_sum(F.col("units") / F.col("sale_units") * F.col("revenue")).alias("cancelled"))
    )
    months = sold.crossJoin(latest).withColumn("age_now", F.col("latest") - F.col("month_no"))
    ages = months.select("month_no", "revenue", F.explode(F.sequence(F.lit(0), F.col("age_now"))).alias("age"))
    rates = (
        ages.join(undone, ["month_no", "age"], "left")
        .groupBy("age")
        .agg(F.try_divide(money_sum("cancelled"), money_sum("revenue")).alias("rate"))
    )
    to_come = (
        months.join(rates, F.col("age") > F.col("age_now"), "left")
        .groupBy("month_no", "revenue")
        .agg(F.coalesce(F.sum("rate"), F.lit(0.0)).alias("to_come"))
    )
    so_far = undone.groupBy("month_no").agg(money_sum("cancelled").alias("cancelled"))
    year, month = F.floor(F.col("month_no") / 12).cast("string"), F.lpad((F.col("month_no") % 12 + 1).cast("string"), 2, "0")
    return to_come.join(so_far, "month_no", "left").select(
        F.concat_ws("-", year, month).alias("month"),
        "revenue",
        F.coalesce("cancelled", F.lit(0.0)).alias("cancelled"),
        (F.col("revenue") * F.col("to_come")).alias("reserve"),
    )
