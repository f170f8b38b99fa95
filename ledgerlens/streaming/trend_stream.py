"""Keeping the monthly sales trend current while ledger rows stream in.

An invoice's month is the month of its earliest sales line, so a line that
arrives weeks late can move an invoice to an earlier month or add revenue to
a month already reported. Each micro-batch therefore contributes one row per
invoice it touches (earliest time, first customer and country, exact revenue,
units) to an append-only table of invoice contributions, stored under the
batch id. Contributions merge by invoice like the batch rollup does
(minimum of (time, value) pairs, sums), and the trend is recomputed from the
merged invoices and written whole (one row per month, a small table).

Writing a batch's contributions overwrites only that batch's partition, and
the trend is a function of all committed partitions, so a micro-batch that
is replayed after a failure gives the same result: the sink is exactly-once.
The work per batch is proportional to the number of invoices, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.dates import month_label
from ledgerlens.functions.money import MONEY
from ledgerlens.operators.sales import sales_lines
from ledgerlens.sources.tables import write_table
from ledgerlens.streaming.clean_stream import clean_line_stream, start_with_state_on_disk

CONTRIBUTION_SCHEMA = (
    "invoice_no string, first_ts timestamp_ntz, first_customer struct<invoice_ts:timestamp_ntz,customer_id:string>, "
    "first_country struct<invoice_ts:timestamp_ntz,country:string>, revenue decimal(38,10), items bigint, batch bigint"
)


def invoice_contributions(lines: DataFrame, batch_id: int) -> DataFrame:
    """One mergeable row per sales invoice present in ``lines``."""
    return (
        sales_lines(lines)
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.min(F.struct("invoice_ts", "customer_id")).alias("first_customer"),
            F.min(F.struct("invoice_ts", "country")).alias("first_country"),
            F.coalesce(F.sum(F.col("line_value").cast(MONEY)), F.lit(0).cast(MONEY)).alias("revenue"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("items"),
        )
        .withColumn("batch", F.lit(batch_id).cast("bigint"))
    )


def merged_invoices(contributions: DataFrame) -> DataFrame:
    """Sales invoices from all contributions (same rules as the rollup)."""
    return contributions.groupBy("invoice_no").agg(
        F.min("first_ts").alias("invoice_ts"),
        F.min("first_customer").customer_id.alias("customer_id"),
        F.min("first_country").country.alias("country"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("items").cast("bigint").alias("items"),
    )


def trend_from_contributions(contributions: DataFrame) -> DataFrame:
    inv = merged_invoices(contributions)
    return inv.groupBy(month_label("invoice_ts").alias("month")).agg(
        F.sum(F.col("revenue").cast(MONEY)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


class MonthlyTrendUpdater:
    """``foreachBatch`` handler that folds a batch into the trend."""

    def __init__(self, state_dir: str, trend_dir: str):
        self.contrib_dir = f"{state_dir}/invoice_contributions"
        self.trend_dir = trend_dir

    def contributions(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CONTRIBUTION_SCHEMA).parquet(self.contrib_dir)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        (
            invoice_contributions(lines, batch_id)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.contrib_dir)
        )
        trend = trend_from_contributions(self.contributions(lines.sparkSession))
        write_table(trend.coalesce(1), self.trend_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.add(batch, batch_id)


def seed_trend(updater: MonthlyTrendUpdater, lines: DataFrame) -> None:
    """Fold a batch of lines (e.g. the older extract) in before streaming.

    It is stored under batch id -1, so reseeding replaces, never doubles.
    """
    updater.add(lines, -1)


def start_monthly_trend(
    rows: DataFrame, updater: MonthlyTrendUpdater, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Clean streaming rows (repeats dropped across batches) and keep the
    trend table current after every micro-batch."""
    writer = clean_line_stream(rows).writeStream.foreachBatch(updater).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_on_disk(writer, rows.sparkSession)
