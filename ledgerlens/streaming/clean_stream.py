"""Cleaning ledger rows as they arrive.

The current extract arrives as a stream of rows (nightly files, read in load
order). Each row gets the batch cleaning rules; repeats are judged on the
eight raw ledger columns across the whole stream, so a line re-sent months
later is still dropped. Spark keeps the seen keys in the state store of the
streaming deduplication (partitioned by key hash across executors and
checkpointed with the query), in RocksDB, so on local disk rather than in
memory. Repeats can come back after any delay, so the state
has no time-to-live by default; ``repeat_horizon`` bounds it when the
source guarantees that re-sends stop after a known delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens.operators.cleaning import LINE_COLUMNS, clean_typed, strip_invoice
from ledgerlens.sources.ledger import RAW_COLUMNS, align_extract, coerce_types

_STATE = "spark.sql.streaming.stateStore."
# Seen keys stay on local disk, each micro-batch saves only what it added, and keys aren't counted.
_STATE_ON_DISK = {
    f"{_STATE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}rocksdb.trackTotalNumberOfRows": "false",
}


def start_with_state_on_disk(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream whose state may outgrow memory; the session keeps its own settings."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    try:
        for name, value in _STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def deduplicated_stream(rows: DataFrame, repeat_horizon: str | None = None) -> DataFrame:
    """Aligned raw rows without repeats of earlier rows (in any batch)."""
    aligned = align_extract(rows)
    if repeat_horizon:
        return aligned.withWatermark("loaded_at", repeat_horizon).dropDuplicatesWithinWatermark(RAW_COLUMNS)
    return aligned.dropDuplicates(RAW_COLUMNS)


def clean_line_stream(rows: DataFrame, repeat_horizon: str | None = None) -> DataFrame:
    """Valid lines, by the batch cleaning rules, from a stream of raw rows."""
    typed = strip_invoice(coerce_types(deduplicated_stream(rows, repeat_horizon)))
    return clean_typed(typed).select(*LINE_COLUMNS)


def start_valid_lines_sink(
    rows: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    repeat_horizon: str | None = None,
) -> StreamingQuery:
    """Append valid lines to a Parquet sink, exactly once.

    The file sink records committed files in its own log and the checkpoint
    records source offsets and dedup state, so a restarted query neither
    loses nor repeats rows.
    """
    writer = (
        clean_line_stream(rows, repeat_horizon)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .partitionBy("year_month")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_on_disk(writer, rows.sparkSession)
