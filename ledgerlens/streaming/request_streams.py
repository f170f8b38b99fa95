"""Serving look-up and risk-scoring requests as they arrive.

Both are stream-static jobs: the ledger is processed once as a batch into
small lookup tables (the product match indexes and recommendations, or the
exported model terms and feature medians), which are written out and read
back, and each micro-batch of requests is joined against them with the same
operators the batch jobs use. The Parquet file sink plus the checkpoint
make the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.lookup import recommend_for_requests
from ledgerlens.operators.risk import score_requests


def answer_requests(requests: DataFrame, names: DataFrame, counts: DataFrame, recs: DataFrame) -> DataFrame:
    """Suggestions for a (streaming) table of look-up requests."""
    return recommend_for_requests(requests, names, counts, recs)


def score_request_stream(requests: DataFrame, coefficients: DataFrame, defaults: DataFrame) -> DataFrame:
    """Risk scores for a (streaming) table of submitted orders."""
    return score_requests(requests, coefficients, defaults)


def start_append_sink(
    results: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append a streaming result to Parquet files, exactly once."""
    writer = (
        results.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
