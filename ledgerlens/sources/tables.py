"""Writing and reading result tables.

Tables are written with ``mode('overwrite')`` so a rerun replaces its own
output, as Parquet by default (typed, splittable, with column pruning and
predicate pushdown on read) or as headed CSV for hand-off.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Tables written at a time: most are small, and one by one they leave most cores idle.
TABLES_AT_A_TIME = 4


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Iterable[str] | None = None,
) -> str:
    """Write ``df`` to ``path`` (overwriting) and return the path.

    A partitioned write is first rebalanced on the partition columns: AQE
    splits a large partition value into several tasks and packs small ones,
    so each folder gets a few right-sized files instead of one per task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write every table to ``folder/<name>``, several at a time; return name -> path."""
    if not tables:
        return {}
    with ThreadPoolExecutor(TABLES_AT_A_TIME) as pool:
        # Each write gets its own copy of the session's job settings.
        write = [inheritable_thread_target(df.sparkSession)(write_table) for df in tables.values()]
        running = [pool.submit(w, df, f"{folder}/{name}", fmt) for w, (name, df) in zip(write, tables.items(), strict=True)]
        return dict(zip(tables, [r.result() for r in running], strict=True))


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one written table back with its declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def read_tables(
    spark: SparkSession, paths: Mapping[str, str], schemas: Mapping[str, T.StructType], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    return {name: read_table(spark, paths[name], schemas[name], fmt) for name in paths}
