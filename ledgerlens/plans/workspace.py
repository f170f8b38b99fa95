"""Where jobs keep the tables they write.

Written tables (checkpoints, result tables, streaming sinks and progress)
go under the shared folder that the cluster names in ``spark.checkpoint.dir``.
Each run takes a fresh sub-folder, so nothing ever has to be cleared and two
runs never see each other's files. Only a local session without the setting
gets a temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUNS = "ledgerlens-runs"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none and runs in local mode, a temporary folder is
    created and made the session's checkpoint folder, as a local test
    session needs. On a cluster the setting is required: a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or object storage)")
    root = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job under the shared root."""
    return f"{shared_root(spark)}/{_RUNS}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in a fresh run folder and read it back.

    Used for relations that a job reads several times (eligible baskets,
    order events, the labelled model table): later passes read the
    written files instead of repeating the cleaning of the whole ledger, and
    the lineage is cut, so a lost executor costs a re-read, not a rebuild.
    Nothing reads the shuffle files of the write again, so Spark frees them as
    soon as it ends; a long job holds those of one step, not of all.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (reliable checkpoints)."""
    shared_root(spark)
