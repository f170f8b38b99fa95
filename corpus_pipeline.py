"""From raw documents to training shards, in five stages.

Each stage reads what the one before it kept. Run it with ``run(spark, folder)``,
where the folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import benchmark_matches
from ledgerlens.llm.importance import importance_sample
from ledgerlens.llm.mixing import mixed_order, tempered_weights
from ledgerlens.llm.ngram_join import near_duplicate_groups
from ledgerlens.llm.queries import good_labels, read_table
from ledgerlens.llm.shared import join_checked
from ledgerlens.llm.sharding import interleaved_shards
from ledgerlens.plans.workspace import new_run_dir, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return importance_sample(docs, good_labels(spark, folder)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Repeated rows of that document go too. Rows without a doc_id stay if no
    document with one has the same text.
    """
    groups = near_duplicate_groups(docs)
    dropped = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    kept = join_checked(docs, dropped, ["doc_id"], "left_anti")
    repeated = stored(groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id"), "repeated")
    once = join_checked(kept, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id"])
    return join_checked(kept, repeated, ["doc_id"], "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    matches = benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    leaks = stored(matches.select("doc_id").distinct(), "leaks")
    return join_checked(docs, leaks, ["doc_id"], "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that follows the target weights of their sources; ``position`` holds it."""
    return mixed_order(docs, tempered_weights(docs)).drop("block", "turn")


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into shards of one mixture; each is read in the mixed order, which follows the target weights."""
    dealt = stored(interleaved_shards(docs.select("doc_id", "source", "position"), order="position").drop("doc_id", "source"), "shards")
    return join_checked(docs.drop("shard", "slot"), dealt, ["position"], "inner").drop("position")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
