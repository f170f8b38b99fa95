"""The corpus operators applied to the tables of a data folder.

Each function takes a Spark session and a folder that holds ``documents``,
``labels``, ``benchmark`` and ``pages`` as Parquet, works on whole tables and
returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.collocations import collocations
from ledgerlens.llm.decontaminate import benchmark_matches
from ledgerlens.llm.html_text import page_texts
from ledgerlens.llm.importance import importance_sample
from ledgerlens.llm.lexical_search import ranked_matches
from ledgerlens.llm.licences import licence_matches
from ledgerlens.llm.line_dedup import without_repeated_lines
from ledgerlens.llm.mixing import mixed_order, tempered_weights
from ledgerlens.llm.ngram_join import near_duplicate_groups
from ledgerlens.llm.outliers import quality_verdicts
from ledgerlens.llm.personal_data import personal_data
from ledgerlens.llm.repeats import repeated_strings
from ledgerlens.llm.sharding import interleaved_shards


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents: good if of high quality and not toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return without_repeated_lines(read_table(spark, folder, "documents"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that look like the good ones, with their weights."""
    chosen = importance_sample(read_table(spark, folder, "documents"), good_labels(spark, folder))
    return chosen.select("doc_id", "lang", "source", "log_weight")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, folder, "pages"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a known licence text."""
    return licence_matches(read_table(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its stored size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return interleaved_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed order of all documents, with small sources raised."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mixed_order(docs, tempered_weights(docs))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that occur earlier."""
    left = repeated_strings(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stick together most."""
    return collocations(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document."""
    found = personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.encode("base", "UTF-8"), 256).alias("base_sha256"), "spans")


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return ranked_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
