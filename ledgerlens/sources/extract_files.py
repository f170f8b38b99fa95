"""Loading a folder of nightly CSV extracts whose headers differ.

An extract is a CSV file, or a folder of CSV files with one header. Extracts
with equal headers are read in one scan. One that lacks a ledger column is
rejected whole and reported; the others load all the same, every value as it
stands in the file.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import money_sum
from ledgerlens.operators.cleaning import strip_invoice, valid_condition
from ledgerlens.sources.ledger import RAW_COLUMNS, coerce_types, normalize_headers, union_extracts
from ledgerlens.sources.tables import write_table

# No field of an extract reads like this, so only a field without quotes and
# text is null; a quoted empty one stays empty text.
_NO_VALUE = "\u0001null\u0001"
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": _NO_VALUE,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxCharsPerColumn": -1,
    "mode": "PERMISSIVE",
}


def _root(folder: str) -> str:
    return "/" + folder.split(":", 1)[-1].strip("/") + "/"


def list_extracts(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of each extract right under ``folder``, empty files included; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).inputFiles()
    names = {unquote(path).split(_root(folder))[-1].split("/")[0] for path in files}
    return {name: f"{folder.rstrip('/')}/{name}" for name in sorted(names)}


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    return tuple(spark.read.options(**CSV_OPTIONS).csv(path).columns)


def _scan(spark: SparkSession, folder: str, header: tuple[str, ...], paths: list[str]) -> DataFrame:
    """All rows of extracts with one header, as text, with the name of their extract."""
    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(paths)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.substring_index(F.substring_index(path, _root(folder), -1), "/", 1)
    return rows.select("*", name.alias("source_file")).toDF(*header, "source_file")


def load_extract_files(spark: SparkSession, folder: str, lines_path: str) -> DataFrame:
    """Write the lines of all complete extracts to one table and report on every extract.

    One row per extract: ``status`` (``loaded`` or ``rejected``), its
    ``missing_columns``, its rows, and how many of them are valid ledger lines
    with what total value; repeats are kept. An empty file lacks every column.
    """
    extracts = list_extracts(spark, folder)
    with ThreadPoolExecutor(8) as pool:
        headers = dict(zip(extracts, pool.map(lambda path: _header(spark, path), extracts.values()), strict=True))
    alike = defaultdict(list)
    for name, header in headers.items():
        alike[header].append(name)
    loaded, counts, missing = [], [], {}
    for header, names in sorted(alike.items()):
        if header:
            rows = normalize_headers(_scan(spark, folder, header, [extracts[n] for n in names]))
        lacking = sorted(set(RAW_COLUMNS) - set(rows.columns if header else []))
        missing |= dict.fromkeys(names, lacking)
        if not lacking:
            loaded.append(rows.select(*RAW_COLUMNS, "source_file"))
        elif header:
            counts.append(rows.groupBy("source_file").agg(F.count("*").alias("file_rows")))
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in [*RAW_COLUMNS, "source_file"]))
    lines = spark.read.parquet(write_table(union_extracts([empty, *loaded]), lines_path))
    typed = strip_invoice(coerce_types(lines)).withColumn("valid", valid_condition())
    value = F.when(F.col("valid"), F.abs("quantity").cast("double") * F.col("unit_price"))
    figures = typed.groupBy("source_file").agg(
        F.count("*").alias("file_rows"), F.count_if("valid").alias("valid_rows"), money_sum(value).alias("value")
    )
    status = [(name, "rejected" if lacking else "loaded", lacking) for name, lacking in missing.items()]
    report = spark.createDataFrame(status, "source_file string, status string, missing_columns array<string>")
    return report.join(union_extracts([figures, *counts]), "source_file", "left").fillna(0, ["file_rows", "valid_rows", "value"])
