"""Reading invoice-line ledgers.

A ledger arrives as one or more extracts whose headers and types differ: an
older typed sheet (``invoice_no``, ``unit_price``, float customer numbers) and
nightly text extracts (``invoice``, ``price``, every field a string). This
module aligns them on one set of raw column names, checks that the eight
ledger columns are present, and coerces text to types.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parse import (
    customer_id_from_number,
    customer_id_from_text,
    nan_to_null,
    parse_price,
    parse_quantity,
    parse_timestamp,
)

# The eight ledger columns under their raw (aligned) names, in ledger order.
RAW_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Header spellings seen in ledger extracts, keyed by the header lower-cased
# with spaces and underscores removed, mapped to the aligned raw name.
HEADER_ALIASES = {
    "invoice": "invoice_no",
    "invoiceno": "invoice_no",
    "stockcode": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoicedate": "invoice_date",
    "price": "unit_price",
    "unitprice": "unit_price",
    "customerid": "customer_id",
    "country": "country",
    "sourcefile": "source_file",
    "loadedat": "loaded_at",
}

# Label written to source_file for rows of the older extract.
LEGACY_SOURCE = "legacy_lines"

# Column order of the unified, typed line table.
TYPED_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]

UNIFIED_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Declared schema of the current extract as its files arrive.
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def _header_key(name: str) -> str:
    return re.sub(r"[\s_]+", "", name.strip()).lower()


def normalize_headers(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename known header spellings to the aligned raw names.

    Headers are compared after stripping white space, ignoring case, spaces
    and underscores, so ``Customer ID``, ``CustomerID`` and ``customer_id``
    all become ``customer_id``. Unknown headers keep their stripped name.
    """
    table = aliases or HEADER_ALIASES
    renames = {}
    for name in df.columns:
        target = table.get(_header_key(name), name.strip())
        if target != name:
            renames[name] = target
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Fail naming the missing ledger columns, sorted; else project them.

    ``extra`` columns are carried along when present.
    """
    missing = sorted(set(RAW_COLUMNS) - set(df.columns))
    if missing:
        raise ValueError(f"ledger is missing required columns: {missing}")
    keep = RAW_COLUMNS + [c for c in extra if c in df.columns]
    return df.select(*keep)


def align_extract(df: DataFrame) -> DataFrame:
    """Aligned raw ledger rows with ``source_file`` and ``loaded_at`` if present."""
    return require_columns(normalize_headers(df), extra=("source_file", "loaded_at"))


def coerce_types(df: DataFrame, source_label: str = LEGACY_SOURCE, keep: Iterable[str] = ()) -> DataFrame:
    """Typed ledger lines from aligned raw rows.

    Each field is parsed according to how it is stored: text is parsed
    leniently (bad text becomes null), numbers and timestamps are cast.
    ``invoice_no``, ``stock_code``, ``description`` and ``country`` keep
    their raw values. Rows without a ``source_file`` column get
    ``source_label``; a missing ``loaded_at`` is null. ``keep`` names further
    columns to carry through unchanged.
    """
    types = dict(df.dtypes)

    def is_text(name: str) -> bool:
        return types[name] == "string"

    quantity = (
        parse_quantity("quantity")
        if is_text("quantity")
        else nan_to_null(F.col("quantity")).try_cast("bigint")
        if types["quantity"] in ("double", "float")
        else F.col("quantity").try_cast("bigint")
    )
    invoice_ts = (
        parse_timestamp("invoice_date") if is_text("invoice_date") else F.col("invoice_date").cast("timestamp_ntz")
    )
    unit_price = (
        parse_price("unit_price") if is_text("unit_price") else nan_to_null(F.col("unit_price").cast("double"))
    )
    customer_id = (
        customer_id_from_text("customer_id") if is_text("customer_id") else customer_id_from_number("customer_id")
    )
    source_file = F.col("source_file") if "source_file" in types else F.lit(source_label)
    loaded_at = F.col("loaded_at").cast("timestamp_ntz") if "loaded_at" in types else F.lit(None).cast("timestamp_ntz")
    return df.select(
        F.col("invoice_no").cast("string").alias("invoice_no"),
        F.col("stock_code").cast("string").alias("stock_code"),
        F.col("description").cast("string").alias("description"),
        quantity.alias("quantity"),
        invoice_ts.alias("invoice_ts"),
        unit_price.alias("unit_price"),
        customer_id.alias("customer_id"),
        F.col("country").cast("string").alias("country"),
        source_file.alias("source_file"),
        loaded_at.alias("loaded_at"),
        *keep,
    )


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Scan one ledger extract (a file or a folder of files) in parallel.

    CSV extracts are read with every field as text unless a schema is given,
    so that parsing rules, not the reader, decide what is a bad value.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("inferSchema", False).csv(path)
    return reader.format(fmt).load(path)


def read_ledger_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The older and the current extract stored as Parquet tables in ``data_dir``.

    Each is read with the headers and types of its own files. Fails, naming
    them, if ledger columns are missing under every known spelling.
    """
    legacy = read_extract(spark, f"{data_dir}/legacy_lines.parquet")
    current = read_extract(spark, f"{data_dir}/invoice_lines.parquet")
    for extract in (legacy, current):
        align_extract(extract)
    return legacy, current


def union_extracts(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of typed extracts aligned by column name."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def ingest_ledgers(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """One typed row per input row of either extract; nothing dropped or merged."""
    return union_extracts(
        [coerce_types(align_extract(legacy)), coerce_types(align_extract(current))]
    ).select(*UNIFIED_SCHEMA.fieldNames())
