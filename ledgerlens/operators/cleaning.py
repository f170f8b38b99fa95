"""Cleaning and auditing of raw ledger lines.

Order matters and follows the ledger's business rules:

1. repeats are removed per extract on the eight raw ledger columns (raw
   values, nulls equal), before any stripping or parsing;
2. fields are coerced to types (bad text becomes null) and the invoice
   number is stripped, a missing one becoming the text ``'nan'``;
3. a line is valid when it has a time, a customer and a description, a
   positive price and a quantity that is not 0 (a missing quantity passes);
4. description and country are stripped, a missing country is ``'Unknown'``,
   and the line gets ``is_cancelled``, ``line_value`` and ``year_month``.

Only step 1 shuffles, once, by the stripped invoice number. Equal rows share
it, and so do all lines of an invoice, so the analyses that roll lines up to
invoices find them together and don't shuffle them again. The rest are narrow
projections and filters that Catalyst fuses into the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_label
from ledgerlens.functions.text import strip_ws
from ledgerlens.sources.ledger import (
    RAW_COLUMNS,
    align_extract,
    coerce_types,
    union_extracts,
)

# Columns of the valid-lines table, in order.
LINE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "is_cancelled",
    "line_value",
    "year_month",
]

# Validation checks, as (flag name, condition that fails the check).
FLAG_COLUMNS = ["missing_date", "missing_customer", "missing_description", "bad_price", "zero_quantity"]

# A missing country is reported under this name.
UNKNOWN_COUNTRY = "Unknown"
# A missing invoice number becomes this text, as the ledger's tools print it.
MISSING_INVOICE = "nan"
# The stripped invoice number, beside the raw one.
INVOICE_KEY = "_invoice"


def dedup_lines(aligned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep one copy of rows equal in all eight raw ledger columns.

    ``source_file`` and ``loaded_at`` are ignored, so a line re-sent in a later
    extract file is a repeat; the copy loaded first (then the smallest file
    name) is kept. ``keep`` names columns made from the eight to carry through.
    """
    same = [*keep, *RAW_COLUMNS]
    if "loaded_at" not in aligned.columns:
        return aligned.dropDuplicates(same)
    first = F.min(F.struct(F.col("loaded_at"), F.col("source_file"))).alias("_first")
    return aligned.groupBy(*same).agg(first).select(*same, "_first.loaded_at", "_first.source_file")


def stripped_invoice() -> Column:
    """The invoice number without white space around it; a missing one is ``'nan'``."""
    return F.coalesce(strip_ws(F.col("invoice_no").cast("string")), F.lit(MISSING_INVOICE))


def strip_invoice(df: DataFrame) -> DataFrame:
    """Strip the invoice number; a missing one becomes ``'nan'``."""
    return df.withColumn("invoice_no", stripped_invoice())


def typed_lines(*aligned_extracts: DataFrame) -> DataFrame:
    """Steps 1 and 2: repeats removed within each extract, then coerced.

    The lines come out partitioned by ``invoice_no``.
    """
    parts = []
    for extract in aligned_extracts:
        # Stripped again after the shuffle, which so carries each invoice number once.
        together = extract.repartition(stripped_invoice()).withColumn(INVOICE_KEY, stripped_invoice())
        typed = coerce_types(dedup_lines(together, keep=(INVOICE_KEY,)), keep=(INVOICE_KEY,))
        parts.append(typed.select(*[F.col(INVOICE_KEY if c == "invoice_no" else c).alias(c) for c in typed.columns if c != INVOICE_KEY]))
    return union_extracts(parts)


def with_validation_flags(typed: DataFrame) -> DataFrame:
    """Add one boolean per validation check, true when the check fails."""
    return typed.withColumns(
        {
            "missing_date": F.col("invoice_ts").isNull(),
            "missing_customer": F.col("customer_id").isNull(),
            "missing_description": F.col("description").isNull(),
            "bad_price": F.coalesce(F.col("unit_price") <= 0, F.lit(True)),
            "zero_quantity": F.coalesce(F.col("quantity") == 0, F.lit(False)),
        }
    )


def valid_condition():
    """The row predicate of step 3 as a Column (null quantity passes)."""
    return (
        F.col("invoice_ts").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("description").isNotNull()
        & F.coalesce(F.col("unit_price") > 0, F.lit(False))
        & ~F.col("quantity").eqNullSafe(F.lit(0))
    )


def filter_valid(typed: DataFrame) -> DataFrame:
    """Step 3."""
    return typed.filter(valid_condition())


def flag_cancellations(df: DataFrame, prefix: str = "C") -> DataFrame:
    """A line is cancelled when its invoice starts with the prefix (any case)
    or its quantity is negative."""
    return df.withColumn(
        "is_cancelled",
        F.upper(F.substring("invoice_no", 1, len(prefix))).startswith(prefix.upper())
        | F.coalesce(F.col("quantity") < 0, F.lit(False)),
    )


def normalize_fields(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Step 4: stripped names, known country, cancellation flag, value, month.

    ``keep`` names further columns to carry through.
    """
    out = valid.withColumns(
        {
            "description": strip_ws("description"),
            "country": F.coalesce(strip_ws("country"), F.lit(UNKNOWN_COUNTRY)),
            "line_value": F.abs(F.col("quantity")).cast("double") * F.col("unit_price"),
            "year_month": month_label("invoice_ts"),
        }
    )
    return flag_cancellations(out).select(*LINE_COLUMNS, *keep)


def clean_typed(typed: DataFrame) -> DataFrame:
    """Steps 3 and 4 on already deduplicated, typed rows."""
    return normalize_fields(filter_valid(typed))


def clean_lines(*raw_extracts: DataFrame) -> DataFrame:
    """Valid ledger lines from one or more raw extracts (any header set)."""
    return clean_typed(typed_lines(*[align_extract(e) for e in raw_extracts]))


def rejected_lines(*raw_extracts: DataFrame) -> DataFrame:
    """Deduplicated, coerced rows that fail at least one validation check.

    Each flag says which check failed; the row carries its coerced values
    and the extract file it came in.
    """
    typed = typed_lines(*[align_extract(e) for e in raw_extracts])
    flagged = with_validation_flags(typed)
    any_failed = F.lit(False)
    for name in FLAG_COLUMNS:
        any_failed = any_failed | F.col(name)
    cols = [
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_ts",
        "unit_price",
        "customer_id",
        "country",
        "source_file",
    ] + FLAG_COLUMNS
    return flagged.filter(any_failed).select(*cols)


def cleaning_audit(*raw_extracts: DataFrame) -> DataFrame:
    """Five counts: raw rows, surplus repeats, missing customer, missing
    description (both before repeats are removed) and valid rows.

    Each extract is aggregated once: grouping on the eight raw columns yields
    the distinct rows with their copy counts (one shuffle, map-side combine),
    and every count, the valid one included, is a sum over those groups.
    """
    parts = []
    for extract in raw_extracts:
        groups = align_extract(extract).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        typed = strip_invoice(coerce_types(groups, keep=("copies",)))
        parts.append(
            typed.agg(
                F.sum("copies").alias("raw_rows"),
                F.sum(F.col("copies") - 1).alias("duplicate_rows"),
                F.sum(F.when(F.col("customer_id").isNull(), F.col("copies")).otherwise(0)).alias("missing_customer"),
                F.sum(F.when(F.col("description").isNull(), F.col("copies")).otherwise(0)).alias(
                    "missing_description"
                ),
                F.count_if(valid_condition()).alias("valid_rows"),
            )
        )
    names = ["raw_rows", "duplicate_rows", "missing_customer", "missing_description", "valid_rows"]
    total = union_extracts(parts).agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    return total.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("count")) for n in names]))
    )


def rejected_line_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per extract file with the count failing each check,
    for data-quality follow-up of the files that bring the most dirt."""
    return rejected.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        *[F.count_if(F.col(name)).alias(name) for name in FLAG_COLUMNS],
    )


def merge_rewritten_copies(lines: DataFrame) -> DataFrame:
    """Valid lines with those equal in all but their country merged into one.

    Copies of a line survive the removal of repeats if their raw text differed,
    by padding or a missing country. ``copies`` counts them; the country is the
    smallest one known.
    """
    same = ["invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id"]
    derived = ["is_cancelled", "line_value", "year_month"]
    known = F.min(F.when(F.col("country") != UNKNOWN_COUNTRY, F.col("country")))
    merged = lines.groupBy(*same).agg(
        F.coalesce(known, F.lit(UNKNOWN_COUNTRY)).alias("country"), *[F.any_value(c).alias(c) for c in derived], F.count("*").alias("copies")
    )
    return merged.select(*LINE_COLUMNS, "copies")


def surplus_of_copies(merged: DataFrame) -> DataFrame:
    """The merged lines that had copies, with the units and value these added."""
    surplus = F.col("copies") - 1
    return merged.filter("copies > 1").select(
        *[c for c in LINE_COLUMNS if c not in ("line_value", "year_month")],
        "copies",
        (surplus * F.abs("quantity")).alias("surplus_units"),
        (surplus * F.col("line_value")).alias("surplus_value"),
    )
