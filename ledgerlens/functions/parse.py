"""Lenient parsing of ledger text fields.

The current extract keeps every field as text. A value that does not have the
expected shape becomes null instead of failing the job (Spark runs in ANSI
mode, where a plain ``cast`` of bad text throws).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

# Accepted shapes, after stripping white space where the field allows it.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """Turn a floating NaN into null so comparisons follow SQL null rules."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def parse_quantity(col: Column | str) -> Column:
    """Signed whole number from text, else null."""
    s = strip_ws(_c(col))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_price(col: Column | str) -> Column:
    """Signed decimal number from text (dot as separator), else null.

    ``'1,95'`` and ``'£2.50'`` do not have the shape and give null.
    """
    s = strip_ws(_c(col))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_timestamp(col: Column | str) -> Column:
    """Zone-less timestamp from text of the exact form ``yyyy-MM-dd HH:mm:ss``.

    A string of that form naming an impossible time (``2023-02-30``) is null.
    """
    s = _c(col)
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def customer_id_from_number(col: Column | str) -> Column:
    """Customer number stored as a float (``1234567.0``) to its integer digits."""
    c = nan_to_null(_c(col))
    return c.try_cast("decimal(38,0)").cast("string")


def customer_id_from_text(col: Column | str) -> Column:
    """Customer number stored as text.

    A number in integer or float form, possibly padded, becomes its integer
    digits, however many; any other text is kept, stripped; null stays null.
    """
    s = strip_ws(_c(col))
    digits = F.regexp_replace(s, r"^\+|\.[0-9]+$", "")
    return F.when(s.rlike(DECIMAL_PATTERN), F.regexp_replace(digits, r"^(-?)0+(?=[0-9])", "$1")).otherwise(s)
