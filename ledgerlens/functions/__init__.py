"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column`` so the expressions stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from ledgerlens.functions.text import strip_ws, is_blank
from ledgerlens.functions.parse import (
    parse_quantity,
    parse_price,
    parse_timestamp,
    customer_id_from_number,
    customer_id_from_text,
    nan_to_null,
)
from ledgerlens.functions.money import money_sum, MONEY
from ledgerlens.functions.dates import month_label, month_index, weekday0, whole_days_between, fractional_days_between

__all__ = [
    "money_sum",
    "MONEY",
    "strip_ws",
    "is_blank",
    "parse_quantity",
    "parse_price",
    "parse_timestamp",
    "customer_id_from_number",
    "customer_id_from_text",
    "nan_to_null",
    "month_label",
    "month_index",
    "weekday0",
    "whole_days_between",
    "fractional_days_between",
]
