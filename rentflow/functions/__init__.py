"""Column expressions shared by the operators (no Python UDFs)."""

from rentflow.functions.codes import (
    approved, contract_status_label, direction, direction_label, inconsistent,
    is_paid, is_settled, marked_rented, not_retired, numeric_code, on_rent, retired,
)
from rentflow.functions.dates import (
    calendar_months, format_date, in_period, lit_date, parse_loose_date, trailing_window,
)
from rentflow.functions.text import (
    blank_to_null, clean_text, decode, extract_order_number, format_money, is_blank, key,
    squash_whitespace, strip_all, upper_contains,
)

__all__ = [
    "approved", "contract_status_label", "direction", "direction_label", "inconsistent",
    "is_paid", "is_settled", "marked_rented", "not_retired", "numeric_code", "on_rent",
    "retired", "calendar_months", "format_date", "in_period", "lit_date", "parse_loose_date",
    "trailing_window", "blank_to_null", "clean_text", "decode", "extract_order_number",
    "format_money", "is_blank", "key", "squash_whitespace", "strip_all", "upper_contains",
]
