"""Column-level helpers: names, month labels, dates, ages, key text, current-row picks."""

from pulsebook.functions.columns import (
    age_in_years,
    cast_to,
    compare_key,
    current_invoice_order,
    full_name,
    key_part_sql,
    latest_version,
    month_label,
    norm_text,
    ntz_literal,
    row_key,
    strict_iso_date,
)

__all__ = [
    "age_in_years",
    "cast_to",
    "compare_key",
    "current_invoice_order",
    "full_name",
    "key_part_sql",
    "latest_version",
    "month_label",
    "norm_text",
    "ntz_literal",
    "row_key",
    "strict_iso_date",
]
