"""Column expressions shared by the queries: money arithmetic, date periods,
pattern matching and value lookup. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from quarry.functions.scalar import (
    as_date,
    charge,
    contains_in_order,
    decode,
    exact_ratio,
    extract_year,
    in_period,
    net_price,
    shift_date,
    substring_from,
)

__all__ = [
    "as_date",
    "charge",
    "contains_in_order",
    "decode",
    "exact_ratio",
    "extract_year",
    "in_period",
    "net_price",
    "shift_date",
    "substring_from",
]
