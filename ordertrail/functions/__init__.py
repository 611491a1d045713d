"""Column expressions shared by the operators: field splitting, exact numbers, dates."""

from ordertrail.functions.text import (
    DECIMAL_IN,
    DECIMAL_SUM,
    field,
    field_count,
    fields,
    is_decimal,
    parse_decimal,
    parse_integer,
    plain_decimal,
    valid_date,
    valid_timestamp,
    yyyy_mm_dd,
)

__all__ = [
    "DECIMAL_IN",
    "DECIMAL_SUM",
    "field",
    "field_count",
    "fields",
    "is_decimal",
    "parse_decimal",
    "parse_integer",
    "plain_decimal",
    "valid_date",
    "valid_timestamp",
    "yyyy_mm_dd",
]
