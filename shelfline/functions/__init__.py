"""Column-level functions: pure expressions over Spark built-ins."""

from shelfline.functions.numbers import (
    discount_percentage,
    review_density,
    flag_from_number,
    flag_from_text,
    number_from_text,
    ratio_percent,
    rounded_ratio,
    size_unit,
    size_value,
    whole_number_from_text,
)
from shelfline.functions.text import (
    export_date,
    is_missing,
    normalize_text,
    strip_whitespace,
    trim_spaces,
    trim_text,
)

__all__ = [
    "discount_percentage",
    "review_density",
    "trim_text",
    "export_date",
    "flag_from_number",
    "flag_from_text",
    "is_missing",
    "normalize_text",
    "number_from_text",
    "ratio_percent",
    "rounded_ratio",
    "size_unit",
    "size_value",
    "strip_whitespace",
    "trim_spaces",
    "whole_number_from_text",
]
