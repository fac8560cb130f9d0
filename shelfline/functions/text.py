"""Text expressions used for cleaning and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.btrim(_col(c), F.lit(" "))


def trim_text(c: Column | str) -> Column:
    """Trim a display text (the product name) of U+0020 spaces, keeping its case."""
    return trim_spaces(c)


def normalize_text(c: Column | str) -> Column:
    """Trim U+0020 spaces, then lower-case: the grouping form of brand and category."""
    return F.lower(trim_spaces(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_missing(c: Column | str, data_type: DataType | None = None) -> Column:
    """True when the value is null, or NaN for a floating-point column."""
    c = _col(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def export_date(snapshot: Column | str) -> Column:
    """The export date in a zone entry name ending in YYYY-MM-DD, else null."""
    return F.try_to_date(
        F.regexp_extract(_col(snapshot), r"(\d{4}-\d{2}-\d{2})$", 1), "yyyy-MM-dd"
    )
