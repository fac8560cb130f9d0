"""Numeric expressions: size parsing, ratios and reading numbers or flags from text.

All of them are null-safe and never raise, whatever the session's ANSI
setting: casts go through ``try_cast`` and divisions through ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.catalog import DENSITY_SCALE, DISCOUNT_SCALE, FALSE_WORDS, TRUE_WORDS
from shelfline.functions.text import _col, strip_whitespace

# An optionally signed decimal with optional exponent, or NaN / Infinity in any case.
NUMBER_PATTERN = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)$"


def size_value(size: Column | str) -> Column:
    """Keep only digits and dots of a size text and read the rest as a decimal.

    Digits are concatenated rather than parsed: ``'3.4 oz/ 100 mL'`` gives 3.41,
    and several dots (``'0.5 fl. oz.'``) give null.
    """
    kept = F.regexp_replace(_col(size), r"[^0-9.]", "")
    return kept.try_cast("double")


def size_unit(size: Column | str) -> Column:
    """``'ml'`` if the text contains ml in any case, else ``'oz'`` likewise, else null."""
    s = _col(size)
    return F.when(s.rlike("(?i)ml"), F.lit("ml")).when(s.rlike("(?i)oz"), F.lit("oz"))


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int,
                  factor: float = 1.0) -> Column:
    """``round(numerator / denominator * factor, scale)``; null when the denominator is 0 or null.

    The division comes before the multiplication, and rounding is half away
    from zero on the decimal form of the double.
    """
    d = _col(denominator)
    q = F.try_divide(_col(numerator), F.when(d != 0, d))
    if factor != 1.0:
        q = q * F.lit(factor)
    return F.round(q, scale)


def ratio_percent(original: Column | str, current: Column | str, scale: int) -> Column:
    """Discount in percent of the original: ``(original - current) / original * 100``."""
    o = _col(original)
    return rounded_ratio(o - _col(current), o, scale, factor=100.0)


def flag_from_number(c: Column | str) -> Column:
    """0 is false, any other number true, null stays null."""
    return _col(c).try_cast("boolean")


def number_from_text(c: Column | str) -> Column:
    """Read a text as a double when, after trimming white space, it is a plain number.

    Accepted: an optionally signed decimal with optional exponent, or NaN or
    Infinity in any case. Everything else (``'$15.00'``, ``'1,504'``, ``'4,5'``,
    ``'N/A'``, ``''``) is null.
    """
    t = strip_whitespace(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_number_from_text(c: Column | str) -> Column:
    """Read a text as a bigint when, trimmed of white space, it is only digits."""
    t = strip_whitespace(c)
    return F.when(t.rlike(r"^\d+$"), t.try_cast("bigint"))


def flag_from_text(c: Column | str) -> Column:
    """Trimmed, case-insensitive flag words: 1/true/t/yes/y and 0/false/f/no/n; else null."""
    t = F.lower(strip_whitespace(c))
    return (F.when(t.isin(*TRUE_WORDS), F.lit(True))
            .when(t.isin(*FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def discount_percentage(original: Column | str, current: Column | str) -> Column:
    """Catalog discount: ``(original - current) / original * 100`` to 2 places; null for 0 or null."""
    return ratio_percent(original, current, DISCOUNT_SCALE)


def review_density(reviews: Column | str, liked: Column | str) -> Column:
    """Reviews per love, to 3 places; null when loves are 0 or null."""
    return rounded_ratio(reviews, liked, DENSITY_SCALE)
