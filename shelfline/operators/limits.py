"""Row limits for previews and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def head(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the first ``n`` in that order (repeatable).

    An ordered head runs as a per-task top-n followed by a merge, so no task
    holds more than ``n`` rows.
    """
    if order_by:
        return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)
    return df.limit(n)


def stable_sample(df: DataFrame, n: int) -> DataFrame:
    """``n`` rows (or all) that do not change between runs on the same input.

    Rows are ordered by a hash of all their values, ties broken by the values.
    """
    cols = df.columns
    return df.orderBy(F.xxhash64(*cols), *[F.asc_nulls_last(c) for c in cols]).limit(n)
