"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def duckdb_rows(sql: str, folder: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, folder: str, tables: list[str]):
    cols, expected = duckdb_rows(sql, folder, tables)
    actual = [tuple(r) for r in spark_df.select(*spark_df.columns).collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, e = multiset(actual), multiset(expected)
    if a != e:
        only_a = list((a - e).items())[:5]
        only_e = list((e - a).items())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(e.values())} rows; "
                             f"only spark: {only_a}; only duckdb: {only_e}")
