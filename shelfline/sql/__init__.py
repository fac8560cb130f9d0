"""DuckDB SQL stating what many jobs return; the tests compare each job with it.

``processed_catalog.sql`` is the cleaning rule set as one SELECT over
``catalog_raw``. Files named ``over_<what>.sql`` read the shared relations of
``catalog_views.sql`` (processed, latest_processed, reps, dated_reps,
current) and are completed by ``with_views``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def with_views(name: str) -> str:
    """``<name>.sql`` preceded by the shared catalog relations."""
    views = load("catalog_views").replace("{processed}", load("processed_catalog").strip())
    views = "\n".join(line for line in views.splitlines() if not line.startswith("--"))
    body = "\n".join(line for line in load(name).splitlines() if not line.startswith("--")).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {views.strip()},\n{body[5:]}"
    return f"WITH {views.strip()}\n{body}"


def with_text_feed(name: str) -> str:
    """``with_views`` with the text feed's processed SELECT in place of ``PROCESSED_TEXT``."""
    text = "\n".join(line for line in load("processed_text_feed").splitlines()
                     if not line.startswith("--")).strip()
    return with_views(name).replace("PROCESSED_TEXT", text)


def profile_by_snapshot_sql(columns: list[tuple[str, str]]) -> str:
    """Per snapshot and column of catalog_raw: position, type name, rows and nulls."""
    parts = [
        f"SELECT snapshot, '{c}' AS column_name, {i} AS position, '{t}' AS data_type, "
        f"count(*) AS row_count, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count "
        f"FROM catalog_raw GROUP BY snapshot"
        for i, (c, t) in enumerate(columns, start=1)
    ]
    return "\nUNION ALL\n".join(parts)
