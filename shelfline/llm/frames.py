"""Shared plumbing of the corpus operators: staged tables and Arrow-batched maps."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.session import run_dir, ship_package


def staged(frame: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``frame`` under the shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.option("compression", compression).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


_kept: dict = {}


def kept(name: object, make: Callable[[], object]) -> object:
    """What ``make`` gives, kept by a Python worker for its later tasks.

    A worker serves one operator after another, so it keeps only what was asked for last.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_batches(frame: DataFrame, each: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``each`` to every Arrow batch; it returns the output columns by name."""
    return map_stream(frame, lambda batches: map(each, batches), schema)


def map_stream(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
               schema: str) -> DataFrame:
    """Like ``map_batches``, for a function over all batches of a task."""
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(frame.sparkSession)
    parsed = frame.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(parsed)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in run(batches):
            arrays = []
            for field in arrow:
                values = columns[field.name]
                if isinstance(values, (pa.Array, pa.ChunkedArray)):
                    arrays.append(values.cast(field.type))
                else:
                    arrays.append(pa.array(values, type=field.type))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return frame.mapInArrow(convert, parsed)


def utf8_values(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, nulls as empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def text_values(column: pa.Array) -> list[str]:
    """A text column as strings, nulls as empty."""
    return [v or "" for v in column.to_pylist()]


def joined_values(rows: DataFrame, key: str, order: str, value: str, separator: str = "", *, digest: bool = False,
                  ranges: int | None = None) -> DataFrame:
    """(key, n, first, joined) for each ``key``: its values in the order of ``order``, joined as bytes.

    With ``digest`` the last column is their SHA-256 instead, taken as the rows stream by, so
    the rows of one key may exceed any task's memory. ``first`` is the first value. Null values
    are empty. With ``ranges`` the keys are dealt to so many sorted ranges, else by hash.
    """
    dealt = rows.select(key, order, value)
    dealt = dealt.repartition(key) if ranges is None else dealt.repartitionByRange(ranges, key)
    kind = dealt.schema[key].dataType.simpleString()
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current, n, first, parts, total = None, 0, b"", [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            out = {key: [], "n": [], "first": [], "joined": []}
            values = utf8_values(batch.column(2))
            runs = pc.run_end_encode(batch.column(0))
            begin = 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                some = values[begin:end]
                begin = end
                if n and name == current:
                    some[0] = between + some[0]
                else:
                    if n:
                        out[key].append(current), out["n"].append(n), out["first"].append(first)
                        out["joined"].append(total.digest() if digest else b"".join(parts))
                    current, n, first, parts, total = name, 0, some[0], [], hashlib.sha256()
                n += len(some)
                if digest:
                    total.update(between.join(some))
                else:
                    parts.append(between.join(some))
            if out[key]:
                yield out
        if n:
            yield {key: [current], "n": [n], "first": [first], "joined": [total.digest() if digest else b"".join(parts)]}

    return map_stream(dealt.sortWithinPartitions(key, order), run,
                      f"`{key}` {kind}, n bigint, first binary, joined binary")
