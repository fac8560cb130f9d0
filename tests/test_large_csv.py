"""Large CSV files split over tasks against the reader that takes a file whole; all files are made up for the tests."""

import random
from collections.abc import Iterator

import pyarrow as pa
import pytest

from shelfline.sources import csvdir

SIGNS = ["a", "b,", '"', '""', "\n", "\r\n", "\r", ",", '"x","y"', "é", '\n"', ',"', '",', '"\n', "\n\n"]


def made_files(count):
    """Random mixes of quotes, line ends and encodings, most of them badly quoted somewhere, and some good long ones."""
    rng = random.Random(8)
    files = {"marked.csv": '\ufeff"a\nb",c\n1,2\n'.encode(), "blank lines.csv": b"\n\n\r\n", "50%20+off.csv": b"a\n1\n2\n3\n4\n5\n"}
    for n in range(count):
        text = "".join(rng.choice(SIGNS) for _ in range(rng.randint(1, 40)))
        files[f"mix{n}.csv"] = rng.choice([b"", b"\xef\xbb\xbf"]) + text.encode(rng.choice(["utf-8", "iso-8859-1"]))
    for n in range(20):
        cells = lambda: ['"' + rng.choice(['say ""hi""', "two\nlines\r\nor, three\n", "é", ""]) + '"' for _ in range(3)]
        files[f"good{n}.csv"] = "\n".join(",".join(cells()) for _ in range(30)).encode(rng.choice(["utf-8", "iso-8859-1"]))
    return files


def found(records):
    return sorted((r["path"].rsplit("/", 1)[-1], *r[1:]) for r in records.select(
        "path", "encoding", "record_number", "fields", "field_count", "problem").collect())


def test_schema_of_the_caller(spark, scratch):
    with open(f"{scratch}/typed.csv", "w") as out:
        out.write("n,day,price,flag,big\n7,2024-01-02,1.25,true,12345678901234567890\nx,2024-02-30,NA,maybe,5\n")
    table = csvdir.read_csv(spark, f"{scratch}/typed.csv", "a int, b date, c decimal(5,2), d boolean, e decimal(20,0)")
    assert dict(table.dtypes) == {"a": "int", "b": "date", "c": "decimal(5,2)", "d": "boolean", "e": "decimal(20,0)"}
    rows = [[None if v is None else str(v) for v in r] for r in table.orderBy(table["a"].desc()).collect()]
    assert rows == [["7", "2024-01-02", "1.25", "True", "12345678901234567890"], [None, None, None, None, "5"]]


def test_whole_numbers_beyond_64_bits_are_kept(spark, scratch):
    with open(f"{scratch}/long.csv", "w") as out:
        out.write("id\n12345678901234567890\n7\n")
    assert {r["id"] for r in csvdir.read_csv(spark, f"{scratch}/long.csv").collect()} == {"12345678901234567890", "7"}


def test_empty_files_are_reported(spark, scratch):
    for name in ("one.csv", "two.csv"):
        open(f"{scratch}/{name}", "w").close()
    report = csvdir.ingest_report(csvdir.folder_records(spark, scratch)).collect()
    assert sorted((r["table_name"], r["status"]) for r in report) == [("one", "failed"), ("two", "failed")]


def _paths_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pydict({"paths": [[path for batch in batches for path in batch.column("path").to_pylist()]]})
