"""CSV files in a folder and in a listing; every file below is made up for the tests."""

import csv
import io
import os

import duckdb
import pytest
from shelfline.sources import csvdir

FILES = {
    "quoted.csv": b'id,txt\n1,"x ""q""\ny"\n',
    "utf8.csv": b"id,b\n1,Caf\xc3\xa9\n",
    "latin.csv": b"id,b\n1,Caf\xe9\n",
    "types.csv": b"i,x,f,d\n1,NA,True,2024-01-02\n2,1.5,False,2024-01-03\n",
    "short.csv": b"a,b\n1,2\n3\n",
    "long.csv": b"a,b\n1,2\n4,5,6\n",
    "unclosed.csv": b'a,b\n1,"x\n2,y\n',
    "empty.csv": b"",
    "notes.txt": b"anything",
    "UPPER.CSV": b"a\n1\n",
    "bom.csv": b"\xef\xbb\xbfa,b\r\n1,2\r\n",
    "badquote.csv": b'a,b\n1,"x"y\n2,3\n',
}


@pytest.fixture()
def folder(scratch):
    for name, content in FILES.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(content)
    return scratch


def test_folder_ingest(spark, folder, scratch):
    tables = csvdir.ingest_csv_dir(spark, folder, f"{scratch}/_staged")
    assert set(tables) == {"quoted", "utf8", "latin", "types", "short", "bom"}
    assert tables["quoted"].collect()[0]["txt"] == 'x "q"\ny'
    assert tables["utf8"].collect()[0]["b"] == "Café"
    assert tables["latin"].collect()[0]["b"] == "Café"
    types = dict(tables["types"].dtypes)
    assert types == {"i": "bigint", "x": "double", "f": "boolean", "d": "string"}
    assert [r["x"] for r in tables["types"].orderBy("i").collect()] == [None, 1.5]
    assert [tuple(r) for r in tables["short"].orderBy("a").collect()] == [(1, 2), (3, None)]
    assert tables["bom"].columns == ["a", "b"]


def test_folder_without_csv_raises(spark, scratch):
    with open(os.path.join(scratch, "notes.txt"), "w") as f:
        f.write("no csv here")
    with pytest.raises(FileNotFoundError):
        csvdir.list_csv(spark, scratch)


def _listing(spark):
    rows = [(f"drop/{n}", bytearray(c)) for n, c in FILES.items()]
    return spark.createDataFrame(rows, "path string, content binary")


def _brute_force(path_content):
    """Report of one file computed directly with the csv module (slow, exact)."""
    path, content = path_content
    if not content:
        return None
    try:
        text, enc = bytes(content).decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        text, enc = bytes(content).decode("iso-8859-1"), "iso-8859-1"
    text = text.removeprefix("\ufeff")
    try:
        rows = [r for r in csv.reader(io.StringIO(text, newline=""), strict=True) if r]
    except csv.Error:
        return None
    header, body = rows[0], rows[1:]
    if any(len(r) > len(header) for r in body):
        return None
    return (path, enc, len(body), len(header))


NULLS = {"", "NA", "N/A", "NULL", "NaN", "null", "#N/A", "None", "n/a", "nan"}


def _records(content):
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        text = bytes(content).decode("iso-8859-1")
    text = text.removeprefix("\ufeff")
    out, reader = [], csv.reader(io.StringIO(text, newline=""), strict=True)
    try:
        for row in reader:
            if row:
                out.append(row)
    except csv.Error:
        out.append(None)
    return out


def _infer(values):
    import re

    vals = [v for v in values if v is not None and v not in NULLS]
    if not vals:
        return "double"
    if all(re.fullmatch(r"[+-]?\d+", v) for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))", v) for v in vals):
        return "double"
    if all(v in ("True", "False", "true", "false", "TRUE", "FALSE") for v in vals):
        return "boolean"
    return "string"


def _export_files(sf001):
    con = duckdb.connect()
    return con.execute(f"SELECT path, content FROM '{sf001}/export_files.parquet' "
                       "WHERE suffix(path, '.csv') AND length > 0").fetchall()


def test_record_errors_match_brute_force(spark, sf001):
    expected = set()
    for path, content in _export_files(sf001):
        recs = _records(content)
        header = recs[0]
        for i, r in enumerate(recs[1:], start=1):
            if r is None:
                expected.add((path, i, None, len(header), "bad_quote"))
                break
            if len(r) != len(header):
                expected.add((path, i, len(r), len(header), "long" if len(r) > len(header) else "short"))
    from shelfline import jobs
    got = {tuple(r) for r in jobs.csv_record_errors(spark, sf001).collect()}
    assert got == expected


def test_type_inference_matches_brute_force(spark, sf001):
    expected = set()
    for path, content in _export_files(sf001):
        recs = _records(content)
        header, body = recs[0], recs[1:]
        if any(r is None or len(r) > len(header) for r in body):
            continue
        for i, name in enumerate(header):
            expected.add((path, i + 1, name, _infer([r[i] if i < len(r) else None for r in body])))
    from shelfline import jobs
    got = {tuple(r) for r in jobs.csv_type_inference(spark, sf001).collect()}
    assert got == expected
