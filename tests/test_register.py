"""The register of landed files over several runs of invented exports."""

import datetime as dt

from shelfline.plans.register import land_new, read_register

SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _file(path, day, text):
    return path, dt.datetime(2025, 3, day), len(text), text.encode()


def _ids(spark, root, dataset):
    return sorted(r[0] for r in spark.read.parquet(f"{root}/raw/{dataset}").collect())


def test_only_new_and_changed_files_are_read(spark, scratch):
    root = f"{scratch}/zone"
    run = lambda *files: land_new(spark.createDataFrame(files, SCHEMA), root)
    first, other = _file("d1/x.csv", 1, "id\n1\n2\n"), _file("d2/x.csv", 2, "id\n5\n")
    assert run(first, _file("d1/bad.csv", 1, 'id\n"open\n'), _file("d1/notes.txt", 1, "id\n1\n")) == 2
    assert run(first) == 0
    assert run(first, other) == 1
    known = {r.path: r for r in read_register(spark, root).collect()}
    assert set(known) == {"d1/x.csv", "d1/bad.csv", "d2/x.csv"}
    assert known["d1/bad.csv"].dataset is None and known["d1/bad.csv"].status == "failed"
    a, b = known["d1/x.csv"].dataset, known["d2/x.csv"].dataset
    assert a == "raw_x" and a != b and (_ids(spark, root, a), _ids(spark, root, b)) == ([1, 2], [5])
    # A changed file replaces its own table; a changed file that fails leaves it readable.
    assert run(_file("d1/x.csv", 3, "id\n7\n"), _file("d2/x.csv", 3, 'id\n"open\n')) == 2
    known = {r.path: r for r in read_register(spark, root).collect()}
    assert (known["d1/x.csv"].dataset, known["d1/x.csv"].row_count) == (a, 1)
    assert (known["d2/x.csv"].dataset, known["d2/x.csv"].status) == (b, "failed")
    assert (_ids(spark, root, a), _ids(spark, root, b)) == ([7], [5])


def test_register_agrees_with_the_load_report(spark, sf0001):
    from shelfline import jobs

    report = {r.path: (r.status, r.row_count) for r in jobs.extract_csv_exports(spark, sf0001).collect()}
    found = jobs.land_new_exports(spark, sf0001).collect()
    assert {r.path: (r.status, r.row_count) for r in found} == report and len(found) == len(report)
    held = [r.dataset for r in found if r.status == "loaded"]
    assert len(set(held)) == len(held) and all(held)
