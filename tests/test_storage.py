import os

import pytest

from shelfline.plans.transform import publish_dataset
from shelfline.sources.storage import (
    is_complete,
    latest_entry,
    publish,
    read_dataset,
    read_latest,
    write_dataset,
)


def _write(spark, path, n):
    spark.range(n).write.mode("overwrite").parquet(path)


def test_latest_is_greatest_name_not_newest_write(spark, scratch):
    _write(spark, f"{scratch}/raw_2024-10.parquet", 3)
    _write(spark, f"{scratch}/raw_2024-09.parquet", 2)
    assert latest_entry(spark, scratch) == "raw_2024-10.parquet"
    assert read_latest(spark, scratch).count() == 3


def test_latest_compares_as_text(spark, scratch):
    _write(spark, f"{scratch}/raw_v9.parquet", 1)
    _write(spark, f"{scratch}/raw_v10.parquet", 1)
    assert latest_entry(spark, scratch) == "raw_v9.parquet"


def test_empty_zone_raises(spark, scratch):
    os.makedirs(f"{scratch}/zone", exist_ok=True)
    with pytest.raises(FileNotFoundError):
        latest_entry(spark, f"{scratch}/zone")


def test_publish_twice_leaves_one_copy(spark, scratch):
    src = write_dataset(spark.range(40).repartition(4), f"{scratch}/processed_x")
    for _ in range(2):
        w = publish_dataset(spark, src, f"file://{scratch}/lake", "processed_x")
    assert w.row_count == 40
    assert is_complete(spark, f"{scratch}/lake/processed_x")
    assert sorted(r[0] for r in read_dataset(spark, f"{scratch}/lake/processed_x").collect()) == list(range(40))


def test_publish_without_destination(spark, scratch):
    df = spark.range(3)
    assert publish(df, None, "d", required=False) is False
    with pytest.raises(ValueError):
        publish(df, None, "d", required=True)


def test_publish_refuses_overlapping_destination(spark, scratch):
    src = write_dataset(spark.range(3), f"{scratch}/zone/processed_x")
    with pytest.raises(ValueError):
        publish(spark.read.parquet(src), f"{scratch}/zone", "processed_x")


@pytest.mark.parametrize("zone", ["plain", "with blank", "50%20off", "a+b é"])
def test_publishing_never_touches_its_source(spark, scratch, zone):
    source = write_dataset(spark.range(3), f"{scratch}/{zone}/inner/processed_x")
    partitioned = write_dataset(spark.range(3).selectExpr("id", "id % 2 AS half"), f"{scratch}/{zone}/parts", ["half"])
    os.symlink(f"{scratch}/{zone}", f"{scratch}/link")
    for place in (f"{scratch}/{zone}", f"file://{scratch}/link", f"{scratch}/else/../{zone}", f"file:{scratch}/{zone}/"):
        for name in ("inner", "inner/processed_x", "inner/processed_x/deeper", "."):
            with pytest.raises(ValueError):
                publish(read_dataset(spark, source), place, name)
            with pytest.raises(ValueError):
                publish_dataset(spark, source, place, name)
        with pytest.raises(ValueError):
            publish(read_dataset(spark, partitioned), place, "parts")
    assert read_dataset(spark, source).count() == 3 and read_dataset(spark, partitioned).count() == 3
    assert publish(read_dataset(spark, source), f"{scratch}/{zone}", "inner/processed_x2")  # a like name is another place


def test_incomplete_dataset_is_not_read(spark, scratch):
    path = write_dataset(spark.range(3), f"{scratch}/d")
    os.remove(os.path.join(path, "_SUCCESS"))
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, path)
