"""Replacement semantics of the lake's tables and of database publishing."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from saleslake import storage


def test_snapshot_replace_is_all_or_nothing(spark):
    lake = storage.Lake.fresh(spark, "snap")
    table = lake.gold("t")
    assert storage.current_version(spark, table) is None
    first = storage.publish(spark.range(3).toDF("n"), table)
    assert sorted(r["n"] for r in storage.read_snapshot(spark, table).collect()) == [0, 1, 2]
    failing = spark.range(5).toDF("n").withColumn("n", F.when(F.col("n") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("n")))
    with pytest.raises(Exception):
        storage.publish(failing, table)
    assert storage.current_version(spark, table) == first.rsplit("/", 1)[1]
    storage.publish(spark.range(10, 12).toDF("n"), table)
    assert sorted(r["n"] for r in storage.read_snapshot(spark, table).collect()) == [10, 11]


def test_partition_replace_keeps_other_days(spark):
    lake = storage.Lake.fresh(spark, "parts")
    path = lake.audit("t")
    d1, d2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    rows = spark.createDataFrame([(1, d1), (2, d1), (3, d2)], "v long, day date")
    storage.replace_partitions(rows, path, "day")
    storage.replace_partitions(spark.createDataFrame([(9, d2)], "v long, day date"), path, "day")
    got = sorted((r["v"], r["day"]) for r in storage.read_partitioned(spark, path).collect())
    assert got == [(1, d1), (2, d1), (9, d2)]
    storage.replace_partitions(spark.createDataFrame([], "v long, day date"), path, "day")
    assert storage.read_partitioned(spark, path).count() == 3


def test_catalog_points_at_current_versions(spark):
    lake = storage.Lake.fresh(spark, "catalog")
    storage.create_layers(spark, lake)
    day = dt.date(2024, 6, 1)
    storage.replace_partitions(
        spark.createDataFrame([(1, "{}", dt.datetime(2024, 6, 1), day)], "id long, data string, ingestion_time timestamp_ntz, partition_date date"),
        lake.bronze,
        "partition_date",
    )
    storage.publish(spark.range(3).toDF("n"), lake.gold("t"))
    names = storage.register_catalog(spark, lake, prefix="cat_")
    assert set(names) == {"cat_bronze.sales", "cat_gold.t"}
    assert spark.sql("SELECT count(*) FROM cat_gold.t").first()[0] == 3
    assert spark.sql("SELECT count(*) FROM cat_bronze.sales").first()[0] == 1
    storage.publish(spark.range(7).toDF("n"), lake.gold("t"))
    storage.register_catalog(spark, lake, prefix="cat_")
    assert spark.sql("SELECT count(*) FROM cat_gold.t").first()[0] == 7
