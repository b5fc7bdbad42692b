"""Tables in parts: a merge rewrites only the parts it touches."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from saleslake import storage
from saleslake.plans.silver import upsert_silver_by_day


def load(spark, days):
    """Bronze rows of {load day: [(id, product, purchase date)]}, made up for the test."""
    rows = [
        (i, json.dumps({"Produto": p, "Data da Compra": date}), dt.datetime(2024, 6, day), dt.date(2024, 6, day))
        for day, sales in days.items()
        for i, p, date in sales
    ]
    return spark.createDataFrame(rows, "id long, data string, ingestion_time timestamp_ntz, partition_date date")


def test_a_merge_leaves_other_parts_alone(spark):
    lake = storage.Lake.fresh(spark, "parts")
    table = lake.path("silver", "sales_upserted")
    first = {1: [(i, f"p{i}", f"{1 + i % 28}/{1 + i % 5}/2024") for i in range(200)]}
    assert upsert_silver_by_day(spark, load(spark, first), lake).count() == 200
    before = storage.current_parts(spark, table)
    merged = upsert_silver_by_day(spark, load(spark, first | {2: [(900, "P3", "4/4/2024"), (901, "new", "1/7/2023")]}), lake)
    assert {r["bronze_id"] for r in merged.collect()} == set(range(200)) - {3} | {900, 901}
    after = storage.current_parts(spark, table)
    changed = {p for p in after if after[p] != before.get(p)}
    assert sorted(p[:7] for p in changed) == ["2023-07", "2024-04"] and set(before) < set(after)


def test_readers_see_a_replacement_only_when_it_is_complete(spark, tmp_path, monkeypatch):
    table, schema = str(tmp_path / "t"), spark.range(0).schema
    rows = lambda ids, part: spark.createDataFrame([(i, part) for i in ids], "id long, part string")
    seen = lambda: sorted(r["id"] for r in storage.read_parts(spark, table, schema).collect())
    storage.replace_parts(rows([1, 2], "a").unionAll(rows([3], "b")), table, ["a", "b"])
    assert seen() == [1, 2, 3]

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(storage, "commit_versions", stopped)
        with pytest.raises(RuntimeError):
            storage.replace_parts(rows([4], "a"), table, ["a"])
    assert seen() == [1, 2, 3]
    storage.replace_parts(rows([4], "a").where(F.col("id") > 4), table, ["a"])
    assert seen() == [3] and list(storage.current_parts(spark, table)) == ["b"]


def test_a_large_part_is_merged_by_several_tasks(spark):
    lake = storage.Lake.fresh(spark, "large-part")
    month = {1: [(i, f"p{i}", f"{1 + i % 28}/5/2024") for i in range(4000)]}
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    size = spark.conf.get(name)
    spark.conf.set(name, "8k")
    try:
        assert upsert_silver_by_day(spark, load(spark, month), lake).count() == 4000
    finally:
        spark.conf.set(name, size)
    table = lake.path("silver", "sales_upserted")
    for part, version in storage.current_parts(spark, table).items():
        files = [n for n in storage.list_names(spark, f"{table}/_v/{version}/part={part}") if n.startswith("part-")]
        assert len(files) > 1
