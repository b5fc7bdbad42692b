"""Shapes of the physical plans that matter at scale."""

import os

import pytest

from saleslake import jobs, storage
from saleslake.plans import gold
from saleslake.plans.silver import bronze_day, prepare_sales, silver_of_day
from saleslake.schema import BRONZE_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lake_bronze(spark, data_dir):
    lake = storage.Lake.fresh(spark, "plans")
    bronze = jobs.read_input(spark, os.path.join(data_dir, "sf0.01"), "bronze_sales")
    bronze.select([bronze[f.name].cast(f.dataType) for f in BRONZE_SCHEMA.fields]).write.partitionBy(
        "partition_date"
    ).parquet(lake.bronze)
    return storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA)


def test_silver_day_plan(lake_bronze):
    plan = plan_of(silver_of_day(prepare_sales(bronze_day(lake_bronze, "2024-06-30")), "2024-07-01 06:00:00"))
    assert "PartitionFilters: [isnotnull(partition_date" in plan and "2024-06-30" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", list(gold.GOLD_TABLES))
def test_gold_plans_stay_in_the_jvm(spark, data_dir, name):
    silver = jobs.read_input(spark, os.path.join(data_dir, "sf0.01"), "silver_sales")
    plan = plan_of(gold.GOLD_TABLES[name](silver))
    for python_node in ("BatchEvalPython", "ArrowEvalPython"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_silver_scan_prunes_columns(spark, data_dir):
    silver = jobs.read_input(spark, os.path.join(data_dir, "sf0.01"), "silver_sales")
    plan = plan_of(gold.mart_category(silver))
    assert "ReadSchema: struct<category:string,price:double,rating:double>" in plan
    assert "PartialAggregate" in plan or "HashAggregate(keys=[category" in plan


def test_shared_gold_pass_scans_silver_once(spark, data_dir):
    silver = jobs.read_input(spark, os.path.join(data_dir, "sf0.01"), "silver_sales")
    text = plan_of(gold.gold_aggregates_plan(silver))
    assert text.count("FileScan parquet") == 1
    assert "Expand" in text and text.count("Exchange hashpartitioning") == 1


def test_small_upsert_merge_does_not_shuffle_stored_rows(spark, data_dir):
    from pyspark.sql import functions as F

    from saleslake.operators.cleaning import merge_newest

    silver = jobs.read_input(spark, os.path.join(data_dir, "sf0.01"), "silver_sales").withColumn(
        "load_day", F.col("purchase_date")
    )
    incoming = silver.where("purchase_date >= '2024-06-01'").persist()
    text = plan_of(merge_newest(silver, incoming))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    incoming.unpersist()
