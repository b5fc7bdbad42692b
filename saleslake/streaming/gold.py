"""Keeping the sales marts current as silver sales stream in.

Spark's state store holds the sums and counts of every category, state, month
and product, so a batch adds its own sales and earlier ones are never read
again.  A batch hands on only the groups that its sales fall in; these replace
their rows in the four marts, which are published together as one new version.

The best-selling products come from those listed before and the batch's own:
while no listed product loses revenue, no other can overtake one.  Each batch
also adds its products' figures to a table of changes.  Only when refunds lower
a listed product's revenue is the list taken from that table anew.  A replayed
batch publishes the same figures again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from saleslake import storage
from saleslake.operators.measures import top_k
from saleslake.plans import gold
from saleslake.schema import SILVER_SCHEMA

GROUP_KEYS = {"mart_category": "category", "mart_state": "state", "mart_monthly": "year_month"}
TOP = "mart_top_products"
FIGURES = ["total_sales", "sales_count", "avg_rating"]
MARTS_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("sales_count", T.LongType()),
        T.StructField("avg_rating", T.DoubleType()),
    ]
)


def _rows(table: DataFrame, mart: str, key: str) -> DataFrame:
    return table.select(F.lit(mart).alias("mart"), F.col(key).alias("group_key"), *FIGURES)


def _best_products(listed: DataFrame, changed: DataFrame, changes: str) -> DataFrame:
    """The best-selling products, from those ``listed`` before and those a batch ``changed``."""
    news = changed.select("group_key", F.col("total_sales").alias("_now"))
    lost = news.join(F.broadcast(listed), "group_key").where(F.col("_now") < F.col("total_sales"))
    if lost.isEmpty():
        candidates = listed.join(changed, "group_key", "left_anti").unionByName(changed)
    else:
        latest = F.max_by(F.struct(*FIGURES), "epoch").alias("latest")
        every = listed.sparkSession.read.parquet(changes).groupBy("group_key").agg(latest)
        candidates = every.select(F.lit(TOP).alias("mart"), "group_key", "latest.*")
    return top_k(candidates, "total_sales", "group_key", gold.TOP_PRODUCTS)


def _update_marts(groups: DataFrame, epoch: int, table: str, changes: str) -> None:
    """Publish the marts with the figures of the changed ``groups``."""
    shared = groups.persist()
    built = gold.build_gold(groups, [*GROUP_KEYS, "products"], shared=shared)
    products = _rows(built["products"], TOP, "product")
    products.drop("mart").withColumn("epoch", F.lit(epoch)).write.mode("append").partitionBy("epoch").parquet(changes)
    published = storage.read_snapshot(groups.sparkSession, table, MARTS_SCHEMA)
    changed = reduce(DataFrame.unionAll, (_rows(built[name], name, key) for name, key in GROUP_KEYS.items()))
    kept = published.where(F.col("mart") != TOP).join(changed, ["mart", "group_key"], "left_anti")
    best = _best_products(published.where(F.col("mart") == TOP), products, changes)
    storage.publish(kept.unionByName(changed).unionByName(best), table)
    shared.unpersist()


def stream_gold_marts(spark: SparkSession, source: str, lake: storage.Lake, files_per_batch: int | None = None) -> DataFrame:
    """Stream the silver sales under ``source`` into the four sales marts; returns one row per mart and group.

    Progress is saved, so after a restart every sale still counts exactly
    once.  Neither the order of the files nor the size of a batch matters.
    """
    table, changes = lake.gold("sales_marts_stream"), lake.state("product_changes")
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        gold.gold_aggregates_plan(reader.parquet(source), ["category", "state", "month", "product"])
        .writeStream.outputMode("update")
        .foreachBatch(lambda groups, epoch: _update_marts(groups, epoch, table, changes))
        .option("checkpointLocation", lake.state("stream_gold_marts"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return storage.read_snapshot(spark, table, MARTS_SCHEMA)
