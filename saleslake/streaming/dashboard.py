"""Keeping the KPI dashboard current as silver sales stream in.

Spark's state store holds one group for each purchase date, with its sums and
counts, and one for each state, product, category and seller seen so far.  A
batch reports only the groups that it changed.  Dates replace their earlier
figures in a small table, and groups that are new raise the distinct counts, so
these stay exact without reading earlier sales again.  The growth periods are
taken from the table of dates, so they move with the latest sale.

Each batch writes the table of dates and the counts anew, under its own number
and from those of the batch before it: a replayed batch gives the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from saleslake import storage
from saleslake.operators.measures import total
from saleslake.operators.periods import cutoff_date, with_growth
from saleslake.plans.gold import kpi_dashboard
from saleslake.schema import SILVER_SCHEMA

#: Columns whose distinct values are counted, by the dashboard's name for the count.
COUNTED = {"n_states": "state", "n_products": "product", "n_categories": "category", "n_sellers": "seller"}
AVERAGED = {"avg_ticket": "price", "avg_rating": "rating", "avg_freight": "freight"}
MEASURED = list(AVERAGED.values())


def changed_groups(silver: DataFrame) -> DataFrame:
    """Running figures of each purchase date (``kind`` date) and each counted value; ``is_new`` marks groups first seen in this batch."""
    empty = [F.lit(None).cast("double").alias(c) for c in MEASURED]
    groups = [F.struct(F.lit("date").alias("kind"), F.lit(None).cast("string").alias("value"), F.col("purchase_date").alias("day"), *MEASURED)]
    groups += [F.struct(F.lit(n).alias("kind"), F.col(c).alias("value"), F.lit(None).cast("date").alias("day"), *empty) for n, c in COUNTED.items()]
    rows = silver.select(F.explode(F.array(*groups)).alias("one")).select("one.*").where("kind = 'date' OR value IS NOT NULL")
    now = F.current_timestamp()  # the same value in all of a batch, also when it is replayed
    figures = rows.withColumn("arrived", now).groupBy("kind", "value", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        *(F.sum(c).alias(c) for c in MEASURED),
        *(F.count(c).alias(f"n_{c}") for c in MEASURED),
        F.min("arrived").alias("since"),
    )
    return figures.withColumn("is_new", F.col("since") == now).drop("since")


def dashboard(dates: DataFrame, counts: DataFrame, days: int = 30) -> DataFrame:
    """The dashboard row from the figures of each date and the distinct counts."""
    cutoff, day = cutoff_date(dates, days, "day"), F.col("day")
    period = lambda inside, c: F.coalesce(F.sum(F.when(inside, F.col(c))), F.lit(0))
    row = dates.agg(
        total("price").alias("total_sales"),
        F.sum("orders").alias("total_orders"),
        *(F.try_divide(F.sum(c), F.sum(f"n_{c}")).alias(name) for name, c in AVERAGED.items()),
        F.min("day").alias("period_start"),
        F.max("day").alias("period_end"),
        *(period(inside, c).alias(f"{when}_{name}") for when, inside in (("recent", day >= cutoff), ("prior", day < cutoff)) for name, c in (("sales", "price"), ("orders", "orders"))),
    )
    known = [F.coalesce(counts.where(F.col("kind") == name).select("n").scalar(), F.lit(0)).cast("long").alias(name) for name in COUNTED]
    row = with_growth(row, "sales_growth_30d", "orders_growth_30d").select("*", *known, F.localtimestamp().alias("updated_at"))
    return row.select(*kpi_dashboard(dates.sparkSession.createDataFrame([], SILVER_SCHEMA)).columns)


def _update(batch: DataFrame, epoch: int, lake: storage.Lake) -> None:
    spark, changed = batch.sparkSession, batch.persist()
    at = lambda name, number: f"{lake.state(f'stream_kpi_{name}')}/{number}"
    dates = changed.where("kind = 'date'").drop("kind", "value", "is_new")
    counts = changed.where("kind <> 'date' AND is_new").groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    if epoch:
        same_day = F.col("day").eqNullSafe(F.col("_day"))
        earlier = spark.read.parquet(at("dates", epoch - 1)).join(dates.select(F.col("day").alias("_day")), same_day, "left_anti")
        dates = dates.unionByName(earlier)
        counts = counts.unionAll(spark.read.parquet(at("counts", epoch - 1))).groupBy("kind").agg(F.sum("n").alias("n"))
    # One small file each. A coalesce would update the state of all groups in a single task.
    dates.repartition(1).write.mode("overwrite").parquet(at("dates", epoch))
    counts.repartition(1).write.mode("overwrite").parquet(at("counts", epoch))
    changed.unpersist()
    storage.publish(dashboard(spark.read.parquet(at("dates", epoch)), spark.read.parquet(at("counts", epoch))), lake.gold("kpi_dashboard_stream"))


def stream_kpi_dashboard(spark: SparkSession, source: str, lake: storage.Lake, files_per_batch: int | None = None) -> DataFrame:
    """Stream the silver sales under ``source`` into the KPI dashboard; returns its row, or none before the first sale.

    Progress is saved, so after a restart every sale still counts exactly
    once.  Neither the order of the files nor the size of a batch matters.
    """
    reader = spark.readStream.schema(SILVER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        changed_groups(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, epoch: _update(batch, epoch, lake))
        .option("checkpointLocation", lake.state("stream_kpi_dashboard"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema: T.StructType = kpi_dashboard(spark.createDataFrame([], SILVER_SCHEMA)).schema
    return storage.read_snapshot(spark, lake.gold("kpi_dashboard_stream"), schema).where("total_orders > 0")
