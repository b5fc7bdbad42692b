"""Continuous landing of API responses into bronze with Structured Streaming.

Each micro-batch validates its responses, quarantines the invalid ones and
lands the documents of valid ones in the bronze partition of their fetch
date.  A later valid response for the same url and fetch date (in payload_id
order) replaces the rows of the earlier one.  Bronze ids are
``number * 2^31 + position``: unique across the stream, and they tell which
response a row came from, so a replacement drops exactly those rows.  The
number of a response is its payload_id.  Only where that leaves no room for the
position, the response gets the next free negative number, kept in the index.

Progress lives in the stream's checkpoint.  A batch that replaces nothing
appends its rows, so the usual batch costs only its own size.  A batch that
replaces an earlier response, or one being replayed after a crash (its rows
are already in bronze), rewrites the affected day partitions from an index of
the landed response per url and day, which is idempotent: no response lands
twice or goes missing.  The index is partitioned by day too, so a batch reads
and rewrites only the days it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from saleslake import storage
from saleslake.operators.measures import running_before
from saleslake.plans.gold import ts_literal
from saleslake.schema import BRONZE_SCHEMA, PAYLOAD_SCHEMA
from saleslake.sources.payloads import with_validity

POSITION_BITS = 31
MAX_NUMBER = (1 << (63 - POSITION_BITS)) - 1
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("number", T.LongType()),
    ]
)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The landed response of each url and day; an index written without numbers has payload_ids that serve as such."""
    if not storage.list_names(spark, path):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(path).withColumn("number", F.coalesce("number", "payload_id"))


def with_all_numbers(index: DataFrame, stored: DataFrame) -> DataFrame:
    """``index`` with a number for each response that has none, below all numbers of the ``stored`` index."""
    new = index.where("number IS NULL").select("payload_id").distinct()
    if new.isEmpty():
        return index
    lowest = min(stored.agg(F.min("number")).first()[0] or 0, 0)
    given = running_before(new, ("payload_id",), F.lit(1)).select("payload_id", (F.lit(lowest - 1) - F.col("before")).alias("_given"))
    return index.join(given, "payload_id", "left").withColumn("number", F.coalesce("number", "_given")).select(*index.columns).checkpoint()


def _land_batch(batch: DataFrame, epoch: int, lake: storage.Lake, bronze_path: str) -> None:
    spark = batch.sparkSession
    stamp = ts_literal(dt.datetime.now().replace(tzinfo=None))
    checked = with_validity(batch).withColumn("partition_date", F.to_date("fetched_at")).checkpoint()

    checked.where(~F.col("valid")).select("payload_id", "url", "status", "fetched_at").write.mode(
        "overwrite"
    ).parquet(f"{lake.quarantine('stream_payloads')}/epoch={epoch}")

    winners = (
        checked.where("valid")
        .groupBy("url", "partition_date")
        .agg(F.max("payload_id").alias("payload_id"))
    )
    if winners.isEmpty():
        return
    days = [r[0] for r in winners.select("partition_date").distinct().collect()]
    in_days = F.col("partition_date").isin(days)
    # The index of landed responses is partitioned by fetch day: a batch reads
    # and replaces only the days it touches.
    index_path = lake.state("stream_landing_index")
    stored_index = read_index(spark, index_path)
    old_index = stored_index.where(in_days)
    own_number = F.when(F.col("payload_id").between(0, MAX_NUMBER), F.col("payload_id"))
    index = (
        old_index.unionByName(winners.withColumn("number", own_number))
        .groupBy("url", "partition_date")
        .agg(F.max(F.struct("payload_id", "number")).alias("last"))  # a number given earlier is larger than none
        .select("url", "partition_date", "last.*")
        .checkpoint()
    )
    index = with_all_numbers(index, stored_index)
    numbers = index.select("payload_id", "number").distinct()
    batch_numbers = numbers.join(winners.select("payload_id"), "payload_id", "left_semi").select("number")
    fresh = checked.join(numbers, "payload_id").select(F.posexplode("items").alias("pos", "item"), "number", "partition_date")
    new_rows = fresh.select(
        (F.col("number") * F.lit(1 << POSITION_BITS) + F.col("pos") + 1).alias("id"),
        F.to_json("item").alias("data"),
        stamp.alias("ingestion_time"),
        "partition_date",
    )
    stored = storage.read_partitioned(spark, bronze_path, BRONZE_SCHEMA).where(in_days)
    source = F.shiftright(F.col("id"), POSITION_BITS)

    # Responses landed earlier that a newer one in this batch replaces.
    earlier = old_index.select("url", "partition_date", F.col("payload_id").alias("landed_id"))
    superseded = earlier.join(index, ["url", "partition_date"]).where(F.col("landed_id") != F.col("payload_id"))
    # Rows of this batch already in bronze mean the batch is being replayed.
    replayed = stored.select(source.alias("number")).join(batch_numbers, "number", "left_semi")
    if superseded.isEmpty() and replayed.isEmpty():
        new_rows.write.mode("append").partitionBy("partition_date").parquet(bronze_path)
    else:
        kept = (
            stored.withColumn("_src", source)
            .join(numbers.select(F.col("number").alias("_src")), "_src", "left_semi")
            .join(batch_numbers.select(F.col("number").alias("_src")), "_src", "left_anti")
            .drop("_src")
        )
        storage.replace_partitions(kept.unionByName(new_rows).checkpoint(), bronze_path, "partition_date")
    storage.replace_partitions(index, index_path, "partition_date")


def stream_land_payloads(
    spark: SparkSession,
    source: str,
    lake: storage.Lake,
    bronze_path: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Land every response that has arrived under ``source`` and return the bronze rows landed.

    Runs the stream with an available-now trigger; calling it again resumes
    from the saved progress and processes only new files.
    """
    storage.checkpoint_dir(spark)
    target = bronze_path or lake.bronze
    stream = (
        spark.readStream.schema(PAYLOAD_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: _land_batch(df, epoch, lake, target))
        .option("checkpointLocation", lake.state("stream_land_payloads"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return storage.read_partitioned(spark, target, BRONZE_SCHEMA)
