"""Keeping silver current as bronze documents stream in.

Each row is typed and enriched like in the daily build; rows with a malformed
date go to quarantine.  Of all rows with one sale key, that with the smallest
(partition_date, id) belongs in silver.  Spark's state store keeps this first
row of each key, so a micro-batch touches only the keys it holds and never
reads what was emitted before.

Bronze that arrives in load-day order is emitted once and for good.  When files
arrive out of order, an earlier row may turn up for a key that has one already;
it is then emitted as a replacement, which readers put in the other's place.
So silver depends neither on file times nor on how the stream is cut.

Every batch writes its own ``epoch=<n>`` folder with overwrite, so a replayed
batch rewrites the same rows: nothing is emitted twice or lost across a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from saleslake import storage
from saleslake.operators.geo import enrich_geography
from saleslake.plans.silver import prepare_sales
from saleslake.schema import BRONZE_SCHEMA, SALE_KEY, SILVER_GEO_COLUMNS, SILVER_SCHEMA

STREAM_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("load_day", T.DateType()), T.StructField("replaces", T.BooleanType())])


def first_rows(bronze: DataFrame) -> DataFrame:
    """The first row of each sale key that a micro-batch of ``bronze`` changed, and all rows with malformed dates.

    ``replaces`` marks a row whose key had another first row before.  A row
    with a malformed date is a group of its own, by its id in ``bad_id``.
    """
    typed = prepare_sales(bronze).withColumns({"bad_id": F.when(~F.col("date_ok"), F.col("id")), "arrived": F.current_timestamp()})
    keys = [*SALE_KEY, "bad_id"]
    row = F.struct("partition_date", "id", *[c for c in typed.columns if c not in (*keys, "partition_date", "id")])
    firsts = typed.groupBy(*keys).agg(F.min(row).alias("first"), F.min("arrived").alias("since"))
    now = F.current_timestamp()  # the same value in all of a batch, also when it is replayed
    return firsts.where(F.col("first.arrived") == now).select(*keys, "first.*", (F.col("since") != now).alias("replaces"))


def _write_batch(batch: DataFrame, epoch: int, lake: storage.Lake, out: str) -> None:
    changed = batch.persist()
    changed.where("bad_id IS NOT NULL").select("id", "partition_date", "date_text").write.mode("overwrite").parquet(
        f"{lake.quarantine('stream_silver_dates')}/epoch={epoch}"
    )
    rows = changed.where("bad_id IS NULL").withColumns(
        {"bronze_id": F.col("id"), "processed_at": F.col("arrived").cast("timestamp_ntz"), "load_day": F.col("partition_date")}
    )
    enrich_geography(rows).select(*STREAM_SCHEMA.names).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
    changed.unpersist()


def current_rows(emitted: DataFrame) -> DataFrame:
    """Silver from all emitted rows: where a key's row was replaced, only its first row by (load day, id) stays.

    Only replaced keys are looked up; without any, the emitted rows are silver as they are.
    """
    own = emitted.where("replaces").groupBy(*[F.col(k).alias(f"_{k}") for k in SALE_KEY])
    replaced = own.agg(F.min(F.struct("load_day", "bronze_id")).alias("_first"))
    same_key = [emitted[k].eqNullSafe(replaced[f"_{k}"]) for k in SALE_KEY]
    stays = F.col("_first").isNull() | (F.col("bronze_id") == F.col("_first.bronze_id"))
    return emitted.join(replaced, same_key, "left").where(stays).select(*SILVER_GEO_COLUMNS)


def stream_silver_history(
    spark: SparkSession,
    source: str,
    lake: storage.Lake,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream bronze documents under ``source`` into silver; returns silver over everything streamed so far.

    One batch takes all files that are waiting unless ``files_per_batch`` limits it.
    """
    storage.checkpoint_dir(spark)
    out = lake.path("silver", "sales_stream")
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        first_rows(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: _write_batch(df, epoch, lake, out))
        .option("checkpointLocation", lake.state("stream_silver_history"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not storage.path_exists(spark, out):
        return spark.createDataFrame([], SILVER_SCHEMA).select(*SILVER_GEO_COLUMNS)
    return current_rows(spark.read.schema(STREAM_SCHEMA).parquet(out))
