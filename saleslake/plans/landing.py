"""Landing one run's API responses as the bronze partition of the run date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from saleslake import storage
from saleslake.plans.gold import DEFAULT_RUN_TS, ts_literal
from saleslake.schema import BRONZE_SCHEMA
from saleslake.operators.measures import running_before
from saleslake.operators.partitioning import broadcast_if_small
from saleslake.sources.payloads import landed_payloads, rejected_payloads, with_validity

DEFAULT_LAND_DATE = "2024-07-01"


#: Order in which the documents of a run's responses get their ids; the last column tells responses apart.
BY_ARRIVAL = ("fetched_at", "payload_id")


def numbered_documents(
    payloads: DataFrame, first_id: int, checked: DataFrame | None = None, order: Sequence[str] = BY_ARRIVAL
) -> DataFrame:
    """Documents of the landing responses: ``id, data``.

    Each element of a landed array is one document, object or not, as compact
    JSON text.  Ids start at ``first_id`` and rise without gaps with the
    response's place in ``order`` and the position in the array; no document
    is sorted or shuffled for them.
    """
    landed = landed_payloads(payloads, checked)
    offsets = storage.materialize(running_before(landed, order, F.size("items")).select("payload_id", "before"))
    placed = landed.join(broadcast_if_small(offsets, offsets.count()), "payload_id")
    items = placed.select("before", F.posexplode("items").alias("pos", "item"))
    return items.select((F.col("before") + F.col("pos") + F.lit(first_id)).alias("id"), F.to_json("item").alias("data"))


def land_bronze_partition(
    spark: SparkSession,
    payloads: DataFrame,
    lake: storage.Lake,
    run_date: str | dt.date = DEFAULT_LAND_DATE,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    order: Sequence[str] = BY_ARRIVAL,
) -> DataFrame:
    """Validate a run's responses and replace bronze partition ``run_date`` with their documents.

    Invalid responses go to the payload quarantine with their payload_id and
    url.  Per url only the valid response fetched last lands.  The partition
    is replaced in one write; every other day is untouched, and new ids start
    above every id kept in other days.  A run without any valid response
    fails before writing.  Returns the rows of partition ``run_date``.
    """
    storage.create_layers(spark, lake)
    day = F.lit(str(run_date)).cast("date")
    checked = with_validity(payloads).persist()

    rejected = rejected_payloads(payloads, checked).withColumn("partition_date", day)
    storage.replace_partitions(rejected, lake.quarantine("payloads"), "partition_date")
    if rejected.isEmpty():
        storage.clear_partitions(rejected, lake.quarantine("payloads"), "partition_date", [str(run_date)])

    first_id = next_bronze_id(spark, lake, run_date)

    try:
        if checked.where("valid").isEmpty():
            raise ValueError(f"no valid API response to land for {run_date}")
        rows = numbered_documents(payloads, first_id, checked, order).select(
            "id", "data", ts_literal(run_ts).alias("ingestion_time"), day.alias("partition_date")
        )
        storage.replace_partitions(rows, lake.bronze, "partition_date")
    finally:
        checked.unpersist()
    landed = storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA).where(F.col("partition_date") == day)
    record_load_stats(landed, lake)
    return landed


def record_load_stats(day_rows: DataFrame, lake: storage.Lake) -> None:
    """Record rows, largest id and load time of the landed day(s) in ``bronze_loads``."""
    stats = day_rows.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id"), F.max("ingestion_time").alias("ingestion_time")
    )
    storage.replace_partitions(stats, lake.audit("bronze_loads"), "partition_date")


def next_bronze_id(spark: SparkSession, lake: storage.Lake, run_date: str | dt.date) -> int:
    """One more than the largest id of every bronze day other than ``run_date``.

    Each landing records its day's largest id, so this reads one small row
    per day; only days without such a record (loaded by other means) are
    scanned, and then only their id column.
    """
    day = dt.date.fromisoformat(str(run_date))
    days = {n.split("=", 1)[1] for n in storage.list_names(spark, lake.bronze) if n.startswith("partition_date=")}
    days.discard(str(day))
    stats_path = lake.audit("bronze_loads")
    known: dict[str, int] = {}
    if storage.path_exists(spark, stats_path):
        for r in storage.read_partitioned(spark, stats_path).select("partition_date", "max_id").collect():
            known[str(r["partition_date"])] = r["max_id"]
    top = max((known[d] for d in days if d in known and known[d] is not None), default=0)
    missing = sorted(d for d in days if d not in known)
    if missing:
        bronze = storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA)
        scanned = bronze.where(F.col("partition_date").isin([F.lit(d).cast("date") for d in missing])).agg(F.max("id")).first()[0]
        top = max(top, scanned or 0)
    return top + 1
