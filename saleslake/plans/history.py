"""Gold tables as each load day's run would have published them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from saleslake import storage
from saleslake.plans.gold import DEFAULT_RUN_TS, GOLD_TABLES, build_gold
from saleslake.plans.silver import backfill_silver_by_day, load_identities, record_load, recorded_loads
from saleslake.schema import SILVER_SCHEMA


def gold_by_day(lake: storage.Lake, name: str) -> str:
    """Where the kept versions of a gold table lie, partitioned by ``run_date``."""
    return lake.path("gold_by_day", name)


def backfill_gold_by_day(
    spark: SparkSession,
    bronze: DataFrame,
    lake: storage.Lake,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    days_per_job: int = 31,
) -> tuple[DataFrame, DataFrame]:
    """Build the eight gold tables from every load day's own silver; returns (dashboards, failed days).

    A daily run replaces the tables of the day before.  Here all of them are
    kept, with the load day as ``run_date`` in front.  The days of a chunk
    share each pass: cutoffs, ranks, shares and tiers hold within a day.  A day
    with a malformed purchase date has no rows and is listed as failed.  A
    restart skips finished days, but does a day again that has been landed
    anew since; other days stay as they are.
    """
    silver, failed = backfill_silver_by_day(spark, bronze, lake, run_ts, days_per_job)
    log = lake.state("backfill_gold_days")
    loads, done = load_identities(bronze), recorded_loads(spark, log)
    pending = sorted(d for d in loads if done.get(d) != loads[d])
    for i in range(0, len(pending), days_per_job):
        chunk = pending[i : i + days_per_job]
        days = silver.where(F.col("run_date").isin([F.lit(d).cast("date") for d in chunk]))
        filled = {str(r["run_date"]) for r in days.select("run_date").distinct().collect()}
        for name, table in build_gold(days, list(GOLD_TABLES), run_ts, by=("run_date",)).items():
            storage.replace_partitions(table, gold_by_day(lake, name), "run_date")
            storage.clear_partitions(table, gold_by_day(lake, name), "run_date", [d for d in chunk if d not in filled])
        for d in chunk:
            record_load(spark, log, d, loads[d])
    return read_gold_by_day(spark, lake, "kpi_dashboard"), failed


def read_gold_by_day(spark: SparkSession, lake: storage.Lake, name: str) -> DataFrame:
    """All kept days of a gold table, ``run_date`` first."""
    schema = GOLD_TABLES[name](spark.createDataFrame([], SILVER_SCHEMA)).schema
    kept = storage.read_partitioned(spark, gold_by_day(lake, name), schema.add("run_date", "date"))
    return kept.select("run_date", *[c for c in kept.columns if c != "run_date"])
