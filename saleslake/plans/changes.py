"""What later load days changed: the versions of each sale, and each month's figures as they were reported."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from saleslake import storage
from saleslake.functions.dates import month_key
from saleslake.operators.cleaning import dedup_keep_first
from saleslake.operators.geo import repair_coordinates
from saleslake.plans.silver import load_identities, prepare_sales, record_load, recorded_loads, sale_part
from saleslake.schema import SALE_KEY, SILVER_BASIC_COLUMNS, SILVER_SCHEMA

#: The columns of a sale as its versions hold them, and those whose change starts a new version.
SALE_COLUMNS = [c for c in SILVER_BASIC_COLUMNS if c not in ("bronze_id", "processed_at")]
DETAILS = [c for c in SALE_COLUMNS if c not in SALE_KEY]

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("bronze_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        *(SILVER_SCHEMA[c] for c in SALE_COLUMNS),
    ]
)


def number_versions(rows: DataFrame) -> DataFrame:
    """The versions in rows that say what a sale was from ``valid_from`` on.

    A row that repeats the details of the row before it starts no version.  So
    stored versions and later days' rows can be numbered together.
    """
    in_order = Window.partitionBy(*SALE_KEY).orderBy("valid_from", "bronze_id")
    before = F.lag(F.struct(*DETAILS)).over(in_order)
    repeats = reduce(lambda a, b: a & b, (F.col("_before")[c].eqNullSafe(F.col(c)) for c in DETAILS))
    started = rows.withColumn("_before", before).where(F.col("_before").isNull() | ~repeats).drop("_before")
    numbered = started.withColumns({"version": F.row_number().over(in_order), "valid_to": F.lead("valid_from").over(in_order)})
    return numbered.select(*VERSION_SCHEMA.names)


def sale_change_history(spark: SparkSession, bronze: DataFrame, lake: storage.Lake) -> DataFrame:
    """Keep every version of each sale in the table ``silver/sale_versions``, and return it.

    A load day counts with one row per sale: the one that merging the day into
    silver would store.  ``valid_to`` is the day on which the next version
    began, NULL for the current one, so the versions valid on a day are what
    silver held after that day's merge.  Rows with malformed dates go to
    quarantine.

    Days are worked in once, and only the parts of the table that their sales
    fall in are rewritten.  A day that lands after a newer one, or again, may
    change what followed it: then all days in bronze are worked in anew, while
    versions from days that bronze no longer holds stay.
    """
    table, log, quarantine = lake.path("silver", "sale_versions"), lake.state("version_days"), lake.quarantine("version_dates")
    loads, done = load_identities(bronze), recorded_loads(spark, log)
    pending = sorted(d for d in loads if done.get(d) != loads[d])
    if not pending:
        return storage.read_parts(spark, table, VERSION_SCHEMA)
    anew = bool(done) and pending[0] <= max(done)
    if anew:
        pending = sorted(loads)
    of_days = lambda column: F.col(column).isin([dt.date.fromisoformat(d) for d in pending])

    with storage.stored_for_now(repair_coordinates(prepare_sales(bronze.where(of_days("partition_date"))))) as typed:
        bad = typed.where(~F.col("date_ok")).select("id", "partition_date", "date_text")
        bad_days = {str(r["partition_date"]) for r in bad.select("partition_date").distinct().collect()}
        if bad_days:
            storage.replace_partitions(bad, quarantine, "partition_date")
        storage.clear_partitions(bad, quarantine, "partition_date", [d for d in pending if d not in bad_days])

        good = typed.where("date_ok")
        parts = {r["part"] for r in good.select(sale_part().alias("part")).distinct().collect()}
        if anew:
            parts |= set(storage.current_parts(spark, table))
        daily = dedup_keep_first(good, ["partition_date", *SALE_KEY], ("id",))
        daily = daily.select(F.col("id").alias("bronze_id"), F.col("partition_date").alias("valid_from"), *SALE_COLUMNS)
        stored = storage.read_parts(spark, table, VERSION_SCHEMA, sorted(parts)).select(*daily.columns).where(~of_days("valid_from"))
        versions = number_versions(stored.unionByName(daily)).withColumn("part", sale_part())
        storage.replace_parts(versions.hint("rebalance", "part"), table, sorted(parts))
    for d in pending:
        record_load(spark, log, d, loads[d])
    return storage.read_parts(spark, table, VERSION_SCHEMA)


def monthly_sales_as_reported(typed: DataFrame) -> DataFrame:
    """Each purchase month's revenue and orders as every load day would have reported them, and what the day added.

    A sale counts from the first load day that holds it.  A month has a row for
    each load day from its first sale on, also for days that added nothing.
    The figures per month and day are few, whatever the number of sales.
    """
    kept = dedup_keep_first(typed.where("date_ok"), SALE_KEY, ("partition_date", "id"))
    added = storage.materialize(
        kept.groupBy(month_key(F.col("purchase_date")).alias("year_month"), F.col("partition_date").alias("load_day")).agg(
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("added_sales"), F.count(F.lit(1)).alias("added_orders")
        )
    )
    days = typed.select(F.collect_set("partition_date")).scalar()
    months = added.groupBy("year_month").agg(F.min("load_day").alias("since")).withColumn("days", days)
    reports = months.select("year_month", F.explode(F.filter("days", lambda day: day >= F.col("since"))).alias("load_day"))
    so_far = Window.partitionBy("year_month").orderBy("load_day")
    return (
        reports.join(added, ["year_month", "load_day"], "left")
        .fillna({"added_sales": 0.0, "added_orders": 0})
        .select(
            "load_day",
            "year_month",
            F.sum("added_sales").over(so_far).alias("total_sales"),
            F.sum("added_orders").over(so_far).alias("orders"),
            "added_sales",
            "added_orders",
        )
    )
