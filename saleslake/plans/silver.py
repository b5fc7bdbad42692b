"""Silver builds: bronze documents to typed, deduplicated, geo-enriched sales.

One plan serves all variants: flatten and type the documents (row-local,
one stage), deduplicate on the sale key (one shuffle, with a map-side group
limit), then add geography (row-local again, a literal-map lookup instead of
a join).  The variants differ only in which bronze rows go in, how malformed
dates are handled, and how the result replaces what is stored.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from saleslake import storage
from saleslake.operators.cleaning import assert_dates_ok, dedup_keep_first, merge_newest, type_sales
from saleslake.operators.geo import enrich_geography
from saleslake.plans.gold import DEFAULT_RUN_TS, ts_literal
from saleslake.schema import SALE_KEY, SILVER_BASIC_COLUMNS, SILVER_GEO_COLUMNS, SILVER_SCHEMA
from saleslake.sources.documents import field_value, flatten_documents, further_paths

DEFAULT_SILVER_DATE = "2024-06-30"


def prepare_sales(bronze: DataFrame, further: bool = False) -> DataFrame:
    """Flatten and type bronze documents: cleaned texts, doubles, the date and its check.

    Keeps ``id`` and ``partition_date``, and adds ``date_text`` and ``date_ok``;
    with ``further`` also what the documents hold beyond the known fields.
    """
    return type_sales(flatten_documents(bronze, further=further))


def to_silver(typed: DataFrame, run_ts: str | dt.datetime, geo: bool = True, more: Sequence[Column] = ()) -> DataFrame:
    """Final silver columns from typed rows: lineage, then geography when ``geo``, then any ``more``."""
    rows = typed.withColumns({"bronze_id": F.col("id"), "processed_at": ts_literal(run_ts)})
    if geo:
        return enrich_geography(rows).select(*SILVER_GEO_COLUMNS, *more)
    return rows.select(*SILVER_BASIC_COLUMNS, *more)


def silver_of_day(typed_day: DataFrame, run_ts: str | dt.datetime, geo: bool = True, more: Sequence[Column] = ()) -> DataFrame:
    """Silver rows of one load day: the earliest-arrived row per sale key, then enriched."""
    return to_silver(dedup_keep_first(typed_day, SALE_KEY, ("id",)), run_ts, geo, more)


#: Key of the column metadata that names the field path a further column holds.
FIELD = "field"


def further_columns(typed: DataFrame) -> list[Column]:
    """One column for each field path in ``further``, named by it; values are JSON text.

    A path that differs from an earlier column at most in case gets a number
    behind it, as column names are matched without case.  The column's
    metadata always has the exact path.
    """
    taken, columns = {c.lower() for c in SILVER_GEO_COLUMNS}, []
    for row in further_paths(typed).orderBy("field").collect():  # one row for each column of the new table
        base = name = row["field"] or "field"
        number = 2
        while name.lower() in taken:
            name, number = f"{base}_{number}", number + 1
        taken.add(name.lower())
        columns.append(field_value(F.col("further"), row["keys"]).alias(name, metadata={FIELD: row["field"]}))
    return columns


def further_values(silver: DataFrame) -> DataFrame:
    """The further columns of a stored silver table in long form: ``bronze_id, field, value`` for each value present."""
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    pairs = [F.struct(F.lit(f.metadata[FIELD]).alias("field"), quoted(f.name).alias("value")) for f in silver.schema.fields if FIELD in f.metadata]
    if not pairs:
        return silver.select("bronze_id", F.lit("").alias("field"), F.lit("").alias("value")).where("false")
    return silver.select("bronze_id", F.explode(F.array(*pairs)).alias("one")).select("bronze_id", "one.field", "one.value").where("value IS NOT NULL")


def bronze_day(bronze: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The bronze rows of one load day (a partition filter on a partitioned table)."""
    return bronze.where(F.col("partition_date") == F.lit(str(run_date)).cast("date"))


def build_silver(
    spark: SparkSession,
    bronze: DataFrame,
    lake: storage.Lake,
    run_date: str | dt.date = DEFAULT_SILVER_DATE,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    geo: bool = True,
    all_fields: bool = False,
) -> DataFrame:
    """Rebuild silver from the ``run_date`` partition of bronze and return the new table.

    With ``all_fields`` the table also gets a column for each field that the
    day's documents hold beyond the known ones.

    A malformed purchase date fails the job before anything is written.  A day
    without bronze rows writes nothing, keeps the old silver and returns no
    rows.  Otherwise the whole silver table is replaced by one new snapshot,
    and the build is recorded in the ``silver_builds`` audit table with the
    row count observed during the write.
    """
    typed = prepare_sales(bronze_day(bronze, run_date), further=all_fields).persist()
    try:
        counts = typed.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("date_ok")).alias("bad")).first()
        if counts["bad"]:
            assert_dates_ok(typed)
        silver = silver_of_day(typed, run_ts, geo, further_columns(typed) if all_fields else ())
        if counts["rows"] == 0:
            return spark.createDataFrame([], silver.schema)
        written = Observation("silver_rows")
        folder = storage.publish(silver.observe(written, F.count(F.lit(1)).alias("rows")), lake.silver)
    finally:
        typed.unpersist()
    record = [(dt.date.fromisoformat(str(run_date)), counts["rows"], written.get["rows"], geo, folder)]
    storage.replace_partitions(
        spark.createDataFrame(record, "run_date date, bronze_rows bigint, silver_rows bigint, geo boolean, version string"),
        lake.audit("silver_builds"),
        "run_date",
    )
    return spark.read.parquet(folder)


def rebuild_silver_history(
    spark: SparkSession,
    bronze: DataFrame,
    lake: storage.Lake,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Rebuild silver from every load day at once, quarantining rows with malformed dates.

    One deduplication runs over all days: per sale key the row of the earliest
    load day wins, and within that day the lowest id.  The quarantine keeps
    ``id, partition_date, date_text`` of the rejected rows.
    """
    with storage.stored_for_now(prepare_sales(bronze)) as typed:
        storage.publish(
            typed.where(~F.col("date_ok")).select("id", "partition_date", "date_text"),
            lake.quarantine("silver_history_dates"),
        )
        kept = dedup_keep_first(typed.where("date_ok"), SALE_KEY, ("partition_date", "id"))
        folder = storage.publish(to_silver(kept, run_ts), lake.silver)
    return spark.read.parquet(folder)


def load_identities(bronze: DataFrame) -> dict[str, str]:
    """What tells a day's load from an earlier load of the same day: its row count, largest id and load time."""
    loads = bronze.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("id").alias("max_id"), F.max("ingestion_time").alias("loaded_at")
    )
    stamp = lambda t: t.strftime("%Y%m%dT%H%M%S%f") if t else "none"
    return {str(r["partition_date"]): f"{r['rows']}-{r['max_id']}-{stamp(r['loaded_at'])}" for r in loads.collect()}


def recorded_loads(spark: SparkSession, log: str) -> dict[str, str]:
    """The identity of each day's load that ``record_load`` noted last."""
    names = [n.split("@") for n in storage.list_names(spark, log) if n.count("@") == 2]
    return {day: identity for day, _, identity in names}


def record_load(spark: SparkSession, log: str, day: str, identity: str) -> None:
    """Note that a day's load has been worked into a table."""
    storage.touch(spark, f"{log}/{day}@{time.time_ns():020d}@{identity}")


def backfill_silver_by_day(
    spark: SparkSession,
    bronze: DataFrame,
    lake: storage.Lake,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    days_per_job: int = 31,
) -> tuple[DataFrame, DataFrame]:
    """Run the daily silver build for every load day, each day on its own; returns (rows, failed days).

    All pending days of a chunk run in one Spark job: the deduplication window
    is partitioned by (load day, sale key), so days never mix.  A day holding a
    malformed date gives no rows and is listed among the failed days, while
    the other days succeed.  Results land in a table partitioned by
    ``run_date``; a restart skips the days already written or failed, but does
    a day again that has been landed anew since.
    """
    out_path = lake.path("silver", "sales_by_day")
    failed_path = lake.audit("backfill_failed_days")
    log = lake.state("backfill_days")
    storage.checkpoint_dir(spark)
    loads, done = load_identities(bronze), recorded_loads(spark, log)
    pending = sorted(d for d in loads if done.get(d) != loads[d])

    for i in range(0, len(pending), days_per_job):
        chunk = pending[i : i + days_per_job]
        days_of_chunk = bronze.where(F.col("partition_date").isin([F.lit(d).cast("date") for d in chunk]))
        typed = prepare_sales(days_of_chunk).persist()
        failed = typed.where(~F.col("date_ok")).groupBy(F.col("partition_date").alias("run_date")).agg(
            F.count(F.lit(1)).alias("bad_dates")
        )
        failed = failed.checkpoint()
        # At most one row per day of the chunk, so the broadcast is bounded.
        good = typed.join(
            F.broadcast(failed.select(F.col("run_date").alias("partition_date"))), "partition_date", "left_anti"
        )
        # Deduplication leaves some rows of every day in each task; bring days together, so that each gets few files.
        rows = rows_with_run_date(good, run_ts).hint("rebalance", "run_date")
        storage.replace_partitions(rows, out_path, "run_date")
        bad_days = {str(r[0]) for r in failed.select("run_date").collect()}
        if bad_days:
            storage.replace_partitions(failed, failed_path, "run_date")
        storage.clear_partitions(rows, out_path, "run_date", sorted(bad_days))
        storage.clear_partitions(failed, failed_path, "run_date", [d for d in chunk if d not in bad_days])
        for d in chunk:
            record_load(spark, log, d, loads[d])
        typed.unpersist()

    result = storage.read_partitioned(spark, out_path, _by_day_schema())
    failed_days = storage.read_partitioned(spark, failed_path, _failed_schema())
    return result.select("run_date", *SILVER_GEO_COLUMNS), failed_days.select("run_date", "bad_dates")


def rows_with_run_date(good: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """Per-day silver rows of typed bronze rows, with the load day as ``run_date``."""
    kept = dedup_keep_first(good, ["partition_date", *SALE_KEY], ("id",))
    rows = kept.withColumns({"bronze_id": F.col("id"), "processed_at": ts_literal(run_ts)})
    return enrich_geography(rows).select(F.col("partition_date").alias("run_date"), *SILVER_GEO_COLUMNS)


def _by_day_schema():
    return T.StructType([T.StructField("run_date", T.DateType())] + list(SILVER_SCHEMA.fields))


def _failed_schema():
    return T.StructType([T.StructField("run_date", T.DateType()), T.StructField("bad_dates", T.LongType())])


#: Parts that the sales of one purchase month are split into.  A stored table keeps the number it was begun with.
PARTS_PER_MONTH = 4


def sale_part() -> Column:
    """The part of a table that a sale belongs to: its purchase month and a hash of its key."""
    month = F.coalesce(F.date_format("purchase_date", "yyyy-MM"), F.lit("none"))
    return F.concat_ws("-", month, F.pmod(F.xxhash64(*SALE_KEY), F.lit(PARTS_PER_MONTH)))


def upsert_silver_by_day(
    spark: SparkSession,
    bronze: DataFrame,
    lake: storage.Lake,
    run_ts: str | dt.datetime | None = None,
    days_per_commit: int = 16,
    table: str | None = None,
) -> DataFrame:
    """Merge bronze load days into silver by sale key, the newer day's row replacing the stored one.

    Days are merged in ascending order.  Each merge types and deduplicates
    its days as the daily build does (bad-date rows go to quarantine instead
    of failing), then keeps, per sale key, the row of the latest load day and
    within it the lowest id, over the stored rows and the new ones together.
    Stored rows carry their load day, so a day that lands late (older than
    days already merged) still loses to newer rows.  Every merged day is
    recorded after its commit; a restart merges only unrecorded days, and
    replaying a recorded day would give the same rows.  ``days_per_commit``
    days share one commit with the same result as merging them one by one.
    The table is split by sale key, and a commit rewrites only the parts that
    its keys fall in; most sales of a day were bought shortly before it.
    When a merged day has been landed again, its old rows may have replaced
    older days' rows, so all days present in bronze are merged anew in one
    commit; stored rows of days that bronze no longer holds stay.
    """
    target = table or lake.path("silver", "sales_upserted")
    merged_log = lake.state("upsert_merged_days")
    quarantine = lake.quarantine("upsert_dates")
    loads, done = load_identities(bronze), recorded_loads(spark, merged_log)
    landed_again = any(d in done and done[d] != loads[d] for d in loads)
    pending = sorted(d for d in loads if landed_again or d not in done)
    if landed_again:
        days_per_commit = len(pending)
    stored_schema = T.StructType(list(SILVER_SCHEMA.fields) + [T.StructField("load_day", T.DateType())])

    for i in range(0, len(pending), days_per_commit):
        chunk = pending[i : i + days_per_commit]
        stamp = ts_literal(run_ts) if run_ts is not None else F.localtimestamp()
        days_of_chunk = bronze.where(F.col("partition_date").isin([F.lit(d).cast("date") for d in chunk]))
        typed = prepare_sales(days_of_chunk).persist()
        bad = typed.where(~F.col("date_ok")).select("id", "partition_date", "date_text")
        bad_days = {str(r[0]) for r in bad.select("partition_date").distinct().collect()}
        if bad_days:
            storage.replace_partitions(bad, quarantine, "partition_date")
        storage.clear_partitions(bad, quarantine, "partition_date", [d for d in chunk if d not in bad_days])
        incoming = enrich_geography(
            typed.where("date_ok").withColumns({"bronze_id": F.col("id"), "processed_at": stamp})
        ).select(*SILVER_GEO_COLUMNS, F.col("partition_date").alias("load_day"))
        newest = dedup_keep_first(incoming, SALE_KEY, (F.col("load_day").desc(), "bronze_id")).withColumn("part", sale_part()).persist()
        parts = {r["part"] for r in newest.select("part").distinct().collect()}
        if landed_again:
            parts |= set(storage.current_parts(spark, target))
        stored = storage.read_parts(spark, target, stored_schema, sorted(parts)).withColumn("part", sale_part())
        if landed_again:
            stored = stored.where(~F.col("load_day").isin([F.lit(d).cast("date") for d in chunk]))
        # Bring each part together for few files, but split what is too large for one task.
        storage.replace_parts(merge_newest(stored, newest).hint("rebalance", "part"), target, sorted(parts))
        newest.unpersist()
        for d in chunk:
            record_load(spark, merged_log, d, loads[d])
        typed.unpersist()

    return storage.read_parts(spark, target, stored_schema).select(*SILVER_GEO_COLUMNS)

