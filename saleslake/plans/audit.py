"""Reports for operators: what each load brought, what it dropped, and which stored versions may go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from saleslake.functions.dates import date_ok
from saleslake.functions.json import allow_duplicate_keys, array_elements, field_text, is_object, parse_strict
from saleslake.functions.text import strip_text
from saleslake.operators.cleaning import dedup_keep_first
from saleslake.schema import NUMERIC_FIELDS, SALE_FIELDS, SALE_KEY


def bronze_load_audit(bronze: DataFrame) -> DataFrame:
    """One row per load day present: rows, distinct documents, non-objects, bad dates, load times.

    Distinct documents compare the exact text.  A document that is not a JSON
    object, invalid JSON included, counts as a non-object.  Bad dates are the
    rows whose purchase date would fail the daily silver build.  One grouped
    aggregation; the distinct count is planned as a partial aggregation on
    (day, text) before the shuffle.
    """
    allow_duplicate_keys(bronze.sparkSession)
    doc = parse_strict(F.col("data"))
    rows = bronze.select(
        "partition_date",
        "data",
        "ingestion_time",
        (~is_object(doc)).alias("non_object"),
        (~date_ok(field_text(doc, SALE_FIELDS["purchase_date"]))).alias("bad_date"),
    )
    return rows.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.unhex(F.sha2("data", 256))).alias("distinct_documents"),
        F.count_if("non_object").alias("non_objects"),
        F.count_if("bad_date").alias("bad_dates"),
        F.min("ingestion_time").alias("first_ingestion"),
        F.max("ingestion_time").alias("last_ingestion"),
    )


def quarantine_report(payloads: DataFrame, bronze: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Every API response and sale that was sent to quarantine, with its load day and the reason.

    ``payloads`` all belong to ``run_date``.  A response is rejected for its
    ``status``, an ``empty_body`` (no text or an array without elements) or a
    ``malformed_body``, whichever applies first; a sale for a
    ``malformed_date``.  Returns ``load_day, kind, item_id, reason``.
    """
    allow_duplicate_keys(bronze.sparkSession)
    body = F.col("body")
    size = F.size(array_elements(body))
    reason = (
        F.when(~F.col("status").eqNullSafe(F.lit(200)), "status")
        .when(body.isNull() | (strip_text(body) == "") | (size == 0), "empty_body")
        .when(~F.coalesce(size > 0, F.lit(False)), "malformed_body")
    )
    calls = payloads.select(
        F.lit(str(run_date)).cast("date").alias("load_day"), F.lit("payload").alias("kind"), F.col("payload_id").alias("item_id"), reason.alias("reason")
    )
    dated = date_ok(field_text(parse_strict(F.col("data")), SALE_FIELDS["purchase_date"]))
    sales = bronze.select(
        F.col("partition_date").alias("load_day"), F.lit("sale").alias("kind"), F.col("id").alias("item_id"), F.when(~dated, "malformed_date").alias("reason")
    )
    return calls.unionAll(sales).where(F.col("reason").isNotNull())


#: What a resend of a sale repeats; a duplicate that differs here may be a sale of its own.
SALE_DETAILS = ("category", "price", "freight", "state", "rating", "payment_type", "installments")


def trace_sales(typed: DataFrame) -> DataFrame:
    """What became of every typed bronze row when the whole history is deduplicated.

    ``outcome`` is ``quarantined`` (malformed date), ``kept`` or ``duplicate``;
    ``kept_id`` is the row kept for the same sale key.  For duplicates
    ``differs`` tells whether any of ``SALE_DETAILS`` is not the kept row's
    value.  Details travel as a 32-byte digest.
    """
    plain = lambda c: F.col(c) + F.lit(0.0) if c in NUMERIC_FIELDS else F.col(c)  # -0 is 0
    exact = [F.coalesce(plain(c).cast("string"), F.lit("")) for c in SALE_DETAILS]
    known = [F.col(c).isNotNull().cast("string") for c in SALE_DETAILS]
    details = F.unhex(F.sha2(F.to_json(F.array(*known, *exact)), 256))
    rows = typed.select("id", "partition_date", "date_ok", *SALE_KEY, details.alias("details"))
    good = rows.where("date_ok")
    kept = dedup_keep_first(good, SALE_KEY, ("partition_date", "id"))
    kept = kept.select(*[F.col(k).alias(f"kept_{k}") for k in SALE_KEY], F.col("id").alias("kept_id"), F.col("details").alias("kept_details"))
    traced = good.join(kept, [good[k].eqNullSafe(kept[f"kept_{k}"]) for k in SALE_KEY])
    own = F.col("id") == F.col("kept_id")
    traced = traced.select(
        "id",
        "partition_date",
        F.when(own, "kept").otherwise("duplicate").alias("outcome"),
        "kept_id",
        F.when(~own, F.col("details") != F.col("kept_details")).alias("differs"),
    )
    rejected = rows.where(~F.col("date_ok")).select(
        "id", "partition_date", F.lit("quarantined").alias("outcome"), F.lit(None).cast("long").alias("kept_id"), F.lit(None).cast("boolean").alias("differs")
    )
    return traced.unionAll(rejected)


def removable_snapshots(snapshots: DataFrame, keep: int = 7) -> DataFrame:
    """Silver and gold versions older than the last ``keep`` commits of their table, never the current one.

    Failed writes are no commits.  ``newer_commits`` is the number of later
    commits of the same table.  Nothing is removed here.
    """
    latest_first = Window.partitionBy("lake", "layer", "table_name").orderBy(
        F.desc("committed_at"), F.desc("version"), F.desc("snapshot_id")
    )
    commits = snapshots.where(F.col("committed_at").isNotNull() & F.col("layer").isin("silver", "gold"))
    commits = commits.withColumn("newer_commits", F.row_number().over(latest_first).cast("long") - 1)
    return commits.where((F.col("newer_commits") >= keep) & ~F.col("is_current")).select(
        "snapshot_id", "lake", "layer", "table_name", "version", "committed_at", "size_bytes", "newer_commits"
    )
