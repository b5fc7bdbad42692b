"""The daily run: request or land payloads, rebuild silver from that day, rebuild gold, record an audit row."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from saleslake import storage
from saleslake.plans.gold import DEFAULT_RUN_TS, GEO_MARTS, KPI_TABLES, SALES_MARTS, publish_gold
from saleslake.plans.landing import BY_ARRIVAL, DEFAULT_LAND_DATE, land_bronze_partition
from saleslake.plans.silver import build_silver
from saleslake.operators.measures import running_before
from saleslake.schema import BRONZE_SCHEMA
from saleslake.sources.http import Fetch, land_responses
from saleslake.sources.payloads import validate_payloads

AUDIT_GEO = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("silver_rows", T.LongType()),
        T.StructField("marts_built", T.IntegerType()),
        T.StructField("geo_marts_built", T.IntegerType()),
        T.StructField("kpi_tables_built", T.IntegerType()),
    ]
)
AUDIT_BASIC = T.StructType(AUDIT_GEO.fields[:4])


def daily_refresh(
    spark: SparkSession,
    payloads: DataFrame,
    lake: storage.Lake,
    run_date: str | dt.date = DEFAULT_LAND_DATE,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    geo: bool = True,
    order: Sequence[str] = BY_ARRIVAL,
) -> DataFrame:
    """One full run, stamped with a single ``run_date`` and ``run_ts``; returns its audit row.

    Bronze partition ``run_date`` is replaced by the run's documents, silver
    is rebuilt from that partition alone, and the gold tables (all eight with
    ``geo``, else the four sales marts) are rebuilt from the new silver.  A
    malformed purchase date fails the run after landing with silver and gold
    unchanged; an empty day leaves silver and gold as they were and reports 0
    tables.  The audit row replaces the run date's row in the audit table, so
    a rerun with the same parameters leaves the same tables.
    """
    landed = land_bronze_partition(spark, payloads, lake, run_date, run_ts, order)
    rows_extracted = landed.count()
    bronze = storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA)
    silver = build_silver(spark, bronze, lake, run_date, run_ts, geo)
    silver_rows = silver.count()

    names = SALES_MARTS + (GEO_MARTS + KPI_TABLES if geo else [])
    built = publish_gold(spark, silver, lake, names, run_ts) if silver_rows else {}
    marts = sum(1 for n in SALES_MARTS if n in built)
    day = dt.date.fromisoformat(str(run_date))
    if geo:
        row = (day, rows_extracted, silver_rows, marts, sum(1 for n in GEO_MARTS if n in built), sum(1 for n in KPI_TABLES if n in built))
        schema, table = AUDIT_GEO, lake.audit("daily_runs_geo")
    else:
        row = (day, rows_extracted, silver_rows, marts)
        schema, table = AUDIT_BASIC, lake.audit("daily_runs_basic")
    storage.replace_partitions(spark.createDataFrame([row], schema), table, "run_date")
    audit = storage.read_partitioned(spark, table, schema)
    return audit.where(F.col("run_date") == F.lit(str(run_date)).cast("date")).select(*schema.fieldNames())


def refresh_from_api(
    spark: SparkSession,
    urls: DataFrame | list[str],
    lake: storage.Lake,
    run_date: str | dt.date = DEFAULT_LAND_DATE,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    requests: int = 3,
    wait: float = 300.0,
    fetch: Fetch | None = None,
    geo: bool = True,
) -> DataFrame:
    """Request every endpoint, run the daily refresh on the responses, and report what each endpoint contributed.

    An endpoint is requested again, up to ``requests`` times in all and
    ``wait`` seconds apart, until its response is valid.  The run goes on with
    the endpoints that gave one; if none did, it fails and changes nothing.
    Returns ``url, requests, landed, documents, silver_rows``.
    """
    responses = land_responses(spark, urls, lake, run_date, requests=requests, wait=wait, fetch=fetch)
    daily_refresh(spark, responses, lake, run_date, run_ts, geo, order=("url", "payload_id"))

    checked = storage.materialize(validate_payloads(responses))
    report = checked.groupBy("url").agg(
        F.count(F.lit(1)).cast("int").alias("requests"),
        F.bool_or("valid").alias("landed"),
        F.coalesce(F.sum("elements"), F.lit(0)).cast("long").alias("documents"),
    )
    # Ids were dealt in the order of the urls, so each one's documents have a range of ids.
    bronze = storage.read_partitioned(spark, lake.bronze, BRONZE_SCHEMA)
    first_id = bronze.where(F.col("partition_date") == F.lit(str(run_date)).cast("date")).select(F.min("id")).scalar()
    landed = running_before(checked.where("valid"), ("url",), F.col("elements")).join(report.where("landed"), "url")
    start = first_id + F.col("before")
    documents = landed.select("url", F.explode(F.sequence(start, start + F.col("documents") - 1)).alias("bronze_id"))
    silver = storage.read_snapshot(spark, lake.silver).select("bronze_id")
    kept = silver.join(documents, "bronze_id").groupBy("url").agg(F.count(F.lit(1)).alias("silver_rows"))
    return report.join(kept, "url", "left").select(
        "url", "requests", "landed", "documents", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows")
    )
