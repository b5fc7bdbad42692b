"""Runnable jobs: each takes a session and the folder of input tables.

``tables_dir`` holds the raw inputs as Parquet tables named ``api_payloads``,
``bronze_sales`` and ``silver_sales``.  Jobs that write put their tables in
the lake named by ``spark.saleslake.lake`` and return what they wrote, read
back.  Without that setting a local session gets a scratch lake, split into
one sub-lake per input folder so different inputs never share state.  Jobs
that only look at data return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from saleslake import storage
from saleslake.operators.cleaning import assert_dates_ok, check_dates, clean_texts, coerce_numbers, dedup_keep_first
from saleslake.operators.partitioning import spread
from saleslake.operators.geo import add_distance, lookup_region as add_region, repair_coordinates as repair
from saleslake.plans import analytics, gold
from saleslake.plans.audit import bronze_load_audit as audit_bronze, quarantine_report as report_quarantine, removable_snapshots, trace_sales
from saleslake.plans.bi_names import publish_bi_schemas as publish_for_dashboards
from saleslake.plans.changes import monthly_sales_as_reported as as_reported, sale_change_history as change_history
from saleslake.plans.forecast import forecast_category_orders as forecast_orders
from saleslake.plans.gold import DEFAULT_RUN_TS
from saleslake.plans.history import backfill_gold_by_day as backfill_gold
from saleslake.plans.landing import DEFAULT_LAND_DATE
from saleslake.plans.repairs import flag_price_outliers as price_outliers, recover_unread_values as recover_values
from saleslake.plans.silver import (
    DEFAULT_SILVER_DATE,
    backfill_silver_by_day as backfill,
    bronze_day,
    build_silver,
    further_values,
    prepare_sales,
    rebuild_silver_history as rebuild,
    upsert_silver_by_day as upsert,
)
from saleslake.schema import SALE_KEY
from saleslake.sources import jdbc
from saleslake.sources.documents import discover_extra_fields as discover, flatten_documents
from saleslake.sources.payloads import explode_payloads as explode, rejection_reasons, validate_payloads as validate
from saleslake.streaming.dashboard import stream_kpi_dashboard as stream_dashboard
from saleslake.streaming.gold import stream_gold_marts as stream_marts
from saleslake.streaming.landing import stream_land_payloads as stream_land
from saleslake.streaming.silver import stream_silver_history as stream_silver


# Inputs whose rows are parsed JSON, so that row work dominates their cost.
_PARSED_INPUTS = {"api_payloads", "bronze_sales"}


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table ``<tables_dir>/<name>.parquet``; JSON-bearing tables are spread over all cores."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in _PARSED_INPUTS else df


def lake_for(spark: SparkSession, tables_dir: str) -> storage.Lake:
    """The lake that holds what jobs build from the tables in ``tables_dir``.

    The configured lake itself; a scratch lake is split per input folder.
    """
    lake = storage.Lake.from_session(spark)
    if spark.conf.get(storage.SCRATCH_CONF, "false") != "true":
        return lake
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return storage.Lake(f"{lake.root.rstrip('/')}/inputs-{tag}")


# Payloads -----------------------------------------------------------------


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and element count of every landed API response."""
    return validate(read_input(spark, tables_dir, "api_payloads"))


def payload_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected API response with the reason it was rejected."""
    return rejection_reasons(read_input(spark, tables_dir, "api_payloads"))


def explode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per array element of every valid response."""
    return explode(read_input(spark, tables_dir, "api_payloads"))


# Bronze documents, row by row ---------------------------------------------


def flatten_sale_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve known fields of every bronze document as raw text."""
    return flatten_documents(read_input(spark, tables_dir, "bronze_sales"))


def discover_extra_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths beyond the twelve known keys, with document counts."""
    return discover(read_input(spark, tables_dir, "bronze_sales"))


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five text fields of every bronze document, stripped and title-cased."""
    flat = flatten_documents(read_input(spark, tables_dir, "bronze_sales"), keep=("id",))
    return clean_texts(flat).select("id", "product", "category", "seller", "state", "payment_type")


def coerce_numeric_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six numeric fields of every bronze document as doubles."""
    flat = flatten_documents(read_input(spark, tables_dir, "bronze_sales"), keep=("id",))
    return coerce_numbers(flat).select("id", "price", "freight", "rating", "installments", "lat", "lon")


def check_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase date parsed strictly, with the values the daily build would reject."""
    flat = flatten_documents(read_input(spark, tables_dir, "bronze_sales"))
    return check_dates(flat).select("id", "partition_date", "date_text", "purchase_date", "date_ok")


def _typed_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = flatten_documents(read_input(spark, tables_dir, "bronze_sales"), keep=("id",))
    return coerce_numbers(clean_texts(flat))


def repair_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze coordinates after repair with state centres, and the repair flag."""
    return repair(_typed_bronze(spark, tables_dir)).select("id", "state", "lat", "lon", "coords_approximate")


def lookup_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region of every bronze sale's cleaned state."""
    return add_region(_typed_bronze(spark, tables_dir)).select("id", "state", "region")


def distance_from_sao_paulo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance from São Paulo of every bronze sale, after repair."""
    return add_distance(repair(_typed_bronze(spark, tables_dir))).select("id", "lat", "lon", "distance_km")


def dedup_keep_first_day(
    spark: SparkSession, tables_dir: str, run_date: str | dt.date = DEFAULT_SILVER_DATE
) -> DataFrame:
    """The bronze rows of one load day kept by the silver build's deduplication."""
    typed = prepare_sales(bronze_day(read_input(spark, tables_dir, "bronze_sales"), run_date))
    assert_dates_ok(typed)
    return dedup_keep_first(typed, SALE_KEY, ("id",)).select("id", "product", "purchase_date", "seller")


def bronze_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows, distinct documents, non-objects, bad dates and load times."""
    return audit_bronze(read_input(spark, tables_dir, "bronze_sales"))


def quarantine_report(spark: SparkSession, tables_dir: str, run_date: str | dt.date = DEFAULT_LAND_DATE) -> DataFrame:
    """Every response and sale sent to quarantine, with its load day and the reason."""
    return report_quarantine(read_input(spark, tables_dir, "api_payloads"), read_input(spark, tables_dir, "bronze_sales"), run_date)


def trace_sale_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every bronze row in silver, and which dropped duplicates may be sales of their own."""
    return trace_sales(prepare_sales(read_input(spark, tables_dir, "bronze_sales")))


def snapshot_retention(spark: SparkSession, tables_dir: str, keep: int = 7) -> DataFrame:
    """The stored versions that a retention job may remove, from the log ``table_snapshots``."""
    return removable_snapshots(read_input(spark, tables_dir, "table_snapshots"), keep)


def recover_unread_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze dates and numbers that silver discards although their meaning is plain, with the right value."""
    return recover_values(flatten_documents(read_input(spark, tables_dir, "bronze_sales"), keep=("id",)))


def monthly_sales_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue and orders as every load day would have reported them."""
    return as_reported(prepare_sales(read_input(spark, tables_dir, "bronze_sales")))


# Silver builds --------------------------------------------------------------


def build_silver_geo(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | dt.date = DEFAULT_SILVER_DATE,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Replace silver with one bronze day, cleaned, deduplicated and geo-enriched."""
    bronze = read_input(spark, tables_dir, "bronze_sales")
    return build_silver(spark, bronze, lake_for(spark, tables_dir), run_date, run_ts, geo=True)


def build_silver_basic(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | dt.date = DEFAULT_SILVER_DATE,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Replace silver with one bronze day, cleaned and deduplicated, without geography."""
    bronze = read_input(spark, tables_dir, "bronze_sales")
    return build_silver(spark, bronze, lake_for(spark, tables_dir), run_date, run_ts, geo=False)


def build_silver_all_fields(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | dt.date = DEFAULT_SILVER_DATE,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Replace silver with one bronze day, every field a column; returns the values beyond the known fields."""
    bronze = read_input(spark, tables_dir, "bronze_sales")
    return further_values(build_silver(spark, bronze, lake_for(spark, tables_dir), run_date, run_ts, all_fields=True))


def rebuild_silver_history(
    spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Replace silver with every bronze day, deduplicated once across days."""
    return rebuild(spark, read_input(spark, tables_dir, "bronze_sales"), lake_for(spark, tables_dir), run_ts)


def backfill_silver_by_day(
    spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """The daily silver build of every load day, kept per day; failing days give no rows."""
    rows, _failed = backfill(spark, read_input(spark, tables_dir, "bronze_sales"), lake_for(spark, tables_dir), run_ts)
    return rows


def backfill_gold_by_day(
    spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """The gold tables of every load day, kept per day; returns the dashboard of each."""
    dashboards, _failed = backfill_gold(spark, read_input(spark, tables_dir, "bronze_sales"), lake_for(spark, tables_dir), run_ts)
    return dashboards


def upsert_silver_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver maintained by merging each bronze day by sale key, newer days winning."""
    return upsert(spark, read_input(spark, tables_dir, "bronze_sales"), lake_for(spark, tables_dir))


def sale_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each sale, with the load days between which silver held it."""
    return change_history(spark, read_input(spark, tables_dir, "bronze_sales"), lake_for(spark, tables_dir))


# Gold -------------------------------------------------------------------------


def _gold_job(name: str):
    def job(spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
        silver = read_input(spark, tables_dir, "silver_sales")
        folders = gold.publish_gold(spark, silver, lake_for(spark, tables_dir), [name], run_ts)
        if not folders:
            return gold.GOLD_TABLES[name](silver, run_ts)
        return gold.read_gold(spark, folders[name], name)

    job.__name__ = f"gold_{name}"
    job.__doc__ = f"Replace gold table {name} from silver and return it. " + (gold.GOLD_TABLES[name].__doc__ or "")
    return job


gold_mart_category = _gold_job("mart_category")
gold_mart_state = _gold_job("mart_state")
gold_mart_monthly = _gold_job("mart_monthly")
gold_mart_top_products = _gold_job("mart_top_products")
gold_mart_geo = _gold_job("mart_geo")
gold_kpi_dashboard = _gold_job("kpi_dashboard")
gold_kpi_top_states = _gold_job("kpi_top_states")
gold_kpi_categories = _gold_job("kpi_categories")


def refresh_gold_tables(
    spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Replace all eight gold tables from silver; one row count per table."""
    silver = read_input(spark, tables_dir, "silver_sales")
    return gold.refresh_gold(spark, silver, lake_for(spark, tables_dir), run_ts)


# Analytical views over silver -----------------------------------------------


def _silver_view(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_input(spark, tables_dir, "silver_sales"))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


in_box_sales = _silver_view(analytics.in_box_sales)
split_recent_prior = _silver_view(analytics.split_recent_prior)
growth_like_for_like = _silver_view(analytics.growth_like_for_like)
growth_by_state = _silver_view(analytics.growth_by_state)
rank_products_by_revenue = _silver_view(analytics.rank_products_by_revenue)
seller_revenue_share = _silver_view(analytics.seller_revenue_share)
seller_performance_tiers = _silver_view(analytics.seller_performance_tiers)
monthly_sales_by_region = _silver_view(analytics.monthly_sales_by_region)
approx_distinct_kpis = _silver_view(analytics.approx_distinct_kpis)
silver_quality_report = _silver_view(analytics.silver_quality_report)
sales_cube = _silver_view(analytics.sales_cube)


def flag_price_outliers(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Silver sales priced far from what their product usually costs."""
    return price_outliers(read_input(spark, tables_dir, "silver_sales"), factor)


def forecast_category_orders(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Expected daily orders of each category for the next ``days``, and for the last ``days`` as a test."""
    return forecast_orders(read_input(spark, tables_dir, "silver_sales"), days)


# Streams ----------------------------------------------------------------------


def stream_land_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the responses under ``api_payloads`` as a stream; returns the bronze rows landed."""
    lake = lake_for(spark, tables_dir)
    source = f"{tables_dir.rstrip('/')}/api_payloads*.parquet"
    return stream_land(spark, source, lake, bronze_path=lake.path("bronze", "sales_streamed"))


def stream_silver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``bronze_sales`` into silver, first row per sale key; returns the rows emitted."""
    source = f"{tables_dir.rstrip('/')}/bronze_sales*.parquet"
    return stream_silver(spark, source, lake_for(spark, tables_dir))


def stream_gold_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``silver_sales`` into the four sales marts; returns one row per mart and group."""
    source = f"{tables_dir.rstrip('/')}/silver_sales*.parquet"
    return stream_marts(spark, source, lake_for(spark, tables_dir))


def stream_kpi_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``silver_sales`` into the KPI dashboard; returns its one row."""
    source = f"{tables_dir.rstrip('/')}/silver_sales*.parquet"
    return stream_dashboard(spark, source, lake_for(spark, tables_dir))


# Database publishing ------------------------------------------------------------


def publish_silver_to_database(
    spark: SparkSession, tables_dir: str, url: str, table: str = "silver_sales", partitions: int = 8
) -> DataFrame:
    """Replace the database's silver table with ``silver_sales`` and read it back in parallel ranges."""
    silver = read_input(spark, tables_dir, "silver_sales")
    jdbc.publish_table(silver, url, table)
    back = jdbc.read_table(spark, url, table, "bronze_id", partitions)
    return jdbc.round_trip_columns(back, silver)


def publish_gold_to_database(
    spark: SparkSession, tables_dir: str, url: str, run_ts: str | dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Build the eight gold tables, replace each in the database, and count what reads back."""
    silver = read_input(spark, tables_dir, "silver_sales")
    folders = gold.publish_gold(spark, silver, lake_for(spark, tables_dir), list(gold.GOLD_TABLES), run_ts)
    rows = []
    for name, folder in folders.items():
        built = spark.read.parquet(folder)
        jdbc.publish_table(built, url, name)
        rows.append((name, jdbc.read_table(spark, url, name).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")



def publish_bi_schemas(spark: SparkSession, tables_dir: str, url: str, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Publish silver and gold under the names that dashboards query; counts what each column reads back."""
    return publish_for_dashboards(spark, read_input(spark, tables_dir, "silver_sales"), url, run_ts)
