"""Analytical views over silver beyond the gold tables.

Growth per period and per state, full product ranks, seller shares and
tiers, monthly sales per region, and approximate distinct counts for very
large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from saleslake import storage
from saleslake.functions.dates import month_key
from saleslake.functions.numeric import round_half_even
from saleslake.functions.geo import in_box
from saleslake.operators.geo import in_box_rows
from saleslake.schema import OTHER_REGION
from saleslake.operators.measures import average_rank, equal_width_tiers, share_of_total, total
from saleslake.operators.periods import cutoff_date, period_label, period_sums, with_growth


def in_box_sales(silver: DataFrame) -> DataFrame:
    """Silver rows with both coordinates inside Brazil's box: the geographic mart's input."""
    return in_box_rows(silver).select("bronze_id", "state", "region", "lat", "lon")


def split_recent_prior(silver: DataFrame, days: int = 30) -> DataFrame:
    """Each sale labelled ``recent`` or ``prior`` against latest date minus ``days``."""
    cutoff = cutoff_date(silver, days)
    return silver.select("bronze_id", "purchase_date", period_label(F.col("purchase_date"), cutoff).alias("period"))


def growth_like_for_like(silver: DataFrame, days: int = 30, prior_days: int = 30) -> DataFrame:
    """Growth of the last ``days`` against the ``prior_days`` just before, not all history."""
    d = F.col("purchase_date")
    cutoff = cutoff_date(silver, days)
    latest = silver.select(F.max("purchase_date")).scalar()
    recent = (d >= cutoff) & (d <= latest)
    prior = (d >= F.date_sub(cutoff, prior_days)) & (d < cutoff)
    row = silver.agg(*period_sums(recent, prior))
    row = with_growth(row, "sales_growth", "orders_growth")
    return row.select(
        cutoff.alias("cutoff"),
        "recent_sales",
        "prior_sales",
        "sales_growth",
        "recent_orders",
        "prior_orders",
        "orders_growth",
    )


def growth_by_state(silver: DataFrame, days: int = 30) -> DataFrame:
    """The dashboard's growth, per state, with one cutoff shared by all states."""
    d = F.col("purchase_date")
    cutoff = cutoff_date(silver, days)
    g = silver.where(F.col("state").isNotNull()).groupBy("state").agg(*period_sums(d >= cutoff, d < cutoff))
    g = with_growth(g, "sales_growth_30d", "orders_growth_30d")
    return g.select(
        "state",
        "recent_sales",
        "prior_sales",
        "sales_growth_30d",
        "recent_orders",
        "prior_orders",
        "orders_growth_30d",
    )


def _revenue_by(silver: DataFrame, key: str) -> DataFrame:
    g = silver.where(F.col(key).isNotNull()).groupBy(key).agg(total("price").alias("total_sales"))
    return storage.materialize(g.withColumn("total_sales", round_half_even(F.col("total_sales"))))


def rank_products_by_revenue(silver: DataFrame) -> DataFrame:
    """Every product's rounded revenue and average rank (ties share the mean position)."""
    return average_rank(_revenue_by(silver, "product"), "total_sales", "sales_rank").select(
        "product", "total_sales", "sales_rank"
    )


def seller_revenue_share(silver: DataFrame) -> DataFrame:
    """Every seller's rounded revenue and its share of all sellers' rounded revenue."""
    return share_of_total(_revenue_by(silver, "seller"), "total_sales", "sales_share").select(
        "seller", "total_sales", "sales_share"
    )


def seller_performance_tiers(silver: DataFrame) -> DataFrame:
    """Sellers in three equal-width revenue tiers, Baixa, Média and Alta."""
    return equal_width_tiers(_revenue_by(silver, "seller"), "total_sales", "performance_tier").select(
        "seller", "total_sales", "performance_tier"
    )


def monthly_sales_by_region(silver: DataFrame) -> DataFrame:
    """Monthly revenue, priced-sale count and mean rating per region (2 places)."""
    g = silver.groupBy("region", month_key(F.col("purchase_date")).alias("year_month")).agg(
        total("price").alias("total_sales"),
        F.count("price").alias("sales_count"),
        F.avg("rating").alias("avg_rating"),
    )
    return g.select(
        "region",
        "year_month",
        round_half_even(F.col("total_sales")).alias("total_sales"),
        "sales_count",
        round_half_even(F.col("avg_rating")).alias("avg_rating"),
    )


def approx_distinct_kpis(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct states, products, categories and sellers.

    One pass with fixed-size sketches per task, merged after the shuffle, so
    memory does not grow with the number of distinct values.  ``rsd`` is the
    relative standard deviation of each estimate.
    """
    return silver.agg(
        *[
            F.approx_count_distinct(c, rsd).cast("double").alias(f"n_{c}s" if c != "category" else "n_categories")
            for c in ["state", "product", "category", "seller"]
        ]
    )


def silver_quality_report(silver: DataFrame) -> DataFrame:
    """One row of data-quality counts over silver, for monitoring each build.

    ``rows``; rows missing a price, category, state or purchase date;
    ``unknown_state`` (a state that is set but none of the 27 codes);
    ``repaired`` (coordinates replaced by a state centre); ``unusable_point``
    (a point still missing or outside the box after repair).  One pass.
    """
    point_ok = in_box(F.col("lat"), F.col("lon"))
    return silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("category").isNull()).alias("null_category"),
        F.count_if(F.col("state").isNull()).alias("null_state"),
        F.count_if(F.col("purchase_date").isNull()).alias("null_date"),
        F.count_if(F.col("state").isNotNull() & (F.col("region") == OTHER_REGION)).alias("unknown_state"),
        F.count_if(F.col("coords_approximate")).alias("repaired"),
        F.count_if(~point_ok).alias("unusable_point"),
    )


#: Dimensions of the sales cube, in the order in which levels name them.
CUBE_DIMENSIONS = ("year_month", "region", "state", "category", "payment_type")


def sales_cube(silver: DataFrame) -> DataFrame:
    """Sales, orders, mean rating and sellers at every drill-down level of ``CUBE_DIMENSIONS``.

    ``level`` names the dimensions a row is broken down by; the others are
    NULL in it.  Sales are summed per seller first, so the 32 levels are
    computed from combinations that occur and not from single sales.
    """
    dated = silver.withColumn("year_month", month_key(F.col("purchase_date")))
    combined = dated.groupBy(*CUBE_DIMENSIONS, "seller").agg(
        F.sum("price").alias("sales"), F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"), F.count("rating").alias("rated")
    )
    cube = combined.cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in CUBE_DIMENSIONS]).alias("level"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
        F.sum("n").alias("orders"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        F.count_distinct("seller").alias("n_sellers"),
    )
    return cube.select("level", *CUBE_DIMENSIONS, "total_sales", "orders", "avg_rating", "n_sellers")
