"""Recent-versus-prior periods and growth rates.

The cutoff is a table-wide value (latest purchase date minus a number of
days), evaluated once as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def cutoff_date(df: DataFrame, days: int = 30, date_col: str = "purchase_date") -> Column:
    """Latest date of the table minus ``days`` days, as a scalar subquery column."""
    return df.select(F.date_sub(F.max(date_col), days)).scalar()


def period_label(d: Column, cutoff: Column) -> Column:
    """``recent`` on or after the cutoff, ``prior`` before it, NULL for a NULL date."""
    return F.when(d >= cutoff, F.lit("recent")).when(d < cutoff, F.lit("prior"))


def split_recent_prior(df: DataFrame, days: int = 30, date_col: str = "purchase_date") -> DataFrame:
    """Add ``period``: with days = 30 the recent period covers 31 dates ending at the latest."""
    return df.withColumn("period", period_label(F.col(date_col), cutoff_date(df, days, date_col)))


def growth_pct(recent: Column, prior: Column, recent_rows: Column, prior_rows: Column) -> Column:
    """(recent / prior - 1) * 100; NULL when a period has no rows or the divisor is 0."""
    ok = (recent_rows > 0) & (prior_rows > 0)
    return F.when(ok, (F.try_divide(recent, prior) - 1) * 100)


def period_sums(in_recent: Column, in_prior: Column, price: str = "price") -> list[Column]:
    """Price sums (0 when empty) and row counts of the two periods."""
    return [
        F.coalesce(F.sum(F.when(in_recent, F.col(price))), F.lit(0.0)).alias("recent_sales"),
        F.coalesce(F.sum(F.when(in_prior, F.col(price))), F.lit(0.0)).alias("prior_sales"),
        F.count_if(F.coalesce(in_recent, F.lit(False))).alias("recent_orders"),
        F.count_if(F.coalesce(in_prior, F.lit(False))).alias("prior_orders"),
    ]


def with_growth(df: DataFrame, sales_out: str, orders_out: str) -> DataFrame:
    """Add sales and order growth from the four period columns of ``period_sums``."""
    return df.withColumns(
        {
            sales_out: growth_pct(F.col("recent_sales"), F.col("prior_sales"), F.col("recent_orders"), F.col("prior_orders")),
            orders_out: growth_pct(
                F.col("recent_orders").cast("double"),
                F.col("prior_orders").cast("double"),
                F.col("recent_orders"),
                F.col("prior_orders"),
            ),
        }
    )
