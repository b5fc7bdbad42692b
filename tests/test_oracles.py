"""Queries over the given tables against DuckDB SQL that states their result."""

import os

import pytest

from saleslake import jobs
from saleslake.plans.sql import read_sql
from tests.compare import assert_same_rows

CASES = [
    (jobs.gold_mart_category, "mart_category", False),
    (jobs.gold_mart_state, "mart_state", False),
    (jobs.gold_mart_monthly, "mart_monthly", False),
    (jobs.gold_mart_top_products, "mart_top_products", True),
    (jobs.gold_mart_geo, "mart_geo", False),
    (jobs.gold_kpi_dashboard, "kpi_dashboard", False),
    (jobs.gold_kpi_top_states, "kpi_top_states", True),
    (jobs.gold_kpi_categories, "kpi_categories", True),
    (jobs.in_box_sales, "in_box_sales", False),
    (jobs.split_recent_prior, "split_recent_prior", False),
    (jobs.growth_like_for_like, "growth_like_for_like", False),
    (jobs.growth_by_state, "growth_by_state", False),
    (jobs.rank_products_by_revenue, "rank_products_by_revenue", False),
    (jobs.seller_revenue_share, "seller_revenue_share", False),
    (jobs.seller_performance_tiers, "seller_performance_tiers", False),
    (jobs.monthly_sales_by_region, "monthly_sales_by_region", False),
    (jobs.validate_payloads, "validate_payloads", False),
    (jobs.payload_rejections, "payload_rejections", False),
    (jobs.silver_quality_report, "silver_quality_report", False),
    (jobs.sales_cube, "sales_cube", False),
    (jobs.snapshot_retention, "snapshot_retention", False),
    (jobs.flag_price_outliers, "flag_price_outliers", False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, job, sql, ordered):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(job(spark, tables), tables, read_sql(sql), ordered)


ORDERED = {"mart_top_products", "kpi_top_states", "kpi_categories"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_tables_match_sql(spark, data_dir, folder):
    from saleslake import storage
    from saleslake.plans import gold

    tables = os.path.join(data_dir, folder)
    silver = jobs.read_input(spark, tables, "silver_sales")
    lake = storage.Lake.fresh(spark, "refresh-sql")
    folders = gold.publish_gold(spark, silver, lake, list(gold.GOLD_TABLES))
    for name, path in folders.items():
        assert_same_rows(gold.read_gold(spark, path, name), tables, read_sql(name), name in ORDERED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    approx = jobs.approx_distinct_kpis(spark, tables).collect()[0]
    exact = jobs.gold_kpi_dashboard(spark, tables).collect()[0]
    for name in ["n_states", "n_products", "n_categories", "n_sellers"]:
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name], (name, approx[name], exact[name])
