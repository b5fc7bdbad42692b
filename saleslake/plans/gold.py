"""The eight gold reporting tables, built from silver, and their refresh.

Each builder is a pure ``silver -> DataFrame`` function: a filter, one grouped
aggregation with map-side partial aggregation, rounding, and, where a table
needs it, a rank, share, tier or top-k over the already aggregated groups.
Measures follow one convention throughout: revenue is the sum of non-null
prices (0 when none), counts are counts of non-null prices, means skip NULL,
and rounding is NumPy's half-to-even on the scaled double.

With ``by``, the columns it names lead every table, and cutoffs, ranks, shares
and tiers hold within each of their values: one pass then builds the tables of
many load days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from saleslake import storage
from saleslake.functions.dates import month_key
from saleslake.functions.numeric import round_half_even
from saleslake.functions.geo import in_box
from saleslake.operators.geo import in_box_rows
from saleslake.operators.measures import average_rank, average_rank_within, equal_width_tiers, share_of_total, sort_desc, top_k, total, with_overall
from saleslake.operators.periods import cutoff_date, period_sums, with_growth

DEFAULT_RUN_TS = "2024-07-01 06:00:00"
#: Products in the mart of best-selling products.
TOP_PRODUCTS = 20


def ts_literal(run_ts: str | dt.datetime) -> Column:
    """A wall-clock timestamp without zone, from text or a naive datetime."""
    if isinstance(run_ts, dt.datetime):
        run_ts = run_ts.isoformat(sep=" ")
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def sales_measures() -> list[Column]:
    """Raw per-group measures shared by the sales marts and the KPI tables."""
    return [
        total("price").alias("total_sales"),
        F.count("price").alias("sales_count"),
        F.avg("price").alias("avg_price"),
        F.avg("rating").alias("avg_rating"),
        F.avg("freight").alias("avg_freight"),
    ]


def geo_measures(inside: Column) -> list[Column]:
    """Raw measures of the geographic mart over the rows where ``inside`` holds."""

    def w(c: str) -> Column:
        return F.when(inside, F.col(c))

    return [
        F.count_if(F.coalesce(inside, F.lit(False))).alias("geo_rows"),
        F.coalesce(F.sum(w("price")), F.lit(0.0)).alias("geo_total_sales"),
        F.count(w("price")).alias("geo_sales_count"),
        F.avg(w("price")).alias("geo_avg_ticket"),
        F.avg(w("rating")).alias("geo_avg_rating"),
        F.avg(w("lat")).alias("geo_latitude"),
        F.avg(w("lon")).alias("geo_longitude"),
        F.avg(w("freight")).alias("geo_avg_freight"),
        F.avg(w("distance_km")).alias("geo_avg_distance_km"),
    ]


def group_sales(silver: DataFrame, key: str) -> DataFrame:
    """Raw sales measures per non-null ``key``."""
    return silver.where(F.col(key).isNotNull()).groupBy(key).agg(*sales_measures())


def monthly_groups(silver: DataFrame) -> DataFrame:
    """Raw sales measures per ``year_month`` (``NaT`` for NULL dates)."""
    return silver.groupBy(month_key(F.col("purchase_date")).alias("year_month")).agg(*sales_measures())


def geo_groups(silver: DataFrame) -> DataFrame:
    """Raw geographic measures per (state, region) over in-box rows with a state."""
    rows = in_box_rows(silver).where(F.col("state").isNotNull())
    return rows.groupBy("state", "region").agg(*geo_measures(F.lit(True)))


# Finishing steps: raw group measures to the published columns.


def finish_category(g: DataFrame, run_ts: str | dt.datetime, by: Sequence[str] = ()) -> DataFrame:
    return g.select(
        *by,
        "category",
        round_half_even(F.col("total_sales")).alias("total_sales"),
        round_half_even(F.col("avg_price")).alias("avg_price"),
        "sales_count",
        round_half_even(F.col("avg_rating")).alias("avg_rating"),
        ts_literal(run_ts).alias("updated_at"),
    )


def finish_state(g: DataFrame, run_ts: str | dt.datetime, by: Sequence[str] = ()) -> DataFrame:
    return g.select(
        *by,
        "state",
        round_half_even(F.col("total_sales")).alias("total_sales"),
        "sales_count",
        round_half_even(F.col("avg_rating")).alias("avg_rating"),
        round_half_even(F.col("avg_freight")).alias("avg_freight"),
        ts_literal(run_ts).alias("updated_at"),
    )


def finish_monthly(g: DataFrame, run_ts: str | dt.datetime, by: Sequence[str] = ()) -> DataFrame:
    return g.select(
        *by,
        "year_month",
        round_half_even(F.col("total_sales")).alias("total_sales"),
        "sales_count",
        round_half_even(F.col("avg_rating")).alias("avg_rating"),
        ts_literal(run_ts).alias("updated_at"),
    )


def finish_products(g: DataFrame, run_ts: str | dt.datetime, by: Sequence[str] = ()) -> DataFrame:
    return g.select(
        *by,
        "product",
        round_half_even(F.col("total_sales")).alias("total_sales"),
        "sales_count",
        round_half_even(F.col("avg_rating")).alias("avg_rating"),
        ts_literal(run_ts).alias("updated_at"),
    )


def finish_top_products(g: DataFrame, run_ts: str | dt.datetime, k: int = TOP_PRODUCTS, by: Sequence[str] = ()) -> DataFrame:
    return top_k(finish_products(g, run_ts, by), "total_sales", "product", k, by)


def finish_geo(g: DataFrame, run_ts: str | dt.datetime, by: Sequence[str] = ()) -> DataFrame:
    four = {
        "total_sales": "geo_total_sales",
        "avg_ticket": "geo_avg_ticket",
        "avg_rating": "geo_avg_rating",
        "latitude": "geo_latitude",
        "longitude": "geo_longitude",
        "avg_freight": "geo_avg_freight",
        "avg_distance_km": "geo_avg_distance_km",
    }
    rounded = g.where(F.col("geo_rows") > 0).select(
        *by,
        "state",
        "region",
        *[round_half_even(F.col(src), 4).alias(out) for out, src in four.items()],
        F.col("geo_sales_count").alias("sales_count"),
        ts_literal(run_ts).alias("updated_at"),
    )
    rounded = storage.materialize(rounded)
    ranked = average_rank_within(rounded, "total_sales", by, "sales_rank") if by else average_rank(rounded, "total_sales", "sales_rank")
    ranked = equal_width_tiers(ranked, "total_sales", "performance_tier", by=by)
    return ranked.select(
        *by,
        "state",
        "region",
        "total_sales",
        "sales_count",
        "avg_ticket",
        "avg_rating",
        "latitude",
        "longitude",
        "avg_freight",
        "avg_distance_km",
        "updated_at",
        "sales_rank",
        "performance_tier",
    )


def finish_top_states(g: DataFrame, run_ts: str | dt.datetime, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    rounded = storage.materialize(
        g.select(
            *by,
            "state",
            round_half_even(F.col("total_sales")).alias("total_sales"),
            F.col("sales_count").alias("order_count"),
            round_half_even(F.col("avg_price")).alias("avg_ticket"),
            round_half_even(F.col("avg_rating")).alias("avg_rating"),
            round_half_even(F.col("avg_freight")).alias("avg_freight"),
        )
    )
    shared = share_of_total(rounded, "total_sales", "sales_share", by=by)
    return top_k(shared, "total_sales", "state", k, by).select(
        *by,
        "state",
        "total_sales",
        "order_count",
        "avg_ticket",
        "avg_rating",
        "avg_freight",
        "sales_share",
        ts_literal(run_ts).alias("updated_at"),
    )


def finish_categories(g: DataFrame, run_ts: str | dt.datetime, by: Sequence[str] = ()) -> DataFrame:
    rounded = storage.materialize(
        g.select(
            *by,
            "category",
            round_half_even(F.col("total_sales")).alias("total_sales"),
            F.col("sales_count").alias("order_count"),
            round_half_even(F.col("avg_price")).alias("avg_ticket"),
            round_half_even(F.col("avg_rating")).alias("avg_rating"),
        )
    )
    shared = share_of_total(rounded, "total_sales", "sales_share", by=by)
    return sort_desc(shared, "total_sales", "category").select(
        *by,
        "category",
        "total_sales",
        "order_count",
        "avg_ticket",
        "avg_rating",
        "sales_share",
        ts_literal(run_ts).alias("updated_at"),
    )


# One table from silver: aggregate, then finish.


def mart_category(silver: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Revenue, mean price, priced-sale count and mean rating per category (2 places)."""
    return finish_category(group_sales(silver, "category"), run_ts)


def mart_state(silver: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Revenue, priced-sale count, mean rating and mean freight per state as stored (2 places)."""
    return finish_state(group_sales(silver, "state"), run_ts)


def mart_monthly(silver: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Revenue, priced-sale count and mean rating per ``yyyy-MM``; NULL dates form ``NaT``."""
    return finish_monthly(monthly_groups(silver), run_ts)


def mart_top_products(
    silver: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS, k: int = TOP_PRODUCTS
) -> DataFrame:
    """The k products with the most rounded revenue (not units); ties by product ascending."""
    return finish_top_products(group_sales(silver, "product"), run_ts, k)


def mart_geo(silver: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """In-box sales per (state, region): eight measures to 4 places, average rank and tier."""
    return finish_geo(geo_groups(silver), run_ts)


def kpi_dashboard(
    silver: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS, days: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """One unrounded row of dashboard figures, with growth of the last ``days`` against all earlier sales.

    All measures come from one aggregation pass; the four exact distinct
    counts share it through Spark's expand-and-partially-aggregate plan.  An
    empty silver gives no row.
    """
    d = F.col("purchase_date")
    if by:
        silver, cutoff = with_overall(silver, by, _cutoff=F.date_sub(F.max(d), days)), F.col("_cutoff")
    else:
        cutoff = cutoff_date(silver, days)
    row = silver.groupBy(*by).agg(
        total("price").alias("total_sales"),
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("price").alias("avg_ticket"),
        F.avg("rating").alias("avg_rating"),
        F.avg("freight").alias("avg_freight"),
        F.count_distinct("state").alias("n_states"),
        F.count_distinct("product").alias("n_products"),
        F.count_distinct("category").alias("n_categories"),
        F.count_distinct("seller").alias("n_sellers"),
        F.min(d).alias("period_start"),
        F.max(d).alias("period_end"),
        *period_sums(d >= cutoff, d < cutoff),
    ).where(F.col("total_orders") > 0)
    row = with_growth(row, "sales_growth_30d", "orders_growth_30d")
    return row.select(
        *by,
        "total_sales",
        "total_orders",
        "avg_ticket",
        "avg_rating",
        "avg_freight",
        "n_states",
        "n_products",
        "n_categories",
        "n_sellers",
        "period_start",
        "period_end",
        ts_literal(run_ts).alias("updated_at"),
        "sales_growth_30d",
        "orders_growth_30d",
    )


def kpi_top_states(
    silver: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS, k: int = 10
) -> DataFrame:
    """The k states with the most revenue, with shares of all states' rounded revenue."""
    return finish_top_states(group_sales(silver, "state"), run_ts, k)


def kpi_categories(silver: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every category with revenue, count, means and revenue share, by revenue descending."""
    return finish_categories(group_sales(silver, "category"), run_ts)


# The refresh: one grouping-sets pass for every grouped table.

_SET_COLUMNS = ["category", "state", "region", "year_month", "product"]
_SETS = {
    "category": ["category"],
    "state": ["state"],
    "month": ["year_month"],
    "product": ["product"],
    "geo": ["state", "region"],
}


def _set_id(members: list[str], columns: list[str]) -> int:
    # Spark's grouping_id: one bit per grouping column, set when the column is not grouped.
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in members)


def gold_aggregates_plan(silver: DataFrame, sets: list[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Raw measures of the grouped gold tables from one pass over silver.

    Grouping sets (by default category, state, month, product and
    (state, region)) expand each row once per set before the map-side partial
    aggregation, so silver is read once; the geographic measures only count
    in-box rows and are computed only when the (state, region) set is asked
    for.  The result has one row per group.
    """
    wanted = sets or list(_SETS)
    geo = "geo" in wanted
    columns = _SET_COLUMNS if geo else [c for c in _SET_COLUMNS if c != "region"]
    rows = silver.select(
        *by,
        *[c for c in columns if c != "year_month"],
        month_key(F.col("purchase_date")).alias("year_month"),
        "price",
        "rating",
        "freight",
        *(["lat", "lon", "distance_km", in_box(F.col("lat"), F.col("lon")).alias("_in_box")] if geo else []),
    )
    measures = sales_measures() + (geo_measures(F.col("_in_box")) if geo else [])
    # Grouped in every set, the ``by`` columns add no bits to the grouping id.
    agg = rows.groupingSets([[*by, *_SETS[n]] for n in wanted], *by, *columns).agg(F.grouping_id().alias("_set"), *measures)
    if not geo:
        agg = agg.withColumn("region", F.lit(None).cast("string"))
    return agg


def gold_aggregates(silver: DataFrame, sets: list[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """``gold_aggregates_plan`` checkpointed, because every grouped table reads its own slice of it."""
    return storage.materialize(gold_aggregates_plan(silver, sets, by))


def _slice(shared: DataFrame, name: str, columns: list[str]) -> DataFrame:
    members = _SETS[name]
    keyed = shared.where(F.col("_set") == _set_id(members, columns))
    for c in members:
        if c != "year_month":
            keyed = keyed.where(F.col(c).isNotNull())
    return keyed


def build_gold(
    silver: DataFrame,
    names: list[str],
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    shared: DataFrame | None = None,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """The named gold tables, with all grouped ones finished from one shared aggregation.

    Beside the published tables, ``products`` names the measures of every product.

    ``shared`` takes the place of that aggregation if a caller has it already.
    """
    needs = {
        "mart_category": "category",
        "mart_state": "state",
        "mart_monthly": "month",
        "mart_top_products": "product",
        "products": "product",
        "mart_geo": "geo",
        "kpi_top_states": "state",
        "kpi_categories": "category",
    }
    sets = [s for s in _SETS if any(needs.get(n) == s for n in names)]
    if sets and shared is None:
        shared = gold_aggregates(silver, sets, by)
    columns = _SET_COLUMNS if "geo" in sets else [c for c in _SET_COLUMNS if c != "region"]

    def part(name: str) -> DataFrame:
        return _slice(shared, name, columns)

    finishers = {
        "mart_category": lambda: finish_category(part("category"), run_ts, by=by),
        "mart_state": lambda: finish_state(part("state"), run_ts, by=by),
        "mart_monthly": lambda: finish_monthly(part("month"), run_ts, by=by),
        "mart_top_products": lambda: finish_top_products(part("product"), run_ts, by=by),
        "products": lambda: finish_products(part("product"), run_ts, by=by),
        "mart_geo": lambda: finish_geo(part("geo"), run_ts, by=by),
        "kpi_dashboard": lambda: kpi_dashboard(silver, run_ts, by=by),
        "kpi_top_states": lambda: finish_top_states(part("state"), run_ts, by=by),
        "kpi_categories": lambda: finish_categories(part("category"), run_ts, by=by),
    }
    return {n: finishers[n]() for n in names}


# Gold table name -> builder, in the order the refresh writes them.
GOLD_TABLES = {
    "mart_category": mart_category,
    "mart_state": mart_state,
    "mart_monthly": mart_monthly,
    "mart_top_products": mart_top_products,
    "mart_geo": mart_geo,
    "kpi_dashboard": kpi_dashboard,
    "kpi_top_states": kpi_top_states,
    "kpi_categories": kpi_categories,
}
# Tables whose rows are ranked: revenue descending, then the key ascending.
RANKED_BY = {"mart_top_products": "product", "kpi_top_states": "state", "kpi_categories": "category"}


def read_gold(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A written gold table read back, in its defined row order where it has one."""
    df = spark.read.parquet(folder)
    return sort_desc(df, "total_sales", RANKED_BY[name]) if name in RANKED_BY else df


SALES_MARTS = ["mart_category", "mart_state", "mart_monthly", "mart_top_products"]
GEO_MARTS = ["mart_geo"]
KPI_TABLES = ["kpi_dashboard", "kpi_top_states", "kpi_categories"]


def publish_gold(
    spark: SparkSession,
    silver: DataFrame,
    lake: storage.Lake,
    names: list[str],
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
) -> dict[str, str]:
    """Build and replace the named gold tables; returns each table's new version folder.

    Every table is written as a new version first and all of them become
    current only after the last write succeeded, so a failure leaves the old
    tables whole.  An empty silver writes nothing and returns an empty dict.
    """
    if silver.isEmpty():
        return {}
    written: dict[str, str] = {}
    for name, table in build_gold(silver, names, run_ts).items():
        written[lake.gold(name)] = storage.write_version(table, lake.gold(name))
    storage.commit_versions(spark, written)
    return {name: f"{lake.gold(name)}/_v/{written[lake.gold(name)]}" for name in names}


def refresh_gold(
    spark: SparkSession,
    silver: DataFrame,
    lake: storage.Lake,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    names: list[str] | None = None,
) -> DataFrame:
    """Replace the gold tables from silver and report ``table_name, row_count`` per table."""
    folders = publish_gold(spark, silver, lake, names or list(GOLD_TABLES), run_ts)
    rows = [(name, spark.read.parquet(folder).count()) for name, folder in folders.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
