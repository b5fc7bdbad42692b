"""Measures over aggregated groups: totals, ranks, shares, tiers and top-k.

Each works on a whole table or, with ``by``, separately within the rows that
share those columns, such as a load day.  None of these moves all groups into one task.  Table-wide values (the revenue
base of a share, the range of the tiers) are scalar subqueries that Spark
computes once and hands to every task as a literal; the average rank is
computed per value range and offset by the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from saleslake.functions.numeric import round_half_even
from saleslake.schema import TIER_LABELS
from saleslake.storage import materialize


def total(c: str) -> Column:
    """Sum of the non-null values; 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def with_overall(df: DataFrame, by: Sequence[str], **measures: Column) -> DataFrame:
    """Add measures taken over all rows that share the ``by`` columns (which must not be NULL)."""
    return df.join(df.groupBy(*by).agg(*(c.alias(name) for name, c in measures.items())), list(by))


def average_rank_within(df: DataFrame, value: str, by: Sequence[str], out: str = "rank") -> DataFrame:
    """``average_rank`` within each ``by``; for few rows each, as one task ranks all of them."""
    position = F.rank().over(Window.partitionBy(*by).orderBy(F.col(value).desc()))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*by, value))
    return df.withColumn(out, position + (ties - 1) / 2.0)


def average_rank(df: DataFrame, value: str, out: str = "rank", buckets: int | None = None) -> DataFrame:
    """Add the descending rank of ``value`` as a double; ties share their mean position.

    For values 10, 7, 7, 3 the ranks are 1, 2.5, 2.5, 4, so n rows always sum
    to n(n+1)/2.  Rows without a value are dropped.  Rows are dealt into
    ``buckets`` ranges of about the same size and ranked within them.  Equal
    values may lie in several ranges, so that a value that most rows share
    isn't ranked by one task; a table with two rows per range settles those.
    """
    v = F.col(value)
    order = [v.desc(), F.xxhash64(*df.columns)]
    rows = df.where(v.isNotNull())
    rows = rows.repartitionByRange(buckets, *order) if buckets else rows.repartitionByRange(*order)
    down = Window.partitionBy("_range").orderBy(v.desc())
    ranked = materialize(
        rows.withColumn("_range", F.spark_partition_id()).select(
            "*",
            F.rank().over(down).alias("_place"),
            F.count(F.lit(1)).over(down.rangeBetween(Window.currentRow, Window.currentRow)).alias("_ties"),
        )
    )

    # One row per range: small by construction, so the broadcasts below are safe.
    ends = F.struct(v.alias("value"), "_place", "_ties")
    ranges = ranked.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.array_distinct(F.array(F.min(ends), F.max(ends))).alias("_ends"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", "_ends", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    borders = ranges.select("_before", F.explode("_ends").alias("_end")).groupBy(F.col("_end.value").alias(value))
    borders = borders.agg(F.min(F.col("_before") + F.col("_end._place")).alias("_first"), F.sum("_end._ties").alias("_all_ties"))

    placed = ranked.join(F.broadcast(ranges.drop("_ends")), "_range").join(F.broadcast(borders), value, "left")
    first, ties = F.coalesce("_first", F.col("_before") + F.col("_place")), F.coalesce("_all_ties", "_ties")
    return placed.select(*df.columns, (first + (ties - 1) / 2.0).cast("double").alias(out))


def running_before(df: DataFrame, order: Sequence[str], amount: Column) -> DataFrame:
    """For each row, the sum of ``amount`` over the rows before it in ``order``: the order columns and ``before``.

    The order columns must tell rows apart.  Only they are sorted; sums run
    within each sorted partition, and one row per partition carries the total
    of the partitions before it.
    """
    sorted_rows = materialize(
        df.select(*order, amount.cast("long").alias("_n"))
        .orderBy(*order)
        .select(*order, "_n", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"))
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = sorted_rows.groupBy("_part").agg(F.sum("_n").alias("_n"))
    totals = totals.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_parts_before"))
    within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    running = sorted_rows.withColumn("_own_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    return running.join(totals, "_part").select(*order, (F.col("_parts_before") + F.col("_own_before")).alias("before"))


def share_of_total(df: DataFrame, value: str, out: str = "share", digits: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's percentage of the column total, rounded half to even; NULL if the total is 0."""
    if by:
        df, base = with_overall(df, by, _total=F.sum(value)), F.col("_total")
    else:
        base = df.select(F.sum(value)).scalar()
    return df.withColumn(out, round_half_even(F.try_divide(F.col(value), base) * 100, digits)).drop("_total")


def equal_width_tiers(
    df: DataFrame, value: str, out: str = "tier", labels: Sequence[str] = TIER_LABELS, by: Sequence[str] = ()
) -> DataFrame:
    """Label rows by three equal-width, right-closed bins over [min, max] of ``value``.

    With step = (max - min) / 3, a value up to min + step gets the first label,
    up to min + 2*step the second, and the rest the third.  When every value
    is equal, all rows get the middle label.  Bins are equal-width, not
    equal-count.
    """
    low, mid, high = labels
    ends = F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))
    if by:
        df, span = with_overall(df, by, _span=ends), F.col("_span")
    else:
        span = df.select(ends).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    step = (hi - lo) / 3
    x = F.col(value)
    tier = (
        F.when(lo == hi, F.lit(mid))
        .when(x <= lo + step, F.lit(low))
        .when(x <= lo + 2 * step, F.lit(mid))
        .otherwise(F.lit(high))
    )
    return df.withColumn(out, tier).drop("_span")


def top_k(df: DataFrame, value: str, key: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest ``value``, ties broken by ``key`` ascending.

    Planned as a take-ordered (or a window group limit): each partition keeps
    its own k best rows and only those are merged.
    """
    if by:
        best_first = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(key).asc())
        return df.withColumn("_place", F.row_number().over(best_first)).where(F.col("_place") <= k).drop("_place")
    return df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


def sort_desc(df: DataFrame, value: str, key: str) -> DataFrame:
    """All rows by ``value`` descending, ties by ``key`` ascending."""
    return df.orderBy(F.col(value).desc(), F.col(key).asc())
