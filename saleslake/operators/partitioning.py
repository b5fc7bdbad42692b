"""Spreading CPU-heavy row work over all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


# A scan with this many splits is parsed as it is: each split takes bounded time, however many cores are free.
ENOUGH_SPLITS = 32


def spread(scan: DataFrame) -> DataFrame:
    """Round-robin a table's ``scan`` over the cluster's cores when it has only a few splits.

    Parsing JSON documents costs far more per byte than reading them, and a
    small Parquet file with few row groups gives only one or two tasks.  Apply
    it to a bare scan, whose splits are known without running a job; filters
    and column choices added later still reach the scan.  Larger tables are
    returned unchanged, so their documents are never shuffled.
    """
    target = min(scan.sparkSession.sparkContext.defaultParallelism, ENOUGH_SPLITS)
    return scan if scan.rdd.getNumPartitions() >= target else scan.repartition(target)


# Largest row count broadcast without a shuffle: about a hundred megabytes of keys.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its known row count is at most ``max_rows``.

    The count is checked by the caller (usually of a persisted frame), so a
    broadcast never grows with the data; beyond the limit the join shuffles
    both sides as usual.
    """
    return F.broadcast(df) if rows <= max_rows else df
