"""Typing, cleaning and deduplication of flattened sale documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from saleslake.functions.dates import date_ok, parse_dmy
from saleslake.functions.numeric import to_number
from saleslake.functions.text import clean_text
from saleslake.operators.partitioning import broadcast_if_small
from saleslake.schema import NUMERIC_FIELDS, SALE_KEY, TEXT_FIELDS
from saleslake.storage import materialize


def clean_texts(df: DataFrame, columns: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Strip and title-case the text columns that are present."""
    return df.withColumns({c: clean_text(F.col(c)) for c in columns if c in df.columns})


def coerce_numbers(df: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Convert the numeric columns that are present to doubles; junk becomes NULL."""
    return df.withColumns({c: to_number(F.col(c)) for c in columns if c in df.columns})


def check_dates(df: DataFrame, column: str = "purchase_date") -> DataFrame:
    """Parse a day/month/year text column in place and add ``date_text`` and ``date_ok``.

    ``date_ok`` is false for a value that is neither NULL, empty, nor a real
    ``d/M/yyyy`` date; the daily silver build fails on such values.
    """
    text = F.col(column)
    return df.withColumns(
        {
            "date_text": text,
            "date_ok": date_ok(text),
            column: parse_dmy(text),
        }
    )


def type_sales(flat: DataFrame) -> DataFrame:
    """Flattened text fields to typed sale columns: cleaned texts, doubles, a date and its check."""
    return check_dates(coerce_numbers(clean_texts(flat)))


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str] = SALE_KEY,
    order_by: Sequence[str | Column] = ("id",),
) -> DataFrame:
    """Keep the first row of each key by ``order_by``; NULL keys count as equal.

    Written as ``row_number() == 1`` so Catalyst plans a window group limit:
    each map task keeps only its first row per key before the shuffle, which
    bounds what a hot key sends to one reducer.
    """
    order = [F.col(c).asc() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def assert_dates_ok(df: DataFrame, what: str = "purchase_date") -> None:
    """Fail before anything is written if a row has a malformed date."""
    bad = df.where(~F.col("date_ok")).select("id", "date_text").limit(5).collect()
    if bad:
        sample = ", ".join(f"id {r['id']}: {r['date_text']!r}" for r in bad)
        raise ValueError(f"malformed {what} values, for example {sample}")


def merge_newest(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str] = SALE_KEY,
    day: str = "load_day",
    row_id: str = "bronze_id",
) -> DataFrame:
    """Merge rows into a table holding one row per key: per key, the newest ``day`` wins, then the lowest ``row_id``.

    ``incoming`` must already hold one row per key (persist it: it is read
    several times).  Only the keys present in ``incoming`` are decided: their
    stored and incoming (day, id) pairs are matched with a null-safe join, the
    losing side's ids are dropped with anti joins, and everything else in
    ``stored`` passes through.  When the incoming rows number at most
    ``BROADCAST_ROWS`` (counted first), every small side is broadcast, so the
    stored table is only scanned, never shuffled; larger merges shuffle.
    """
    n_in = incoming.count()
    mine = stored.select(*keys, F.col(day).alias("_st_day"), F.col(row_id).alias("_st_id"))
    theirs = incoming.select(*[F.col(k).alias(f"_in_{k}") for k in keys], F.col(day).alias("_in_day"), F.col(row_id).alias("_in_id"))
    theirs = broadcast_if_small(theirs, n_in)
    matched = mine.join(theirs, [mine[k].eqNullSafe(theirs[f"_in_{k}"]) for k in keys], "inner")
    incoming_wins = (F.col("_in_day") > F.col("_st_day")) | (
        (F.col("_in_day") == F.col("_st_day")) & (F.col("_in_id") <= F.col("_st_id"))
    )
    # At most one row per arriving key, and read twice below.
    decided = materialize(matched.select(incoming_wins.alias("_wins"), "_st_id", "_in_id"))
    stored_out = broadcast_if_small(decided.where("_wins").select(F.col("_st_id").alias(row_id)), n_in)
    incoming_out = broadcast_if_small(decided.where(~F.col("_wins")).select(F.col("_in_id").alias(row_id)), n_in)
    kept = stored.join(stored_out, row_id, "left_anti")
    added = incoming.join(incoming_out, row_id, "left_anti")
    return kept.unionByName(added)
