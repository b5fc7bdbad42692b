"""Strict day/month/year dates and month keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# One- or two-digit day and month and a four-digit year, nothing else.
_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_dmy(c: Column) -> Column:
    """``d/M/yyyy`` text to a date; NULL when the text is not a real calendar date."""
    return F.when(c.rlike(_DMY), F.try_to_date(c, "d/M/yyyy"))


def date_ok(c: Column) -> Column:
    """True when the text is NULL, empty, or a real day/month/year date."""
    return c.isNull() | (c == "") | parse_dmy(c).isNotNull()


def month_key(d: Column, missing: str = "NaT") -> Column:
    """``yyyy-MM`` of a date; a NULL date gets the label ``missing``."""
    return F.coalesce(F.date_format(d, "yyyy-MM"), F.lit(missing))
