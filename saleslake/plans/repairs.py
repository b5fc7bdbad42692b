"""Finding values that were lost or misread on their way into silver, so that they can be put right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from saleslake import storage
from saleslake.functions.dates import date_ok, parse_dmy
from saleslake.functions.numeric import to_number
from saleslake.functions.text import strip_text
from saleslake.operators.partitioning import broadcast_if_small
from saleslake.schema import NUMERIC_FIELDS

#: A number with a decimal comma; its thousands may be set apart by points.
_DECIMAL_COMMA = r"^[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+$"
#: An amount in reais that may mean thousands or three decimals.
_AMBIGUOUS = r"^[0-9]{1,3}\.[0-9]{3}$"


def recover_date(text: Column) -> Column:
    """The date in a text written day/month/year, day-month-year or year-month-day; NULL for any other text."""
    s = strip_text(text)
    day_first = F.when(s.rlike("^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"), F.try_to_date(s, "d-M-yyyy"))
    year_first = F.when(s.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(s, "yyyy-M-d"))
    return F.coalesce(parse_dmy(s), day_first, year_first)


def recover_number(text: Column) -> Column:
    """The number in a text with a currency sign or a decimal comma; NULL where its meaning isn't plain."""
    s = strip_text(text)
    in_reais = s.startswith("R$")
    amount = F.when(in_reais, strip_text(F.substring(s, 3, 1 << 30))).otherwise(s)
    with_point = F.translate(amount, ",.", ".")  # a comma becomes the point, points go
    return F.when(amount.rlike(_DECIMAL_COMMA), to_number(with_point)).when(~(in_reais & amount.rlike(_AMBIGUOUS)), to_number(amount))


def recover_unread_values(flat: DataFrame) -> DataFrame:
    """Dates and numbers that silver discards although their meaning is plain, one row for each, with the right value.

    ``flat`` has the documents' fields as text.  Only unread values are looked
    at twice.
    """
    unread = {"purchase_date": ~date_ok(F.col("purchase_date"))}
    unread |= {c: F.col(c).isNotNull() & to_number(F.col(c)).isNull() for c in NUMERIC_FIELDS}
    values = F.array(*(F.when(lost, F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_text"))) for c, lost in unread.items()))
    lost = flat.select(F.col("id").alias("bronze_id"), F.explode(F.array_compact(values)).alias("value")).select("bronze_id", "value.*")
    is_date = F.col("field") == "purchase_date"
    read = lost.withColumns(
        {
            "date_value": F.when(is_date, recover_date(F.col("raw_text"))),
            "number_value": F.when(~is_date, recover_number(F.col("raw_text"))),
        }
    )
    return read.where("date_value IS NOT NULL OR number_value IS NOT NULL")


def flag_price_outliers(silver: DataFrame, factor: float = 10.0) -> DataFrame:
    """Sales whose price is at least ``factor`` times their product's median price, or at most that part of it.

    The median is exact.  It comes from the number of sales at each price, so
    the rows of a much-sold product are counted before they meet.  Only
    products that have such a price at all are looked up again in silver.
    """
    if not factor > 1:
        raise ValueError(f"factor must be above 1, not {factor}")
    priced = silver.where("product IS NOT NULL AND price IS NOT NULL").select("bronze_id", "product", "price")
    high = lambda price: price >= F.lit(float(factor)) * F.col("median_price")
    low = lambda price: price * F.lit(float(factor)) <= F.col("median_price")
    prices = priced.groupBy("product", "price").agg(F.count(F.lit(1)).alias("sales"))
    products = prices.groupBy("product").agg(
        F.percentile("price", 0.5, F.col("sales")).alias("median_price"), F.min("price").alias("least"), F.max("price").alias("most")
    )
    suspect = products.where((F.col("median_price") > 0) & (high(F.col("most")) | low(F.col("least"))))
    suspect = storage.materialize(suspect.select("product", "median_price"))
    sales = priced.join(broadcast_if_small(suspect, suspect.count()), "product")
    direction = F.when(high(F.col("price")), "high").when(low(F.col("price")), "low")
    return sales.select("bronze_id", "product", "price", "median_price", direction.alias("direction")).where("direction IS NOT NULL")
