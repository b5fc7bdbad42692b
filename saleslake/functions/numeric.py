"""Number parsing and rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from saleslake.functions.text import strip_text

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.  Anything else (1,5 / R$ 10 / NaN / inf /
# 0x1p3 / 1d) is junk.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: Column) -> Column:
    """Text to double; junk, infinities and overflow become NULL, never NaN.

    ``nullif`` reads its first argument once, where a ``when`` on the number would parse the text again.
    """
    s = strip_text(c)
    d = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    return F.nullif(F.nullif(d, F.lit(float("inf"))), F.lit(float("-inf")))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round the scaled double to the nearest integer, ties to even, as NumPy does.

    ``round`` rounds half up and ``bround`` rounds the decimal value, so both
    differ from NumPy on values such as 0.125 or 1.015; scaling the double and
    using ``rint`` gives NumPy's answer.
    """
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)

