"""Text cleaning as column expressions.

Both rules run inside Spark's JVM: no Python function touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space, plus the separators U+001C..U+001F that Python's str.strip also removes.
_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A token is a maximal run of letters (Unicode category L) or of non-letters.
_TOKENS = r"\p{L}+|\P{L}+"

# Up to U+00FF only letters have case, and all but U+00DF have one capital letter.
_SPECIAL = r"[^\x{1}-\x{ff}]|\x{df}"

# A letter that starts a run of letters, but not after a space.
_INNER_START = r"(?<=[^\p{L} ])(?=\p{L})"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space, tabs, newlines and no-break spaces."""
    return F.trim(c, F.lit(_SPACE))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Characters that are not letters stay as they are, so ``cartao_credito``
    becomes ``Cartao_Credito`` and ``tv led 4k`` becomes ``Tv Led 4K``.
    ``initcap`` would split on white space only, which is a different rule.
    A letter whose upper case is two letters keeps only the first of them upper
    (``ßa`` gives ``Ssa``), so that cleaning twice changes nothing.

    Most texts need no look at single tokens: ``initcap`` gives the same once
    every run of letters follows a space, so a mark and a space are put before
    those that don't, and taken out again.
    """
    marked = F.regexp_replace(c, _INNER_START, "\0 ")
    return F.when(c.rlike(_SPECIAL), _title_tokens(c)).otherwise(F.replace(F.initcap(marked), F.lit("\0 "), F.lit("")))


def _title_tokens(c: Column) -> Column:
    """``title_case`` token by token, for any letters."""
    first = lambda t: F.upper(F.substring(t, 1, 1))
    tokens = F.regexp_extract_all(c, F.lit(_TOKENS), 0)
    cased = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(r"^\p{L}"),
            F.concat(F.substring(first(t), 1, 1), F.lower(F.substring(first(t), 2, 9)), F.lower(F.substring(t, 2, 1 << 30))),
        ).otherwise(t),
    )
    return F.array_join(cased, "")


def clean_text(c: Column) -> Column:
    """Strip, then title-case: the rule for the five text fields of a sale."""
    return title_case(strip_text(c))
