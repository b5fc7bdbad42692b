"""Strict JSON handling on top of Spark's variant type.

Spark's lenient JSON functions accept single quotes, ``NaN`` and text after the
first value (``[1,2] xx`` has two elements for ``json_array_length``).  The
checks below therefore put the text into an object, between a key of its own
and a second key that holds a hash of the text.  Only if the parser finds
exactly these two keys was the text one standard JSON value, with optional
white space around it.  The parser's limits on the length of strings and
numbers and on nesting are lifted, as no standard response may be refused.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

# Standard JSON allows repeated object keys; like most parsers, keep the last value.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let the strict parse accept objects with a repeated key, the last value winning."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


# No limit on strings, numbers or nesting beyond what memory holds.
_NO_LIMIT = str(2**31 - 1)
_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
}


def array_elements(c: Column) -> Column:
    """``array<variant>`` of the text's elements if it is exactly one JSON array, else NULL.

    One variant holds at most 128 MiB.  Here only each element becomes a
    variant, so an array may be as long as a string can be.  A number too large
    for a double becomes infinite.
    """
    mark = F.xxhash64(c)
    wrapped = F.concat(F.lit('{"items":'), c, F.lit(',"mark":['), mark.cast("string"), F.lit("]}"))
    parsed = F.from_json(wrapped, "map<string,array<variant>>", _STRICT)
    items, marks = F.get(F.map_values(parsed), F.lit(0)), F.get(F.map_values(parsed), F.lit(1))
    alone = (F.size(parsed) == 2) & (F.get(F.map_keys(parsed), F.lit(0)) == "items")
    return F.when(alone & (F.try_variant_get(F.get(marks, F.lit(0)), "$", "bigint") == mark), items)


def parse_strict(c: Column) -> Column:
    """Variant of the text's single JSON value, or NULL if it is not exactly one valid value."""
    items = array_elements(F.concat(F.lit("["), c, F.lit("]")))
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (empty objects included)."""
    return F.coalesce(object_fields(v).isNotNull(), F.lit(False))


def field_text(v: Column, key: str) -> Column:
    """A top-level field of a JSON object as text.

    Strings give their decoded text, numbers their decimal text, booleans
    ``true``/``false``, objects and lists their JSON text; JSON null, a missing
    key or a value that is not an object give NULL.
    """
    path = "$['" + key.replace("'", "\\'") + "']"
    return F.try_variant_get(v, path, "string")


def object_fields(v: Column) -> Column:
    """``map<string,variant>`` of a JSON object's fields; NULL for any other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_nested(text: Column) -> Column:
    """True for the compact JSON text of an object that has fields."""
    return text.startswith("{") & (text != "{}")
