"""Bronze sale documents: the twelve known fields as text, and whatever else the documents hold."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from saleslake import storage
from saleslake.functions.json import allow_duplicate_keys, field_text, is_nested, object_fields, parse_strict
from saleslake.schema import SALE_FIELDS


def flatten_documents(bronze: DataFrame, keep: tuple[str, ...] = ("id", "partition_date"), further: bool = False) -> DataFrame:
    """The twelve known fields of every document as raw, uncleaned text columns.

    Keys match exactly (case and accents included).  A field that is JSON null
    or missing, and every field of a document that is not a JSON object, is
    NULL.  Other keys are ignored, or with ``further`` kept together in a
    column of that name.  ``keep`` lists bronze columns carried along.
    """
    allow_duplicate_keys(bronze.sparkSession)
    doc = parse_strict(F.col("data"))
    fields = [field_text(doc, key).alias(name) for name, key in SALE_FIELDS.items()]
    return bronze.select(*keep, *fields, *([further_fields(doc).alias("further")] if further else []))


def further_fields(doc: Column) -> Column:
    """What an object holds beyond the known fields, as JSON text; NULL if nothing.

    A known field counts as further where it holds an object with fields of its own.
    """
    unknown = lambda key, value: ~key.isin(*SALE_FIELDS.values()) | is_nested(F.to_json(value))
    found = F.map_filter(object_fields(doc), unknown)
    return F.when(F.size(found) > 0, F.to_json(found))


def further_paths(further: DataFrame) -> DataFrame:
    """The field paths in a column ``further``: ``field``, ``keys`` (from the outermost in) and ``rows`` that hold it.

    Documents are first counted by shape, that is by their field names and the
    types of their values, so only one document of each shape is taken apart,
    one level of nesting at a time.  ``field`` joins the keys by dots; where
    keys hold dots themselves, it may stand for more than one list of keys,
    and is then counted once for each document.
    """
    text = further.where(F.col("further").isNotNull()).select("further")
    shapes = text.groupBy(F.schema_of_variant(F.parse_json("further")).alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"), F.any_value("further").alias("value")
    )
    level = storage.materialize(shapes.select("shape", "rows", F.array().cast("array<string>").alias("keys"), "value"))
    found = []
    while not level.isEmpty():
        fields = level.select("shape", "rows", "keys", F.explode(object_fields(F.parse_json("value"))).alias("key", "inner"))
        fields = storage.materialize(fields.select("shape", "rows", F.array_append("keys", F.col("key")).alias("keys"), F.to_json("inner").alias("value")))
        found.append(fields.where(~is_nested(F.col("value"))))
        level = fields.where(is_nested(F.col("value")))
    if not found:
        return further.sparkSession.createDataFrame([], "field string, keys array<array<string>>, rows bigint")
    leaves = reduce(DataFrame.unionAll, found).select("shape", "rows", "keys", F.array_join("keys", ".").alias("field"))
    by_shape = leaves.groupBy("shape", "rows", "field").agg(F.collect_set("keys").alias("keys"))
    return by_shape.groupBy("field").agg(F.array_distinct(F.flatten(F.collect_set("keys"))).alias("keys"), F.sum("rows").alias("rows"))


def field_value(further: Column, places: Sequence[Sequence[str]]) -> Column:
    """The value at one of the ``places`` (lists of keys) in JSON text, itself as JSON text.

    NULL where the field is missing, JSON null, or an object with fields of its own.
    """
    found = []
    for keys in places:
        value = F.parse_json(further)
        for key in keys:
            value = F.try_element_at(object_fields(value), F.lit(key))
        text = F.to_json(value)
        found.append(F.when((text != "null") & ~is_nested(text), text))
    return F.coalesce(*found)


def discover_extra_fields(bronze: DataFrame) -> DataFrame:
    """Schema-drift report: every field path beyond the twelve known keys and its row count.

    Nested objects give dotted paths at any depth, lists are not entered, and
    an object under a known key contributes its inner paths.  ``rows`` counts
    the documents holding the path, JSON null values included.
    """
    allow_duplicate_keys(bronze.sparkSession)
    return further_paths(bronze.select(further_fields(parse_strict(F.col("data"))).alias("further"))).select("field", "rows")
