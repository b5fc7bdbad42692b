"""JSON arrays and documents are taken whole or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saleslake.functions.json import allow_duplicate_keys, field_text, parse_strict
from saleslake.functions.text import clean_text
from saleslake.sources.payloads import explode_payloads, validate_payloads
from saleslake.storage import Lake, create_layers, read_partitioned
from saleslake.schema import BRONZE_SCHEMA

NOW = dt.datetime(2024, 7, 1)


def payloads(spark, bodies):
    return spark.createDataFrame([(i, "u", NOW, 200, b) for i, b in enumerate(bodies)], "payload_id long, url string, fetched_at timestamp, status int, body string")


@pytest.mark.parametrize(
    ("body", "elements"),
    [
        (' [1, null, {"a": 1, "a": 2}] \n', 3),
        ('["' + "x" * 21_000_000 + '"]', 1),
        ("[" * 1100 + "]" * 1100, 1),
        ("[1, " + "9" * 1200 + "]", 2),
        ("[1]]", None),
        ('[1],"mark":[5]', None),
        ("[1]] trailing", None),
        ('[{"a":1}]]x', None),
        ('[1],"mark":5', None),
        ('[1],"x":[2]', None),
        ("[NaN]", None),
        ("['a']", None),
        ("[1", None),
        ('"[1]"', None),
        ('{"a":[1]}', None),
        ("[]", None),
        ("", None),
        (None, None),
    ],
)
def test_only_whole_arrays_are_valid(spark, body, elements):
    row = validate_payloads(payloads(spark, [body])).first()
    assert (row["valid"], row["elements"]) == (elements is not None, elements)


def test_an_array_larger_than_one_variant_is_valid(spark):
    element = """concat('{"t":"', repeat('x', cast(id + 1000000 as int)), '"}')"""
    large = spark.range(1).selectExpr("id as payload_id", "'u' as url", "200 as status", f"concat('[', array_join(array_repeat({element}, 135), ','), ']') as body")
    assert validate_payloads(large).first()["elements"] == 135


def test_documents_with_trailing_text_have_no_fields(spark):
    allow_duplicate_keys(spark)
    texts = ['{"a":"1"}', '{"a":"1"}] junk', '{"a":"1"},2', '{"a":"1"} x', ' {"a":"1"} ']
    rows = spark.createDataFrame([(t,) for t in texts], "data string").select(field_text(parse_strict(F.col("data")), "a").alias("a")).collect()
    assert [r["a"] for r in rows] == ["1", None, None, None, "1"]


def test_fields_beyond_the_usual_parser_limits_are_read(spark):
    allow_duplicate_keys(spark)
    text = '{"a":"' + "x" * 21_000_000 + '","b":' + "[" * 1100 + "]" * 1100 + "}"
    doc = parse_strict(F.col("data"))
    row = spark.createDataFrame([(text,)], "data string").select(F.length(field_text(doc, "a")).alias("a")).first()
    assert row["a"] == 21_000_000


def test_title_case_is_stable_for_letters_with_two_capitals(spark):
    row = spark.createDataFrame([("ßa ﬁm",)], "t string").select(clean_text(F.col("t")).alias("once")).select("once", clean_text(F.col("once")).alias("twice")).first()
    assert row["once"] == row["twice"] == "Ssa Fim"


def test_new_bronze_table_reads_as_empty(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    create_layers(spark, lake)
    assert read_partitioned(spark, lake.bronze, BRONZE_SCHEMA).count() == 0
