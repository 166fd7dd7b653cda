"""Request bodies, search patterns and ticket codes at their limits. All rows are made up for the test."""

from pyspark.sql import functions as F

from bazaar.functions.columns import parse_body
from bazaar.operators import tickets


def test_only_a_single_object_is_a_body(spark):
    bodies = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},"b":2', "[1]", "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", parse_body("body").isNotNull().alias("ok"))
    assert [r["ok"] for r in rows.collect()] == [True, True] + [False] * 7


def test_long_ticket_codes_match(spark):
    got = spark.createDataFrame([("CPTKT-1234567890123456789-12",)], "code string").select(F.regexp_extract("code", tickets.CODE, 1))
    assert got.first()[0] == "1234567890123456789"
