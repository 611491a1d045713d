"""Field splitting, numbers and dates as column expressions."""

from decimal import Decimal

from pyspark.sql import functions as F

from ordertrail.functions import (
    field,
    field_count,
    fields,
    parse_decimal,
    plain_decimal,
    valid_timestamp,
    yyyy_mm_dd,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_trailing_empty_fields_are_dropped(spark):
    assert _one(spark, fields("v"), "a,,b,,") == ["a", "", "b"]
    assert _one(spark, field_count(fields("v")), ",,,") == 0
    assert _one(spark, field_count(fields("v")), "") == 0
    assert _one(spark, field_count(fields("v")), None) == 0
    assert _one(spark, fields("v"), '7,"2,5",01') == ["7", '"2', '5"', "01"]
    assert _one(spark, field(fields("v"), 4), "a,b") is None


def test_decimals(spark):
    assert _one(spark, parse_decimal("v"), " 12.50") == Decimal("12.5")
    assert _one(spark, parse_decimal("v"), "-3.10 ") == Decimal("-3.1")
    for bad in ["N/A", "1e5", "", "abc", "1,5", None]:
        assert _one(spark, parse_decimal("v"), bad) is None
    assert _one(spark, plain_decimal(F.col("v").cast("decimal(38,10)")), "15.2500") == "15.25"
    assert _one(spark, plain_decimal(F.col("v").cast("decimal(38,10)")), "3") == "3"
    assert _one(spark, plain_decimal(F.col("v").cast("decimal(38,10)")), "-0.10") == "-0.1"


def test_dates_and_times(spark):
    import datetime as dt

    assert _one(spark, yyyy_mm_dd("v"), "2016-08-03 10:00:00") == dt.date(2016, 8, 3)
    assert _one(spark, yyyy_mm_dd("v"), "2016-02-30") is None
    assert _one(spark, yyyy_mm_dd("v"), "16-08-03") is None
    assert _one(spark, valid_timestamp("v"), "2016-08-03 10:00:09") is not None
    assert _one(spark, valid_timestamp("v"), "2016-08-03") is None
    assert _one(spark, valid_timestamp("v"), "2016-08-03 25:00:00") is None
