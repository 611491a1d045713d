"""Distinct visitors of any date range, from one small summary a day.

A day's visitors are kept as a mergeable sketch (HyperLogLog) of a few
kilobytes.  The visitors of a range are estimated from the union of its days'
sketches, in which a person counts once, however many days they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 2**14 registers: a standard error below 1 %.
_REGISTERS = 14


class DailyVisitors:
    """The table of daily sketches at ``path``: ``day, visitors``.

    Clicks can be added in any order, also more than once: a sketch does not
    change when it meets a visitor again.  A day added in parts has a row for
    each part.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, clicks: DataFrame) -> None:
        """Summarise ``clicks`` (``day, uid``) and keep nothing else of them."""
        (clicks.groupBy("day").agg(F.hll_sketch_agg("uid", F.lit(_REGISTERS)).alias("visitors"))
         .write.mode("append").parquet(self.path))

    def days(self) -> DataFrame:
        """``day``: all days with a click."""
        return self.spark.read.parquet(self.path).select("day").distinct()

    def in_ranges(self, ranges: DataFrame) -> DataFrame:
        """Estimated distinct visitors of every range ``first_day, last_day`` (inclusive), 0 if it has no click."""
        asked = ranges.select("first_day", "last_day").distinct()
        days = asked.where("first_day <= last_day").select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
        met = days.join(self.spark.read.parquet(self.path), "day").groupBy("first_day", "last_day").agg(
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors"))
        return asked.join(met, ["first_day", "last_day"], "left").withColumn("visitors", F.coalesce("visitors", F.lit(0)).cast("long"))
