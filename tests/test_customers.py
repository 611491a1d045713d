"""Forecast of next month's buyers: accuracy on a month it has not seen, and small histories."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordertrail.functions import yyyy_mm_dd
from ordertrail.plans.customers import next_month_buyers
from ordertrail.plans.files import orders
from tests.tables import lines_table, write_tables


def test_forecast_ranks_at_least_as_well_as_past_orders(spark, sf001):
    cutoff = dt.date(2016, 11, 1)
    placed = orders(spark, sf001).select("uid", yyyy_mm_dd("buy_time").alias("day"))
    past = placed.where(F.col("day") < cutoff).groupBy("uid").agg(F.count(F.lit(1)).cast("double").alias("past"))
    bought = placed.where((F.col("day") >= cutoff) & (F.col("day") < dt.date(2016, 12, 1))).select("uid").distinct()
    judged = (next_month_buyers(spark, sf001, cutoff).join(past, "uid", "left").fillna(0.0, ["past"])
              .join(bought.withColumn("label", F.lit(1.0)), "uid", "left").fillna(0.0, ["label"]).cache())
    area = lambda column: BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(judged)
    assert judged.count() > 1000
    assert area("probability") >= area("past") - 0.01
    mean, share = judged.agg(F.avg("probability"), F.avg("label")).first()
    assert abs(mean - share) < 0.05


def test_forecast_without_earlier_months(spark):
    # Made-up lines: two users seen in October only, one of whom ordered; one seen later.
    folder = write_tables(
        spark, click_lines=lines_table("c", ["uid,click_time,pid", "a,2016-10-03 10:00:00,p", "b,2016-10-04 10:00:00,p", ",2016-10-04 10:00:00,p"]),
        order_lines=lines_table("o", ["uid,buy_time,price,qty,cate_id,discount", "a,2016-10-05,3,1,7,1", "c,2016-11-05,3,1,7,1", "a,bad,3,1,7,1"]))
    assert sorted(map(tuple, next_month_buyers(spark, folder).collect())) == [("a", 0.5), ("b", 0.5)]
    assert next_month_buyers(spark, folder, dt.date(2016, 10, 1)).count() == 0
