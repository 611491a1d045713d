"""Jobs that follow whole visits: reach, bounces and common paths."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions import valid_timestamp, yyyy_mm_dd
from ordertrail.operators.erasure import erase_users, subjects
from ordertrail.operators.parse import parse_clicks
from ordertrail.operators.sessions import session_ends, session_starts
from ordertrail.operators.visitors import DailyVisitors
from ordertrail.plans.customers import support
from ordertrail.plans.files import clicks
from ordertrail.plans.reports import SESSION_GAP_SECONDS
from ordertrail.session import run_dir, shared_dir
from ordertrail.sources import read_lines, read_table


def _timed_visits(spark: SparkSession, root: str) -> DataFrame:
    visits = parse_clicks(read_lines(spark, root, "visit_lines"))
    return visits.where("uid != ''").withColumn("ts", valid_timestamp("click_time")).where("ts is not null")


def page_bounce_rate(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per landing page, the share of sessions that end on it, and of those that see no other page."""
    ends = session_ends(_timed_visits(spark, root), "uid", "ts", gap_seconds, "pid", then_by=["file", "line_no"])
    share = lambda which: F.avg(F.when(which, 1.0).otherwise(0.0))
    return ends.groupBy(F.col("first_item").alias("pid")).agg(
        F.count(F.lit(1)).alias("sessions"), share(F.col("first_item") == F.col("last_item")).alias("end_share"),
        share(F.col("one_item")).alias("bounce_rate"))


def frequent_page_paths(spark: SparkSession, root: str, min_share: float = 0.005, min_sessions: int = 10,
                        gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Page sequences that at least ``min_share`` of all visits follow, with or without other pages in between.

    A visit is one row with its pages in order, so it has to fit a task.
    Pages that too few visits see are in no such sequence and are left out.
    """
    shared_dir(spark)
    started = session_starts(_timed_visits(spark, root), "uid", "ts", gap_seconds)
    ordered = F.array_sort(F.collect_list(F.struct("ts", "file", "line_no", "pid")))["pid"]
    visits = started.groupBy("uid", "start").agg(ordered.alias("pages")).select(
        F.filter("pages", lambda page, i: (i == 0) | (page != F.get("pages", i - 1))).alias("pages")).checkpoint()
    least = support(visits.count(), min_share, min_sessions)
    mining = PrefixSpan(minSupport=least, maxPatternLength=(1 << 31) - 1)
    found = mining.findFrequentSequentialPatterns(visits.select(F.transform("pages", lambda page: F.array(page)).alias("sequence")))
    path = F.flatten("sequence")
    return found.where(F.size("sequence") >= 2).select(
        F.array_join(path, ",").alias("path"), F.size("sequence").alias("length"), F.col("freq").alias("sessions"))


def visitors_by_date_range(spark: SparkSession, root: str, ranges: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Estimated distinct visitors of every range of days, from one stored summary a day.

    ``ranges`` has ``first_day`` and ``last_day``, both inclusive; without it,
    the 1, 7 and 30 days up to every day with a click are looked up.
    """
    stored = DailyVisitors(spark, path or run_dir(spark, "visitors_by_date_range"))
    for site in (clicks(spark, root), parse_clicks(read_lines(spark, root, "visit_lines"))):
        stored.add(site.select(yyyy_mm_dd("click_time").alias("day"), "uid").where("day is not null and uid != ''"))
    if ranges is None:
        lengths = F.explode(F.array(*[F.lit(n) for n in (1, 7, 30)]))
        ranges = stored.days().select("day", lengths.alias("n")).select(
            F.expr("date_sub(day, n - 1)").alias("first_day"), F.col("day").alias("last_day"))
    return stored.in_ranges(ranges)


def user_erasure(spark: SparkSession, root: str, uids: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Write all tables anew without the rows about some users; return how many rows of each went.

    ``uids`` (``uid``) names the users; without it, those who withdrew their
    age.  The tables go below ``path``.
    """
    if uids is None:
        uids = read_table(spark, root, "user_dim_changes", ["uid", "age"]).where("age is null").select("uid")
    target = path or run_dir(spark, "user_erasure")
    users = uids.where("uid != ''").select("uid").distinct()
    users.write.parquet(f"{target}/_request")  # its size tells Spark how to join it
    tables = {name: read_table(spark, root, name) for name in subjects()}
    return erase_users(tables, spark.read.parquet(f"{target}/_request"), target)
