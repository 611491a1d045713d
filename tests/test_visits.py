"""Reach, bounces, paths, baskets and erasure, against hand-worked rows and plain counting."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from ordertrail.operators.visitors import DailyVisitors
from ordertrail.plans import customers, visits
from tests.tables import lines_table, topic_table, write_tables

CLICKS, ORDERS = "uid,click_time,pid", "uid,buy_time,price,qty,cate_id,discount"


def _visits(spark, lines):
    return write_tables(spark, visit_lines=lines_table("v.csv", [CLICKS, *lines]))


def test_bounces_by_hand(spark):
    folder = _visits(spark, [
        "a,2016-08-01 10:00:00,1", "a,2016-08-01 10:00:00,1",  # a reload ends no bounce
        "a,2016-08-01 10:31:00,1", "a,2016-08-01 10:32:00,2", "a,2016-08-01 10:33:00,1",  # ends where it began
        "b,2016-08-01 10:00:00,1", "b,2016-08-01 10:30:00,2", "b,2016-08-01 11:00:01,3",  # 30 minutes are no pause, one second more is
        ",2016-08-01 10:00:00,1", "c,2016-08-01,1", "c,2016-08-01 10:00:00"])
    got = {r.pid: (r.sessions, round(r.end_share, 6), round(r.bounce_rate, 6)) for r in visits.page_bounce_rate(spark, folder).collect()}
    assert got == {"1": (3, 0.666667, 0.333333), "3": (1, 1.0, 1.0)}


def _follows(pages, path):
    left = iter(pages)
    return all(p in left for p in path)


def test_paths_equal_trying_every_sequence(spark):
    pick = random.Random(2)
    walks = [[pick.choice("1123") for _ in range(pick.randrange(1, 6))] for _ in range(40)]
    lines = [f"u{u},2016-08-01 10:00:{i:02d},{p}" for u, walk in enumerate(walks) for i, p in enumerate(walk)]
    merged = [[p for i, p in enumerate(w) if i == 0 or p != w[i - 1]] for w in walks]
    tried = {path for w in merged for n in range(2, len(w) + 1) for path in combinations(w, n)}
    counts = {",".join(path): sum(_follows(w, path) for w in merged) for path in tried}
    got = visits.frequent_page_paths(spark, _visits(spark, lines), min_share=0.1, min_sessions=3).collect()
    assert {r.path: r.sessions for r in got} == {p: n for p, n in counts.items() if n >= 4}
    assert all(r.length == r.path.count(",") + 1 for r in got)


def test_baskets_equal_counting_every_subset(spark):
    pick = random.Random(5)
    baskets = [pick.sample("abcdefg", pick.randrange(1, 7)) for _ in range(50)]
    lines = [f"u{u},2016-08-01,1,1,{c},0" for u, basket in enumerate(baskets) for c in [*basket, basket[0]]]
    folder = write_tables(spark, order_lines=lines_table("o.csv", [ORDERS, *lines, ",2016-08-01,1,1,a,0", "x,2016-08-01,1,1,,0"]))
    counts = Counter(",".join(s) for b in baskets for n in range(3, 8) for s in combinations(sorted(b), n))
    for share, least, needed in ((0.1, 2, 5), (0.01, 7, 7)):
        got = customers.category_baskets(spark, folder, share, least).collect()
        assert {r.categories: r.buyers for r in got} == {c: n for c, n in counts.items() if n >= needed}
        assert all(r["size"] == r.categories.count(",") + 1 for r in got)


def test_baskets_need_enough_buyers_whatever_their_share(spark, monkeypatch):
    lines = [f"u{u},2016-08-01,1,1,{c},0" for u in range(4) for c in "dbac"[u == 3:]]
    folder = write_tables(spark, order_lines=lines_table("o.csv", [ORDERS, *lines]))
    monkeypatch.setattr(customers, "BROADCAST_SETS", 0)  # as with very many sets
    found = [{r.categories: r.buyers for r in customers.category_baskets(spark, folder, 0.5, least).collect()} for least in (3, 4, 5)]
    assert found == [{"a,b,c": 4, "a,b,d": 3, "a,c,d": 3, "b,c,d": 3, "a,b,c,d": 3}, {"a,b,c": 4}, {}]


def test_visitors_of_ranges_come_from_stored_days(spark, tmp_path):
    seen = spark.range(60_000).select(F.expr("date_add(date'2016-08-01', int(id % 20))").alias("day"),
                                      F.concat(F.lit("u"), (F.xxhash64("id") % 7000).cast("string")).alias("uid"))
    stored = DailyVisitors(spark, str(tmp_path / "days"))
    stored.add(seen.where("day < '2016-08-11'"))
    stored.add(seen.where("day >= '2016-08-10'"))  # one day comes twice
    days = [dt.date(2016, 8, d) for d in (1, 5, 12, 20)]
    ranges = spark.createDataFrame([(a, b) for a in days for b in days] + [(dt.date(2015, 1, 1), dt.date(2015, 1, 2))], "first_day date, last_day date")
    exact = {(r.first_day, r.last_day): r.n for r in ranges.join(seen, F.col("day").between(F.col("first_day"), F.col("last_day")))
             .groupBy("first_day", "last_day").agg(F.countDistinct("uid").alias("n")).collect()}
    got = stored.in_ranges(ranges).collect()
    assert len(got) == 17
    for r in got:
        true = exact.get((r.first_day, r.last_day), 0)
        assert abs(r.visitors - true) <= 0.05 * true


def test_erasure_removes_every_row_about_a_user(spark, tmp_path):
    # Made-up rows about two users who ask to be erased, a-1 and b, and one who does not.
    at = dt.datetime(2016, 8, 1)
    cell = lambda key: (key, "cf1", "uid", "x", at)
    folder = write_tables(
        spark, user_lines=lines_table("u", ["b,1,1,2016-08-01,1", "c,1", "b"]), order_lines=lines_table("o", ["b", "b,1", "c,b"]),
        click_lines=lines_table("k", [CLICKS, "a-1,t,p", "a-1,t,p", "a,t,p"]), visit_lines=lines_table("v", [CLICKS]),
        click_topic=topic_table("t_click", [("b", "t,c"), (None, "t,b")]), order_topic=topic_table("t_order", [("b", "a-1,1,1"), ("b", "b,1,1"), ("c", "b"), ("c", None)]),
        user_dim=([("b", 1), ("B", 1)], "uid string, age int"), user_dim_changes=([("b", None, 1), ("a-1", None, 2), ("", None, 3), ("c", 4, 4)], "uid string, age int, change_id long"),
        cell_store=([cell("b-2016-08-01-000000001"), cell("a-1-2016-08-01-000000002"), cell("a-2016-08-01-1"), cell("b")],
                    "row_key string, family string, qualifier string, value string, ts timestamp"))
    target = str(tmp_path / "new")
    got = {(r.source, r.uid): r.removed for r in visits.user_erasure(spark, folder, path=target).collect()}
    assert got == {("user_lines", "b"): 2, ("order_lines", "b"): 1, ("click_lines", "a-1"): 2, ("click_topic", "b"): 1, ("order_topic", "b"): 3,
                   ("order_topic", "a-1"): 1, ("user_dim", "b"): 1, ("user_dim_changes", "b"): 1, ("user_dim_changes", "a-1"): 1,
                   ("cell_store", "b"): 1, ("cell_store", "a-1"): 1}
    left = {name: spark.read.parquet(f"{target}/{name}.parquet").count() for name in {s for s, _ in got}}
    assert left == {"user_lines": 1, "order_lines": 2, "click_lines": 2, "click_topic": 1, "order_topic": 1, "user_dim": 1, "user_dim_changes": 2, "cell_store": 2}


def test_demand_forecast_beats_repeating_the_last_month(spark, sf001):
    from ordertrail.functions import parse_integer, yyyy_mm_dd
    from ordertrail.plans.files import orders

    placed = orders(spark, sf001).select("cate_id", F.trunc(yyyy_mm_dd("buy_time"), "month").alias("month"), parse_integer("qty").alias("n")).where("n > 0")
    month = lambda day: {r.cate_id: r.n for r in placed.where(F.col("month") == day).groupBy("cate_id").agg(F.sum("n").alias("n")).collect()}
    true, last = month("2016-11-01"), month("2016-10-01")
    found = {r.cate_id: r.units for r in customers.category_demand_forecast(spark, sf001).collect()}
    missed = lambda forecast: sum(abs(forecast.get(c, 0) - true.get(c, 0)) for c in found)
    assert len(found) > 5 and min(found.values()) >= 0 and missed(found) <= missed(last)
