"""Jobs that score buyers: segments, categories to offer, and who is likely to order next month."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.functions import DECIMAL_SUM, parse_integer, yyyy_mm_dd
from ordertrail.operators.export import global_index
from ordertrail.operators.metrics import net_amounts
from ordertrail.plans.files import clicks, orders
from ordertrail.session import shared_dir

# Pairs of similar categories up to this number (about 50 bytes each) are sent to every task.
BROADCAST_PAIRS = 500_000
# The same for sets of categories that many buyers have.
BROADCAST_SETS = 500_000


def buyer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on recency, frequency and spend.

    A score follows from the share of buyers whose value is strictly worse, so
    equal values get equal scores.  That share comes from a distributed sort
    of each value, not from a ranking in one task.
    """
    shared_dir(spark)
    dated = net_amounts(orders(spark, root)).withColumn("day", yyyy_mm_dd("buy_time")).where("day is not null and uid != ''")
    buyers = dated.groupBy("uid").agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("orders"),
                                      F.sum("amount").cast(DECIMAL_SUM).alias("amount")).checkpoint()
    everyone = buyers.count()
    scored = buyers
    for value, score in (("last_day", "recency"), ("orders", "frequency"), ("amount", "monetary")):
        worse = global_index(buyers.select(value), [value], "_at").groupBy(value).agg(F.min("_at").alias("_worse"))
        scored = scored.join(worse, value).withColumn(score, F.expr(f"cast(1 + 5 * _worse div {everyone} as int)")).drop("_worse")
    return scored.select("uid", "last_day", "orders", "amount", "recency", "frequency", "monetary")


def buyer_category_recommendations(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Up to ``n`` categories for each buyer that buyers of the same categories also bought.

    Two categories are as similar as their common buyers over the geometric
    mean of their buyer numbers; a category's score is the sum of its
    similarities to all that the buyer has.  Buyers with the same categories
    get the same offers, which are worked out once for each such set, in the
    task that holds the set.
    """
    shared_dir(spark)
    bought = orders(spark, root).where("uid != '' and cate_id != ''").select("uid", "cate_id").distinct()
    buyers = bought.groupBy("uid").agg(F.array_sort(F.collect_list("cate_id")).alias("has")).checkpoint()
    sets = buyers.groupBy("has").agg(F.count(F.lit(1)).alias("n"))
    one = sets.select("has", "n", F.explode("has").alias("a"))
    popular = one.groupBy("a").agg(F.sum("n").alias("buyers"))
    common = one.select("a", "n", F.explode("has").alias("b")).where("a != b").groupBy("a", "b").agg(F.sum("n").alias("common"))
    similar = (common.join(popular.withColumnRenamed("buyers", "of_a"), "a")
               .join(popular.select(F.col("a").alias("b"), F.col("buyers").alias("of_b")), "b")
               .select("a", "b", (F.col("common") / F.sqrt(F.col("of_a").cast("double") * F.col("of_b"))).alias("similarity"))
               .checkpoint())
    similar = F.broadcast(similar) if similar.count() <= BROADCAST_PAIRS else similar
    scores = (one.join(similar, "a").where(~F.array_contains("has", F.col("b")))
              .groupBy("has", F.col("b").alias("cate_id")).agg(F.round(F.sum("similarity"), 9).alias("score")).where("score > 0"))
    rank = F.row_number().over(Window.partitionBy("has").orderBy(F.desc("score"), "cate_id"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= n)
    # Read back from a checkpoint, the offers join with buyers in a way that Spark can split for a very common set.
    offers = best.groupBy("has").agg(F.collect_list(F.struct("rank", "cate_id", "score")).alias("offers")).checkpoint()
    return buyers.join(offers, "has").select("uid", F.inline("offers"))


def category_baskets(spark: SparkSession, root: str, min_share: float = 0.005, min_buyers: int = 5) -> DataFrame:
    """Sets of three or more categories that at least ``min_share`` of all buyers have in common.

    Only categories that so many buyers have can be in such a set.  Baskets
    are reduced to them and equal ones are counted together.
    """
    shared_dir(spark)
    bought = orders(spark, root).where("uid != '' and cate_id != ''").select("uid", "cate_id").distinct().checkpoint()
    needed = max(min_buyers, math.ceil(round(min_share * bought.select("uid").distinct().count(), 6)), 1)
    common = bought.groupBy("cate_id").count().where(F.col("count") >= needed).select("cate_id")
    baskets = (bought.join(common, "cate_id").groupBy("uid").agg(F.array_sort(F.collect_list("cate_id")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    return frequent_sets(baskets, needed).where(F.size("items") >= 3).select(
        F.array_join("items", ",").alias("categories"), F.size("items").alias("size"), F.col("freq").alias("buyers"))


def frequent_sets(baskets: DataFrame, needed: int) -> DataFrame:
    """``items, freq``: every set of items that at least ``needed`` baskets contain.

    ``baskets`` hold sorted, distinct ``items`` and how often they occur, ``n``.
    Sets grow by one item a step.  A step extends the frequent sets in each
    basket by the items after them and sums up what it finds, so tasks hold
    counts and no baskets, and only counts are shuffled.
    """
    held = baskets.select(F.array().cast("array<string>").alias("items"), F.col("items").alias("rest"), "n")
    found = None
    while True:
        grown = held.select("items", "rest", "n", F.posexplode("rest").alias("at", "item")).select(
            F.concat("items", F.array("item")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n")
        frequent = grown.groupBy("items").agg(F.sum("n").alias("freq")).where(F.col("freq") >= needed).checkpoint()
        found = frequent if found is None else found.unionByName(frequent)
        sets = frequent.count()
        if not sets:
            return found
        known = frequent.select("items")
        held = grown.where(F.size("rest") > 0).join(F.broadcast(known) if sets <= BROADCAST_SETS else known, "items")


def support(everyone: int, share: float, least: int) -> float:
    """The share that exactly the sets held by ``share`` of ``everyone``, and by ``least``, reach."""
    needed = max(least, math.ceil(round(share * everyone, 6)), 1)
    return min((needed - 0.5) / max(everyone, 1), 1.0) if needed <= everyone else 1.0


_HABITS = ["order_rate", "click_rate", "recent_orders", "recent_clicks"]


def _habits(events: DataFrame, first: dt.date, until: dt.date) -> DataFrame:
    """What is known of every user before ``until``: monthly rates since ``first``, and the last 30 days."""
    months = max((until - first).days / 30, 1)
    recent = F.col("day") >= until - dt.timedelta(days=30)
    number = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    per_user = events.where(F.col("day") < until).groupBy("uid").agg(
        F.log((number(F.col("ordered")) + 0.5) / months).alias("order_rate"),
        F.log((number(~F.col("ordered")) + 0.5) / months).alias("click_rate"),
        F.log1p(number(recent & F.col("ordered"))).alias("recent_orders"),
        F.log1p(number(recent & ~F.col("ordered"))).alias("recent_clicks"))
    return VectorAssembler(inputCols=_HABITS, outputCol="habits").transform(per_user).select("uid", "habits")


def next_month_buyers(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2016, 11, 1)) -> DataFrame:
    """How likely every known user is to order in the month that starts at ``cutoff``.

    A logistic regression learns from the month before: what users did until
    then, and whether they ordered in it.  Nothing dated from ``cutoff`` on is
    read.  With no user known before that month there is nothing to learn
    from, and everyone gets the share of users who ordered in it.
    """
    shared_dir(spark)
    seen = lambda lines, time, ordered: lines.select("uid", yyyy_mm_dd(time).alias("day"), F.lit(ordered).alias("ordered"))
    events = (seen(clicks(spark, root), "click_time", False).unionByName(seen(orders(spark, root), "buy_time", True))
              .where(F.col("uid") != "").where(F.col("day") < cutoff)
              .groupBy("uid", "day", "ordered").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    before = (cutoff - dt.timedelta(days=1)).replace(day=1)
    first = events.agg(F.min("day")).first()[0] or before
    known = _habits(events, first, cutoff)
    buyers = events.where((F.col("day") >= before) & F.col("ordered")).select("uid").distinct().withColumn("label", F.lit(1.0))
    if first >= before:
        return known.select("uid", F.lit(buyers.count() / max(known.count(), 1)).alias("probability"))
    examples = _habits(events, first, before).join(buyers, "uid", "left").fillna(0.0, ["label"])
    model = LogisticRegression(featuresCol="habits", regParam=1e-4).fit(examples)
    return model.transform(known).select("uid", vector_to_array("probability")[1].alias("probability"))


def category_demand_forecast(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2016, 11, 1)) -> DataFrame:
    """Units of each category that will be ordered in the month that starts at ``cutoff``.

    The forecast weighs the last month against the mean of the months before
    it.  The weight is the one that would have forecast the last month best,
    over all categories; without an earlier month to try it on, the last
    month is the forecast.  Nothing dated from ``cutoff`` on is read.
    """
    shared_dir(spark)
    dated = orders(spark, root).select("cate_id", yyyy_mm_dd("buy_time").alias("day"), parse_integer("qty").alias("units"))
    ago = F.floor(F.months_between(F.lit(cutoff), F.trunc("day", "month"))).cast("int")
    monthly = (dated.where((F.col("day") < cutoff) & (F.col("units") > 0) & (F.col("cate_id") != ""))
               .groupBy("cate_id", ago.alias("ago")).agg(F.sum("units").cast("double").alias("units")).checkpoint())
    oldest = monthly.agg(F.max("ago")).first()[0] or 1
    month = lambda n: F.sum(F.when(F.col("ago") == n, F.col("units")).otherwise(0.0))
    past = lambda n: F.sum(F.when(F.col("ago") > n, F.col("units")).otherwise(0.0)) / max(oldest - n, 1)
    per_category = monthly.groupBy("cate_id").agg(month(1).alias("last"), past(1).alias("before"), month(2).alias("last_then"), past(2).alias("before_then"))
    mixed = lambda weight, last, before: weight * F.col(last) + (1 - weight) * F.col(before)
    weight = 1.0
    if oldest >= 3:
        weights = [i / 10 for i in range(11)]
        missed = per_category.agg(*[F.sum(F.abs(mixed(w, "last_then", "before_then") - F.col("last"))) for w in weights]).first()
        weight = min(zip(missed, weights, strict=True))[1]
    return per_category.select("cate_id", mixed(weight, "last", "before").alias("units"))
