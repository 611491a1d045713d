"""Data-quality and analytics reports over the text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.functions import DECIMAL_SUM, is_decimal, parse_decimal, valid_timestamp, yyyy_mm_dd
from ordertrail.operators.graph import surfer_rank
from ordertrail.operators.metrics import net_amounts
from ordertrail.operators.ordering import previous_in_order
from ordertrail.operators.sessions import session_ends, sessions
from ordertrail.operators.parse import LAYOUTS, data_lines
from ordertrail.plans.files import clicks, orders, users
from ordertrail.sources import read_lines, read_table

SESSION_GAP_SECONDS = 30 * 60


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Exact line texts that occur more than once within a source, across its files."""
    parts = []
    for source, (_, header) in LAYOUTS.items():
        lines = data_lines(read_lines(spark, root, f"{source}_lines"), header)
        parts.append(lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") > 1)
                     .select(F.lit(source).alias("source"), "line", "copies"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orders_without_user(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose uid has no user line; the export drops them."""
    # Not reduced to distinct uids: the join can then split a hot buyer's orders.
    known = users(spark, root).select("uid")
    return orders(spark, root).join(known, "uid", "left_anti").select(
        "file", "line_no", "uid", "buy_time")


def users_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user uids that no order uid equals."""
    buyers = orders(spark, root).select("uid").distinct()
    return users(spark, root).select("uid").distinct().join(buyers, "uid", "left_anti")


def conflicting_user_records(spark: SparkSession, root: str) -> DataFrame:
    """User ids whose lines hold different records; they multiply joined rows."""
    u = users(spark, root)
    record = F.struct("uid", "age", "sex", "active_date", "limit")
    return u.groupBy("uid").agg(
        F.countDistinct(record).alias("records"), F.count(F.lit(1)).alias("lines"),
    ).where(F.col("records") >= 2)


def user_age_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Users whose age in the user files differs from the dimension's lowest age."""
    from ordertrail.functions import parse_integer

    file_age = users(spark, root).groupBy("uid").agg(
        F.min(parse_integer("age").try_cast("int")).alias("file_age"))
    dim_age = read_table(spark, root, "user_dim", ["uid", "age"]).groupBy("uid").agg(
        F.min("age").cast("int").alias("dim_age"))
    return file_age.join(dim_age, "uid").where(
        F.col("file_age").isNotNull() & F.col("dim_age").isNotNull()
        & (F.col("file_age") != F.col("dim_age")))


def skewed_keys(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Keys holding at least ``threshold`` of their source's rows: hot pages and users.

    Counts are combined map-side, so a hot key costs one row per task.  The
    per-source totals form a three-row table that is broadcast to the keys.
    """
    c = clicks(spark, root)
    o = orders(spark, root)
    keyed = (c.select(F.lit("click_pid").alias("kind"), F.col("pid").alias("key"))
             .unionByName(c.select(F.lit("click_uid").alias("kind"), F.col("uid").alias("key")))
             .unionByName(o.select(F.lit("order_uid").alias("kind"), F.col("uid").alias("key"))))
    per_key = keyed.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_key.groupBy("kind").agg(F.sum("rows").alias("_total"))
    share = F.col("rows").cast("double") / F.col("_total").cast("double")
    return per_key.join(F.broadcast(totals), "kind").select(
        "kind", "key", "rows", share.alias("share")).where(F.col("share") >= threshold)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: clicks, orders, net spend, and first and last active day."""
    c = clicks(spark, root).select(
        "uid", F.lit(1).alias("c"), F.lit(0).alias("o"),
        F.lit(None).cast(DECIMAL_SUM).alias("amount"), yyyy_mm_dd("click_time").alias("day"))
    ok = is_decimal("price") & is_decimal("discount")
    o = orders(spark, root).select(
        "uid", F.lit(0).alias("c"), F.lit(1).alias("o"),
        F.when(ok, parse_decimal("price") - parse_decimal("discount")).cast(DECIMAL_SUM).alias("amount"),
        yyyy_mm_dd("buy_time").alias("day"))
    events = c.unionByName(o).where(F.col("uid") != "")
    return events.groupBy("uid").agg(
        F.sum("c").cast("long").alias("clicks"), F.sum("o").cast("long").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(DECIMAL_SUM).alias("amount"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def page_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per page: distinct clicking users and how many of them bought anything."""
    clickers = clicks(spark, root).where(F.col("uid") != "").select("pid", "uid").distinct()
    buyers = orders(spark, root).where(F.col("uid") != "").select(
        "uid", F.lit(True).alias("_buyer")).distinct()
    joined = clickers.join(buyers, "uid", "left")
    return joined.groupBy("pid").agg(
        F.count(F.lit(1)).alias("clickers"), F.count("_buyer").alias("buyers"),
    ).withColumn("rate", F.col("buyers").cast("double") / F.col("clickers").cast("double"))


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Users who bought on at least two different days, with their days, lines and spend."""
    o = orders(spark, root).withColumn("day", yyyy_mm_dd("buy_time")).where(F.col("day").isNotNull())
    ok = is_decimal("price") & is_decimal("discount")
    amount = F.when(ok, parse_decimal("price") - parse_decimal("discount"))
    return o.groupBy("uid").agg(
        F.countDistinct("day").alias("days"), F.count(F.lit(1)).alias("orders"),
        F.sum(amount).cast(DECIMAL_SUM).alias("amount"),
    ).where(F.col("days") >= 2)


def category_co_purchase(spark: SparkSession, root: str, min_users: int = 2) -> DataFrame:
    """Pairs of categories bought by at least ``min_users`` common users.

    Users with the same set of categories are counted together first, so
    the pairs of a set are formed once per distinct set, not once per user.
    A set holds distinct categories, so its pairs are bounded by the number
    of categories, however many orders a user places.
    """
    per_user = orders(spark, root).select("uid", "cate_id").distinct()
    sets = per_user.groupBy("uid").agg(F.array_sort(F.collect_list("cate_id")).alias("cats"))
    by_set = sets.groupBy("cats").agg(F.count(F.lit(1)).alias("n")).where(F.size("cats") >= 2)
    # One category after the other, so that no row ever holds all pairs of a set.
    first = by_set.select("n", F.posexplode("cats").alias("i", "cate_a"), "cats")
    exploded = first.select("n", "cate_a", F.explode(F.slice("cats", F.col("i") + 2, F.size("cats"))).alias("cate_b"))
    return exploded.groupBy("cate_a", "cate_b").agg(
        F.sum("n").alias("users")).where(F.col("users") >= min_users)


def _timed_clicks(spark: SparkSession, root: str) -> DataFrame:
    return clicks(spark, root).where(F.col("uid") != "").withColumn(
        "ts", valid_timestamp("click_time")).where(F.col("ts").isNotNull())


def click_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's clicks split into sessions at gaps of more than ``gap_seconds``.

    Built from per-user, per-slot aggregates (see ``operators.sessions``), so
    one very active user is spread over many tasks.
    """
    c = _timed_clicks(spark, root)
    s = sessions(c, "uid", "ts", gap_seconds, item="pid")
    return s.select("uid", "start", "end", F.col("events").alias("clicks"), F.col("items").alias("pages"))


def session_entry_exit_pages(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The first and the last page of each click session: where visitors land and where they leave."""
    ends = session_ends(_timed_clicks(spark, root), "uid", "ts", gap_seconds, "pid", then_by=["file", "line_no"])
    return ends.select("uid", "start", F.col("first_item").alias("entry_pid"), F.col("last_item").alias("exit_pid"))


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers of each first-purchase month order again in later months, and what they spend.

    Lines are summed per buyer and month first, so what follows handles one
    row a buyer and active month, however many orders a buyer places.
    """
    dated = orders(spark, root).where("uid != ''").withColumn("month", F.trunc(yyyy_mm_dd("buy_time"), "month"))
    amount = F.coalesce(parse_decimal("price") - parse_decimal("discount"), F.lit(0)).cast(DECIMAL_SUM)
    monthly = dated.where("month is not null").groupBy("uid", "month").agg(F.sum(amount).alias("amount"))
    joined = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("uid")))
    counted = joined.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("amount").cast(DECIMAL_SUM).alias("amount"))
    # Everyone in a cohort bought in its first month.
    everyone = F.max(F.when(F.col("month") == F.col("cohort"), F.col("buyers"))).over(Window.partitionBy("cohort"))
    return counted.select("cohort", "month", "buyers", (F.col("buyers") / everyone).alias("share"), "amount")


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Weighted page-to-page moves: ``src, dst, weight`` over consecutive clicks of a user."""
    c = clicks(spark, root).where(F.col("uid") != "")
    order = ["click_time", "file", "line_no"]
    # Buckets are a user's clicks within one hour of click-time text (a
    # prefix keeps the text order), so a very active user is spread over
    # many tasks while the look-back summary holds one row per active hour.
    prev = previous_in_order(c, ["uid"], order, F.substring("click_time", 1, 13), ["pid"])
    moves = prev.where(F.col("prev_pid").isNotNull() & (F.col("prev_pid") != F.col("pid")))
    return moves.groupBy(F.col("prev_pid").alias("src"), F.col("pid").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def page_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """Pages ranked by a random surfer following users' page-to-page moves."""
    return surfer_rank(page_transitions(spark, root))


def page_click_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per page: clicks in the click files against distinct records in the click topic.

    Publishing sends every good click line to the topic, so a page whose
    counts differ shows lines lost or added between the files and the
    counters.  One row per page seen on either side, with the difference
    ``topic_clicks - file_clicks``.
    """
    from ordertrail.plans.files import page_click_counts
    from ordertrail.plans.topics import page_click_counts_messages

    f = page_click_counts(spark, root).withColumnRenamed("clicks", "file_clicks")
    t = page_click_counts_messages(spark, root).withColumnRenamed("clicks", "topic_clicks")
    both = f.join(t, "pid", "full").select(
        "pid", F.coalesce("file_clicks", F.lit(0)).alias("file_clicks"),
        F.coalesce("topic_clicks", F.lit(0)).alias("topic_clicks"))
    return both.withColumn("difference", F.col("topic_clicks") - F.col("file_clicks"))


def buyer_spend_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer: orders and net spend in the order files against the order topic.

    File orders are good non-header lines with decimal price and discount,
    credited to field 1; topic orders are distinct records with a parseable
    value, credited to the record key.  One row per non-empty uid seen on
    either side.
    """
    from ordertrail.plans.topics import order_amounts_from_messages

    f = net_amounts(orders(spark, root)).groupBy("uid").agg(
        F.count(F.lit(1)).alias("file_orders"), F.sum("amount").alias("file_amount"))
    t = order_amounts_from_messages(spark, root).groupBy("uid").agg(
        F.count(F.lit(1)).alias("topic_orders"), F.sum("amount").alias("topic_amount"))
    both = f.join(t, "uid", "full").where(F.col("uid").isNotNull() & (F.col("uid") != ""))
    return both.select(
        "uid",
        F.coalesce("file_orders", F.lit(0)).alias("file_orders"),
        F.coalesce("file_amount", F.lit(0)).cast(DECIMAL_SUM).alias("file_amount"),
        F.coalesce("topic_orders", F.lit(0)).alias("topic_orders"),
        F.coalesce("topic_amount", F.lit(0)).cast(DECIMAL_SUM).alias("topic_amount"),
    ).withColumn("amount_difference", (F.col("topic_amount") - F.col("file_amount")).cast(DECIMAL_SUM))
