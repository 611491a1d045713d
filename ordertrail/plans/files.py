"""Jobs over the raw text files: parsing, quarantine, batch metrics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.functions import DECIMAL_SUM, parse_integer, yyyy_mm_dd
from ordertrail.operators.dimension import attach_age
from ordertrail.operators.metrics import (
    clicks_per_page,
    net_amounts,
    share_of_total,
    spend_per_age,
    spend_per_user,
)
from ordertrail.operators.parse import (
    order_line_problems,
    parse_clicks,
    parse_orders,
    parse_users,
    short_lines,
)
from ordertrail.sources import read_lines, read_user_dim


def users(spark: SparkSession, root: str) -> DataFrame:
    return parse_users(read_lines(spark, root, "user_lines"))


def orders(spark: SparkSession, root: str) -> DataFrame:
    return parse_orders(read_lines(spark, root, "order_lines"))


def clicks(spark: SparkSession, root: str) -> DataFrame:
    return parse_clicks(read_lines(spark, root, "click_lines"))


def user_lines_parsed(spark: SparkSession, root: str) -> DataFrame:
    """User lines with at least five fields as the five user columns."""
    return users(spark, root)


def order_lines_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Non-header order lines with at least six fields as the six order columns."""
    return orders(spark, root)


def click_lines_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Non-header click lines with at least three fields as ``uid, click_time, pid``."""
    return clicks(spark, root)


def bad_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report: every data line of any source with too few fields."""
    parts = [short_lines(read_lines(spark, root, f"{s}_lines"), s) for s in ("user", "order", "click")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def order_line_checks(spark: SparkSession, root: str) -> DataFrame:
    """First failed field check of every bad order line."""
    return order_line_problems(read_lines(spark, root, "order_lines"))


def page_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per page from the click files, repeats included."""
    return clicks_per_page(clicks(spark, root))


def top_pages(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most clicked pages; ties by page id in byte order."""
    top = page_click_counts(spark, root).orderBy(F.desc("clicks"), F.asc("pid")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("clicks"), F.asc("pid")))
    return top.select(rank.cast("int").alias("rank"), "pid", "clicks")


def net_spend_per_age(spark: SparkSession, root: str) -> DataFrame:
    """Net spend per buyer age from the order files and the user dimension.

    Orders are summed per uid first, so the join with the per-uid ages sees
    one row per buyer and both sides are already partitioned on uid.
    """
    per_uid = spend_per_user(net_amounts(orders(spark, root)))
    return spend_per_age(attach_age(per_uid, read_user_dim(spark, root)))


def age_spend_share(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer age's share of total net spend."""
    return share_of_total(net_spend_per_age(spark, root), "amount")


def spend_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Net spend, counted lines and units per category."""
    valid = net_amounts(orders(spark, root))
    return valid.groupBy("cate_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.coalesce(parse_integer("qty"), F.lit(0))), F.lit(0)).cast("long").alias("units"),
        F.sum("amount").cast(DECIMAL_SUM).alias("amount"))


def daily_net_spend(spark: SparkSession, root: str) -> DataFrame:
    """Net spend and order count per purchase day."""
    valid = net_amounts(orders(spark, root)).withColumn("day", yyyy_mm_dd("buy_time"))
    return valid.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(DECIMAL_SUM).alias("amount"))
