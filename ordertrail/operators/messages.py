"""Keyed messages: publishing from parsed lines, and reading them back.

Click messages are keyed by the clicking uid with value ``click_time,pid``;
order messages are keyed by the buyer uid with value ``uid,price,discount``.
The counters read the page from field 2 of a click value, and the net amount
``price - discount`` from fields 2 and 3 of an order value, crediting the
record *key* (not field 1) as the buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import DECIMAL_SUM, field, field_count, fields, is_decimal, parse_decimal


def click_messages(clicks: DataFrame) -> DataFrame:
    """Parsed clicks to messages: ``file, line_no, key, value`` (key uid, value ``click_time,pid``)."""
    return clicks.select("file", "line_no", F.col("uid").alias("key"),
                         F.concat("click_time", F.lit(","), "pid").alias("value"))


def order_messages(orders: DataFrame) -> DataFrame:
    """Parsed orders to messages: key uid, value ``uid,price,discount``; other fields are not sent."""
    return orders.select("file", "line_no", F.col("uid").alias("key"),
                         F.concat("uid", F.lit(","), "price", F.lit(","), "discount").alias("value"))


def click_pages(records: DataFrame) -> DataFrame:
    """Page of each click record: value field 2; values with fewer than 2 fields give no row."""
    parts = records.select("*", fields("value").alias("_f"))
    return parts.where(F.size("_f") >= 2).withColumn("pid", field("_f", 2)).drop("_f")


def order_amounts(records: DataFrame) -> DataFrame:
    """Net amount of each order record credited to its key: adds ``uid, amount``.

    The value needs three fields whose second and third are decimal numbers;
    other records give no row.  ``amount`` is exact (``price - discount``).
    """
    parts = records.select("*", fields("value").alias("_f"))
    ok = (F.size("_f") >= 3) & is_decimal(field("_f", 2)) & is_decimal(field("_f", 3))
    return parts.where(ok).select(
        *[c for c in records.columns],
        F.col("key").alias("uid"),
        (parse_decimal(field("_f", 2)) - parse_decimal(field("_f", 3))).cast(DECIMAL_SUM).alias("amount"),
    )


def click_problems(records: DataFrame) -> DataFrame:
    """Click records the counters skip, with ``reason`` (always ``fields``)."""
    n = field_count(fields("value"))
    return records.where(F.col("value").isNull() | (n < 2)).withColumn("reason", F.lit("fields"))


def order_problems(records: DataFrame) -> DataFrame:
    """Order records the counters skip, with ``reason`` ``fields`` or ``number``."""
    parts = records.select("*", fields("value").alias("_f"))
    reason = (F.when(F.col("value").isNull() | (field_count("_f") < 3), "fields")
              .when(~is_decimal(field("_f", 2)) | ~is_decimal(field("_f", 3)), "number"))
    return parts.select(*records.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


def echo_messages(records: DataFrame) -> DataFrame:
    """Render each record as ``key:value`` text; NULL parts print as ``null``."""
    return records.select(
        "topic", "partition", "offset",
        F.concat(F.coalesce("key", F.lit("null")), F.lit(":"),
                 F.coalesce("value", F.lit("null"))).alias("line"))
