"""Aggregates behind the counters and the shared counter table.

The counter table holds several metrics in one ``result_key, result_value``
table: ``click+<page>`` for all-time clicks on a page and ``buy+<age>`` for
all-time net spend of buyers of that age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import DECIMAL_SUM, parse_decimal, plain_decimal


def clicks_per_page(pages: DataFrame) -> DataFrame:
    """``pid, clicks``: rows per page, repeats included."""
    return pages.groupBy("pid").agg(F.count(F.lit(1)).alias("clicks"))


def spend_per_user(amounts: DataFrame) -> DataFrame:
    """``uid, amount``: exact sum of net amounts per uid (a NULL uid is one group)."""
    return amounts.groupBy("uid").agg(F.sum("amount").cast(DECIMAL_SUM).alias("amount"))


def spend_per_age(with_age: DataFrame) -> DataFrame:
    """``age, amount``: exact sum per stored age value; ages are not banded."""
    return with_age.groupBy("age").agg(F.sum("amount").cast(DECIMAL_SUM).alias("amount"))


def lookup_by_key(df: DataFrame, column: str, key: str) -> DataFrame:
    """Rows whose ``column`` equals ``key`` exactly; the value is a literal, never SQL text."""
    return df.where(F.col(column) == F.lit(key))


def opening_balances(store: DataFrame) -> DataFrame:
    """``result_key, total``: one row per stored key, its greatest numeric value (0 if none)."""
    return store.groupBy("result_key").agg(
        F.coalesce(F.max(parse_decimal("result_value")), F.lit(0)).cast(DECIMAL_SUM).alias("total"))


def render_counters(totals: DataFrame) -> DataFrame:
    """``result_key, result_value`` with values as plain number text."""
    return totals.select("result_key", plain_decimal("total").alias("result_value"))


def counter_table_view(store: DataFrame) -> DataFrame:
    """Typed view of the stored rows: ``result_key, metric, name, value, text``."""
    key = F.col("result_key")
    has_plus = F.instr(key, "+") > 0
    return store.select(
        "result_key",
        F.when(has_plus, F.substring_index(key, "+", 1)).otherwise(key).alias("metric"),
        F.when(has_plus, F.expr("substr(result_key, instr(result_key, '+') + 1)")).alias("name"),
        parse_decimal("result_value").cast(DECIMAL_SUM).alias("value"),
        F.col("result_value").alias("text"),
    )


def net_amounts(orders: DataFrame) -> DataFrame:
    """Orders whose price and discount are decimal numbers, with exact ``amount = price - discount``."""
    from ordertrail.functions import is_decimal

    ok = is_decimal("price") & is_decimal("discount")
    return orders.where(ok).withColumn(
        "amount", (parse_decimal("price") - parse_decimal("discount")).cast(DECIMAL_SUM))


def share_of_total(df: DataFrame, value: str, name: str = "share") -> DataFrame:
    """Add each row's share of the column total as a double (NULL when the total is 0).

    Meant for small aggregated results (one row per group); the total is a
    window over the whole input.
    """
    from pyspark.sql import Window

    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, F.when(total != 0, F.col(value).cast("double") / total.cast("double")))
