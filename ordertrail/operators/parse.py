"""Parsing of raw text lines into typed-as-text columns, with quarantine.

A user line has five fields, an order line six and a click line three;
extra fields are ignored and values keep their exact text.  Order and click
files start with a header line (line 0 of each file) that is never data.
Lines with too few fields are not dropped silently: ``split_by_quality``
returns them as a separate quarantine DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import field, field_count, fields, is_decimal, valid_date
from ordertrail.functions.text import INTEGER_PATTERN, TIMESTAMP_PATTERN

USER_COLUMNS = ("uid", "age", "sex", "active_date", "limit")
ORDER_COLUMNS = ("uid", "buy_time", "price", "qty", "cate_id", "discount")
CLICK_COLUMNS = ("uid", "click_time", "pid")

# Which sources carry a header line, and their column layouts.
LAYOUTS = {
    "user": (USER_COLUMNS, False),
    "order": (ORDER_COLUMNS, True),
    "click": (CLICK_COLUMNS, True),
}


def data_lines(lines: DataFrame, header: bool) -> DataFrame:
    """Drop each file's header line (line 0) when the files have one."""
    return lines.where(F.col("line_no") > 0) if header else lines


def with_fields(lines: DataFrame, header: bool) -> DataFrame:
    """``file, line_no, line, f`` where ``f`` holds the split fields."""
    return data_lines(lines, header).select("file", "line_no", "line", fields("line").alias("f"))


def split_by_quality(lines: DataFrame, columns: Sequence[str],
                     header: bool) -> tuple[DataFrame, DataFrame]:
    """Parse lines into ``file, line_no, *columns``; also return the short lines.

    The second DataFrame is the quarantine: ``file, line_no, line, fields``
    for every data line with fewer fields than ``columns``.
    """
    split = with_fields(lines, header)
    n = len(columns)
    good = split.where(F.size("f") >= n).select(
        "file", "line_no", *[field("f", i + 1).alias(c) for i, c in enumerate(columns)])
    bad = split.where(field_count("f") < n).select(
        "file", "line_no", "line", field_count("f").alias("fields"))
    return good, bad


def parse_lines(lines: DataFrame, columns: Sequence[str], header: bool) -> DataFrame:
    """Good lines only, as ``file, line_no, *columns``."""
    return split_by_quality(lines, columns, header)[0]


def parse_users(lines: DataFrame) -> DataFrame:
    """User lines (no header) as ``file, line_no, uid, age, sex, active_date, limit``."""
    return parse_lines(lines, USER_COLUMNS, header=False)


def parse_orders(lines: DataFrame) -> DataFrame:
    """Order lines (header skipped) as ``file, line_no, uid, buy_time, price, qty, cate_id, discount``."""
    return parse_lines(lines, ORDER_COLUMNS, header=True)


def parse_clicks(lines: DataFrame) -> DataFrame:
    """Click lines (header skipped) as ``file, line_no, uid, click_time, pid``."""
    return parse_lines(lines, CLICK_COLUMNS, header=True)


def short_lines(lines: DataFrame, source: str) -> DataFrame:
    """Quarantine rows of one source: ``source, file, line_no, line, fields``."""
    columns, header = LAYOUTS[source]
    bad = split_by_quality(lines, columns, header)[1]
    return bad.select(F.lit(source).alias("source"), "file", "line_no", "line", "fields")


def _valid_buy_time(c: Column) -> Column:
    day_only = valid_date(c)
    with_time = F.coalesce(
        c.rlike(TIMESTAMP_PATTERN)
        & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
        F.lit(False))
    return day_only | with_time


def order_line_problems(lines: DataFrame) -> DataFrame:
    """First failed check of every bad order line: ``file, line_no, reason``.

    Checks run in this order: ``fields`` (fewer than six), ``uid`` (empty),
    ``buy_time`` (not a valid ``YYYY-MM-DD`` with an optional `` HH:MM:SS``),
    ``price`` and ``discount`` (not decimal numbers), ``qty`` (not a
    positive integer).
    """
    split = with_fields(lines, header=True)
    f = F.col("f")
    qty = field(f, 4)
    qty_ok = F.coalesce(qty.rlike(INTEGER_PATTERN) & (F.trim(qty).try_cast("decimal(38,0)") > 0),
                        F.lit(False))
    reason = (
        F.when(field_count(f) < 6, "fields")
        .when(field(f, 1) == "", "uid")
        .when(~_valid_buy_time(field(f, 2)), "buy_time")
        .when(~is_decimal(field(f, 3)), "price")
        .when(~is_decimal(field(f, 6)), "discount")
        .when(~qty_ok, "qty")
    )
    return split.select("file", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
