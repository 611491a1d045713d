"""Removal of all that is stored about some users, on their request."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_subject(header: bool) -> list[Column]:
    """The user whom a text line is about: its first field, but for a header line."""
    first = F.substring_index("line", ",", 1)
    return [F.when(F.col("line_no") > 0, first) if header else first]


def subjects() -> dict[str, Sequence[Column]]:
    """For every stored table the columns that tell whom a row is about."""
    # A row key is the uid, a date and more, joined by dashes; a uid may have dashes too.
    keyed = F.regexp_extract("row_key", r"(?s)\A(.*?)-[0-9]{4}-[0-9]{2}-[0-9]{2}", 1)
    return {
        "user_lines": line_subject(header=False),
        **{f"{source}_lines": line_subject(header=True) for source in ("order", "click", "visit")},
        "click_topic": [F.col("key")],
        "order_topic": [F.col("key"), F.substring_index("value", ",", 1)],
        "user_dim": [F.col("uid")],
        "user_dim_changes": [F.col("uid")],
        "cell_store": [keyed],
    }


def without_users(rows: DataFrame, about: Sequence[Column], users: DataFrame) -> DataFrame:
    """``rows`` that are about none of ``users`` (``uid``); all of them stay as they are, repeats included."""
    erased = users.select(F.col("uid").alias("_erased"))
    return reduce(lambda left, who: left.join(erased, who == F.col("_erased"), "left_anti"), about, rows)


def removed_rows(rows: DataFrame, about: Sequence[Column], users: DataFrame) -> DataFrame:
    """``uid, removed``: how many of ``rows`` are about each of ``users``; a row about two counts for both."""
    named = rows.select(F.explode(F.array_distinct(F.array(*about))).alias("uid"))
    return named.groupBy("uid").agg(F.count(F.lit(1)).alias("removed")).join(users.select("uid"), "uid")


def erase_users(tables: Mapping[str, DataFrame], users: DataFrame, target: str) -> DataFrame:
    """Write every table anew below ``target`` without the rows about ``users``; return ``source, uid, removed``."""
    known = subjects()
    for name, rows in tables.items():
        without_users(rows, known[name], users).write.mode("errorifexists").parquet(f"{target}/{name}.parquet")
    counts = [removed_rows(rows, known[name], users).select(F.lit(name).alias("source"), "uid", "removed") for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, counts)
