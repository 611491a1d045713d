"""Buyer age lookup against the user dimension.

A uid may be held more than once in the dimension; the lookup keeps the
lowest non-NULL age so that it never multiplies an order.  An unknown uid,
a NULL key or only NULL ages all map to age 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_age_per_user(dim: DataFrame) -> DataFrame:
    """``uid, age``: one row per uid, the lowest non-NULL age or 0."""
    return dim.groupBy("uid").agg(F.coalesce(F.min("age"), F.lit(0)).cast("int").alias("age"))


# Parts into which one buyer's rows are split for the lookup.
_SPREAD = 16


def attach_age(amounts: DataFrame, dim: DataFrame, only_needed: bool = False, spread_by: str | None = None,
               broadcast_rows: int = 0) -> DataFrame:
    """Add the buyer's ``age`` to rows keyed by ``uid``.

    With ``amounts`` already aggregated per uid, both sides of the join come
    out of a shuffle on uid, so the join adds no exchange of its own.
    ``only_needed`` first reduces the dimension to the uids present in
    ``amounts`` (a semi-join); streams use it, since a micro-batch touches few
    users.  With single orders as ``amounts``, ``spread_by`` names a column by
    which the rows of one buyer are dealt over several tasks; rows without a
    buyer, which find no age, are spread over all.

    With ``broadcast_rows``, a dimension of at most that many rows is counted
    and sent to every task, and ``amounts`` stay where they are.  A larger one
    is joined as above; the result is the same.  It is never sent to every
    task, however small its compressed files are.
    """
    if only_needed:
        uids = amounts.select("uid").where(F.col("uid").isNotNull()).distinct()
        dim = dim.join(uids, "uid", "left_semi")
    ages = one_age_per_user(dim)
    keys = ["uid"]
    if broadcast_rows and dim.limit(broadcast_rows + 1).count() <= broadcast_rows:
        ages = F.broadcast(ages)
    elif spread_by:
        keys.append("_part")
        ages = ages.withColumn("_part", F.explode(F.lit(list(range(_SPREAD))))).hint("merge")
        drawn = F.xxhash64(spread_by)
        amounts = amounts.withColumn("_part", F.when(F.col("uid").isNull(), drawn).otherwise(F.pmod(drawn, F.lit(_SPREAD))))
    return amounts.join(ages, keys, "left").withColumn(
        "age", F.coalesce(F.col("age"), F.lit(0)).cast("int")).drop("_part")
