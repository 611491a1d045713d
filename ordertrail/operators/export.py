"""User-order export: join, global numbering, row keys and wide-column cells.

Every good user line is joined to every good order line with the same uid.
The joined rows are numbered ``0..n-1`` in one global byte-wise text order
of ``uid, buy_time, price, qty, cate_id, discount, age, sex, active_date,
limit``; the row key is ``<uid>-<buy_time>-<index padded to 9 digits>``, and
each row becomes ten cells in family ``cf1``, one per column.

The global index never moves all rows into one task: rows are range
partitioned and sorted, materialised once in the shared checkpoint folder
(sampled range bounds must not change between uses), counted per partition,
and each partition adds the prefix sum of the counts before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.session import shared_dir

JOINED_COLUMNS = ("uid", "age", "sex", "active_date", "limit",
                  "buy_time", "price", "qty", "cate_id", "discount")
EXPORT_ORDER = ("uid", "buy_time", "price", "qty", "cate_id", "discount",
                "age", "sex", "active_date", "limit")
# The ten cell qualifiers, in the byte order cells of one row are stored in.
QUALIFIERS = ("active_date", "age", "buy_time", "cate_id", "discount",
              "limit", "price", "qty", "sex", "uid")
FAMILY = "cf1"


def join_user_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join on exact uid text, projecting the ten export columns.

    A uid with two user lines doubles its orders.  The join is left to the
    optimizer; adaptive execution splits a hot uid's partition.
    """
    u = users.select("uid", "age", "sex", "active_date", "limit")
    o = orders.select("uid", "buy_time", "price", "qty", "cate_id", "discount")
    return u.join(o, "uid", "inner").select(*JOINED_COLUMNS)


def global_index(df: DataFrame, order_by: Sequence[str], name: str = "idx") -> DataFrame:
    """Number all rows ``0..n-1`` in the total order of ``order_by``.

    The result keeps the range partitioning and in-partition order of the
    sort, with two helper columns dropped; it is read from a reliable
    checkpoint, so it can be used several times.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order_by).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so it is broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + local)
            .drop("_before", "_pos"))


def row_keys(indexed: DataFrame, idx: str = "idx") -> DataFrame:
    """Add ``row_key = uid-buy_time-<idx zero-padded to at least 9 digits>``."""
    return indexed.withColumn(
        "row_key", F.format_string("%s-%s-%09d", F.col("uid"), F.col("buy_time"), F.col(idx)))


def number_user_orders(joined: DataFrame) -> DataFrame:
    """Joined rows with their global ``idx`` and ``row_key`` (plus ``_part``)."""
    return row_keys(global_index(joined, EXPORT_ORDER))


def to_cells(rows: DataFrame, key: str = "row_key", family: str = FAMILY,
             columns: Sequence[str] = QUALIFIERS, binary: bool = False) -> DataFrame:
    """One cell per row and column: ``row_key, family, qualifier, value``.

    Cells of a row come out in qualifier order, so rows sorted by key give
    cells sorted by key, family and qualifier.  With ``binary`` every part is
    UTF-8 bytes, as wide-column stores keep them.
    """
    cells = rows.select(key, *columns).unpivot(key, list(columns), "qualifier", "value")
    out = cells.select(F.col(key).alias("row_key"), F.lit(family).alias("family"),
                       "qualifier", "value")
    if binary:
        out = out.select(*[F.encode(c, "UTF-8").alias(c) for c in out.columns])
    return out
