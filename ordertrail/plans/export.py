"""Jobs of the user-order export and the wide-column table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.functions import DECIMAL_SUM
from ordertrail.operators.cells import (
    CellTable,
    incomplete_rows,
    latest_versions,
    load_cells,
    pivot_rows,
    put_rows,
    write_sorted_cells,
)
from ordertrail.operators.export import (
    EXPORT_ORDER,
    JOINED_COLUMNS,
    join_user_orders,
    number_user_orders,
    to_cells,
)
from ordertrail.operators.metrics import net_amounts
from ordertrail.operators.parse import LAYOUTS, split_by_quality
from ordertrail.plans.files import orders, users
from ordertrail.session import run_dir
from ordertrail.sources import read_cells, read_lines

DEFAULT_SPLITS = ("2", "5", "8")


def user_order_join(spark: SparkSession, root: str) -> DataFrame:
    """Good user lines joined to good order lines on exact uid text."""
    return join_user_orders(users(spark, root), orders(spark, root))


def user_order_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """All joined rows numbered in one global sorted order, with unique row keys."""
    numbered = number_user_orders(user_order_join(spark, root))
    return numbered.select("row_key", "idx", *JOINED_COLUMNS)


def user_order_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` joined rows in export order.

    Only the first rows are needed, so this is a top-``n`` (each task keeps
    its own best ``n``) instead of numbering every row.
    """
    first = user_order_join(spark, root).orderBy(*EXPORT_ORDER).limit(n)
    idx = (F.row_number().over(Window.orderBy(*EXPORT_ORDER)) - 1).cast("long")
    return first.select(idx.alias("idx"), *JOINED_COLUMNS)


def _key_sorted_rows(numbered: DataFrame) -> DataFrame:
    """Numbered rows laid out so that partitions hold ascending, disjoint row-key ranges.

    The rows arrive range partitioned in export order, which almost always
    is row-key order too.  The per-partition key bounds (one row per
    partition) are checked; only if two ranges overlap are the rows
    partitioned again by row key.
    """
    bounds = (numbered.groupBy("_part")
              .agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
              .orderBy("_part").collect())
    disjoint = all(a["hi"] < b["lo"] for a, b in zip(bounds, bounds[1:]))
    rows = numbered if disjoint else numbered.repartitionByRange(max(len(bounds), 1), "row_key")
    return rows.sortWithinPartitions("row_key")


def export_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the export, partitioned by disjoint row-key ranges and sorted by key."""
    numbered = number_user_orders(user_order_join(spark, root))
    return to_cells(_key_sorted_rows(numbered))


def user_order_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Export into the wide-column table at ``path``, replacing its previous export.

    The cells are written as key-sorted files with disjoint key ranges into
    a new version folder of the table, which then becomes current; no file
    is ever overwritten.  Lines with too few fields are kept with the version
    (``CellTable.quarantined``), so a failed export leaves none behind.
    Returns the table as now loaded.
    """
    table = CellTable(spark, path or run_dir(spark, "user_order_export"))
    short = [split_by_quality(read_lines(spark, root, f"{source}_lines"), *LAYOUTS[source])[1].select(F.lit(source).alias("source"), "*")
             for source in ("user", "order")]
    return table.replace(export_cells(spark, root), partitioned=True, presorted=True, unusable=short[0].unionByName(short[1]))


def cells_by_key_range(spark: SparkSession, root: str,
                       splits: Sequence[str] = DEFAULT_SPLITS, path: str | None = None) -> DataFrame:
    """Export cells assigned to the target table's key ranges, written one folder per range."""
    target = path or run_dir(spark, "cells_by_key_range")
    numbered = number_user_orders(user_order_join(spark, root))
    write_sorted_cells(to_cells(_key_sorted_rows(numbered)), target, splits=splits, partitioned=True, presorted=True)
    return spark.read.parquet(target).select(
        "row_key", "family", "qualifier", "value", F.col("region").cast("int"))


def user_order_cell_load(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Bulk-load a fresh export into the existing table; the merge is written as a new version."""
    table = CellTable(spark, path or run_dir(spark, "user_order_cell_load"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = load_cells(read_cells(spark, root), number_user_orders(user_order_join(spark, root)), partitions)
    return table.replace(merged, partitioned=True)


def user_order_put_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row puts keyed by ``uid-buy_time``; the last put in export order wins."""
    return put_rows(user_order_join(spark, root))


def cell_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every cell."""
    return latest_versions(read_cells(spark, root))


def cell_rows_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The wide-column table read back as one row per row key with the ten columns."""
    return pivot_rows(read_cells(spark, root)).select("row_key", *JOINED_COLUMNS)


def cell_rows_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing any of the ten export qualifiers."""
    return incomplete_rows(read_cells(spark, root))


def spend_per_age_and_sex(spark: SparkSession, root: str) -> DataFrame:
    """Net spend per (age, sex) text pair over the joined users and orders.

    Orders are summed per uid before the join, so the join sees one row per
    buyer; a user with several lines adds that buyer's totals once per line,
    exactly as the row-level join would.
    """
    valid = net_amounts(orders(spark, root))
    per_uid = valid.groupBy("uid").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
    joined = users(spark, root).select("uid", "age", "sex").join(per_uid, "uid")
    return joined.groupBy("age", "sex").agg(
        F.sum("_n").cast("long").alias("orders"), F.sum("_amount").cast(DECIMAL_SUM).alias("amount"))
