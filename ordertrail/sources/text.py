"""Text files on a distributed file system, read as numbered lines.

``scan_lines`` gives the same ``file, line_no, line`` shape as the line
tables, so every parser works on raw files too.  Line numbers are computed
without moving lines: each file split (block) is counted once, the counts are
prefix-summed per file in a table with one row per block, and each line adds
its position inside its block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.functions import field, fields


def scan_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text files as ``file, line_no, line`` with 0-based line numbers per file."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
    )
    blocks = raw.groupBy("file", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    per_file = Window.partitionBy("file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file", "block_start", "first_pos",
        F.coalesce(F.sum("n").over(per_file), F.lit(0)).alias("lines_before"))
    return raw.join(blocks, ["file", "block_start"]).select(
        "file",
        (F.col("lines_before") + F.col("pos") - F.col("first_pos")).alias("line_no"),
        "line",
    )


def scan_delimited(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
                   header: bool = True) -> DataFrame:
    """Read comma-separated files into named text columns.

    With ``header`` the first line of every file is skipped.  Lines with fewer
    fields than ``columns`` give no row (see the parsers for quarantine);
    extra fields are ignored.  Values keep their exact text.
    """
    lines = scan_lines(spark, path)
    if header:
        lines = lines.where(F.col("line_no") > 0)
    parts = lines.select("file", "line_no", fields("line").alias("f"))
    return parts.where(F.size("f") >= len(columns)).select(
        "file", "line_no", *[field("f", i + 1).alias(c) for i, c in enumerate(columns)])
