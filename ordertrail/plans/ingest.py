"""Turn folders of raw comma-separated text files into the line tables the jobs read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordertrail.session import table_path
from ordertrail.sources import scan_lines


def ingest_text_files(spark: SparkSession, sources: Mapping[str, str], root: str) -> dict[str, DataFrame]:
    """Write each text folder as ``<root>/<name>.parquet`` with ``file, line_no, line``.

    ``sources`` maps table names (``user_lines``, ``order_lines``,
    ``click_lines``) to folders of text files.  Lines keep their exact text
    and their 0-based number within their file, so header lines stay line 0.
    Existing tables are never replaced.  Returns the written tables.
    """
    written = {}
    for name, folder in sources.items():
        path = table_path(root, name)
        scan_lines(spark, folder).write.mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)
    return written
