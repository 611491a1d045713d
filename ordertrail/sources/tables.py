"""Parquet tables as the jobs receive them.

* line tables (``user_lines``, ``order_lines``, ``click_lines``): one row per
  line of a text file, ``file, line_no, line``;
* topic tables (``click_topic``, ``order_topic``): delivered message-log
  records ``key, value, topic, partition, offset, timestamp``;
* ``user_dim`` (``uid, age, sex``), the counter store ``result_store``
  (``result_key, result_value``) and the wide-column ``cell_store``.

Readers select only the columns a job needs so that Parquet scans prune.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ordertrail.session import table_path

LINE_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

TOPIC_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

RECORD_ID = ["topic", "partition", "offset"]


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` below ``root``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A line table: ``file, line_no, line``."""
    return read_table(spark, root, name, ["file", "line_no", "line"])


def read_topic(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """A topic table with all delivered rows, redelivered copies included."""
    return read_table(spark, root, name, columns or TOPIC_SCHEMA.fieldNames())


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity (topic, partition, offset).

    Redelivered copies are identical rows, so keeping any one of them is
    exact.  The shuffle is on the record identity, which is unique per
    record and therefore never skewed.
    """
    return records.distinct()


def read_user_dim(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension: ``uid, age`` (``sex`` is read only by jobs that need it)."""
    return read_table(spark, root, "user_dim", ["uid", "age"])


def read_counter_store(spark: SparkSession, root: str) -> DataFrame:
    """The counter table as stored: ``result_key, result_value``."""
    return read_table(spark, root, "result_store", ["result_key", "result_value"])


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """The wide-column table as versioned cells."""
    return read_table(spark, root, "cell_store", ["row_key", "family", "qualifier", "value", "ts"])
