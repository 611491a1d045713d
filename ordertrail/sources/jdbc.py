"""Database tables read over JDBC (the user dimension, the counter table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None,
              **options: str) -> DataFrame:
    """Read ``table`` in parallel ranges of ``partition_column`` when given, else in one read.

    Credentials and driver settings come from the caller as ``options``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions or 8)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
