"""Publishing file lines as keyed messages, and replaying stored topics.

Messages from files get message-log positions: each source file is one log
partition and a line's number is its offset, so the lines of a file keep
their order within a partition.  Stored topics are range partitioned by
position, so a large log partition is written by many tasks as files of
consecutive offsets; the counters do not depend on the order in which a
stream picks those files up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.streaming.sources import TOPIC_COLUMNS


def publish(messages: DataFrame, topic: str, path: str) -> None:
    """Append messages (``file, line_no, key, value``) to the stored topic at ``path``.

    A file keeps its log partition for good: the topic stores which partition
    each file has, and new files get the next free numbers.  So a message has
    the same identity whenever it is published, and no other message has it.
    One publisher at a time may write to a topic.
    """
    spark, registry = messages.sparkSession, f"{path}/_files"
    try:
        known = spark.read.schema("file string, partition int").parquet(registry)
        taken = known.agg(F.max("partition")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known, taken = spark.createDataFrame([], "file string, partition int"), None
    # One row a source file.
    new = messages.select("file").distinct().join(known, "file", "left_anti")
    number = F.row_number().over(Window.orderBy("file")) + (-1 if taken is None else taken)
    new.select("file", number.cast("int").alias("partition")).write.mode("append").parquet(registry)
    partitions = spark.read.schema("file string, partition int").parquet(registry)
    write_topic(with_log_positions(messages, topic, partitions), path, mode="append")


def with_log_positions(messages: DataFrame, topic: str, partitions: DataFrame) -> DataFrame:
    """Messages as log records of ``topic``; ``partitions`` has each file's log partition."""
    return messages.join(partitions, "file").select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        F.col("line_no").alias("offset"), F.current_timestamp().alias("timestamp"),
        "file", "line_no")


def write_topic(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store log records as Parquet files of consecutive positions, sorted by position."""
    records.repartitionByRange("topic", "partition", "offset") \
        .sortWithinPartitions("topic", "partition", "offset").write.mode(mode).parquet(path)


def with_waves(records: DataFrame, waves: int) -> DataFrame:
    """Add ``wave`` in ``0..waves-1``: consecutive offset ranges of each log partition.

    Copies of a record share its offset and therefore its wave.  The range
    table has one row per log partition.
    """
    span = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    position = (F.col("offset") - F.col("_lo")) * waves / (F.col("_hi") - F.col("_lo") + 1)
    return records.join(span, ["topic", "partition"]).withColumn(
        "wave", F.floor(position).cast("int")).drop("_lo", "_hi")


def append_wave(staged: DataFrame, wave: int, path: str) -> None:
    """Append one wave of staged records to a stream's source folder."""
    write_topic(staged.where(F.col("wave") == wave).select(*TOPIC_COLUMNS), path, mode="append")


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Write ``key, value`` messages to a Kafka topic (needs the Kafka connector)."""
    writer = (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
              .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
