"""Both counters as a service that runs until it is asked to stop."""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession

from ordertrail.sources import read_counter_store, read_user_dim
from ordertrail.sources.tables import TOPIC_SCHEMA
from ordertrail.streaming.counters import CounterTable, run_statistics, run_until
from ordertrail.streaming.sources import message_stream, first_offsets


def _stream(spark: SparkSession, source: str, start: str, per_batch: int | None) -> DataFrame:
    topic = None
    if source.startswith("kafka://"):
        source, _, topic = source.rpartition("/")
    return message_stream(spark, source, topic, start, per_batch)


def _starts(spark: SparkSession, source: str, start: str) -> DataFrame | None:
    """Where the counters start in stored records; a broker starts its stream at the right offsets itself."""
    if source.startswith("kafka://") or start == "earliest":
        return None
    return first_offsets(spark.read.schema(TOPIC_SCHEMA).parquet(source), start)


def serve(spark: SparkSession, clicks: str, orders: str, tables: str, state: str, stop: Event,
          interval: str = "10 seconds", start: str = "latest", per_batch: int | None = None,
          once_read: bool = False) -> CounterTable:
    """Count clicks and spend every ``interval`` until ``stop`` is set; return the counter table.

    ``clicks`` and ``orders`` are ``kafka://host:port/topic`` or stored records.
    ``start`` is ``latest``, ``earliest``, a UTC time or a JSON map of offsets.
    It applies to the first run with ``state`` only; every later run goes on
    where the one before stopped.  With ``once_read`` the counters also stop
    when both topics have nothing new.
    """
    table = CounterTable(spark, f"{state}/counters")
    table.open(read_counter_store(spark, tables), _starts(spark, clicks, start), _starts(spark, orders, start))
    run_until(stop, run_statistics(_stream(spark, clicks, start, per_batch), _stream(spark, orders, start, per_batch), table,
                                   lambda: read_user_dim(spark, tables), f"{state}/checkpoints", interval), once_read)
    return table
