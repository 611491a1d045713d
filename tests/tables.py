"""Build small input tables for tests, in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from ordertrail.sources.tables import LINE_SCHEMA, TOPIC_SCHEMA


def line_rows(file: str, lines: list[str]) -> list[tuple]:
    return [(file, i, line) for i, line in enumerate(lines)]


def write_tables(spark: SparkSession, **tables) -> str:
    """Write each ``name=(rows, schema)`` as ``<folder>/<name>.parquet``; returns the folder."""
    folder = tempfile.mkdtemp(prefix="ordertrail-case-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def lines_table(file: str, lines: list[str]):
    return line_rows(file, lines), LINE_SCHEMA


def topic_table(topic: str, records: list[tuple]):
    """``records`` are (key, value) pairs in offset order on partition 0."""
    base = dt.datetime(2016, 8, 3, 10, 0, 0)
    rows = [(k, v, topic, 0, i, base + dt.timedelta(seconds=i)) for i, (k, v) in enumerate(records)]
    return rows, TOPIC_SCHEMA


EMPTY_CELLS = ([], "row_key string, family string, qualifier string, value string, ts timestamp")
