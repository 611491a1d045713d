"""Readers for the input tables: text lines, message topics, dimensions and stores."""

from ordertrail.sources.tables import (
    TOPIC_SCHEMA,
    distinct_records,
    read_cells,
    read_counter_store,
    read_lines,
    read_table,
    read_topic,
    read_user_dim,
)
from ordertrail.sources.text import scan_delimited, scan_lines
from ordertrail.sources.views import sql_over_views

__all__ = [
    "TOPIC_SCHEMA",
    "distinct_records",
    "read_cells",
    "read_counter_store",
    "read_lines",
    "read_table",
    "read_topic",
    "read_user_dim",
    "scan_delimited",
    "scan_lines",
    "sql_over_views",
]
