"""ordertrail: e-commerce click and order processing on Spark.

The library turns raw user, order and click text lines and keyed message
topics into:

* an export of users joined to their orders, numbered in one global sorted
  order and exploded into wide-column cells under unique row keys;
* running counters of clicks per page and net spend per buyer age, kept in a
  shared counter table that survives stops, restarts and replays;
* keyed messages published from the text files, which feed those counters;
* data-quality and analytics reports over the same tables.

Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming, so Catalyst plans the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
