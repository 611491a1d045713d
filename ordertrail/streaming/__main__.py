"""Run both counters until the process is asked to stop.

    python -m ordertrail.streaming CLICKS ORDERS TABLES STATE [--interval "10 seconds"] [--start latest]

CLICKS and ORDERS are ``kafka://host:port/topic`` or folders of stored
records, TABLES holds ``user_dim.parquet`` and ``result_store.parquet``, and
STATE keeps the counter table and the checkpoints: started again with the same
STATE, the counters go on where they stopped.  SIGTERM and SIGINT stop them
after the current micro-batch.
"""

from __future__ import annotations

import argparse
import signal
from threading import Event

from pyspark.sql import SparkSession

from ordertrail.streaming.service import serve


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ordertrail.streaming", description=__doc__.splitlines()[0])
    for name in ("clicks", "orders", "tables", "state"):
        parser.add_argument(name)
    parser.add_argument("--interval", default="10 seconds")
    parser.add_argument("--start", default="latest", help="where the first run starts: latest, earliest, a UTC time or a JSON map of offsets")
    args = parser.parse_args(argv)
    stop = Event()
    for number in (signal.SIGTERM, signal.SIGINT):
        signal.signal(number, lambda *_: stop.set())
    spark = SparkSession.builder.appName("ordertrail-counters").getOrCreate()
    serve(spark, args.clicks, args.orders, args.tables, args.state, stop, args.interval, args.start)


if __name__ == "__main__":
    main()
