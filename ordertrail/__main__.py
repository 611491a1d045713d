"""Run one named job from the command line.

    python -m ordertrail JOB FOLDER [--out PATH] [--show N] [--master URL]

FOLDER holds the input tables (``<table>.parquet``).  With ``--out`` the
result is written there as Parquet (the write fails if PATH exists);
otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse

from ordertrail.plans.jobs import job, names
from ordertrail.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ordertrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=names())
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master; local[*] when not given")
    args = parser.parse_args(argv)
    if args.master:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.master(args.master).appName(f"ordertrail-{args.job}").getOrCreate()
    else:
        spark = local_session(app=f"ordertrail-{args.job}")
    result = job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
