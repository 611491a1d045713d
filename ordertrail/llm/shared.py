"""Tables shared by the stages of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordertrail.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder, read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks, and Spark plans (and splits) the
    later joins by the table's real size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
