"""Streaming heavy hitters with bounded state (Misra-Gries summaries).

The summary keeps at most ``k`` counters.  Each micro-batch is counted
exactly per page with a distributed aggregation; the batch counts are
merged into the summary by adding counters and, when more than ``k``
remain, subtracting the ``(k+1)``-th largest value and dropping counters that
fall to zero or below.  Merged summaries keep the classic guarantee: every
estimate lies between ``true - N/(k+1)`` and ``true``, where ``N`` counts all
records so far.  The total ``N`` is kept exactly beside the counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.operators.messages import click_pages, click_problems
from ordertrail.streaming.store import Segment, TotalsStore

KEYS = ["kind", "pid"]
PAGE, ALL = "page", "all"


def page_counts(records: DataFrame) -> DataFrame:
    """Exact per-page counts of a batch plus one ``all`` row with the batch total."""
    pages = click_pages(records).select("pid")
    per_page = pages.groupBy("pid").agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(PAGE).alias("kind"), "pid", "total")
    total = pages.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(ALL).alias("kind"), F.lit("").alias("pid"), "total")
    return per_page.unionByName(total)


def merge_summary(segment: Segment, k: int):
    """Merge function for ``Segment.apply``: add, then prune to at most ``k`` page counters."""

    def merge(current: DataFrame, delta: DataFrame) -> DataFrame:
        added = segment.add(current, delta)
        pages = added.where(F.col("kind") == PAGE)
        top = pages.orderBy(F.desc("total")).limit(k + 1).collect()
        if len(top) <= k:
            return added
        cut = top[-1]["total"]
        pruned = pages.where(F.col("total") > F.lit(cut)).withColumn("total", F.col("total") - F.lit(cut))
        return pruned.unionByName(added.where(F.col("kind") == ALL))

    return merge


class HeavyHitters:
    """A Misra-Gries summary of clicked pages kept in a ``TotalsStore``."""

    def __init__(self, spark, path: str, k: int = 1999):
        self.k = k
        self.segment = TotalsStore(spark, path, KEYS).segment("summary")
        self.segment.open(spark.createDataFrame([], "kind string, pid string, total decimal(38,10)"))

    def sink(self):
        merge = merge_summary(self.segment, self.k)

        def write(batch: DataFrame, batch_id: int) -> None:
            self.segment.apply(batch_id, batch, page_counts, click_problems, merge)

        return write

    def report(self, share: float = 0.01) -> DataFrame:
        """Pages whose estimate reaches ``share`` of all records minus the summary's error bound.

        Every page with at least ``share`` of the records is reported; a page
        reported has at least ``share - 1/(k+1)`` of them.
        """
        summary = self.segment.totals()
        n = summary.where(F.col("kind") == ALL).agg(F.sum("total")).first()[0] or 0
        floor = float(n) * (share - 1.0 / (self.k + 1))
        return summary.where((F.col("kind") == PAGE) & (F.col("total") >= F.lit(floor))).select(
            "pid", F.col("total").cast("long").alias("clicks"))
