"""Random-surfer ranking of pages over a weighted transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.session import run_dir, shared_dir


def surfer_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                max_iterations: int = 400) -> DataFrame:
    """Stationary distribution of a random surfer: ``pid, score`` summing to 1.

    ``edges`` holds ``src, dst, weight``.  With probability ``damping`` the
    surfer follows an out-edge in proportion to its weight, otherwise it jumps
    to a page chosen uniformly; a page without out-edges always jumps.  Pages
    are all ``src`` and ``dst`` values.

    A step joins the edge probabilities (partitioned by source once) with the
    current scores and sums what arrives at each page; whatever the edges did
    not carry is spread evenly, so scores add up to 1 after every step.  The
    error then shrinks as fast as the surfer forgets where it started, and by
    ``1 - damping`` a step at least.  Both sides of the join are partitioned by
    page already, so a step shuffles only the sums.  Each step is
    checkpointed.  Once a step changes the scores by less than ``tolerance``
    in total, they are returned; without that in ``max_iterations`` steps an
    error is raised.
    """
    shared_dir(edges.sparkSession)
    caller, folder = edges.sparkSession, run_dir(edges.sparkSession, "surfer_rank")
    edges.write.parquet(f"{folder}/edges")
    # Each step is a join against a small vector and a combinable sum, which
    # adaptive re-planning cannot improve but slows down; a session of its own
    # keeps that setting away from the caller's other queries.
    spark = caller.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", caller.conf.get("spark.sql.shuffle.partitions"))
    edges = spark.read.parquet(f"{folder}/edges")
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    probs = (edges.join(out, "src")
             .select("src", "dst", (F.col("weight").cast("double") / F.col("_out")).alias("p"))
             .repartition("src").checkpoint(eager=True))
    pages = (edges.select(F.col("src").alias("pid")).union(edges.select(F.col("dst").alias("pid")))
             .distinct().checkpoint(eager=True))
    n = pages.count()
    if n == 0:
        return caller.createDataFrame([], "pid string, score double")
    # ``arrived`` is what the edges carried to a page; a score is the damped part of it and an even share of the rest.
    state = pages.select("pid", F.lit(1.0 / n).alias("arrived"))
    spread = (1.0 - damping) / n
    for _ in range(max_iterations):
        x = state.select(F.col("pid").alias("src"), (F.lit(damping) * F.col("arrived") + F.lit(spread)).alias("x"))
        flow = probs.join(x, "src").select(F.col("dst").alias("pid"), (F.col("p") * F.col("x")).alias("now"), F.lit(0.0).alias("before"))
        state = (flow.unionByName(state.select("pid", F.lit(0.0).alias("now"), F.col("arrived").alias("before")))
                 .groupBy("pid").agg(F.sum("now").alias("arrived"), F.sum("before").alias("before")).checkpoint(eager=True))
        carried, change = state.agg(F.sum("arrived"), F.sum(F.abs(F.col("arrived") - F.col("before")))).first()
        spread = (1.0 - damping * carried) / n
        # The even share changes by no more than the arrivals do.
        if 2 * damping * change < tolerance:
            break
    else:
        raise RuntimeError(f"the ranking has not converged in {max_iterations} steps")
    scores = state.select("pid", (F.lit(damping) * F.col("arrived") + F.lit(spread)).alias("score"))
    scores.write.parquet(f"{folder}/scores")
    return caller.read.parquet(f"{folder}/scores")
