"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``edges`` (columns ``a, b``); nodes share a root if a path joins them.

    Each step maps every node to the smallest of itself and its neighbours and
    contracts the graph accordingly, until no edge is left.  Node ids should be
    hashes: in random order the number of nodes at least halves about every
    other step.  Every step is a table in the shared folder, whose joins Spark
    can split where one node has very many edges.
    """
    links = written(edges.select("a", "b").where("a != b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
        lowest = written(lowest, "roots")
        steps.append(lowest)
        side = lambda name, lowest=lowest: lowest.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
        contracted = links.join(side("a"), "a").join(side("b"), "b")
        smaller, larger = F.least("a_root", "b_root"), F.greatest("a_root", "b_root")
        links = written(contracted.where("a_root != b_root").select(smaller.alias("a"), larger.alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("_later"))
        found = found.join(later, "root", "left").select("node", F.coalesce("_later", "root").alias("root"))
    return found
