"""Exact search for the largest inner products with ball trees.

Vectors are dealt over shards; each shard holds a ball tree.  A ball with
centre ``c`` and radius ``r`` can hold no inner product with a query ``q``
above ``q.c + |q| r``, so a search opens balls in the order of that bound and
stops when it falls below the query's k-th best score so far.  Every query
starts in one shard; the k-th score found there is handed to the searches of
all other shards, which can then skip most balls.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.llm.shared import written

_LEAF = 256


class BallTree:
    """Vectors in an order in which every ball is one slice; ties go to smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.vectors = vectors
        order = np.arange(len(ids))
        self.slices: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        centres, radii = [], []
        waiting = [(0, len(ids))]
        while waiting:
            a, b = waiting.pop(0)
            own = vectors[order[a:b]]
            centre = own.mean(axis=0)
            away = np.sqrt(((own - centre) ** 2).sum(axis=1))
            self.slices.append((a, b))
            centres.append(centre)
            radii.append(away.max(initial=0.0))
            if b - a <= _LEAF:
                self.children.append(None)
                continue
            pole = own[away.argmax()]
            other = own[((own - pole) ** 2).sum(axis=1).argmax()]
            # Halves of equal size, also where all vectors are the same.
            half = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(own @ (other - pole), half)]
            first = len(self.slices) + len(waiting)
            self.children.append((first, first + 1))
            waiting += [(a, a + half), (a + half, b)]
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int, floors: np.ndarray) -> Iterator[list[tuple[int, int]]]:
        """For each query, the ``(score, -id)`` of up to ``k`` vectors that score at least its floor."""
        bounds = queries @ self.centres.T + np.sqrt((queries ** 2).sum(axis=1))[:, None] * self.radii
        bounds += 1e-6 * (1 + np.abs(bounds))  # rounding never hides a vector
        for query, own, floor, bound in zip(queries, own_ids.tolist(), floors.tolist(), bounds, strict=True):
            best: list[tuple[int, int]] = []
            least = floor
            waiting = [(-bound[0], 0)]
            while waiting and -waiting[0][0] >= least:
                _, ball = heapq.heappop(waiting)
                if self.children[ball]:
                    for child in self.children[ball]:
                        heapq.heappush(waiting, (-bound[child], child))
                    continue
                a, b = self.slices[ball]
                scores = self.vectors[a:b] @ query
                near = np.flatnonzero(scores >= least)
                near = near[self.ids[a:b][near] != own]
                if len(near) > k:
                    near = near[np.lexsort((self.ids[a:b][near], -scores[near]))[:k]]
                found = zip(scores[near].astype(np.int64).tolist(), (-self.ids[a:b][near]).tolist(), strict=True)
                best = heapq.nlargest(k, [*best, *found])
                if len(best) == k:
                    least = max(least, best[-1][0])
            yield best


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL if the vector or a component is NULL or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def largest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 32768,
                           block_rows: int = 16384) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, its own id left out.

    Both inputs have ``vec_id`` and ``vector`` (an array of whole numbers as
    doubles, whose products stay below 2**53); all other columns are ignored.
    Rows with a NULL id or a NULL or empty vector take no part.  Only vectors
    of equal length have an inner product, so each length is searched on its
    own.  Equal scores go to the smaller id; rows that repeat an id count once,
    with their greatest vector.  Returns ``query_id, rank, vec_id, score``,
    fewer than ``k`` rows a query only if there are no more vectors of its length.

    Shards and query blocks grow in number, never in size.  Each pair of them
    is one small search, and only ``k`` rows a query leave it.  First every
    query meets one shard, for which the vectors move once; then it meets the
    others with the score to beat, for which they move once a block.
    """
    spark = vectors.sparkSession
    tidy = lambda df: (df.select(F.col("vec_id").cast("long"), "vector").where("vec_id is not null and size(vector) > 0")
                       .groupBy("vec_id").agg(F.max("vector").alias("vector")).withColumn("dims", F.size("vector")))
    asked = queries.count()
    shards = -(-vectors.count() // shard_rows) or 1
    at = lambda seed, n: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    stored = tidy(vectors).withColumn("shard", at(0, shards))
    asking = tidy(queries).select("vec_id", "vector", "dims", at(1, shards).alias("home"), F.lit(float("-inf")).alias("floor"))

    def search(held: pa.Table, block: pa.Table) -> pa.Table:
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)
        out: list[tuple[int, int, int]] = []
        if len(held) and len(block):
            tree = BallTree(held["vec_id"].to_numpy(), matrix(held))
            own = block["vec_id"].to_numpy()
            for query, best in zip(own.tolist(), tree.search(matrix(block), own, k, block["floor"].to_numpy()), strict=True):
                out += [(query, -i, score) for score, i in best]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def searched(by_query: DataFrame, each: int) -> DataFrame:
        """Results of queries in the shards they are sent to, where about ``each`` of them meet."""
        blocks = -(-each // block_rows) or 1
        held = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block", "dims")
        return (held.cogroup(by_query.withColumn("block", at(2, blocks)).groupBy("shard", "block", "dims"))
                .applyInArrow(search, "query_id long, vec_id long, score long"))

    first = searched(asking.withColumn("shard", F.col("home")), asked // shards)
    if shards > 1:
        first = written(first, "first-shards")
        kth = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
        elsewhere = (asking.join(kth, F.col("vec_id") == F.col("query_id"), "left")
                     .withColumn("floor", F.coalesce(F.col("kth").cast("double"), "floor"))
                     .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                     .where("shard != home").select(*asking.columns, "shard"))
        first = first.unionByName(searched(elsewhere, asked))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
