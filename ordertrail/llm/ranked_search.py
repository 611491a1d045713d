"""Ranked lexical search by presence masks.

A document's score for a query adds up one part per query term that it holds,
so the set of terms it holds, its *presence mask*, already limits the score.
Within a block of documents the inverted lists of a query's terms become
bitmaps, whose columns are the masks.  Documents with the same mask form a
group; groups are evaluated from the highest possible score down, until no
group left can reach the best ``k`` scores found so far.

The texts are read once: every document is reduced to the query terms it
holds, with their counts, and the statistics of all documents come from that
table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.llm.shared import written
from ordertrail.llm.words import ALPHANUMERIC, byte_slices, word_hashes

# Query terms, repeats included, that are searched at a time (8 bytes each, held by every task).
_TERMS = 1 << 21
# Documents times terms of the longest query in one block.
_CELLS = 1 << 23


@dataclass(frozen=True)
class Queries:
    """Each query's distinct terms, as ascending places in ``vocabulary``, query after query."""

    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray


def _queries(texts: list[str | None]) -> Queries:
    words, first = word_hashes(pa.array(texts, pa.string()), lower=True, kind=ALPHANUMERIC)
    vocabulary, place = np.unique(words, return_inverse=True)
    size = max(len(vocabulary), 1)
    pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(first)) * size + place)
    return Queries(vocabulary, pairs % size, np.searchsorted(pairs, np.arange(len(texts) + 1) * size))


def _postings(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of every text, the distinct query terms in it with their counts, and each text's first of them."""
    words, first = word_hashes(texts, lower=True, kind=ALPHANUMERIC)
    size = max(len(vocabulary), 1)
    place = np.minimum(np.searchsorted(vocabulary, words), size - 1)
    known = np.flatnonzero(vocabulary[place] == words) if len(vocabulary) else np.empty(0, np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs, counts = np.unique(doc[known] * size + place[known], return_counts=True)
    return np.diff(first), pairs % size, counts, np.searchsorted(pairs, np.arange(len(texts) + 1) * size)


def best_by_masks(parts: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``parts`` (terms by documents) with the ``k`` highest sums above 0, and these sums.

    Only sums of at least ``floor`` count.  All columns that share the last
    place are returned.
    """
    bits = np.packbits(parts > 0, axis=0)
    padded = np.zeros((parts.shape[1], -(-len(bits) // 8) * 8), np.uint8)
    padded[:, :len(bits)] = bits.T
    masks = padded.view(np.uint64)
    if masks.shape[1] == 1:
        values, group = np.unique(masks[:, 0], return_inverse=True)
        values = values[:, None]
    else:
        values, group = np.unique(masks, axis=0, return_inverse=True)
    held = np.unpackbits(np.ascontiguousarray(values).view(np.uint8), axis=1, count=len(parts))
    most = (held @ parts.max(axis=1).astype(np.float64)).astype(np.int64)  # whole numbers below 2**53
    bounds = most[group.ravel()]
    order = np.argsort(-bounds, kind="stable")
    bounds = bounds[order]
    falling = -bounds
    columns, sums = np.empty(0, np.int64), np.empty(0, np.int64)
    floor, done, step = max(floor, 1), 0, k
    while done < len(order) and bounds[done] >= floor:
        # A whole number of groups: all documents down to the bound of the last one taken.
        end = np.searchsorted(falling, falling[min(done + step, len(order)) - 1], side="right")
        end = min(end, np.searchsorted(falling, -floor, side="right"))
        taken = order[done:end]
        columns, sums = np.append(columns, taken), np.append(sums, parts[:, taken].sum(axis=0))
        if len(sums) >= k:
            floor = max(floor, int(np.partition(sums, len(sums) - k)[len(sums) - k]))
        done, step = int(end), step * 4
    good = sums >= floor
    return columns[good], sums[good]


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, total: int, length: int,
            k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of some batches of postings for every query."""
    n = len(queries.first) - 1
    floors = np.zeros(n, np.int64)
    best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)) for _ in range(n)]
    rows = max(64, min(8192, _CELLS // max(int(np.diff(queries.first).max(initial=1)), 1)))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            block = batch.slice(start, rows)
            size = block.num_rows
            terms, counts = (block.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            held = np.diff(block.column("terms").offsets.to_numpy())
            own = block.column("n_terms").to_numpy()
            ids = block.column("doc_id").fill_null(0).to_numpy()
            unnamed = block.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(size), held)
            norm = 50 + 50 * own * total // length
            scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[doc]))
            order = np.argsort(terms, kind="stable")  # inverted lists
            terms, doc, scores = terms[order], doc[order], scores[order]
            present, begin = np.unique(terms, return_index=True)
            end = np.append(begin[1:], len(terms))
            highest = np.zeros(len(weights), np.int64)
            if len(terms):
                highest[present] = np.maximum.reduceat(scores, begin)
            slot = np.full(len(weights), -1)
            slot[present] = np.arange(len(present))
            reach = np.concatenate([[0], np.cumsum(highest[queries.terms])])
            reach = reach[queries.first[1:]] - reach[queries.first[:-1]]
            for q in np.flatnonzero((reach >= floors) & (reach > 0)).tolist():
                lists = slot[queries.terms[queries.first[q]:queries.first[q + 1]]]
                lists = lists[lists >= 0]
                parts = np.zeros((len(lists), size), np.int64)
                for row, i in enumerate(lists.tolist()):
                    parts[row, doc[begin[i]:end[i]]] = scores[begin[i]:end[i]]
                columns, sums = best_by_masks(parts, k, int(floors[q]))
                if not len(columns):
                    continue
                found = [np.concatenate(x) for x in zip(best[q], (sums, ids[columns], unnamed[columns]), strict=True)]
                first = np.lexsort((found[1], found[2], -found[0]))[:k]
                best[q] = tuple(x[first] for x in found)
                if len(first) == k:
                    floors[q] = best[q][0][-1]
    for q, (sums, ids, unnamed) in enumerate(best):
        if len(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), q)), pa.array(ids, mask=unnamed), pa.array(sums)],
                                             names=["query", "doc_id", "score"])


def _ranked(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    queries = _queries(texts)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            n, terms, counts, first = _postings(batch.column("text"), queries.vocabulary)
            lists = (pa.ListArray.from_arrays(first.astype(np.int32), pa.array(x.astype(np.int32))) for x in (terms, counts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), *lists],
                                             names=["doc_id", "n_terms", "terms", "counts"])

    schema = "doc_id long, n_terms long, terms array<int>, counts array<int>"
    postings = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(posted, schema)
                       .where("n_terms > 0"), "postings")
    total, length = postings.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    search = lambda batches: _search(batches, queries, weights, total, length or 1, k)
    return postings.where("size(terms) > 0").mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``; other
    columns are ignored.  Terms are runs of ASCII letters and digits and of
    characters beyond ASCII, with A-Z in lower case.  A term that ``df`` of
    the ``N`` documents with terms hold weighs ``floor(1000 ln((2N + 2) /
    (2 df + 1)))``.  A document that holds it ``tf`` times adds the weight
    times ``10**9 tf div (1000 tf + 20 m)``, where ``m`` is 50 plus 50 times
    the document's length over the mean length.  All but the logarithm is
    whole-number arithmetic.

    Returns ``item_id, rank, doc_id, score``; equal scores go by ``doc_id``,
    NULL last.  NULL and empty texts hold no terms; a query without any has
    no result.  Repeated rows of ``docs`` are documents of their own.  Rows
    of ``queries`` that share an id (NULL is one too) are one query, with the
    terms of all of them.

    Queries are read in runs with a bounded number of terms, so what every
    task holds does not grow with them; each run reads the texts once.  Terms
    are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").groupBy("item_id").agg(
        F.concat_ws("\n", F.collect_set("text")).alias("text"))
    runs: list[list[tuple[int | None, str]]] = [[]]
    size = 0
    for row in asked.toLocalIterator():
        size += len(row["text"]) // 2 + 1  # no text holds more terms
        if size > _TERMS and runs[-1]:
            runs.append([])
            size = len(row["text"]) // 2 + 1
        runs[-1].append((row["item_id"], row["text"]))
    best = []
    for run in runs:
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(run)], "query long, item_id long")
        best.append(_ranked(docs, [text for _, text in run], k).join(F.broadcast(names), "query"))
    found = reduce(DataFrame.unionByName, best)
    # Every task sends up to k rows a query; they are thinned out in parts before all of a query meet.
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
