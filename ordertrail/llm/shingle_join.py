"""Jaccard join of word shingles by T-occurrence search.

Two documents link when their sets of word shingles are similar enough.  That
means that the smaller one finds at least T of its shingles in the other, and
the search counts occurrences over inverted lists: the short lists of a set's
shingles are merged, the few longest are only probed by binary search for the
documents that the merge has left in the race (DivideSkip).

The lists of a whole corpus fit no task, so sets that can possibly link are
first brought together.  A set is cut into slices by hash range.  Sets that
differ in at most ``d`` shingles differ in at most ``d`` slices, so of the
``d + 1`` first slices in any common order they share one that is equal in
both.  (A small set that falls into ``d`` slices or fewer is cut into single
shingles as well, of which the same holds.)  Sets that share a slice, directly
or through others, form a cluster, and each cluster is searched in blocks of
bounded size: every block is searched for links within itself and with the
cluster's first block, and then only the sets that are still apart from the
largest group are compared with all others.  Near copies of one text meet in
the first search, so its cost grows with the number of blocks, not of pairs of
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.llm.components import connected_components
from ordertrail.llm.shared import written
from ordertrail.llm.words import byte_slices, mixed, window_hashes, word_hashes

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Shingles in one side of a block at most (8 bytes each).
_BLOCK = 1 << 20
# Clustered sets up to this number (about 50 bytes each) are sent to the texts; for more, the texts are shuffled.
_BROADCAST_SETS = 500_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, text after text, and each text's first index (plus the end).

    A text of fewer than ``size`` words has all of them as its only shingle.
    """
    words, first = word_hashes(texts, lower=True)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(texts)), counts)
    found = window_hashes(words, size)
    whole = np.arange(len(found)) + size <= first[doc[:len(found)] + 1]
    found, of = found[whole], doc[:len(whole)][whole]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            found = np.concatenate([found, window_hashes(words, n)[first[short]] ^ np.uint64(n)])
            of = np.concatenate([of, short])
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


def set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit id for equal sets; sets are sorted, so the id is a hash of the sum of mixed members and the size."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles ^ _GOLDEN), dtype=np.uint64)])
    return mixed((total[first[1:]] - total[first[:-1]]) + np.diff(first).astype(np.uint64) * _GOLDEN).view(np.int64)


def _levels(percent: int) -> np.ndarray:
    """Set sizes at which the number of slices changes.

    They lie so far apart that a set links only within its level and the next ones on both sides.
    """
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, limits[-1] * 3 // 2, -(-limits[-1] * 100 // percent)))
    return np.array(limits)


def slice_keys(shingles: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every set and the set's index; sets that reach ``percent`` similarity have a key in common.

    The number of slices follows the size level of the set.  A set close
    enough to the next level to link with one there has that level's keys too.
    Large slices come first in the common order: they are rarely equal by chance.
    """
    limits = _levels(percent)
    size = np.diff(first)
    level = np.searchsorted(limits, size, side="right")
    keys, sets = [], []
    for extra in (0, 1):
        chosen = np.flatnonzero((size > 0) & ((extra == 0) | (100 * size >= percent * limits[level])))
        if not len(chosen):
            continue
        own = size[chosen]
        members = np.repeat(first[chosen], own) + np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        values, of = shingles[members], np.repeat(np.arange(len(chosen)), own)
        scheme = level[chosen] + extra
        slices = 2 * ((100 - percent) * limits[scheme] // percent + 1) + 4
        part = ((values >> np.uint64(32)) * slices[of].astype(np.uint64)) >> np.uint64(32)
        new = np.ones(len(values), dtype=bool)
        new[1:] = (of[1:] != of[:-1]) | (part[1:] != part[:-1])
        start = np.flatnonzero(new)
        held = np.diff(np.append(start, len(values)))
        key = mixed(np.add.reduceat(mixed(values), start) + part[start] * _GOLDEN + scheme[of[start]].astype(np.uint64))
        owner = of[start]
        order = np.lexsort((key, -np.minimum(held, 8), owner))
        turn = np.arange(len(order)) - np.searchsorted(owner, owner)
        needed = (100 - percent) * own // percent + 1
        taken = order[turn < needed[owner]]
        keys.append(key[taken])
        sets.append(chosen[owner[taken]])
        # Sets in too few slices could differ in all of them; then both have too few.
        few = np.bincount(owner, minlength=len(chosen)) < needed
        rank = np.arange(len(values)) - np.repeat(np.cumsum(own) - own, own)
        single = np.flatnonzero(few[of] & (rank < needed[of]))
        keys.append(mixed(values[single] + _GOLDEN))
        sets.append(chosen[of[single]])
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(keys).view(np.int64), np.concatenate(sets)


class ShingleIndex:
    """Inverted lists over some sets: for every shingle the indexes of the sets that hold it."""

    def __init__(self, shingles: np.ndarray, first: np.ndarray) -> None:
        holder = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.argsort(shingles, kind="stable")
        ordered = shingles[order]
        self.holders = holder[order]
        start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, int)
        self.values, self.start = ordered[start], np.append(start, len(ordered))
        self.sizes = np.diff(first)

    def search(self, shingles: np.ndarray, percent: int, ignored: np.ndarray) -> np.ndarray:
        """Indexes of the sets with at least ``percent`` similarity to the given one, but for the ignored."""
        at = np.searchsorted(self.values, shingles)
        at[at == len(self.values)] = 0
        at = at[self.values[at] == shingles]
        begin, end = self.start[at], self.start[at + 1]
        least = -(-percent * len(shingles) // 100)  # overlap with the smallest set that can link
        if len(at) < least:
            return np.empty(0, np.int64)
        order = np.argsort(end - begin)
        longest = int(end[order[-1]] - begin[order[-1]])
        apart = min(least - 1, int(least / (0.01 * np.log2(longest + 1) + 1)), int((end - begin > 64).sum()))
        short, long = order[:len(order) - apart], order[len(order) - apart:]
        merged, counts = np.unique(np.concatenate([self.holders[begin[i]:end[i]] for i in short]), return_counts=True)
        near = (counts >= least - apart) & ~ignored[merged]
        merged, counts = merged[near], counts[near]
        for left, i in enumerate(long[::-1]):
            if not len(merged):
                break
            probed = self.holders[begin[i]:end[i]]
            place = np.minimum(np.searchsorted(probed, merged), len(probed) - 1)
            counts = counts + (probed[place] == merged)
            near = counts >= least - (apart - 1 - left)
            merged, counts = merged[near], counts[near]
        union = len(shingles) + self.sizes[merged] - counts
        return merged[100 * counts >= percent * union]


def _links(left: pa.Table, right: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets of two tables as all their links would, without listing every pair.

    Sets with the same ``part`` are joined from the start.
    """
    if not len(left) or not len(right):
        return []
    ids, parts = (np.concatenate([left[c].to_numpy(), right[c].to_numpy()]) for c in ("set_id", "part"))
    group = np.unique(parts, return_inverse=True)[1]
    sets = lambda t: [np.frombuffer(x, np.uint64) for x in t["shingles"].to_pylist()]
    held = sets(right)
    index = ShingleIndex(np.concatenate(held), np.concatenate([[0], np.cumsum([len(x) for x in held])]))
    found = []
    for i, own in enumerate(sets(left)):
        # What is joined already needs no further link.
        for j in (index.search(own, percent, group[len(left):] == group[i]) + len(left)).tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                found.append((int(ids[i]), int(ids[j])))
    return found


def link_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every document.

    A document's set holds its distinct runs of ``size`` words (separated by
    ASCII white space, A-Z in lower case), or all its words as one run if there
    are fewer.  Documents link when ``100 * shared >= percent * united``
    shingles; ``component_id`` is the smallest ``doc_id`` reachable by links.

    A document without words has no shingles and stays alone.  Repeated rows
    link with each other.  A row without ``doc_id`` links only with equal sets
    and takes their smallest id, or NULL.  Other columns pass through; those named like an
    added one are replaced.

    Equal sets are one node from the start, and a slice that very many sets
    share is reduced inside every task, so no step gathers a group of copies.
    Shingles and sets are compared by 64-bit hashes.
    """
    kept = [c for c in docs.columns if c not in ("n_shingles", "component_id", "_set")]
    types = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    texts = docs.select("text")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            shingles, first = shingle_sets(batch.column("text"), size)
            key, of = slice_keys(shingles, first, percent)
            own = set_ids(shingles, first)[of]
            order = np.lexsort((own, key))
            key, own = key[order], own[order]
            new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.empty(0, bool)
            first_own = own[new][np.cumsum(new) - 1] if len(key) else own
            # Of a key's sets in these texts the first stands for all; the others link to it here.
            other = np.unique(np.stack([first_own[own != first_own], own[own != first_own]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([key[new], other[:, 0]])), pa.array(np.concatenate([own[new], other[:, 1]])),
                 pa.array(np.arange(new.sum() + len(other)) >= new.sum())], names=["key", "set_id", "linked"])

    met = texts.mapInArrow(keys, "key long, set_id long, linked boolean")
    # Rows linked already need no partner, so they are spread by their own set.
    meets = F.when(F.col("linked"), F.col("set_id")).otherwise(F.col("key"))
    lowest = F.min(F.when(~F.col("linked"), F.col("set_id"))).over(Window.partitionBy(meets, "linked"))
    close = (met.withColumn("other", F.when(F.col("linked"), F.col("key")).otherwise(lowest))
             .where("other != set_id").select(F.col("set_id").alias("a"), F.col("other").alias("b")))
    clusters = written(connected_components(close), "clusters")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            shingles, first = shingle_sets(batch.column("text"), size)
            sizes = np.diff(first)
            ids = pa.array(set_ids(shingles, first), mask=sizes == 0)
            names = [c for c in kept if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(sizes), ids],
                                             names=[*names, "n_shingles", "_set"])

    light = [c for c in kept if c != "text"]
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in light), "n_shingles long", "_set long"])
    sized = written(docs.select(*light, "text").mapInArrow(numbered, schema), "set-sizes")

    # One text for each set of a cluster is enough for the search.
    one = (sized.select("doc_id", "_set", "n_shingles").where("doc_id is not null").groupBy("_set").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
           .join(clusters, F.col("_set") == F.col("node")).select("doc_id", "_set", "root", "n"))
    number = lambda total: F.ceil(F.sum(total) / _BLOCK).cast("int")
    blocks = one.groupBy("root").agg(number("n").alias("blocks"), F.count(F.lit(1)).alias("sets"))
    chosen = written(one.join(blocks.where("sets > 1"), "root").withColumn("part", F.col("_set")).drop("sets"), "clustered")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            shingles, first = shingle_sets(batch.column("text"), size)
            same = np.flatnonzero(set_ids(shingles, first) == batch.column("set_id").to_numpy())  # a repeated id may have another text
            packed = [shingles[first[i]:first[i + 1]].tobytes() for i in same]
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(same)) for c in others), pa.array(packed, pa.binary())],
                                             names=[*others, "shingles"])

    def search(sets: pa.Table) -> pa.Table:
        found = _links(sets.filter(sets["asks"]), sets.filter(sets["held"]), percent)
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    def searched(sets: DataFrame, meets: Column) -> DataFrame:
        """Links found when every set goes to the searches ``i, j`` that it ``meets``, to ask or to be held there."""
        sent = sets.drop("n").withColumnsRenamed({"doc_id": "_id", "_set": "set_id"})
        carried = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sent.schema if f.name != "_id")
        sent = F.broadcast(sent) if sent.count() <= _BROADCAST_SETS else sent
        packed = (docs.select("doc_id", "text").join(sent, F.col("doc_id") == F.col("_id")).drop("doc_id", "_id")
                  .mapInArrow(members, f"{carried}, shingles binary"))
        return (packed.select("root", "set_id", "part", "shingles", F.explode(meets).alias("at"))
                .select("*", "at.asks", "at.held").groupBy("root", "at.i", "at.j").applyInArrow(search, "a long, b long"))

    at = lambda i, j, asks, held: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"), asks.alias("asks"), held.alias("held"))
    yes, no, zero = F.lit(True), F.lit(False), F.lit(0)
    block = F.pmod(F.xxhash64("set_id"), "blocks")
    upto = lambda n: F.sequence(zero, F.col(n) - 1)
    first_block = F.transform(upto("blocks"), lambda j: at(zero, j, yes, j == 0))
    links = written(searched(chosen, F.when(block == 0, first_block).otherwise(
        F.array(at(zero, block, no, yes), at(block, block, yes, yes)))), "near-links")
    roots = written(connected_components(links), "components")

    # Two blocks have met in full.  In larger clusters, sets outside the largest group meet all blocks.
    joined_up = (chosen.where("blocks > 2").drop("part").join(roots.withColumnRenamed("root", "part"), F.col("_set") == F.col("node"), "left")
                 .withColumn("part", F.coalesce("part", "_set")).drop("node"))
    largest = (joined_up.groupBy("root", "part").agg(F.count(F.lit(1)).alias("sets"))
               .groupBy("root").agg(F.max_by("part", F.struct("sets", "part")).alias("largest")))
    apart = written(joined_up.join(largest, "root").withColumn("apart", F.col("part") != F.col("largest")).drop("largest"), "groups")
    asking = apart.where("apart").groupBy("root").agg(number("n").alias("askers"))
    if not asking.isEmpty():
        own = F.pmod(F.xxhash64("set_id", F.lit(1)), "askers")
        held = F.transform(upto("askers"), lambda i: at(i, block, no, yes))
        asks = F.transform(upto("blocks"), lambda j: at(own, j, yes, no))
        more = searched(apart.join(asking, "root"), F.when(F.col("apart"), F.concat(held, asks)).otherwise(held))
        roots = written(connected_components(links.unionByName(more)), "components")
    roots = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    joined = sized.join(roots, F.col("_set") == F.col("_node"), "left").withColumn("_set", F.coalesce("_root", "_set"))
    smallest = written(joined.select("doc_id", "_set").where("_set is not null").groupBy("_set").agg(F.min("doc_id").alias("component_id")), "smallest")
    return (joined.join(smallest.withColumnRenamed("_set", "_part"), F.col("_set") == F.col("_part"), "left")
            .select(*light, "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group of linked ones.

    Groups are those of ``link_documents``.  Repeated rows leave one.  Rows
    without ``doc_id`` are told apart by their text; one of them stays only if
    its group has no smaller id.
    """
    row = F.xxhash64(F.coalesce("text", F.lit("")))
    # Ids made from texts lie from 2**62 up, so documents with an id of their own go first.
    own = F.coalesce("doc_id", F.shiftrightunsigned(row, 2) + F.lit(1 << 62))
    linked = link_documents(docs.select(own.alias("doc_id"), "text", row.alias("row")), size, percent)
    # Most texts stay and are in one row.  Only the others are listed, so the texts need not be shuffled to be told apart.
    listed = (linked.groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row"))
              .agg((F.min("component_id") == F.col("_id")).alias("stays"), F.count(F.lit(1)).alias("rows"))
              .where("not stays or rows > 1"))
    listed = written(listed, "left-out")
    is_listed = (own == F.col("_id")) & (row == F.col("_row"))
    small = listed.count() <= _BROADCAST_SETS
    kept = docs.join(F.broadcast(listed) if small else listed, is_listed, "left_anti")
    repeated = listed.where("stays")
    if repeated.isEmpty():
        return kept
    again = docs.join(F.broadcast(repeated) if small else repeated, is_listed, "left_semi")
    return kept.unionByName(again.dropDuplicates(["doc_id", "text"]))
