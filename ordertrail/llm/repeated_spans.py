"""Removal of long word sequences that occur more than once, on a compacted de Bruijn graph.

Every run of ``length`` consecutive words is an edge of the corpus's de Bruijn
graph; the task is to find the edges that occur at least twice.  Neighbouring
edges overlap in all but one word, so listing each with its coordinates would
be many times the text.  Instead the non-branching stretches are kept
together: consecutive edges with the same *anchor* (the smallest hash of the
short word runs inside them) form one row, with the edges' fingerprints as an
array.  Equal edges have equal anchors, so anchors are counted first, and the
rows of those that occur once, which are most, go at that point.  The edges
left are compared one by one, so a phrase that very many documents hold is
spread by what stands around it.  Repeated edges are then joined to paths by
their source coordinates, and the words under those paths are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.llm.shared import written
from ordertrail.llm.words import byte_slices, mixed, window_hashes, word_hashes

_ANCHOR = 8
# Edges in one row at most: they are flagged in the bits of one long.
_ROW = 60
_PATHS = "anchor long, doc_id long, row long, start int, repeated long, low array<int>, high array<smallint>"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _stretches(doc: np.ndarray, at: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Where a new row starts: another text or anchor, a gap, or a full row."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1) | (anchor[1:] != anchor[:-1])
    index = np.arange(len(at))
    since = index - np.maximum.accumulate(np.where(new, index, 0))
    return np.flatnonzero(since % _ROW == 0)


def _paths(texts: pa.Array, ids: pa.Array, rows: pa.Array, length: int) -> pa.RecordBatch | None:
    """The edges of some texts by anchor.

    Edges that repeat within these texts are settled here: their rows carry
    the answer in ``repeated``, and one of each stands for all others.  So a
    passage in very many documents costs one row a slice, not one a document.
    """
    words, first = word_hashes(texts)
    if len(words) < length:
        return None
    edges = window_hashes(words, length)
    anchors = _smallest(window_hashes(words, _ANCHOR), length - _ANCHOR + 1)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))[:len(edges)]
    whole = np.flatnonzero(np.arange(len(edges)) + length <= first[doc + 1])
    edges, anchors, doc, at = edges[whole], anchors[whole], doc[whole], whole - first[doc[whole]]
    if not len(edges):
        return None
    order = np.argsort(edges, kind="stable")
    equal = edges[order][1:] == edges[order][:-1]
    again = np.zeros(len(edges), dtype=bool)
    again[order[1:][equal]] = True
    settled = again.copy()
    settled[order[:-1][equal]] = True

    open_rows = np.flatnonzero(~again)
    starts = _stretches(doc[open_rows], at[open_rows], anchors[open_rows])
    stop = np.append(starts, len(open_rows)).astype(np.int32)
    one = open_rows[starts]
    low = pa.ListArray.from_arrays(stop, edges[open_rows].astype(np.uint32).view(np.int32))
    high = pa.ListArray.from_arrays(stop, (edges[open_rows] >> np.uint64(48)).astype(np.uint16).view(np.int16))

    done = np.flatnonzero(settled)
    starts = _stretches(doc[done], at[done], np.zeros(len(done)))
    counts = np.diff(np.append(starts, len(done)))
    two = done[starts]
    none = pa.ListArray.from_arrays(np.zeros(len(two) + 1, np.int32), pa.array([], pa.int32()))
    both = np.concatenate([one, two])
    # Settled rows need no partner; a hash of their own spreads them over all tasks.
    spread = mixed(edges[two] ^ two.astype(np.uint64))
    flags = np.concatenate([np.zeros(len(one), np.int64), (np.int64(1) << counts) - 1])
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([anchors[one], spread]).view(np.int64)), ids.take(pa.array(doc[both])),
        rows.take(pa.array(doc[both])), pa.array(at[both].astype(np.int32)), pa.array(flags),
        pa.concat_arrays([low, none]), pa.concat_arrays([high, none.cast(pa.list_(pa.int16()))]),
    ], names=["anchor", "doc_id", "row", "start", "repeated", "low", "high"])


def _uncovered(text: str | None, spans: list[dict] | None, length: int) -> tuple[str, int, int]:
    words = (text or "").encode().split()
    if not spans:
        return b" ".join(words).decode(), len(words), 0
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    for span in spans:
        start, bits = span["start"], span["repeated"]
        offsets = [i for i in range(_ROW) if bits >> i & 1]
        depth[[start + i for i in offsets]] += 1
        depth[[start + i + length for i in offsets]] -= 1
    kept = np.cumsum(depth)[:-1] == 0
    return b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k]).decode(), len(words), int((~kept).sum())


def cut_repeated_spans(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``length`` words which starts anywhere else too.

    Words are separated by ASCII white space and compared as they are.  All
    occurrences go, the first included; runs are judged on the given texts,
    not on what is left of them.  Returns ``docs`` with the remaining words,
    joined by one space, as ``text``, and with ``n_words`` (before) and
    ``n_removed``.

    A NULL text has no words.  Repeated rows are occurrences like all others.
    Rows without ``doc_id`` are treated like those with one.  Further columns
    pass through; ``n_words`` and ``n_removed`` are replaced if present.

    Runs are compared by 64 bits for the anchor and 48 for the run itself.
    """
    # The texts tell rows without an id apart, and those that share one.
    text = F.coalesce("text", F.lit(""))
    row = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.hash(text).cast("long"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row.alias("row"), "text")

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            found = _paths(batch.column("text"), batch.column("doc_id"), batch.column("row"), length)
            if found is not None:
                yield found

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in paths(batches):
            yield batch.select(["anchor", "repeated"])

    common = (keyed.mapInArrow(anchors, "anchor long, repeated long").where("repeated = 0").groupBy("anchor")
              .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("anchor").alias("_anchor")))
    met = (keyed.mapInArrow(paths, _PATHS).join(written(common, "common-anchors"), F.col("anchor") == F.col("_anchor"), "left")
           .where("_anchor is not null or repeated != 0"))
    edges = met.select("anchor", "doc_id", "row", "start", "repeated",
                       F.posexplode_outer(F.arrays_zip("low", "high")).alias("offset", "edge"))
    by_edge = Window.partitionBy("anchor", "edge.low", "edge.high")
    repeated = (edges.withColumn("n", F.count(F.lit(1)).over(by_edge)).where("repeated != 0 or n > 1")
                .groupBy("doc_id", "row", "start")
                .agg(F.bit_or(F.expr("if(repeated != 0, repeated, shiftleft(1L, offset))")).alias("repeated")))
    spans = repeated.groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "repeated")).alias("_spans"))

    added = ("n_words", "n_removed")
    others = [c for c in docs.columns if c not in ("text", "_row", "_spans", *added)]
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("row").alias("_row2"), "_spans")
    joined = (docs.select(*others, "text", row.alias("_row"))
              .join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_row2")), "left")
              .select(*others, "text", "_spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            texts, spans = batch.column("text").to_pylist(), batch.column("_spans").to_pylist()
            kept = [_uncovered(t, s, length) for t, s in zip(texts, spans, strict=True)]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*kept, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *columns], names=[*others, "text", *added])

    types = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in others), "text string", "n_words long", "n_removed long"])
    result = joined.mapInArrow(cut, schema)
    return result.select(*[c for c in docs.columns if c in [*others, "text"]], *added)
