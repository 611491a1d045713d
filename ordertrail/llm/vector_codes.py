"""Vector compression: every vector as a few codebook indexes.

Vectors are cut into equal parts, and every part position has a codebook,
fitted by repeated assignment and averaging.  The nearest entry of a part is
looked up through a grid: parts of one coarse cell share the list of the
entries that can be nearest to any point of the cell's box.  An entry is left
out if its least distance to the box exceeds another entry's greatest one.
The lists are remembered, and only their entries are compared exactly.

A round of fitting reads the vectors once.  Its tasks return one sum per
codebook entry, so neither the driver nor any task holds more than codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.nearest import quantised
from ordertrail.llm.shared import written

# Whole-number components stay below this, so that squared distances are exact.
_LARGEST = 1 << 24
# Cells remembered by one task for each part position.
_REMEMBERED = 50_000
_SLICE = 4096


class EntryGrid:
    """Nearest entries of one codebook (entries by components, whole numbers)."""

    def __init__(self, entries: np.ndarray, side: int) -> None:
        self.entries, self.side = entries.astype(np.float64), side
        self.lists: dict[bytes, np.ndarray] = {}

    def _near_boxes(self, cells: np.ndarray) -> list[np.ndarray]:
        """For every cell the entries that no other entry beats all over its box."""
        least = np.zeros((len(cells), len(self.entries)), np.float32)
        most = np.zeros_like(least)
        for d in range(cells.shape[1]):
            places, of = np.unique(cells[:, d], return_inverse=True)
            low = places[:, None] * float(self.side) - self.entries[:, d]
            high = low + self.side - 1
            least += (np.maximum(np.maximum(low, -high), 0) ** 2).astype(np.float32)[of]
            most += (np.maximum(-low, high) ** 2).astype(np.float32)[of]
        # The margin is wider than single precision can err.
        near = least * np.float32(1 - 1e-5) <= most.min(axis=1)[:, None] * np.float32(1 + 1e-5)
        return np.split(np.flatnonzero(near) % len(self.entries), np.cumsum(near.sum(axis=1))[:-1])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry (the lowest of equally near ones) and the squared distance, for every row."""
        found, away = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for a in range(0, len(parts), _SLICE):
            own = parts[a:a + _SLICE]
            cells = own // self.side
            keys = np.ascontiguousarray(cells).view(f"V{cells.dtype.itemsize * cells.shape[1]}").ravel().tolist()
            if len(self.lists) > _REMEMBERED:
                self.lists.clear()
            new = {key: i for i, key in enumerate(keys) if key not in self.lists}
            if new:
                self.lists.update(zip(new, self._near_boxes(cells[list(new.values())]), strict=True))
            lists = [self.lists[key] for key in keys]
            held = np.fromiter(map(len, lists), np.int64, len(lists))
            entry, row = np.concatenate(lists), np.repeat(np.arange(len(own)), held)
            apart = own[row] - self.entries[entry]
            squares = np.einsum("ij,ij->i", apart, apart)
            start = np.cumsum(held) - held
            best = np.minimum.reduceat(squares, start)
            first = np.minimum.reduceat(np.where(squares == best[row], entry, len(self.entries)), start)
            found[a:a + _SLICE], away[a:a + _SLICE] = first, best.astype(np.int64)
        return found, away


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, side: int) -> np.ndarray:
    """Codebooks (parts by entries by components) for ``vectors`` of whole numbers, all of one length.

    They start as the vectors with the smallest ids.  Each round moves every
    entry to the mean of the parts nearest to it, rounded down; an entry
    without any stays.
    """
    start = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    books = np.array([row["vector"] for row in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    width = books.shape[2]

    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            grids = [EntryGrid(book, side) for book in books]
            sums = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                for p, own in enumerate(np.split(_matrix(batch), parts, axis=1)):
                    nearest = grids[p].nearest(own)[0]
                    order = np.argsort(nearest, kind="stable")
                    used, first = np.unique(nearest[order], return_index=True)
                    if len(used):
                        sums[p, used, :width] += np.add.reduceat(own[order], first, axis=0)
                        sums[p, used, width] += np.diff(np.append(first, len(order)))
            p, e = np.nonzero(sums[:, :, width])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (p, e, *sums[p, e].T)],
                                             names=["part", "entry", *(f"s{i}" for i in range(width)), "n"])

        names = [*(f"s{i}" for i in range(width)), "n"]
        schema = ", ".join(f"{c} long" for c in ("part", "entry", *names))
        met = vectors.mapInArrow(totals, schema).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in names))
        books = books.copy()
        for row in met.collect():
            books[row["part"], row["entry"]] = np.array(row[2:-1], np.int64) // row["n"]
    return books


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     side: int = 32) -> DataFrame:
    """Replace ``embedding`` by ``code``, the indexes of its parts' nearest codebook entries.

    Components count as ``floor(scale * x)``, and ``side`` is the width of a
    grid cell in that unit.  ``code`` has two hex digits a part, ``error`` the
    squared distances that the code leaves, ``label_error`` their sum over all
    rows with the same ``label`` (NULL is one too).  ``codebooks_sha256`` is a
    digest of all entries' components, which :func:`fit_codebooks` returns.

    Left out are vectors that are NULL or hold NULL, non-finite or enormous
    components (2**24 or more in that unit), and those of another length than
    the most frequent one that ``parts`` divides.  Repeated rows count as
    vectors of their own.  With fewer vectors than ``entries``, the codebooks
    hold one entry each vector.  Further columns are not returned.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits a part: 256 entries at most")
    tidy = written(vectors.select("vec_id", "label", quantised(F.col("embedding"), scale).alias("vector"))
                   .where(F.expr(f"size(vector) > 0 and size(vector) % {parts} = 0 and "
                                 f"array_max(vector) < {_LARGEST} and array_min(vector) > -{_LARGEST}"))
                   .withColumn("vector", F.col("vector").cast("array<int>")), "whole-vectors")
    lengths = tidy.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = lengths.first()
    kept = tidy.where(F.size("vector") == (length["length"] if length else 0))
    books = fit_codebooks(kept, parts, entries, rounds, side) if length else np.empty(0, np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [EntryGrid(book, side) for book in books]
        for batch in batches:
            found = [grid.nearest(own) for grid, own in zip(grids, np.split(_matrix(batch), parts, axis=1), strict=True)]
            packed = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            codes = [row.tobytes().hex() for row in packed]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()),
                                              pa.array(sum(away for _, away in found))],
                                             names=["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema.fields}
    coded = written(kept.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), "codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label"))
