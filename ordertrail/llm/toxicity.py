"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Nobody labels clean text; what is at hand are texts confirmed as toxic and
plenty of unlabelled ones, some of which are toxic too.  Non-negative
positive-unlabelled learning estimates the classification risk from these
two: the risk on clean texts is that on unlabelled ones less the class prior's
share of toxic ones, and is kept from falling below zero, where a flexible
model would merely memorise the examples.

A text's features are the short byte sequences inside its words, which also
catch inflected and made-up forms.  Only sequences that are clearly more
common in the toxic examples are kept, so a long text gathers no noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.llm.shared import written
from ordertrail.llm.words import byte_slices, text_bytes

_WIDTHS = (4, 6)
_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Bytes of text looked at in one go: features take about 60 times as much memory.
_SLICE = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen features, by their ascending ids, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of every text, as parallel arrays of text index and feature id.

    A feature is a run of 4 or 6 bytes inside a word, or at its start with the
    space before it, with A-Z in lower case.  ``chosen`` (one flag a feature id)
    limits what is returned.
    """
    raw, offsets = text_bytes(texts)
    n = len(raw)
    padded = np.full(n + 8, 32, np.uint8)
    padded[:n] = np.where((raw >= 65) & (raw <= 90), raw + 32, np.where((raw >= 9) & (raw <= 13), 32, raw))
    edge = padded == 32
    edge[offsets[:-1]] = True  # no feature reaches from one text into the next
    edges = np.concatenate([[0], np.cumsum(edge)])
    eights = np.ndarray((n + 1,), "<u8", padded, strides=(1,))[:n]
    docs, found = [], []
    for turn, width in enumerate(_WIDTHS):
        at = np.flatnonzero(edges[width:width + n] == edges[1:n + 1])
        ids = ((eights[at] & np.uint64((1 << 8 * width) - 1)) * _SPREAD >> np.uint64(64 - _BITS)).astype(np.int64) + (turn << _BITS)
        if chosen is not None:
            kept = chosen[ids]
            at, ids = at[kept], ids[kept]
        docs.append(np.searchsorted(offsets, at, side="right") - 1)
        found.append(ids)
    pairs = np.unique(np.concatenate(docs) * (len(_WIDTHS) << _BITS) + np.concatenate(found))
    return np.divmod(pairs, len(_WIDTHS) << _BITS)


def feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many examples and other texts (``text, example``) hold each feature: ``feature, example, n``."""
    totals = np.zeros((2, len(_WIDTHS) << _BITS), dtype=np.int32)
    for batch in byte_slices(batches, "text", _SLICE):
        doc, feature = text_features(batch.column("text"))
        example = batch.column("example").to_numpy(zero_copy_only=False)[doc]
        for flag in (True, False):
            ids, n = np.unique(feature[example == flag], return_counts=True)
            totals[int(flag), ids] += n.astype(np.int32)
    for flag in (True, False):
        found = np.flatnonzero(totals[int(flag)])
        for start in range(0, len(found), 1 << 16):
            ids = found[start:start + (1 << 16)]
            yield pa.RecordBatch.from_pydict(
                {"feature": ids, "example": np.full(len(ids), flag), "n": totals[int(flag), ids].astype(np.int64)})


def fit_non_negative(examples: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300,
                     rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with the smallest non-negative PU risk (Adam, all rows a step)."""
    weights = np.zeros(examples.shape[1] + 1)
    weights[-1] = -2.0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    gradient = lambda rows, slopes: np.append(slopes.astype(rows.dtype) @ rows, slopes.sum()) / max(len(rows), 1)
    for step in range(1, steps + 1):
        toxic, open_ = (rows @ weights[:-1].astype(rows.dtype) + weights[-1] for rows in (examples, unlabelled))
        clean_risk = np.logaddexp(0, open_).mean() - prior * np.logaddexp(0, toxic).mean()
        clean = gradient(unlabelled, sigmoid(open_)) - prior * gradient(examples, sigmoid(toxic))
        # Below zero the clean part only reflects memorised examples: step back from it.
        slope = prior * gradient(examples, sigmoid(toxic) - 1) + clean if clean_risk >= 0 else -clean
        slope[:-1] += decay * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, usable: Column, examples: int = 4000, unlabelled: int = 8000,
          features: int = 2048) -> ToxicityModel:
    """Fit a model on a sample of ``docs`` (``doc_id, text``) and of ``labels`` (``doc_id, toxic``).

    ``usable`` tells from ``doc_id`` which rows may be learnt from.  At most
    ``examples`` toxic and ``unlabelled`` other documents are read, chosen by
    a hash of their id; these bounds also bound what reaches the driver.  The
    class prior is the toxic share of the usable labels.  Without any toxic
    example every score is 0.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    by_hash = F.xxhash64("doc_id", F.lit("sample"))
    toxic = known.where("toxic = 1").select("doc_id").distinct().orderBy(by_hash).limit(examples)
    others = docs.where(usable & F.col("doc_id").isNotNull()).select("doc_id").distinct().orderBy(by_hash).limit(unlabelled)
    ids = toxic.withColumn("example", F.lit(True)).unionByName(others.withColumn("example", F.lit(False)))
    ids = ids.withColumnRenamed("doc_id", "_id")
    sample = written(docs.join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).select("text", "example"), "toxicity-sample")

    sizes = {r["example"]: r["count"] for r in sample.groupBy("example").count().collect()}
    share = lambda flag: F.sum(F.when(F.col("example") == flag, F.col("n")).otherwise(0)) / max(sizes.get(flag, 0), 1)
    rates = (sample.mapInArrow(feature_counts, "feature long, example boolean, n long").groupBy("feature")
             .agg(share(True).alias("toxic"), share(False).alias("open")))
    ratio = F.col("toxic") / (F.col("open") + 1 / max(sizes.get(False, 0), 1))
    best = (rates.where((F.col("toxic") * sizes.get(True, 0) >= 3) & (ratio > 2))
            .orderBy(F.desc(F.col("toxic") * F.log(ratio)), "feature").limit(features).collect())
    chosen = np.array(sorted(r["feature"] for r in best), dtype=np.int64)
    if not len(chosen):
        return ToxicityModel(chosen, np.empty(0), float("-inf"))
    flags = np.zeros(len(_WIDTHS) << _BITS, dtype=bool)
    flags[chosen] = True

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", _SLICE):
            doc, feature = text_features(batch.column("text"), flags)
            stop = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            places = pa.ListArray.from_arrays(stop, pa.array(np.searchsorted(chosen, feature).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("example"), places], names=["example", "places"])

    rows = sample.mapInArrow(held, "example boolean, places array<int>").toPandas()
    known_toxic = rows["example"].to_numpy(dtype=bool)
    matrices = []
    for flag in (True, False):
        held_by = rows["places"][known_toxic == flag]
        matrices.append(np.zeros((len(held_by), len(chosen)), dtype=np.float32))
        for row, places in zip(matrices[-1], held_by, strict=True):
            row[places] = 1
    weights, bias = fit_non_negative(*matrices, prior)
    return ToxicityModel(chosen, weights, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row of ``docs``; the whole ``text`` counts.

    A NULL or empty text has the score of a text without any telling feature.
    Other columns pass through; one named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.features, model.weights, model.bias))

    @F.arrow_udf("double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights, bias = shared.value
        by_id = np.zeros(len(_WIDTHS) << _BITS)
        by_id[features] = weights
        flags = by_id != 0
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([texts], names=["text"])
            found = []
            for part in byte_slices(iter([batch]), "text", _SLICE):
                doc, feature = text_features(part.column("text"), flags)
                found.append(np.bincount(doc, by_id[feature], minlength=part.num_rows))
            with np.errstate(over="ignore"):
                yield pa.array(1 / (1 + np.exp(-np.concatenate([np.empty(0), *found]) - bias)))

    return docs.withColumn("score", judge("text"))
