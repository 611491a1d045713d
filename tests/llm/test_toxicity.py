"""Scores on held-out invented texts, and the corrected risk on plain numbers."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ordertrail.llm import toxicity

from .corpus import DOCS, rows, words


def test_held_out_texts_are_told_apart(spark):
    # Invented insults: word forms around two made-up stems.
    texts = {}
    for i in range(900):
        own = words(60, i)
        if i % 4 == 0:
            own[i % 50] = ("grumzig" if i % 2 else "blorfen") + str(i % 7)
        texts[i] = " ".join(own)
    docs = spark.createDataFrame(rows([*texts.items(), (5000, None), (5001, ""), (None, "x")]), DOCS).withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900) if i % 8 < 4] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, usable=F.col("doc_id") % 5 != 0)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in texts if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.7) == (i % 4 == 0) for i in held_out]) > 0.97
    assert scores[5000] == scores[5001] < 0.5


def test_no_examples_and_empty_table(spark):
    docs = spark.createDataFrame(rows({1: "a text"}), DOCS)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), usable=F.lit(True))
    assert [r.score for r in toxicity.score(docs, model).collect()] == [0.0]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_risk_stays_positive_where_examples_are_few():
    rows_ = np.eye(4, dtype=np.float32)
    weights, bias = toxicity.fit_non_negative(rows_[:1], np.repeat(rows_, [1, 3, 3, 3], axis=0), prior=0.1)
    assert weights[0] + bias > 0 > weights[1] + bias


def test_counting_features_takes_bounded_memory():
    texts = [" ".join(words(20_000, i, vocabulary=50_000)) for i in range(40)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "example": [i % 4 == 0 for i in range(40)]})
    tracemalloc.start()
    counted = pa.Table.from_batches(toxicity.feature_counts(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    feature = toxicity.text_features(pa.array(texts[:1]))[1][0]
    held = {flag: sum(feature in toxicity.text_features(pa.array([t]))[1] for i, t in enumerate(texts) if (i % 4 == 0) == flag)
            for flag in (True, False)}
    assert {r["example"]: r["n"] for r in counted.to_pylist() if r["feature"] == feature} == {f: n for f, n in held.items() if n}
