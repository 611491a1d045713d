"""Texts are read alike from every Arrow string type that Spark may send."""

import pytest
from pyspark.sql import functions as F

from ordertrail.llm.license_scan import scan_licenses
from ordertrail.llm.repeated_spans import cut_repeated_spans
from ordertrail.llm.shingle_join import link_documents
from ordertrail.llm.toxicity import train

from .corpus import DOCS, rows, words


@pytest.mark.parametrize("large", ["false", "true"])
def test_large_types_change_nothing(spark, large):
    setting = "spark.sql.execution.arrow.useLargeVarTypes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, large)
    try:
        docs = spark.createDataFrame(rows({i: " ".join(words(50, i // 2)) + " vrakol" * (i % 4 == 1) for i in range(20)}), DOCS)
        assert {r.n_shingles > 40 for r in link_documents(docs).collect()} == {True}
        assert sum(r.n_removed for r in cut_repeated_spans(docs).collect()) == 20 * 50
        assert {r.n_words for r in scan_licenses(docs, {"mit license": "mit"}, {}).collect()} == {50, 51}
        labels = docs.select("doc_id", (F.col("doc_id") % 4 == 1).cast("int").alias("toxic"))
        assert len(train(docs, labels, usable=F.lit(True)).features)
    finally:
        spark.conf.set(setting, before)
