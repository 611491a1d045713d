"""The corpus jobs keep their column names, types, limits and hold-out rule."""

from __future__ import annotations

import zlib

import pytest

from ordertrail.llm import queries

COLUMNS = {
    queries.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    queries.lines_deduplicated: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.page_articles: "page_id bigint, url string, text string, n_chars bigint",
    queries.document_licenses: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                               "base_labels string, labels string, score double",
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_columns(spark, sf0001, job):
    types = dict(job(spark, sf0001).dtypes)
    expected = dict(column.split() for column in COLUMNS[job].split(", "))
    assert {name: types.get(name) for name in expected} == expected


def test_toxicity_holds_out_a_third_and_decides_at_the_limit(spark, sf0001):
    scored = queries.toxicity_scores(spark, sf0001)
    assert scored.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    found = scored.collect()
    assert len(found) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for doc_id, held_out, score, predicted in found:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1
        assert predicted == (score >= 0.7)
