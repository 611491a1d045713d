"""The curve visits neighbours in turn; shards are even, gapless runs of it."""

import itertools

import pytest
from pyspark.sql import functions as F

from ordertrail.llm.curve_shards import hilbert_index, shard_by_curve, text_rank, with_name_rank


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (4, 1)])
def test_neighbours_on_the_curve_touch(spark, dims, bits):
    cells = list(itertools.product(range(1 << bits), repeat=dims))
    df = spark.createDataFrame(cells, ", ".join(f"c{i} int" for i in range(dims)))
    got = df.select("*", hilbert_index([F.col(f"c{i}") for i in range(dims)], bits).alias("at")).orderBy("at").collect()
    assert [r.at for r in got] == list(range(len(cells)))
    for a, b in itertools.pairwise(got):
        assert sum(abs(x - y) for x, y in zip(a[:-1], b[:-1], strict=True)) == 1


def test_even_runs_with_odd_rows(spark):
    # Invented metadata with NULLs, ties and repeated rows.
    data = [(i % 40 or None, None if i % 7 == 0 else f"src{i % 5}", i % 11 * 100) for i in range(101)]
    df = spark.createDataFrame(data, "doc_id long, source string, shard long")
    placed = shard_by_curve(df, {"source": text_rank(F.col("source")), "size": F.col("shard")}, 8, tie_break=["doc_id"])
    got = placed.collect()
    assert sorted((r.doc_id or 0, r.source or "") for r in got) == sorted((a or 0, b or "") for a, b, _ in data)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(x) for x in slots.values()} == {12, 13}


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, source string")
    place = lambda x: shard_by_curve(x, {"source": text_rank(F.col("source"))}, 8, tie_break=["doc_id"]).collect()
    assert sorted(r.slot for r in place(df)) == [0, 0]
    assert place(df.limit(0)) == []


def test_names_rank_by_all_of_their_bytes(spark):
    names = ["source1", "source10", "source2", "source2", None, "", "é", "z", "source-of-a-very-long-name-b", "source-of-a-very-long-name-a"]
    df = spark.createDataFrame([(i, n, "x") for i, n in enumerate(names)], "doc_id long, source string, place string").repartition(3)
    order = sorted({n for n in names if n is not None}, key=str.encode)
    got = with_name_rank(df, "source", "place").collect()
    assert sorted((r.doc_id, r.place) for r in got) == [(i, None if n is None else order.index(n)) for i, n in enumerate(names)]
