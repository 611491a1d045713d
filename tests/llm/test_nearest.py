"""Ball-tree search against all inner products."""

import random

from pyspark.sql import functions as F

from ordertrail.llm.nearest import largest_inner_products, quantised


def _expected(vectors, asked, k):
    out = []
    for q in asked:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_all_shards_and_blocks_give_the_exact_answer(spark):
    pick = random.Random(5)
    vectors = {i: [float(pick.randrange(-9, 9)) for _ in range(6)] for i in range(1500)}
    vectors |= {i: [3.0] * 6 for i in range(1500, 2100)}  # many equal vectors: ties go to the smaller id
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<double>").withColumn("label", F.lit(1))
    got = largest_inner_products(df, df.where("vec_id % 50 = 0"), k=5, shard_rows=600, block_rows=20)
    assert sorted(tuple(r) for r in got.collect()) == _expected(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_unusable_vectors_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    data = [(0, [0.5, -0.001]), (1, [nan, 1.0]), (2, [inf, 1.0]), (3, None), (4, [None, 1.0]), (5, [1.0, 1.0]),
            (None, [1.0, 1.0]), (5, [1.0, 1.0])]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>").select(
        "vec_id", quantised(F.col("embedding")).alias("vector"))
    got = largest_inner_products(df, df.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 5, 128 * 256 - 256)]
    assert largest_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_every_length_is_searched_on_its_own(spark):
    vectors = {i: [float(i % 7), float(i % 3)] for i in range(60)} | {i: [float(i), 1.0, 2.0] for i in range(60, 63)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<double>")
    got = largest_inner_products(df, df.where("vec_id % 20 = 0"), k=5, shard_rows=20, block_rows=2)
    expected = [row for n, asked in ((2, [0, 20, 40]), (3, [60]))
                for row in _expected({i: v for i, v in vectors.items() if len(v) == n}, asked, 5)]
    assert sorted(tuple(r) for r in got.collect()) == expected
