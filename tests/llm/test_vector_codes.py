"""Vector codes against comparing every part with every entry."""

import hashlib
import math
import random
from collections import Counter

import numpy as np

from ordertrail.llm.vector_codes import EntryGrid, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))


def _expected(data, parts, entries, rounds):
    kept = []
    for i, vector, label in data:
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(1024 * float(np.float32(x))) for x in vector]
            step = len(whole) // parts
            kept.append((i, [whole[p * step:(p + 1) * step] for p in range(parts)], label))
    kept.sort(key=lambda x: (x[0], x[1]))
    books = [[v[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v, _ in kept:
                members.setdefault(_nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e], strict=True)] if e in members else entry
                        for e, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    rows, labels = [], Counter()
    for i, v, label in kept:
        near = [_nearest(x, b) for x, b in zip(v, books, strict=True)]
        rows.append((i, "".join(f"{e:02x}" for _, e in near), sum(d for d, _ in near), label))
        labels[label] += rows[-1][2]
    return sorted(((i, code, error, labels[label], digest) for i, code, error, label in rows), key=repr)


def _vectors(n, seed):
    pick = random.Random(seed)
    near = [[pick.gauss(0, 0.2) for _ in range(8)] for _ in range(12)]
    return [(i, [x + pick.gauss(0, 0.03) for x in pick.choice(near)], pick.choice([None, 1, 1, 1, 2])) for i in range(n)]


def test_equals_comparing_every_entry(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, 1), (901, [None] + [0.5] * 7, 1), (902, [nan] * 8, 1), (903, [inf] * 8, 2), (-5, [0.25] * 8, 7),
           (904, [], 1), (20, [0.1] * 8, None), (20, [0.1] * 8, None), (905, [0.0] * 8, 1), (906, [-0.0] * 8, 1)]
    data = _vectors(400, 1) + odd
    df = spark.createDataFrame([(*x, "x") for x in data], SCHEMA + ", code string").repartition(6)
    got = compress_vectors(df, parts=4, entries=16, rounds=3).drop("label").collect()
    assert sorted([tuple(r) for r in got], key=repr) == _expected(data, 4, 16, 3)


def test_small_empty_and_mixed_tables(spark):
    data = _vectors(5, 2)
    df = spark.createDataFrame([*data, (9, [1.0] * 4, 1), (10, [1e30] * 8, 1), (11, [1.0] * 7, 1)], SCHEMA)
    got = compress_vectors(df, rounds=1).drop("label").collect()
    assert sorted([tuple(r) for r in got], key=repr) == _expected(data, 4, 256, 1)
    assert compress_vectors(df.limit(0)).count() == 0


def test_grid_keeps_every_entry_that_can_be_nearest():
    pick = np.random.default_rng(3)
    book = pick.integers(-300, 300, (100, 5))
    parts = np.concatenate([pick.integers(-400, 400, (3000, 5)), book, np.repeat(book[:1], 50, axis=0)])
    apart = ((parts[:, None] - book) ** 2).sum(axis=2)
    for side in (1, 16, 100, 5000):
        found, away = EntryGrid(book, side).nearest(parts)
        assert (found == apart.argmin(axis=1)).all() and (away == apart.min(axis=1)).all()
