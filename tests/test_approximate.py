"""Approximate jobs against exact brute-force answers computed another way."""

import math
from collections import defaultdict

import duckdb
import numpy as np
from pyspark.sql import functions as F

from ordertrail.plans import reports, topics


def _distinct_click_records(root):
    con = duckdb.connect()
    return con.execute(f"SELECT DISTINCT * FROM read_parquet('{root}/click_topic.parquet')").fetchall()


def _pages(value):
    if value is None:
        return None
    f = value.rstrip(",").split(",") if value.rstrip(",") else []
    return f[1] if len(f) >= 2 else None


def test_distinct_clickers_within_error(spark, sf001):
    exact = defaultdict(set)
    for key, value, *_ in _distinct_click_records(sf001):
        pid = _pages(value)
        if pid is not None and key:
            exact[pid].add(key)
    got = {r.pid: r.users for r in topics.distinct_clickers_per_page_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for pid, users in exact.items():
        assert abs(got[pid] - len(users)) <= max(1, 0.05 * len(users))


def test_spend_quantiles_rank_error(spark, sf001):
    rows = topics.order_ages(spark, sf001).collect()
    by_age = defaultdict(list)
    for r in rows:
        by_age[r.age].append(r.amount)
    got = {r.age: r for r in topics.spend_quantiles_per_age_approx(spark, sf001).collect()}
    assert set(got) == set(by_age)
    for age, amounts in by_age.items():
        amounts.sort()
        n = len(amounts)
        assert got[age].orders == n
        for q, value in ((0.5, got[age].p50), (0.9, got[age].p90)):
            lo = sum(1 for a in amounts if a < value)
            hi = sum(1 for a in amounts if a <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitter_summary_prunes(spark, tmp_path):
    from ordertrail.streaming.heavy import HeavyHitters
    from tests.tables import topic_table

    # Made-up clicks: two hot pages and a long tail of single clicks.
    values = [("u", "t,hot1")] * 300 + [("u", "t,hot2")] * 200 + [("u", f"t,p{i}") for i in range(500)]
    rows, schema = topic_table("t_click", values)
    records = spark.createDataFrame(rows, schema)
    hitters = HeavyHitters(spark, str(tmp_path / "hh"), k=9)
    sink = hitters.sink()
    for i in range(4):
        sink(records.where((F.col("offset") / 250).cast("int") == i), i)
    summary = hitters.segment.totals().where("kind = 'page'").collect()
    assert len(summary) <= 9
    found = {r.pid: r.clicks for r in hitters.report(0.2).collect()}
    assert set(found) == {"hot1", "hot2"}
    assert all(abs(found[p] - c) <= 1000 / 10 for p, c in (("hot1", 300), ("hot2", 200)))


def test_transition_rank_matches_dense_solution(spark, sf001):
    edges = reports.page_transitions(spark, sf001).toPandas()
    pages = sorted(set(edges.src) | set(edges.dst))
    ix = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for s, d, weight in edges.itertuples(index=False):
        w[ix[s], ix[d]] += weight
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.maximum(out, 1)[:, None], 1.0 / n)
    # Solve x = 0.15/n + 0.85 x P exactly.
    x = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    x = x / x.sum()
    got = {r.pid: r.score for r in reports.page_transition_rank(spark, sf001).collect()}
    assert set(got) == set(pages)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert max(abs(got[q] - x[ix[q]]) for q in pages) < 1e-9
