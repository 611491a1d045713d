"""Sales credit of pages, against hand-worked journeys and a dense solution of every chain with a page removed."""

import random
from collections import Counter

import numpy as np
import pytest
from ordertrail.plans import topics
from tests.tables import topic_table, write_tables


def _topics(spark, records):
    """Made-up records in time order: (user, page) clicks and (user, amount) orders."""
    both, _ = topic_table("t", [(u, f"x,{v}" if isinstance(v, str) else f"{u},{v},0") for u, v in records])
    of = lambda topic, kind: [(k, val, topic, p, o, ts) for (k, val, _, p, o, ts), (_, v) in zip(both, records) if isinstance(v, kind)]
    schema = topic_table("t", [])[1]
    return write_tables(spark, click_topic=(of("t_click", str), schema), order_topic=(of("t_order", int), schema))


def _credit(spark, records):
    return {r.pid: (r.effect, r.amount) for r in topics.page_sales_credit(spark, _topics(spark, records)).collect()}


def test_credit_by_hand(spark):
    got = _credit(spark, [("1", "a"), ("1", "b"), ("1", 10), ("1", 5),  # the second order ends no journey
                          ("2", "a"), ("3", "b"), ("3", 20), ("4", 7), (None, "a"), (None, 3), ("", 1)])
    # Starts: a twice, b once.  a goes to b or ends, b always sells: 2/3 of the journeys sell, 1/3 by way of a.
    assert got == {"a": pytest.approx((0.5, 10.0)), "b": pytest.approx((1.0, 20.0)), None: (None, 16.0)}


def test_no_sales_and_no_records(spark):
    assert _credit(spark, [("1", "a"), ("2", 4)]) == {"a": (0.0, 0.0), None: (None, 4.0)}
    assert _credit(spark, []) == {}


def _chance_of_sale(steps, pages, without=None):
    at = {p: i for i, p in enumerate(pages)}
    total = Counter()
    for (_, dst), n in steps.items():
        total[dst] += n
    q, sells = np.zeros((len(pages),) * 2), np.zeros(len(pages))
    for (src, dst), n in steps.items():
        if src is not None and dst is None:
            sells[at[src]] = n / total[src]
        elif src is not None and dst != without:
            q[at[src], at[dst]] = n / total[src]
    sold = np.linalg.solve(np.eye(len(pages)) - q, sells)
    return sum(n * sold[at[dst]] for (src, dst), n in steps.items() if src is None and dst != without)
