"""Physical plans: no Python in the hot path, filters and columns pushed to the scans."""

import pytest
from pyspark.sql import functions as F

from ordertrail.operators.cells import load_cells
from ordertrail.operators.dimension import attach_age
from ordertrail.plans import customers, export, files, reports, topics
from ordertrail.sources import read_cells

BATCH_JOBS = [
    files.net_spend_per_age, files.page_click_counts, files.bad_text_lines, files.daily_net_spend,
    export.user_order_join, export.cell_rows_pivot, export.user_order_put_rows,
    topics.order_ages, topics.late_records, topics.malformed_messages, topics.top_spenders,
    reports.click_sessions, reports.category_co_purchase, reports.user_activity_summary,
    reports.page_transitions, reports.skewed_keys,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_offset_filter_reaches_scan(spark, sf001):
    plan = _plan(topics.page_totals_from_offsets(spark, sf001, from_offset=1000))
    assert "GreaterThanOrEqual(offset,1000)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(topics.click_pages_from_messages(spark, sf001))
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint>" in plan
    plan = _plan(files.net_spend_per_age(spark, sf001))
    assert "user_dim" in plan and "ReadSchema: struct<uid:string,age:int>" in plan


def _single_partition_inputs(plan: str) -> list[str]:
    """For every single-partition exchange, the operator directly below it."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) > depth:
                found.append(below.strip(" :+-*()0123456789"))
                break
    return found


REDUCED = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject", "LocalLimit")


@pytest.mark.parametrize("job", BATCH_JOBS + [export.user_order_row_keys, files.top_pages, topics.top_spenders,
                                             files.age_spend_share, export.user_order_preview],
                         ids=lambda j: j.__name__)
def test_only_reduced_rows_meet_in_one_partition(spark, sf001, job):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().treeString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    for below in _single_partition_inputs(plan):
        assert below.startswith(REDUCED), below


def test_cells_are_not_shuffled_once_rows_are_expanded(spark, sf001):
    rows = export.user_order_join(spark, sf001).withColumn("row_key", F.concat_ws("-", "uid", "buy_time"))
    plan = _plan(load_cells(read_cells(spark, sf001), rows, 4))
    assert "Generate inline" in plan
    assert "Exchange" not in plan[:plan.index("Generate inline")]


def test_a_large_dimension_gives_the_same_ages(spark):
    amounts = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("z", 5)], "uid string, offset int")
    dim = spark.createDataFrame([("a", 30), ("a", 20), ("b", None), (None, 7)], "uid string, age int")
    ages = {limit: attach_age(amounts, dim, spread_by="offset", broadcast_rows=limit) for limit in (0, 3, 4)}
    found = {limit: sorted((r.offset, r.uid, r.age) for r in df.collect()) for limit, df in ages.items()}
    assert found[0] == found[3] == found[4] == [(1, "a", 20), (2, "a", 20), (3, "b", 0), (4, None, 0), (5, "z", 0)]
    hinted = {limit: "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString() for limit, df in ages.items()}
    assert hinted == {0: False, 3: False, 4: True}


def test_a_large_dimension_is_never_broadcast(spark):
    amounts = spark.createDataFrame([("a", 1), (None, 2)], "uid string, offset int")
    dim = spark.createDataFrame([("a", 30), ("b", 40)], "uid string, age int")
    plan = _plan(attach_age(amounts, dim, spread_by="offset", broadcast_rows=1))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_each_buyer_meets_one_row_of_offers(spark, sf001, monkeypatch):
    offered = customers.buyer_category_recommendations(spark, sf001)
    assert "Generate inline" in _plan(offered)
    monkeypatch.setattr(customers, "BROADCAST_PAIRS", 0)  # as with very many categories
    joined = customers.buyer_category_recommendations(spark, sf001)
    assert offered.count() == joined.count() > 0
    assert offered.exceptAll(joined).isEmpty()


def test_spend_quantiles_never_broadcast_a_large_dimension(spark, sf001, monkeypatch):
    monkeypatch.setattr(topics, "BROADCAST_USERS", 1)
    plan = _plan(topics.spend_quantiles_per_age_approx(spark, sf001))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
