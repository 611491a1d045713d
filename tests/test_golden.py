"""Hand-worked cases: a tiny user, order and click set with known results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertrail.plans import export, files, topics
from tests.tables import EMPTY_CELLS, lines_table, topic_table, write_tables

# Made-up users, orders, clicks and dimension rows for the test.
USERS = ["1,25,01,2016-01-10,5.97", "2,30,02,2016-02-01,6.30",
         "10,25,01,2015-12-05,4.50", "3,40,02,2016-03-15,5.00"]
ORDERS = ["uid,buy_time,price,qty,cate_id,discount",
          "2,2016-08-04,20.00,1,7,5.00", "1,2016-08-03,10.50,3,22,0.50",
          "10,2016-09-01,7.25,2,9,0", "1,2016-08-03,4.00,1,5,6.00", "99,2016-08-05,3.10,1,7,0.10"]
CLICKS = ["uid,click_time,pid", "1,2016-08-03 10:00:00,p1", "2,2016-08-03 10:00:05,p2",
          "1,2016-08-03 10:00:09,p1", "99,2016-08-03 10:00:12,p1", "3,2016-08-03 10:00:15,p3"]
DIM = [("1", 25, "01"), ("2", 30, "02"), ("10", 25, "01"), ("3", 40, "02")]


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(
        spark,
        user_lines=lines_table("t_user/part-0.csv", USERS),
        order_lines=lines_table("t_order/part-0.csv", ORDERS),
        click_lines=lines_table("t_click/part-0.csv", CLICKS),
        user_dim=(DIM, "uid string, age int, sex string"),
        result_store=([], "result_key string, result_value string"),
        cell_store=EMPTY_CELLS,
        click_topic=topic_table("t_click", [("1", "2016-08-03 10:00:00,p1")]),
        order_topic=topic_table("t_order", [("2", "2,20.00,5.00")]),
    )


def test_export_row_keys_and_cells(spark, golden):
    keys = export.user_order_row_keys(spark, golden).orderBy("idx").collect()
    assert [(r.row_key, r.price) for r in keys] == [
        ("1-2016-08-03-000000000", "10.50"),
        ("1-2016-08-03-000000001", "4.00"),
        ("10-2016-09-01-000000002", "7.25"),
        ("2-2016-08-04-000000003", "20.00"),
    ]
    cells = export.user_order_export(spark, golden)
    assert cells.count() == 40
    assert cells.select("family").distinct().collect()[0][0] == "cf1"
    first = cells.where(F.col("row_key") == "1-2016-08-03-000000000").orderBy("qualifier").collect()
    assert [c.qualifier for c in first] == ["active_date", "age", "buy_time", "cate_id", "discount",
                                            "limit", "price", "qty", "sex", "uid"]


def _as_numbers(df):
    return {r.result_key: Decimal(r.result_value) for r in df.collect()}


def test_batch_spend_per_age(spark, golden):
    rows = {r.age: r.amount for r in files.net_spend_per_age(spark, golden).collect()}
    assert rows == {25: Decimal("15.25"), 30: Decimal("15.00"), 0: Decimal("3.00")}


def test_order_message_edge_cases(spark, tmp_path):
    # Made-up records: key and value uid differ, NULL key, bad number.
    folder = write_tables(
        spark,
        order_topic=topic_table("t_order", [("1", "2,5,1"), (None, "3,2,1"), ("1", "1,abc,0")]),
        click_topic=topic_table("t_click", []),
        user_dim=([("5", 30), ("5", 20), ("1", None)], "uid string, age int"),
    )
    amounts = {r.offset: (r.uid, r.amount) for r in topics.order_amounts_from_messages(spark, folder).collect()}
    assert amounts == {0: ("1", Decimal("4")), 1: (None, Decimal("1"))}
    ages = {r.offset: r.age for r in topics.order_ages(spark, folder).collect()}
    assert ages == {0: 0, 1: 0}
    bad = topics.malformed_messages(spark, folder).collect()
    assert [(r.offset, r.reason) for r in bad] == [(2, "number")]
    lookup = {r.uid: r.age for r in topics.user_age_lookup(spark, folder).collect()}
    assert lookup == {"5": 20, "1": 0}
