"""The program that runs both counters, unusable input beside results, and numbers beyond the sums' range."""

import time

import pytest
from pyspark.sql import functions as F

from ordertrail.operators.cells import CellTable
from ordertrail.operators.messages import order_amounts, order_problems
from ordertrail.plans.export import user_order_export
from tests.tables import lines_table, topic_table, write_tables


def test_short_lines_are_kept_beside_the_export(spark, tmp_path):
    folder = write_tables(spark, user_lines=lines_table("u.csv", ["1,20,01,2016-08-01,5", "2,30"]),
                          order_lines=lines_table("o.csv", ["uid,buy_time,price,qty,cate_id,discount", "1,2016-08-03,9,1,7,1", "1,2016-08-04,9"]))
    path = str(tmp_path / "table")
    assert user_order_export(spark, folder, path=path).count() == 10
    table = CellTable(spark, path)
    short = lambda: sorted((r.source, r.line_no, r.line) for r in table.quarantined().collect())
    assert short() == [("order", 2, "1,2016-08-04,9"), ("user", 1, "2,30")]
    # An export that fails leaves the table and its short lines as they were.
    cells = table.current().select("row_key", "family", "qualifier", F.raise_error(F.lit("lost")).cast("string").alias("value"))
    with pytest.raises(Exception, match="lost"):
        table.replace(cells, unusable=spark.createDataFrame([("user", "u.csv", 9, "x", 1)], table.quarantined().schema))
    assert short() == [("order", 2, "1,2016-08-04,9"), ("user", 1, "2,30")] and table.current().count() == 10


def test_amounts_beyond_the_range_are_reported(spark):
    rows, schema = topic_table("t_order", [("u", "u,12345678901234567890,0"), ("u", "u,123456789012345678,0")])
    orders = spark.createDataFrame(rows, schema)
    assert [r.offset for r in order_problems(orders).collect()] == [0]
    assert [r.offset for r in order_amounts(orders).collect()] == [1]
