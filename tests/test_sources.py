"""Sources: delimited files with headers, SQL over views, key lookups, binary cells."""

from ordertrail.operators.export import to_cells
from ordertrail.operators.metrics import lookup_by_key
from ordertrail.sources import scan_delimited, sql_over_views


def test_scan_delimited_skips_headers_and_short_lines(spark, tmp_path):
    # Made-up order files, each with its own header line.
    (tmp_path / "a.csv").write_text("uid,buy_time,price\n1,2016-08-03,10.50\n2,2016-08-04\n")
    (tmp_path / "b.csv").write_text("uid,buy_time,price\n3,2016-08-05,7.25,extra\n")
    rows = scan_delimited(spark, str(tmp_path), ["uid", "buy_time", "price"]).collect()
    assert sorted((r.uid, r.buy_time, r.price, r.line_no) for r in rows) == [
        ("1", "2016-08-03", "10.50", 1), ("3", "2016-08-05", "7.25", 1)]


def test_sql_over_views(spark):
    users = spark.createDataFrame([("1", "25"), ("2", "30")], "uid string, age string")
    orders = spark.createDataFrame([("1", "10.50"), ("1", "4.00")], "uid string, price string")
    out = sql_over_views(spark, "SELECT u.age, count(*) AS n FROM u JOIN o USING (uid) GROUP BY u.age",
                         u=users, o=orders).collect()
    assert [(r.age, r.n) for r in out] == [("25", 2)]


def test_lookup_by_key_treats_quotes_as_text(spark):
    df = spark.createDataFrame([("click+o'brien", "3"), ("click+x", "1")], "result_key string, result_value string")
    assert lookup_by_key(df, "result_key", "click+o'brien").count() == 1


def test_binary_cells(spark):
    rows = spark.createDataFrame([("k-1", "é", "1")], "row_key string, uid string, age string")
    cells = to_cells(rows, columns=["age", "uid"], binary=True).collect()
    assert [bytes(c.value) for c in cells] == [b"1", "é".encode()]
    assert bytes(cells[0].family) == b"cf1"


def test_ingest_then_parse(spark, tmp_path):
    from ordertrail.plans import files
    from ordertrail.plans.ingest import ingest_text_files

    users, orders = tmp_path / "t_user", tmp_path / "t_order"
    users.mkdir()
    orders.mkdir()
    # Made-up user and order files.
    (users / "part-0.csv").write_text("1,25,01,2016-01-10,5.97\n2,30,02,2016-02-01,6.30\n")
    (orders / "part-0.csv").write_text("uid,buy_time,price,qty,cate_id,discount\n2,2016-08-04,20.00,1,7,5.00\n")
    (orders / "part-1.csv").write_text("uid,buy_time,price,qty,cate_id,discount\n1,2016-08-03,10.50,3,22,0.50\n")
    root = str(tmp_path / "tables")
    ingest_text_files(spark, {"user_lines": str(users), "order_lines": str(orders)}, root)
    parsed = sorted((r.uid, r.price, r.line_no) for r in files.order_lines_parsed(spark, root).collect())
    assert parsed == [("1", "10.50", 1), ("2", "20.00", 1)]
    assert files.user_lines_parsed(spark, root).count() == 2
