"""Edge cases of row keys, cell layout and counter keys."""

from pyspark.sql import functions as F

from ordertrail.operators.export import row_keys
from ordertrail.plans.export import _key_sorted_rows


def test_index_keeps_all_digits(spark):
    df = spark.createDataFrame([("1", "2016-08-03", 1234567890), ("1", "2016-08-03", 7)],
                               "uid string, buy_time string, idx long")
    keys = sorted(r.row_key for r in row_keys(df).collect())
    assert keys == ["1-2016-08-03-000000007", "1-2016-08-03-1234567890"]


def test_key_ranges_made_disjoint_when_export_order_differs(spark):
    # Made-up rows: in export order "2016-08-03" sorts before "2016-08-03 10:00:00",
    # but its row key sorts after, because ' ' comes before '-'.
    rows = [(0, "1-2016-08-03-000000000"), (0, "1-2016-08-03-000000001"),
            (1, "1-2016-08-03 10:00:00-000000002"), (1, "2-2016-08-04-000000003")]
    numbered = spark.createDataFrame(rows, "_part int, row_key string").repartition(2, "_part")
    laid_out = _key_sorted_rows(numbered).select(F.spark_partition_id().alias("p"), "row_key").collect()
    parts = {}
    for r in laid_out:
        parts.setdefault(r.p, []).append(r.row_key)
    ranges = sorted((min(v), max(v)) for v in parts.values())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sorted(k for v in parts.values() for k in v) == sorted(k for _, k in rows)
