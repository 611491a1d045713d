"""Invariants: global numbering, bucketed ordering, line numbering, cell files."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ordertrail.operators.cells import write_sorted_cells
from ordertrail.operators.export import global_index
from ordertrail.plans import export
from ordertrail.sources import scan_lines
from tests.compare import assert_same_rows


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_index_is_dense_and_ordered(spark, partitions):
    rng = random.Random(partitions)
    # Made-up keys with many ties and one hot key.
    rows = [(rng.choice(["7"] * 5 + ["1", "10", "2", " 3"]), rng.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(partitions)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = global_index(df, ["k", "v"]).select("idx", "k", "v").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(r.idx for r in got) == list(range(len(rows)))
    by_idx = [(r.k, r.v) for r in sorted(got, key=lambda r: r.idx)]
    assert by_idx == sorted(rows, key=lambda t: (t[0].encode(), t[1]))


def test_scan_lines_numbers_lines_per_file(spark, tmp_path):
    texts = {}
    for n in range(3):
        # Made-up lines; long enough to span several read splits.
        lines = [f"{n},{i},{'x' * (i % 40)}" for i in range(4000 + n)]
        path = tmp_path / f"part-{n}.csv"
        path.write_text("\n".join(lines) + "\n")
        texts[n] = lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = scan_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(f"part-{n}.csv", i, line) for n, lines in texts.items() for i, line in enumerate(lines)]
    assert sorted((os.path.basename(r.file), r.line_no, r.line) for r in got) == sorted(want)


def test_export_files_are_sorted_and_disjoint(spark, sf001, tmp_path):
    from ordertrail.operators.cells import CellTable

    path = str(tmp_path / "export")
    first = export.user_order_export(spark, sf001, path=path)
    version = CellTable(spark, path).location()
    ranges = []
    for name in sorted(os.listdir(version)):
        if not name.endswith(".parquet"):
            continue
        keys = [(r.row_key, r.family, r.qualifier)
                for r in spark.read.parquet(os.path.join(version, name)).collect()]
        assert keys == sorted(keys, key=lambda k: tuple(x.encode() for x in k))
        ranges.append((keys[0][0].encode(), keys[-1][0].encode()))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    # A second export replaces the table's contents in a new version; the
    # earlier version is left as it was.
    count = first.count()
    export.user_order_export(spark, sf001, path=path)
    assert CellTable(spark, path).location() != version
    assert spark.read.parquet(version).count() == count


def test_pivot_restores_joined_rows(spark, sf001, tmp_path):
    from ordertrail.operators.cells import pivot_rows
    from ordertrail.operators.export import JOINED_COLUMNS

    path = str(tmp_path / "export")
    cells = export.user_order_export(spark, sf001, path=path).withColumn("ts", F.current_timestamp())
    restored = pivot_rows(cells).select(*JOINED_COLUMNS)
    joined = export.user_order_join(spark, sf001)
    assert_same_rows(restored.collect(), joined.collect(), "pivot")


def test_age_totals_add_up(spark, sf001):
    from ordertrail.plans import files, topics

    per_age = files.net_spend_per_age(spark, sf001).agg(F.sum("amount")).first()[0]
    from ordertrail.operators.metrics import net_amounts

    total = net_amounts(files.orders(spark, sf001)).agg(F.sum("amount")).first()[0]
    assert per_age == total
    per_user = topics.net_spend_per_user(spark, sf001).agg(F.sum("amount")).first()[0]
    by_record = topics.order_amounts_from_messages(spark, sf001).agg(F.sum("amount")).first()[0]
    assert per_user == by_record


def test_region_files_sorted_and_disjoint(spark, sf001, tmp_path):
    path = str(tmp_path / "regions")
    export.cells_by_key_range(spark, sf001, splits=["2", "5", "8"], path=path)
    ranges = []
    for region_dir in sorted(os.listdir(path)):
        if not region_dir.startswith("region="):
            continue
        region = int(region_dir.split("=")[1])
        bounds = ["2", "5", "8"]
        for name in sorted(os.listdir(os.path.join(path, region_dir))):
            if not name.endswith(".parquet"):
                continue
            keys = [(r.row_key, r.family, r.qualifier)
                    for r in spark.read.parquet(os.path.join(path, region_dir, name)).collect()]
            assert keys == sorted(keys, key=lambda k: tuple(x.encode() for x in k))
            assert all(sum(k[0] >= b for b in bounds) == region for k in keys)
            ranges.append(((keys[0][0].encode(), keys[0][2]), (keys[-1][0].encode(), keys[-1][2])))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_sorted_cells_go_to_their_regions_as_they_come(spark, tmp_path):
    cells = spark.createDataFrame([(k, "cf1", "q", "v") for k in ("3", "1", "9", "4", "2")], "row_key string, family string, qualifier string, value string")
    path = str(tmp_path / "regions")
    limit = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_sorted_cells(cells.coalesce(1), path, splits=["3"], partitioned=True, presorted=True)
    keys = [[r.row_key for r in spark.read.parquet(f"{path}/region={n}").collect()] for n in (0, 1)]
    assert keys == [["1", "2"], ["3", "9", "4"]]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == limit
