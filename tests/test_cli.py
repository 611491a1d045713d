"""The command-line runner writes a named job's result."""

import pytest

from ordertrail.__main__ import main
from ordertrail.plans.jobs import names


def test_runner_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "top")
    main(["top_pages", sf0001, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    with pytest.raises(Exception):
        main(["top_pages", sf0001, "--out", out])
