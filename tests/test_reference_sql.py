"""Each job that has reference SQL returns the same rows as that SQL."""

import pytest

from ordertrail.plans import sql
from ordertrail.plans.jobs import job
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), scale)
    result = job(name)(spark, root)
    expected = duckdb_rows(root, sql.statement(name))
    assert_same_rows(result.collect(), expected, name)
