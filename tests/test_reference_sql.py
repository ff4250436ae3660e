"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from creditlens import jobs
from creditlens.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, data_dir, duckdb_result

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duckdb_result(reference_sql(name), root)
    assert_same_rows(got, want)
