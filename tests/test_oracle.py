"""Every job with a result statement matches DuckDB on the small and the odd tables."""

import pytest

from obsflow.plans import jobs, oracle
from tests.compare import diff, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle.STATEMENTS))
def test_job_matches_statement(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_duck(duck(data_dir), oracle.STATEMENTS[name])
    assert got == want, diff(got, want)
