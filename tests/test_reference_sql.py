"""Each job equals its reference SQL run by DuckDB over the same tables."""

import pytest
from reference import diff, reference_sql, run_duckdb

from salesstar.plans import jobs
from salesstar.streaming import jobs as stream_jobs

SQL = reference_sql()


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    df = job(name)(spark, base)
    cols, expected = run_duckdb(SQL[name], base)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
