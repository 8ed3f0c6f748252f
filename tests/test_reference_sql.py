"""Every job that has reference SQL returns the same rows as the SQL run in DuckDB."""

import pytest

from larder.plans import jobs
from tests.compare import diff
from larder.plans.reference_sql import available, reference_sql

NAMES = [n for n in available() if hasattr(jobs, n) and n != "fact_checkpoint"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    problem = diff(getattr(jobs, name)(spark, root), reference_sql(name), root)
    assert problem is None, problem


def test_fact_checkpoint_matches_reference(spark, data_dir):
    root = f"{data_dir}/odd"
    got = jobs.fact_checkpoint(spark, root).drop("updated_at")
    assert diff(got, reference_sql("fact_checkpoint"), root) is None
