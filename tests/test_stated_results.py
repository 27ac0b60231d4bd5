"""Verify that every job with a reference SQL query returns the same result as that query."""

import pytest

from tests.support import assert_matches_reference
from wellfix import plain_sql
from wellfix.jobs import all_jobs, options

pytestmark = pytest.mark.side_by_side

JOBS = {name: job for name, job in all_jobs().items() if plain_sql.has_statement(name)}
SINGLE_STEP_MODULES = ("wellfix.plans.steps", "wellfix.plans.storage")


def run_job(name, spark, data_dir):
    """Run a job with the fixed load timestamp that the reference queries assume."""
    job_kwargs = (
        {"loaded_at": "2025-07-01"} if "loaded_at" in options(JOBS[name]) else {}
    )
    return JOBS[name](spark, data_dir, **job_kwargs)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_on_sample_data(spark, tables, name):
    assert_matches_reference(
        run_job(name, spark, tables("sf0.01")), tables("sf0.01"), name
    )


@pytest.mark.parametrize(
    "name",
    [name for name, job in JOBS.items() if job.__module__ not in SINGLE_STEP_MODULES],
)
def test_matches_reference_on_edge_cases_with_hot_key_splitting(
    splitting_spark, tables, name
):
    assert_matches_reference(
        run_job(name, splitting_spark, tables("awkward")), tables("awkward"), name
    )
