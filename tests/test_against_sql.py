"""Test that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from squadworth.catalog import JOB_MODULES, JOBS, discover_jobs
from tests.compare import assert_same_rows, run_sql


def iter_reference_queries():
    for module in JOB_MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            queries = vars(importlib.import_module(f"{module.__name__}_sql"))
            yield from (
                (name, queries[name.upper()])
                for name in discover_jobs(module)
                if name.upper() in queries
            )


REFERENCE_QUERIES = dict(iter_reference_queries())


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, source_dir, name):
    assert_same_rows(
        JOBS[name](spark, source_dir), run_sql(source_dir, REFERENCE_QUERIES[name])
    )
