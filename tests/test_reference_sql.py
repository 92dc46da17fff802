"""Each job with reference SQL returns the same multiset of rows as DuckDB."""

import os

import pytest

from themescope.plans import jobs, reference_sql

from tests.compare import diff, duck

NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(reference_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


def test_reference_sql_covers_the_core_jobs():
    for name in ("clean_scored_spans", "suppress_same_theme", "span_candidate_pairs", "latest_comments"):
        assert name in NAMES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, con, name):
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, con, getattr(reference_sql, name.upper() + "_SQL"))
    assert problem == "", problem
