"""Check that each job with a reference SQL statement matches DuckDB's result for that statement."""

import sys
from functools import partial

import pytest

from tabledoc.cli import discover_jobs
from tabledoc.session import run_concurrently
from tests.helpers import LARGE_DATA_CONF, to_multiset, run_sql, session_settings

JOBS = discover_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}

NON_DEFAULT_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.files.maxRecordsPerFile": "40",
}


@pytest.fixture(scope="module")
def unusual_spark(spark):
    session = spark.newSession()
    with session_settings(session, NON_DEFAULT_CONF):
        yield session


def assert_matches(spark, name, data_dir):
    result = JOBS[name](spark, data_dir)
    expected = run_sql(data_dir, STATEMENTS[name])
    assert result.columns == expected.column_names
    assert to_multiset(result) == to_multiset(
        expected
    ), f"on {data_dir} in time zone {spark.conf.get('spark.sql.session.timeZone')}"


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_across_datasets_and_configs(
    spark, unusual_spark, sample_dir, awkward_dir, empty_dir, name
):
    cases = [
        (spark, sample_dir),
        (spark, awkward_dir),
        (spark, empty_dir),
        (unusual_spark, awkward_dir),
    ]
    run_concurrently(
        spark,
        *(
            partial(assert_matches, session, name, data_dir)
            for session, data_dir in cases
        ),
    )
