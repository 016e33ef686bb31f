"""Check that every deterministic job matches its reference SQL query."""

from __future__ import annotations

from importlib.resources import files

import pytest

from logkiln.jobs import sql
from logkiln.jobs.catalog import discover_jobs
from logkiln.jobs.sql import reference_sql
from tests.awkward import write_tables
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    connect_duckdb,
    settings,
)

JOBS = discover_jobs()
SQL_JOBS = {name: name for name in JOBS if (files(sql) / f"{name}.sql").is_file()}
SQL_JOBS["stream_promote"] = "promote_regex"


def run_and_check_job(spark, name, data_dir):
    result = JOBS[name](spark, data_dir)
    expected = connect_duckdb(data_dir).sql(reference_sql(SQL_JOBS[name]))
    assert result.columns == expected.columns
    rows = result.collect()
    assert_same_rows(rows, expected.fetchall())
    return rows


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, {})
    return str(data_dir)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql_on_sample_tables(spark, sample_data, name):
    assert run_and_check_job(spark, name, str(sample_data / "sf0.01"))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql_on_edge_cases_with_large_scale_settings(spark, awkward_data, name):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert run_and_check_job(spark, name, awkward_data)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_data, name):
    if name in SQL_JOBS:
        run_and_check_job(spark, name, empty_data)
    elif name == "reclaim_storage":
        assert [row[1:5] for row in JOBS[name](spark, empty_data).collect()] == [
            (0, None, None, 0)
        ] * 4
    else:
        assert JOBS[name](spark, empty_data).isEmpty()
