"""Check that every job with a reference SQL query returns the same result as that query."""

import inspect
from pathlib import Path

import pytest

from lapsewatch.cli import discover_jobs
from lapsewatch.plans.sql import load_sql
from tests.support import assert_matches_sql, sample_data_dir

JOBS = discover_jobs()

JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
]

# Reports that return a fixed number of rows, even when the input tables are empty.
FIXED_ROW_COUNTS = {
    "age_summary": 3,
    "baseline_log_loss": 3,
    "build_feature_snapshots": 2 * (54 + 32 + 3 * 40),
    "correlated_features": 186,
    "feature_correlations": 187 * 186 // 2,
    "feature_drift": 186,
    "features_by_label": 54,
    "key_profile": 5,
    "near_constant_features": 186,
    "numeric_summary": 5,
    "population_overlap": 1,
    "score_summary": 1,
    "source_quality_report": 24,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), load_sql(name), data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_dirty_and_skewed_data(spark, as_if_large, awkward_data, name):
    assert_matches_sql(JOBS[name](spark, awkward_data), load_sql(name), awkward_data)


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_row_count_on_empty_tables(spark, empty_data, name):
    assert len(JOBS[name](spark, empty_data).collect()) == FIXED_ROW_COUNTS.get(name, 0)
