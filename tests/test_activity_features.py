import math
from datetime import date

import pytest

from lapsewatch.features.activity import (
    MONTHS,
    PRIOR_YEARS,
    STATISTICS,
    WEEKS,
    activity_features,
    weekly_usage,
    with_validation_errors,
)
from lapsewatch.operators.skew import HOT_KEY_ROWS_SETTING
from lapsewatch.scratch import create_small_df
from lapsewatch.snapshots import DEFAULT_CYCLE, Roster
from tests.made_up import table
from tests.support import settings

# Dates on and just outside the lookback period boundaries for the 2017-01-31 cutoff.
MINUTES_BY_DAY = {
    20170201: 999,
    20170131: 10,
    20170124: 20,
    20170117: 30,
    20170101: 100,
    20161202: 50,
    20161201: 60,
    20160402: 999,
    20160401: 70,
    20150502: 80,
    20150501: 999,
    20150402: 90,
}

EXPECTED = {
    "last_1_week": [15, 20, 10, 15],
    "last_2_week": [25, 30, 20, 25],
    "last_1_month": [40, 100, 10, 25],
    "last_2_month": [75, 100, 50, 75],
    "last_1_year": [75, 80, 70, 75],
    "last_2_year": [90, 90, 90, 90],
}


@pytest.fixture(params=["50000", "1"], ids=["ordinary", "hot"])
def either_lane(spark, request):
    with settings(spark, {HOT_KEY_ROWS_SETTING: request.param}):
        yield


@pytest.fixture
def roster(spark):
    return Roster.of(
        {DEFAULT_CYCLE.train: table(spark, "train_population", [("a", 0), ("idle", 1)])}
    )


def test_period_bounds_are_inclusive_for_any_metric(spark, roster, either_lane):
    rows = [("a", day, minutes) for day, minutes in MINUTES_BY_DAY.items()]
    logs_df = create_small_df(spark, rows, "msno string, log_date int, minutes int")
    active, idle = (
        activity_features(roster, logs_df, WEEKS + MONTHS + PRIOR_YEARS)
        .sort("msno")
        .collect()
    )
    for period, expected in EXPECTED.items():
        assert [active[f"{period}_{stat}_minutes"] for stat in STATISTICS] == expected
        assert [idle[f"{period}_{stat}_minutes"] for stat in STATISTICS] == [None] * 4


def test_preserves_extreme_values(spark, roster, either_lane):
    rows = [
        ("a", 20170130, 2**31 - 1, 0, 0, 0, seconds)
        for seconds in (-5.0, math.inf, math.inf)
    ]
    features_df = activity_features(roster, table(spark, "activity_logs", rows), WEEKS)
    actual = features_df.filter("msno = 'a'").first()
    assert actual.last_1_week_median_plays_skipped == 2**31 - 1
    assert actual.last_1_week_mean_plays_skipped == 2**31 - 1
    assert actual.last_1_week_min_seconds_played == -5
    assert actual.last_1_week_median_seconds_played == math.inf


def test_mean_is_independent_of_row_order(spark, roster):
    def compute_mean(values):
        logs_df = table(
            spark,
            "activity_logs",
            [("a", 20170130, 0, 0, 0, 0, value) for value in values],
        )
        features_df = activity_features(roster, logs_df, WEEKS).filter("msno = 'a'")
        return features_df.first().last_1_week_mean_seconds_played

    assert compute_mean([0.1, 0.2, 0.3]) == compute_mean([0.3, 0.2, 0.1])


def test_row_on_weekly_cutoff_counts_in_both_weeks(spark, either_lane):
    rows = [
        ("a", day, 0, 0, 0, 0, 1.0) for day in (20170221, 20170221, 20170228, 20170301)
    ]
    usage_df = weekly_usage(table(spark, "activity_logs", rows), date(2017, 2, 28))
    actual = {
        row.cutoff.day: (row.log_rows, row.active_days) for row in usage_df.collect()
    }
    assert actual == {21: (2, 1), 28: (3, 2)}


def test_reports_first_validation_error_per_row(spark):
    rows_by_error = {
        None: ("a", 20170101, 0, 0, 0, 0, -1.0),
        "missing_key": (None, None, 0, 0, 0, 0, 1.0),
        "missing_date": ("a", None, None, 0, 0, 0, 1.0),
        "invalid_date": ("a", 20170230, 0, 0, 0, 0, 1.0),
        "missing_metric": ("a", 20170101, 0, 0, 0, 0, math.nan),
    }
    validated_df = with_validation_errors(
        table(spark, "activity_logs", list(rows_by_error.values()))
    )
    assert [row.fault for row in validated_df.collect()] == list(rows_by_error)
