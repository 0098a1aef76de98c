"""Test payment features against hand-computed values for a few small payment histories."""

from datetime import date

import pytest

from lapsewatch.features.cohorts import assign_cohorts
from lapsewatch.features.payments import (
    RECENCY,
    TRANSACTION_DYNAMICS,
    TRANSACTION_PROFILE,
    payment_features,
    most_frequent_plan_attributes,
)
from lapsewatch.operators.skew import HOT_KEY_ROWS_SETTING
from lapsewatch.snapshots import DEFAULT_CYCLE, Roster, Snapshot
from tests.made_up import table
from tests.support import settings

# Subscriber a has a payment after the cutoff, b has one on the cutoff date, c has two on the same
# day, d only has one after the cutoff, and e has none.
PAYMENTS = [
    (1, "a", 41, 30, 149, 149, 1, 0, 20161101, 20161201),
    (2, "a", 38, 30, 149, 149, 1, 0, 20161130, 20161231),
    (3, "a", 38, 90, 400, 380, 0, 0, 20161231, 20170331),
    (4, "a", 38, 30, 149, 0, 1, 1, 20170110, 20170110),
    (5, "a", 40, 30, 149, 149, 1, 0, 20170215, 20170317),
    (6, "b", 41, 30, 99, 99, 1, 0, 20170131, 20170302),
    (8, "c", 35, 7, 0, 0, 0, 0, 20170105, 20170112),
    (7, "c", 36, 30, 180, 180, 0, 0, 20170105, 20170204),
    (9, "d", 41, 30, 149, 149, 1, 0, 20170210, 20170312),
]

# Expected feature values for subscribers a, b, c and d.
EXPECTED = {
    "trans_all_time": (4, 1, 2, 0),
    "trans_cancel_time": (1, 0, 0, 0),
    "is_auto_renew_count": (3, 1, 0, 0),
    "cancel_freq": (0.25, 0, 0, None),
    "exist_cancel": (1, 0, 0, 0),
    "trans_plan_days_max": (90, 30, 30, 0),
    "trans_plan_days_min": (30, 30, 7, 0),
    "trans_plan_days_median": (30, 30, 18.5, 0),
    "max_count_payment_method_id": (41, 41, 36, 0),
    "tran_start_to_end": (91, 0, 26, 0),
    "last_cancel_to_end": (21, 0, 0, 0),
    "last_no_auto_to_end": (31, 0, 26, 0),
    "trans_is_month_start": (1, 0, 0, 0),
    "trans_is_month_end": (2, 1, 0, 0),
    "exp_is_month_end": (2, 0, 0, 0),
    "trans_date_max_is_month_end": (0, 1, 0, None),
    "exp_date_max_is_month_end": (1, 0, 0, None),
    "plan_actual_noequal_count": (2, 0, 0, 0),
    "start_payment_method_id": (41, 41, 36, 0),
    "latest_payment_method_id": (38, 41, 35, 0),
    "last_payment_plan_days_12_change": (1, 0, 1, 0),
    "last_payment_plan_days_13_change": (0, 0, 0, 0),
    "last_payment_plan_days_23_change": (1, 0, 0, 0),
    "payment_method_id_noeq_count": (1, 0, 1, 0),
    "payment_method_id_eq_count": (2, 0, 0, 0),
    "transaction_date_mean": (70 / 3, None, 0, None),
    "transaction_date_median": (29, None, 0, None),
    "membership_expire_date_min": (-80, None, -23, None),
    "membership_expire_date_median": (30, None, -23, None),
}

ALL_FEATURES = TRANSACTION_PROFILE | TRANSACTION_DYNAMICS


@pytest.fixture
def population(spark):
    return table(spark, "train_population", [(key, 0) for key in "abcde"])


@pytest.fixture
def roster(population):
    return Roster.of({DEFAULT_CYCLE.train: population})


@pytest.fixture
def payments(spark):
    return table(spark, "payments", PAYMENTS)


def by_key(df):
    return {row.msno: row for row in df.collect()}


@pytest.mark.parametrize("hot_key_rows", ["50000", "1"])
def test_features_match_hand_computed_values(spark, roster, payments, hot_key_rows):
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        actual = by_key(payment_features(roster, payments, ALL_FEATURES))
    assert sorted(actual) == list("abcde")
    for feature, expected in EXPECTED.items():
        assert [actual[key][feature] for key in "abcd"] == pytest.approx(
            expected
        ), feature


def test_nulls_are_not_skipped_and_never_compare_equal(spark, roster):
    rows = [
        (1, "a", 41, None, None, None, None, None, 20170101, 20170230),
        (2, "a", None, None, None, None, None, None, 20170102, None),
    ]
    actual = by_key(
        payment_features(roster, table(spark, "payments", rows), ALL_FEATURES)
    )["a"]
    assert (actual.start_payment_method_id, actual.latest_payment_method_id) == (41, 0)
    assert (
        actual.last_payment_plan_days_12_change,
        actual.payment_plan_days_noeq_count,
    ) == (1, 1)
    assert (actual.trans_all_time, actual.plan_actual_noequal_count) == (0, 2)
    assert actual.exp_date_max_is_month_end == 1
    assert actual.membership_expire_date_median is None


def test_recency_can_distinguish_no_event_from_zero_days(roster, payments):
    actual = by_key(payment_features(roster, payments, RECENCY, never=None))["b"]
    assert (actual.last_cancel_to_end, actual.last_no_cancel_to_end) == (None, 0)


def test_each_snapshot_excludes_payments_after_its_cutoff(population, payments):
    early_snapshot = Snapshot("early", date(2016, 11, 30))
    roster = Roster.of({early_snapshot: population, DEFAULT_CYCLE.score: population})
    features_df = payment_features(
        roster, payments, ["trans_all_time", "latest_payment_method_id"]
    )
    actual = {
        row.population: tuple(row[-3:])
        for row in features_df.filter("msno = 'a'").collect()
    }
    assert actual == {"early": (0, 2, 38), "score": (None, 5, 40)}


def test_plan_attribute_mode_breaks_ties_by_lowest_value(roster, payments):
    actual = by_key(most_frequent_plan_attributes(roster, payments))
    modes = [
        (actual[key].mode_payment_method_id, actual[key].rows_payment_method_id)
        for key in "acd"
    ]
    assert modes == [(38, 3), (35, 1), (None, 0)]


def test_cohort_assignment(spark, roster, payments):
    members_df = table(spark, "members", [(key, *[None] * 6) for key in "acd"])
    actual = by_key(assign_cohorts(roster, payments, members_df))
    assert [actual[key].cohort for key in "abde"] == [
        "history",
        "history",
        "profile_only",
        "unknown",
    ]
