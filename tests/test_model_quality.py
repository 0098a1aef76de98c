"""Holdout accuracy with the jobs' real hyperparameters. Each test takes up to a minute."""

import math

import pytest

from lapsewatch.features.activity import MONTHS, WEEKS, activity_feature_names
from lapsewatch.features.payments import TRANSACTION_PROFILE
from lapsewatch.operators.metrics import overall_log_loss, compute_roc_auc
from lapsewatch.operators.sampling import ClassCounts
from lapsewatch.plans.features.families import flag_counts
from lapsewatch.plans.modelling import scoring
from lapsewatch.snapshots import DEFAULT_CYCLE
from lapsewatch.sources.tables import ParquetTables
from tests.support import sample_data_dir


@pytest.fixture
def data():
    return sample_data_dir("sf0.1")


def assert_accurate(scores_df) -> None:
    """Assert that ROC AUC is at least 0.8 and log loss beats the best constant prediction."""
    rate = ClassCounts.of(scores_df).churn_rate
    assert compute_roc_auc(scores_df) >= 0.8
    assert overall_log_loss(scores_df) < -rate * math.log(rate) - (1 - rate) * math.log(
        1 - rate
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.train_and_score,
        pytest.param(scoring.train_and_score_alternate, marks=pytest.mark.slow),
        pytest.param(scoring.missing_aware_scoring, marks=pytest.mark.slow),
        pytest.param(scoring.bagged_train_and_score, marks=pytest.mark.slow),
    ],
)
def test_holdout_scores_are_accurate(spark, data, job):
    holdout_df = job(spark, data).filter("held_out AND cohort = 'history'")
    assert_accurate(
        holdout_df.join(
            ParquetTables(spark, data).population(DEFAULT_CYCLE.train), "msno"
        )
    )
