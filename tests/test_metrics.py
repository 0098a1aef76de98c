import math
import random

import numpy as np
import pytest

from lapsewatch.models.baselines import carry_forward
from lapsewatch.operators import metrics
from lapsewatch.scratch import create_small_df
from tests.made_up import table
from tests.support import assert_same_rows


def make_scores_df(spark, labels_and_scores):
    rows = [
        ("all", f"user{index:03}", *pair)
        for index, pair in enumerate(labels_and_scores)
    ]
    return create_small_df(
        spark, rows, "cohort string, msno string, is_churn int, score double"
    )


@pytest.fixture
def tied_scores():
    rng = random.Random(3)
    scores = [rng.choice([0.1, round(rng.random(), 2)]) for _ in range(237)]
    return [(int(rng.random() < score), score) for score in scores]


@pytest.mark.parametrize(
    ("label", "score", "loss"), [(1, 0.0, 34.538776), (0, 1.0, 34.539576)]
)
def test_log_loss_is_finite_for_confident_wrong_prediction(spark, label, score, loss):
    assert metrics.overall_log_loss(
        make_scores_df(spark, [(label, score)])
    ) == pytest.approx(loss)


def test_missing_scores_are_counted_not_clipped(spark):
    result = metrics.log_loss(
        make_scores_df(spark, [(1, 0.5), (0, None), (0, math.nan)])
    ).first()
    assert result == (3, 2, pytest.approx(math.log(2)))


def test_carry_forward_baseline(spark):
    prior_df = table(spark, "prior_population", [("a", 1), ("b", 0), ("b", 1)])
    scores_df = carry_forward(
        table(spark, "train_population", [("a", 1), ("b", 0), ("c", 1)]), prior_df
    )
    assert [row.score for row in scores_df.sort("msno").collect()] == [0.95, 0.05, 0.1]
    assert metrics.overall_log_loss(scores_df) == pytest.approx(0.801724)


def test_roc_auc_equals_fraction_of_concordant_pairs(spark, as_if_large, tied_scores):
    positive_scores = [score for label, score in tied_scores if label]
    negative_scores = [score for label, score in tied_scores if not label]
    expected = np.mean(
        [(a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores]
    )
    assert metrics.compute_roc_auc(
        make_scores_df(spark, [*tied_scores, (1, None)])
    ) == pytest.approx(expected)


def test_roc_auc_is_none_without_both_classes(spark):
    assert metrics.compute_roc_auc(make_scores_df(spark, [(1, 0.5)])) is None
    assert metrics.compute_roc_auc(make_scores_df(spark, [])) is None


def test_score_summary_matches_numpy(spark, as_if_large, tied_scores):
    scores = np.array([score for _, score in tied_scores])
    quantiles = np.quantile(scores, [0, 0.25, 0.5, 0.75, 1])
    expected = (
        "all",
        237,
        scores.mean(),
        scores.std(ddof=1),
        *quantiles,
        int(sum(scores > 0.5)),
    )
    summary_df = metrics.summarise_scores(
        make_scores_df(spark, tied_scores), ["cohort"]
    )
    assert_same_rows(summary_df.collect(), [expected])


@pytest.mark.parametrize("size", [237, 4])
def test_deciles_are_ordered_by_score_then_key(spark, as_if_large, tied_scores, size):
    pairs = [(1, 0.9), *tied_scores[: size - 1]]
    ranked = sorted(pairs, key=lambda pair: -pair[1])
    total_churners = sum(label for label, _ in ranked)
    cumulative_churners = 0
    expected = []
    for decile in sorted({10 * rank // size for rank in range(size)}):
        labels, scores = zip(
            *(p for rank, p in enumerate(ranked) if 10 * rank // size == decile)
        )
        cumulative_churners += sum(labels)
        rate = np.mean(labels)
        stats = (
            np.mean(scores),
            rate,
            rate * size / total_churners,
            cumulative_churners / total_churners,
        )
        expected.append((decile + 1, len(labels), sum(labels), *stats))
    deciles_df = metrics.lift_by_decile(make_scores_df(spark, pairs), ["cohort"])
    assert_same_rows(deciles_df.drop("cohort").collect(), expected)
