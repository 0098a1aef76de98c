import math
from collections import defaultdict
from fractions import Fraction

import pytest

from lapsewatch.models.calibration import Calibration
from lapsewatch.plans.modelling.predictions import calibrate_file, calibrate_predictions
from lapsewatch.scratch import create_small_df
from tests.support import assert_same_rows, connect_duckdb, sample_data_dir

LABELLED_SCHEMA = "file_name string, score double, is_churn int"


def reference_isotonic_regression(
    labelled_scores: list[tuple[float, int]],
) -> dict[float, float]:
    """Fit isotonic regression with the pool adjacent violators algorithm, in exact arithmetic."""
    labels_by_score, pools = defaultdict(list), []
    for score, label in sorted(labelled_scores):
        labels_by_score[score].append(label)
    for score, labels in labels_by_score.items():
        scores = [score]
        while pools and pools[-1][0] >= Fraction(sum(labels), len(labels)):
            _, prev_labels, prev_scores = pools.pop()
            labels, scores = prev_labels + labels, prev_scores + scores
        pools.append((Fraction(sum(labels), len(labels)), labels, scores))
    return {score: float(rate) for rate, _, scores in pools for score in scores}


def test_per_file_calibration_matches_reference_and_is_reusable(
    spark, as_if_large, tmp_path
):
    data_dir = sample_data_dir("sf0.01")
    scores_by_file = defaultdict(dict)
    predictions = connect_duckdb(data_dir).sql(
        """SELECT file_name, msno, score, is_churn
           FROM past_predictions JOIN train_population USING (msno) ORDER BY row_id"""
    )
    for name, msno, score, label in predictions.fetchall():
        if score is not None and not math.isnan(score):
            scores_by_file[name][msno] = min(max(score, 0.0), 1.0), label
    rates = {
        name: reference_isotonic_regression(list(scores.values()))
        for name, scores in scores_by_file.items()
    }
    expected = [
        (name, msno, label, score, rates[name][score])
        for name, scores in scores_by_file.items()
        for msno, (score, label) in scores.items()
    ]
    assert_same_rows(
        calibrate_predictions(spark, data_dir, f"{tmp_path}/out").collect(), expected
    )

    name, _, _, score, rate = expected[0]
    (tmp_path / "new.csv").write_text(f"msno,is_churn\na,{score}\nb,\nc,5")
    calibrated_df = calibrate_file(
        spark, f"{tmp_path}/new.csv", f"{tmp_path}/out", like=name
    )
    max_rate = max(rates[name].values())
    assert dict(calibrated_df.collect()) == pytest.approx(
        {"a": rate, "b": None, "c": max_rate}
    )


def test_calibrated_score_is_null_without_labels(spark):
    calibration = Calibration.fit(
        create_small_df(spark, [], LABELLED_SCHEMA), "file_name"
    )
    (row,) = calibration.apply(
        create_small_df(spark, [("a", 0.5, 1)], LABELLED_SCHEMA)
    ).collect()
    assert row.calibrated is None
