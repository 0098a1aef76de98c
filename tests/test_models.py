"""Test models on synthetic data: subscribers churn if ``a`` is above 3, and ``b`` is noise."""

from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.models import boosting
from lapsewatch.models.boosting import (
    BoostedModel,
    BoostingParams,
    fit_boosted_trees,
    grow_trees,
    find_early_stopping_rounds,
)
from lapsewatch.models.explanations import explain
from lapsewatch.models.logistic import logistic_scores
from lapsewatch.models.presets import PRESETS, Preset
from lapsewatch.operators.metrics import overall_log_loss
from lapsewatch.plans.modelling.baselines import (
    LOGISTIC_FEATURES,
    logistic_baseline_fit,
)
from lapsewatch.plans.sql import inline_dependencies
from tests.support import connect_duckdb, sample_data_dir

TREE_SETTINGS = BoostingParams(
    rounds=4, rate=0.3, depth=2, min_leaf_rows=5, row_share=0.8
)
FEATURES = ["b", "a"]


@pytest.fixture(scope="module")
def planted(spark):
    return spark.range(400).selectExpr(
        "string(id) AS msno",
        "id % 7 AS a",
        "nullif(id % 11, 0) AS b",
        "int(id % 7 > 3) AS is_churn",
    )


@pytest.fixture(scope="module")
def model(planted):
    return grow_trees(planted, FEATURES, TREE_SETTINGS)


def collect_scores(model, df) -> list[float]:
    return [row.score for row in model.score(df).sort("msno").collect()]


def test_model_learns_signal_and_reports_split_counts(model, planted):
    assert overall_log_loss(model.score(planted)) < 0.1
    assert model.split_counts()["a"] >= TREE_SETTINGS.rounds
    assert (
        model.split_counts().total()
        == (model.trees.totalNumNodes - TREE_SETTINGS.rounds) / 2
    )


def test_loss_curve_matches_truncated_models(model, planted):
    truncated_losses = [
        overall_log_loss(model.first_rounds(n).score(planted)) for n in range(1, 5)
    ]
    assert model.losses(planted) == pytest.approx(truncated_losses)


def test_truncation_matches_training_fewer_rounds_regardless_of_row_order(
    model, planted
):
    two_round_model = grow_trees(
        planted.repartition(5), FEATURES, replace(TREE_SETTINGS, rounds=2)
    )
    assert collect_scores(model.first_rounds(2), planted) == collect_scores(
        two_round_model, planted
    )


@pytest.mark.parametrize(
    ("losses", "best_and_last"),
    [
        ([5, 4, 3], (2, 2)),
        ([5, 6, 4, 6], (2, 3)),
        ([5, 4, 4, 4, 1], (1, 3)),
        ([5, 6, 7, 1], (0, 2)),
        ([], (0, -1)),
    ],
)
def test_early_stopping_after_two_rounds_without_improvement(losses, best_and_last):
    assert find_early_stopping_rounds(losses, patience=2) == best_and_last


def test_presets_match_documented_hyperparameters():
    # Rounds, learning rate, depth, minimum leaf rows, and row and feature subsampling rates,
    # for the cohorts with and without payment history.
    assert {
        name: [astuple(params)[:6] for params in preset]
        for name, preset in PRESETS.items()
    } == {
        "default": [(50, 0.05, 10, 10, 0.5, 0.7), (50, 0.05, 5, 5, 0.8, 1)],
        "bagged": [(150, 0.02, 7, 28, 0.8, 0.8), (150, 0.02, 5, 10, 0.8, 1)],
        "alternate": [(100, 0.02, 7, 10, 1, 1), (100, 0.05, 5, 5, 0.8, 1)],
    }
    assert {
        astuple(params)[6:] for preset in PRESETS.values() for params in preset
    } == {(2, False)}


def test_preset_overrides_are_passed_to_classifier(spark):
    preset_spec = "alternate,rounds=7,rate=0.5,row_share=0.4,feature_share=0.3,history.min_leaf_rows=9"
    param_names = (
        "maxIter",
        "stepSize",
        "subsamplingRate",
        "featureSubsetStrategy",
        "minInstancesPerNode",
    )
    for params, min_leaf_rows, depth in zip(
        Preset.parse(preset_spec), (9, 5), (7, 5), strict=True
    ):
        classifier = boosting.classifier_for(params, seed=1)
        assert list(map(classifier.getOrDefault, param_names)) == [
            7,
            0.5,
            0.4,
            "0.3",
            min_leaf_rows,
        ]
        assert classifier.getMaxDepth() == depth


@pytest.mark.parametrize(
    "change", ["deep=3", "all.depth=3", "depth=0", "rate=2", "keep_missing=1"]
)
def test_invalid_preset_override_is_rejected(change):
    with pytest.raises(ValueError):
        Preset.parse(f"default,{change}")


def test_contributions_sum_to_log_odds_and_reflect_signal(planted):
    df = planted.withColumn("unused", F.lit(1))
    params = replace(TREE_SETTINGS, keep_missing=True)
    model = grow_trees(df, [*FEATURES, "unused"], params).first_rounds(3)
    for row in explain(model, model.score(df)).collect():
        log_odds = row.base_log_odds + sum(row.contributions)
        noise, signal, unused = row.contributions
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(row.score, abs=1e-12)
        assert (signal > 0) == row.is_churn and abs(noise) < 0.01 and unused == 0


def test_rounds_that_increase_holdout_loss_are_dropped(planted):
    flipped_labels_df = planted.withColumn("is_churn", 1 - F.col("is_churn"))
    assert (
        fit_boosted_trees(planted, flipped_labels_df, FEATURES, TREE_SETTINGS).rounds
        == 1
    )
    assert (
        fit_boosted_trees(planted, planted.limit(0), FEATURES, TREE_SETTINGS).rounds
        == TREE_SETTINGS.rounds
    )


@pytest.mark.parametrize(
    ("kept", "score"), [("is_churn = 0", 0), ("is_churn = 1", 1), ("false", 0.5)]
)
def test_single_class_or_empty_training_set_gives_constant_score(planted, kept, score):
    train_df = planted.filter(kept)
    assert set(
        collect_scores(
            fit_boosted_trees(train_df, planted, FEATURES, TREE_SETTINGS), planted
        )
    ) == {score}
    assert {
        row.score
        for row in logistic_scores(train_df, planted, FEATURES, 0.005).collect()
    } == {score}


def test_null_and_non_finite_features_are_scored_as_zero(spark, model):
    edge_cases_df = spark.sql(
        "VALUES (0D), (NULL), (double('nan')), (double('inf')) AS odd(a)"
    )
    assert (
        len(
            set(
                collect_scores(
                    model, edge_cases_df.selectExpr("'x' AS msno", "a", "a AS b")
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_logistic_baseline_matches_newtons_method(spark, scale):
    data_dir = sample_data_dir(scale)
    query = f"""-- uses: roster, transaction_profile, assign_cohorts
        SELECT msno, is_churn, {", ".join(LOGISTIC_FEATURES)}
        FROM roster NATURAL JOIN transaction_profile NATURAL JOIN assign_cohorts
        WHERE cohort = 'history'"""
    rows = connect_duckdb(data_dir).sql(inline_dependencies(query)).fetchall()
    train_mask = np.array([row[1] is not None for row in rows])
    labels = np.array([row[1] for row in rows if row[1] is not None])
    x_raw = np.nan_to_num(np.array([row[2:] for row in rows], dtype=float))
    stddevs = x_raw[train_mask].std(axis=0, ddof=1)
    x_scaled = (x_raw - x_raw[train_mask].mean(axis=0)) / np.where(
        stddevs > 0, stddevs, np.inf
    )
    x_all = np.column_stack([np.ones(len(rows)), x_scaled])
    x_train = x_all[train_mask]
    weights = np.zeros(7)
    ridge = np.diag([0] + [0.01] * 6)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = x_train.T * probs * (1 - probs) @ x_train / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    probs = 1 / (1 + np.exp(-x_all @ weights))
    expected = {
        row[0]: prob for row, prob in zip(rows, probs, strict=True) if row[1] is None
    }
    assert dict(logistic_baseline_fit(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-10
    )
