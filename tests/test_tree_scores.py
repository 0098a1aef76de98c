"""Tests that batch tree scoring matches MLlib without per-row vectors or materialized copies."""

from dataclasses import replace

import pytest

from lapsewatch.functions.vectors import feature_vector
from lapsewatch.models.boosting import BoostedModel, BoostingParams, grow_trees
from lapsewatch.models.cohort_models import CohortModels, modelling_table
from lapsewatch.plans.modelling import scoring
from tests.support import Stopped, plan_of

TREE_SETTINGS = BoostingParams(
    rounds=3, rate=0.3, depth=5, min_leaf_rows=40, keep_missing=True
)
FEATURES = ["a", "constant", "plays.total", "whole"]


@pytest.fixture(scope="module")
def rows(spark):
    edge_values = (
        "array(double('nan'), double('inf'), double('-inf'), NULL, 0D, -1.5E-9, 2.5E12)"
    )
    return spark.range(0, 1500, 1, 2).selectExpr(
        "string(id) AS msno",
        "'history' AS cohort",
        "nullif(int(id % 5), 4) AS a",
        "1 AS constant",
        f"get({edge_values}, int(id % 7)) AS `plays.total`",
        "id % 11 AS whole",
        "int(id % 5 = 4 OR id % 7 IN (3, 5) AND id % 11 > 4 OR id % 13 = 0) AS is_churn",
    )


@pytest.fixture(scope="module")
def model(rows):
    return grow_trees(rows, FEATURES, TREE_SETTINGS)


def collect_scores(model, rows, **options) -> dict[str, float]:
    return dict(model.score(rows, **options).select("msno", "score").collect())


def mllib_scores(model, rows):
    vectors_df = rows.select(
        "msno", feature_vector(model.features, model.flagged).alias("_vector")
    )
    scored_df = model.trees.transform(vectors_df).select(
        "msno", model.trees.getProbabilityCol()
    )
    return pytest.approx(
        {msno: probs[1] for msno, probs in scored_df.collect()}, rel=0, abs=1e-14
    )


def test_scores_match_mllib_including_split_thresholds_and_unseen_nulls(model, rows):
    unseen_df = rows.withColumn("whole", (rows.a + 9) / 2)
    assert model.flagged == ("a", "plays.total") and "whole" in model.split_counts()
    assert collect_scores(model, rows) == mllib_scores(model, rows)
    assert collect_scores(model, unseen_df) == mllib_scores(model, unseen_df)
    assert collect_scores(model, rows.filter("a > 9")) == {}


def test_single_leaf_tree_scores_match_mllib(rows):
    leaf_model = grow_trees(rows, FEATURES, replace(TREE_SETTINGS, min_leaf_rows=1000))
    assert leaf_model.depth == 0
    assert collect_scores(leaf_model, rows) == mllib_scores(leaf_model, rows)


def test_nulls_as_zero_matches_zero_filled_input(model, rows):
    filled_df = rows.selectExpr(
        "msno", *(f"coalesce(`{name}`, 0) AS `{name}`" for name in FEATURES)
    )
    assert collect_scores(model, rows, nulls_as_zero=True) == mllib_scores(
        model, filled_df
    )
    assert collect_scores(model, rows, nulls_as_zero=True) != collect_scores(
        model, rows
    )


def test_only_rows_matching_predicate_are_scored(model, rows):
    all_scores = collect_scores(model, rows)
    expected = {
        msno: score if int(msno) % 11 > 6 else None
        for msno, score in all_scores.items()
    }
    assert collect_scores(model, rows, wanted="whole > 6") == expected
    assert collect_scores(model, rows, wanted="a > 9") == dict.fromkeys(all_scores)


def test_column_unused_by_splits_is_pruned(model, rows):
    assert "constant" not in plan_of(model.score(rows).select("score"))


def test_scores_all_cohorts_with_and_without_zero_fill_in_one_pass(model, rows):
    models = CohortModels(model, BoostedModel(("a",), 0.25))
    modelling_df = rows.selectExpr("*", "'train' AS population", "false AS held_out")
    plan = plan_of(scoring._score_with_and_without_zero_fill(models, modelling_df))
    assert (plan.count(") Range"), plan.count(") ArrowEvalPython")) == (1, 1)


def test_only_training_rows_of_matrix_are_materialized(
    spark, awkward_data, monkeypatch
):
    materialized_populations = []

    def record_and_stop(matrix, seed):
        materialized_populations.extend(
            modelling_table(matrix, seed).select("population").distinct().collect()
        )
        raise Stopped

    monkeypatch.setattr(scoring, "modelling_table", record_and_stop)
    with pytest.raises(Stopped):
        scoring.missing_aware_scoring(spark, awkward_data)
    assert materialized_populations == [("train",)]
