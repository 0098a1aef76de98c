"""Tests that scoring with saved models avoids redundant feature joins."""

from lapsewatch.features.store import FeatureStore
from lapsewatch.models.boosting import BoostedModel
from lapsewatch.models.cohort_models import CohortModels
from lapsewatch.plans.modelling import scoring
from lapsewatch.snapshots import DEFAULT_CYCLE


def test_training_population_is_joined_only_for_fitting(
    spark, awkward_data, monkeypatch
):
    joined_snapshots = []
    original_matrix = FeatureStore.matrix
    models = CohortModels(BoostedModel((), 0.1), BoostedModel((), 0.3))
    monkeypatch.setattr(scoring, "fit_cohort_models", lambda *_: models)
    monkeypatch.setattr(
        FeatureStore,
        "matrix",
        lambda store, snapshots: joined_snapshots.extend(snapshots)
        or original_matrix(store, snapshots),
    )
    rows = scoring.score_with_saved_models(spark, awkward_data).collect()
    assert joined_snapshots.count(DEFAULT_CYCLE.train) == 1
    assert len(rows) >= 60 and all(row.score == row.score_before_saving for row in rows)
