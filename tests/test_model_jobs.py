"""Integration tests for the return values and output files of the modelling jobs.

These tests check pipeline wiring, so training is limited to two boosting rounds with shallow trees.
``test_model_quality`` runs the jobs with their real hyperparameters.
"""

from dataclasses import replace
from statistics import mean

import pytest

from lapsewatch.features.blocks import COHORTS, FEATURE_BLOCKS
from lapsewatch.features.store import FeatureStore
from lapsewatch.models import boosting, cohort_models
from lapsewatch.models.presets import PRESETS
from lapsewatch.plans import streams
from lapsewatch.plans.modelling import from_files, scoring
from lapsewatch.plans.modelling.predictions import explain_churn_scores
from lapsewatch.plans.sql import load_sql
from lapsewatch.snapshots import DEFAULT_CYCLE
from lapsewatch.sources.csv_files import write_csv
from lapsewatch.sources.schemas import SOURCE_TABLES
from lapsewatch.sources.tables import ParquetTables
from tests.made_up import read_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    connect_duckdb,
    sample_data_dir,
)


@pytest.fixture(scope="module", autouse=True)
def short_fits():
    original_classifier_for = boosting.classifier_for
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            boosting,
            "classifier_for",
            lambda settings, seed: original_classifier_for(
                replace(settings, rounds=2, depth=3), seed
            ),
        )
        yield


@pytest.fixture(scope="module")
def data():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def out(spark, data, tmp_path_factory):
    """Return an output directory with prebuilt feature blocks shared across tests."""
    store = FeatureStore.open(spark, data, str(tmp_path_factory.mktemp("models")))
    store.build(
        [*FEATURE_BLOCKS, COHORTS], [DEFAULT_CYCLE.prior, *DEFAULT_CYCLE.current]
    )
    return store.folder


@pytest.fixture(scope="module")
def scores(spark, data, out, short_fits):
    return scoring.train_and_score(spark, data, out)


def collect_predictions(scores_df) -> list:
    return scores_df.filter("population = 'score'").select("msno", "score").collect()


def read_written_predictions(predictions_dir: str) -> list[tuple]:
    return [
        (row["msno"], float(row["is_churn"]))
        for row in read_csv_records(f"{predictions_dir}/version=1")
    ]


def test_everyone_is_scored_by_the_model_of_their_cohort(scores, data):
    assert_matches_sql(
        scores.select("population", "msno", "cohort"), load_sql("assign_cohorts"), data
    )
    for row in scores.collect():
        assert 0 <= row.score <= 1
        assert row.cohort != "unknown" or row.score == 0.5
        assert not row.held_out or (
            row.population == "train" and row.cohort != "unknown"
        )


def test_writes_predictions_report_and_feature_importances(scores, data, out):
    assert_same_rows(
        read_written_predictions(f"{out}/default/predictions"),
        collect_predictions(scores),
    )
    report = {
        row["model"]: row
        for row in read_csv_records(f"{out}/default/score_report/version=1")
    }
    assert list(report) == ["all", "history", "profile_only", "unknown"]
    assert int(report["all"]["above_half"]) == sum(
        score > 0.5 for _, score in collect_predictions(scores)
    )

    importances = read_csv_records(f"{out}/default/feature_importance/version=1")
    feature_stats = (
        connect_duckdb(data).sql(load_sql("near_constant_features")).fetchall()
    )
    assert list(importances[0]) == ["feature", "fscore"]
    assert {row["feature"] for row in importances} <= {
        name for name, *_, is_selected in feature_stats if is_selected
    }
    assert importances == sorted(
        importances, key=lambda row: (-int(row["fscore"]), row["feature"])
    )


def test_feature_options_are_applied_to_training(spark, data, out, monkeypatch):
    feature_sets = []

    def fake_fit(train_df, validation_df, features, *_):
        feature_sets.append(set(features))
        return boosting.BoostedModel((), 0.1)

    monkeypatch.setattr(cohort_models, "fit_boosted_trees", fake_fit)
    feature_options = {"without": ("bd",), "prior_years": True, "decorrelate": True}
    scoring.train_and_score(spark, data, out, preset="alternate", **feature_options)
    profile_features, history_features = sorted(feature_sets, key=len)
    assert (
        len(profile_features) == 16 and "bd" not in profile_features | history_features
    )
    assert {"last_1_year_mean_plays_skipped", "trans_all_time"} <= history_features
    assert "trans_no_cancel_time" not in history_features


def test_saved_models_reproduce_scores_without_labels(
    spark, scores, data, out, tmp_path
):
    rescored_rows = scoring.score_with_saved_models(spark, data, out).collect()
    assert all(row.score == row.score_before_saving for row in rescored_rows)

    unlabelled_dir = write_tables(
        tmp_path, **read_tables(data) | {"train_population": []}
    )
    batch_df = scoring.score_population(spark, unlabelled_dir, out)
    assert_same_rows(
        batch_df.select("msno", "score").collect(), collect_predictions(scores)
    )

    ParquetTables(spark, data).population(DEFAULT_CYCLE.score).write.parquet(
        f"{tmp_path}/inbox"
    )
    streamed_df = streams.stream_scoring(
        spark, unlabelled_dir, f"{tmp_path}/inbox", out
    )
    assert_same_rows(streamed_df.collect(), batch_df.collect())


def test_run_from_files_resumes_from_saved_features(spark, scores, data, tmp_path):
    raw_dir = f"{tmp_path}/raw"
    out = f"{tmp_path}/out"
    for table_name in [*DEFAULT_CYCLE.tables, *SOURCE_TABLES]:
        df = ParquetTables(spark, data).read(table_name)
        if table_name == DEFAULT_CYCLE.score.table:
            df = df.selectExpr("msno", "1 AS is_churn")
        write_csv(df, f"{raw_dir}/{table_name}")
    from_files.features_from_files(spark, raw_dir, out)
    predictions_df = from_files.churn_run_from_files(
        spark, f"{tmp_path}/no-longer-there", out
    )
    assert_same_rows(predictions_df.collect(), collect_predictions(scores))


def test_bagged_score_is_mean_of_base_model_scores(spark, data, out):
    scores_df = scoring.bagged_train_and_score(spark, data, out)
    for row in scores_df.collect():
        if row.cohort == "history":
            assert row.score == (row.score_0 + row.score_1) / 2
        else:
            assert row.score_0 is None and row.score_1 is None
    assert_same_rows(
        read_written_predictions(f"{out}/bagged/predictions"),
        collect_predictions(scores_df),
    )
    assert {"bag_0", "bag_1"} <= {
        row["model"] for row in read_csv_records(f"{out}/bagged/score_report")
    }


def test_alternate_job_uses_its_own_preset_and_output_path(
    spark, data, folder, monkeypatch
):
    used_settings = set()
    original_classifier_for = boosting.classifier_for
    monkeypatch.setattr(
        boosting,
        "classifier_for",
        lambda settings, seed: used_settings.add(settings)
        or original_classifier_for(settings, seed),
    )
    scores_df = scoring.train_and_score_alternate(spark, data, folder)
    assert used_settings == set(PRESETS["alternate"])
    assert scores_df.columns == ["population", "msno", "cohort", "held_out", "score"]
    test_everyone_is_scored_by_the_model_of_their_cohort(scores_df, data)
    assert_same_rows(
        read_written_predictions(f"{folder}/alternate/predictions"),
        collect_predictions(scores_df),
    )


def test_missing_aware_scoring_counts_nulls_and_matches_zero_fill_for_complete_rows(
    spark, data, out
):
    rows = scoring.missing_aware_scoring(spark, data, out).collect()
    profiles = connect_duckdb(data).sql(load_sql("profile_features")).fetchall()
    null_counts = {msno: values[:17].count(None) for msno, *values in profiles}
    for row in rows:
        assert row.missing_inputs or row.score == row.zero_filled_score
        if row.cohort == "unknown":
            assert row[4:] == (None, None, 0, 0.5, 0.5)
        else:
            assert row.rounds_used in (1, 2) and row.depth_used in (1, 2, 3)
        assert (
            row.cohort != "profile_only" or row.missing_inputs == null_counts[row.msno]
        )
    predictions = [(row.msno, row.score) for row in rows if row.population == "score"]
    assert_same_rows(
        read_written_predictions(f"{out}/missing_aware/predictions"), predictions
    )


def test_explanations_report_top_contributing_feature_of_history_model(
    spark, scores, data, out
):
    rows = explain_churn_scores(spark, data, out).collect()
    feature_names = [
        record["feature"]
        for record in read_csv_records(f"{out}/default/explained_features")
    ]
    design_matrix = connect_duckdb(data).sql(load_sql("design_matrix")).fetchall()
    feature_values = {
        msno: features
        for population, msno, _, features in design_matrix
        if population == "score"
    }
    assert_same_rows(
        [row[:2] for row in rows],
        collect_predictions(scores.filter("cohort = 'history'")),
    )
    for row in rows:
        max_contribution = max(row.contributions)
        top_index = row.contributions.index(max_contribution)
        assert len(row.contributions) == len(feature_values[row.msno])
        assert row[4:] == (
            (feature_names[top_index], feature_values[row.msno][top_index])
            if max_contribution > 0
            else (None, None)
        )


def write_tables_with_training(data: str, output_dir, training_scenario: str) -> str:
    tables = read_tables(data)
    if training_scenario != "dirty":
        non_churners = [
            (msno, 0)
            for msno, _ in tables["train_population"]
            if training_scenario != "empty"
        ]
        tables |= {"train_population": non_churners, "prior_population": non_churners}
    return write_tables(output_dir, **tables)
