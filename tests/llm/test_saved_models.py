"""Model persistence tests. The insults are synthetic test data."""

import random

import pytest
from pyspark.errors import AnalysisException

from lapsewatch.llm import saved_models
from lapsewatch.llm.language_model import fit_language_model
from lapsewatch.llm.toxicity import fit_toxicity
from lapsewatch.scratch import create_small_df
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    rows_equal,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"

RNG = random.Random(0)
TOXIC_IDS = range(0, 200, 4)
ROWS = with_edge_case_rows(
    [(n, random_text(RNG, 40) + " you grumpf" * (n in TOXIC_IDS)) for n in range(200)]
)


def fit_toxicity_model(spark, labelled: int):
    labels_df = create_small_df(
        spark, [(n, int(n in TOXIC_IDS)) for n in range(labelled)], LABELS_SCHEMA
    )
    return fit_toxicity(make_documents_df(spark, ROWS), labels_df, trees=3)


@pytest.mark.parametrize("labelled", [0, 200])
def test_toxicity_model_round_trip_preserves_scores(spark, folder, labelled):
    model = fit_toxicity_model(spark, labelled)
    docs_df = make_documents_df(spark, ROWS)
    saved_models.save_toxicity_model(spark, model, folder)
    loaded = saved_models.load_toxicity_model(spark, folder)
    assert (
        (loaded.calibration is not None)
        == (len(loaded.lexicon.terms) > 0)
        == (labelled > 0)
    )
    assert rows_equal(loaded.score(docs_df).collect(), model.score(docs_df).collect())


@pytest.mark.parametrize("trained", [0, 100])
def test_language_model_round_trip_preserves_scores(spark, folder, trained):
    docs_df = make_documents_df(spark, ROWS)
    model = fit_language_model(
        make_documents_df(spark, ROWS[:trained]), 3, passes=1, broadcast_words=20
    )
    saved_models.save_language_model(spark, model, folder)
    loaded = saved_models.load_language_model(spark, folder)
    assert loaded.rare_words.isEmpty() == (trained == 0)
    assert_same_rows(loaded.score(docs_df).collect(), model.score(docs_df).collect())


def test_rejects_overwriting_and_loading_missing_or_incompatible_models(
    spark, folder, monkeypatch
):
    with pytest.raises(ValueError, match="no finished toxicity model"):
        saved_models.load_toxicity_model(spark, folder)
    model = fit_toxicity_model(spark, labelled=0)
    saved_models.save_toxicity_model(spark, model, folder)
    with pytest.raises(AnalysisException, match="already exists"):
        saved_models.save_toxicity_model(spark, model, folder)
    with pytest.raises(ValueError, match="no finished language model"):
        saved_models.load_language_model(spark, folder)
    monkeypatch.setattr(saved_models, "FEATURES", ("words",))
    with pytest.raises(ValueError, match="other features"):
        saved_models.load_toxicity_model(spark, folder)
