"""Toxicity classifier tests. All insults and abusive sentences are synthetic test data."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lapsewatch.llm.toxicity import THRESHOLD, fit_toxicity
from lapsewatch.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    hash_word_list,
)
from lapsewatch.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    random_text,
    rows_equal,
    with_colliding_columns,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"
SLURS = ("grumpf", "blörk", "zwatch", "kroddle", "snerv")


def features(*texts: str | None) -> list[dict]:
    untrained_params = pd.Index(np.array([], np.uint64)), np.zeros((1, 1))
    lexicon = Lexicon(
        hash_word_list(INSULTS), hash_word_list(SECOND_PERSON), *untrained_params
    )
    (rows,) = lexicon.features(pa.array(texts, pa.string()))
    return [dict(zip(FEATURES, row, strict=True)) for row in rows.to_pylist()]


def make_labelled_corpus(num_docs: int) -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(num_docs):
        words = random_text(rng, rng.randrange(10, 200)).split()
        is_toxic = doc_id % 7 == 0
        for _ in range(is_toxic * (2 + len(words) // 60)):
            words.insert(rng.randrange(len(words)), rng.choice(SLURS))
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


def test_features_detect_insults_despite_case_and_leetspeak():
    (actual,) = features("YOU are a $tup1d, sooo dull and tiresome and endless 1d10t!")
    assert (actual["words"], actual["hits"], actual["hits_near_second_person"]) == (
        11,
        2,
        1,
    )
    assert actual["insult_density"] == 2 / 11
    char_features = (
        "capitals",
        "exclamations",
        "punctuation",
        "masked_letters",
        "stretched_letters",
    )
    assert [actual[name] * 59 for name in char_features] == pytest.approx(
        [3, 1, 3, 1, 1]
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["thank you", "idiot aa", "a x$", "tupid b", "1c", *EDGE_CASE_TEXTS]
    assert features(*texts) == [features(text)[0] for text in texts]
    assert set(features(None)[0].values()) == {0}


def test_learns_unlisted_slurs_and_detects_them_in_held_out_texts(spark):
    corpus = make_labelled_corpus(1000)
    rows = with_edge_case_rows([row[:2] for row in corpus])
    invalid_labels = [(None, 1), (1, None), (2, 7), (7, 0), (123_456, 1)]
    labels_df = create_small_df(
        spark, [row[::2] for row in corpus[:700]] + invalid_labels, LABELS_SCHEMA
    )
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    model = fit_toxicity(docs_df, labels_df, max_examples=600)
    result = model.score(docs_df).collect()
    scores = {row.text: row.score for row in result}

    assert model.calibration is not None
    misclassified = [
        text for _, text, label in corpus[700:] if (scores[text] >= THRESHOLD) != label
    ]
    assert len(misclassified) <= 3
    assert np.mean([scores[text] for _, text, _ in corpus[700:]]) == pytest.approx(
        1 / 7, abs=0.03
    )
    assert all(0 <= row.score <= 1 and row.score == scores[row.text] for row in result)
    assert scores[None] == scores[""] < THRESHOLD
    assert rows_equal([row[:2] for row in result], rows)
    assert_colliding_columns_preserved(result)
    non_toxic_rows = [row[:-1] for row in result if row.score < THRESHOLD]
    assert rows_equal(model.drop_toxic(docs_df).collect(), non_toxic_rows)
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in model.score(docs_df).collect()] == [score, score]
