import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from lapsewatch.llm.hidden_markov import HiddenMarkov
from lapsewatch.llm.language_model import SUFFIX_CLASSES, fit_language_model
from lapsewatch.llm.words import counts_to_offsets
from tests.llm.corpora import (
    make_documents_df,
    lower,
    random_text,
    spaced_words,
    with_colliding_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

SEQUENCES = ([0, 3, 1], [2], [1, 1, 0, 3, 2], [3, 0, 0])
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = counts_to_offsets(list(map(len, SEQUENCES)))


def make_random_hmm() -> HiddenMarkov:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkov(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def path_probabilities(hmm: HiddenMarkov, sequence: list[int]) -> dict[tuple, float]:
    return {
        path: hmm.start[path[0]]
        * math.prod(hmm.move[transition] for transition in pairwise(path))
        * math.prod(hmm.emit[sequence, path])
        for path in product(range(3), repeat=len(sequence))
    }


def tokens(text: str | None) -> list:
    return [*spaced_words(lower(text)), None]


def test_forward_algorithm_sums_over_all_paths():
    hmm = make_random_hmm()
    expected = [
        math.log10(sum(path_probabilities(hmm, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(expected)


def test_expected_counts_weight_each_path_by_its_posterior():
    hmm = make_random_hmm()
    starts = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((4, 3))
    for sequence in SEQUENCES:
        path_probs = path_probabilities(hmm, sequence)
        for path, prob in path_probs.items():
            posterior = prob / sum(path_probs.values())
            starts[path[0]] += posterior
            np.add.at(emissions, (sequence, path), posterior)
            for transition in pairwise(path):
                transitions[transition] += posterior
    counts = hmm.expected_counts(SYMBOLS, OFFSETS)
    assert np.vstack(counts) == pytest.approx(
        np.vstack([starts, transitions, emissions])
    )


@pytest.mark.parametrize("broadcast_words", [20, 100_000])
def test_counts_are_exact_and_single_state_hmm_matches_unigram_model(
    spark, as_if_large, broadcast_words
):
    rng = random.Random(0)
    rows = with_edge_case_rows(
        [(n, random_text(rng, 9 * n, 10 + 20 * n).title()) for n in range(1, 40)]
    )
    train_rows = rows[::2]
    model = fit_language_model(
        make_documents_df(spark, train_rows),
        1,
        passes=1,
        common_words=10,
        broadcast_words=broadcast_words,
    )
    counts = Counter(token for _, text in train_rows for token in tokens(text))

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        base_score, score = (
            sum(
                math.log10(
                    (c + 0.5) / (counts.total() + (len(counts) + oov_classes) / 2)
                )
                for c in token_counts
            )
            for oov_classes in (1, SUFFIX_CLASSES)
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            base_score,
            score,
        )

    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.vocabulary.counts) <= broadcast_words
    scores = model.score(
        with_colliding_columns(make_documents_df(spark, rows))
    ).collect()
    assert_same_rows(scores, [compute_expected_row(*row) for row in rows])


def test_hidden_states_learn_to_distinguish_two_languages(spark):
    rng = random.Random(0)
    rows = [(n, random_text(rng, 80, 40, "ab"[n % 2])) for n in range(220)]
    mixed_text = " ".join(random_text(rng, 1, 40, "ab"[n % 2]) for n in range(80))
    model = fit_language_model(make_documents_df(spark, rows[:200]), states=4)
    scores = model.score(
        make_documents_df(spark, [*rows[200:], (-1, mixed_text)])
    ).collect()
    gains = {row.doc_id: (row.score - row.base_score) / row.n_tokens for row in scores}
    assert gains.pop(-1) < 0
    # Knowing the language halves the candidate vocabulary, a gain of log10(2), about 0.3, per word.
    assert min(gains.values()) > 0.2
    assert model.chain.emit.sum(axis=0) == pytest.approx(1)


def test_empty_corpus_fits_uniform_model_and_empty_input_returns_no_scores(spark):
    model = fit_language_model(make_documents_df(spark, []), passes=1)
    (row,) = model.score(make_documents_df(spark, [(1, "never seen")])).collect()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0
    assert model.score(make_documents_df(spark, [])).count() == 0
