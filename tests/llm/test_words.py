import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lapsewatch.llm.batches import slice_by_bytes
from lapsewatch.llm.words import ALPHANUMERIC, NON_SPACE, Words, ngram_hashes
from tests.llm.corpora import EDGE_CASE_TEXTS, lower, plain_words, spaced_words

TEXTS = st.lists(st.none() | st.text("aAb1 ,\n\té\x00", max_size=80), max_size=6)


def column(texts) -> pa.Array:
    """A slice of a longer array, as tasks get them."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


def is_one_to_one(keys, hashes) -> bool:
    pairs = set(zip(keys, hashes, strict=True))
    return len(pairs) == len(set(keys)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS)
@example([*EDGE_CASE_TEXTS, "a" * 48, "a" * 49, "a" * 48 + "b", "a", "a\x00"])
def test_words_are_those_of_the_regular_expressions_and_hash_alike_only_if_equal(texts):
    for words, split in (
        (Words(column(texts), NON_SPACE, lower=False), spaced_words),
        (Words(column(texts), ALPHANUMERIC), plain_words),
    ):
        expected = [word for text in texts for word in split(text)]
        assert words.strings(np.arange(len(words))).to_pylist() == expected
        assert words.counts.tolist() == [len(split(text)) for text in texts]
        assert is_one_to_one(expected, words.hashes().tolist())


@settings(deadline=None)
@given(TEXTS)
def test_ngrams_hash_alike_wherever_they_stand(texts):
    expected = []
    for words in (spaced_words(lower(text)) for text in texts):
        expected += [tuple(words[at : at + 3]) for at in range(max(len(words) - 2, 1))]
    assert is_one_to_one(expected, ngram_hashes(column(texts), 3)[0].tolist())


@settings(deadline=None)
@given(TEXTS, st.randoms())
def test_cutting_runs_leaves_exactly_the_other_words(texts, chance):
    words = Words(column(texts), NON_SPACE, lower=False)
    chosen = np.array([chance.random() < 0.5 for _ in range(len(words))], bool)
    marks = iter(chosen)
    expected = [
        [word for word in spaced_words(text) if not next(marks)] for text in texts
    ]
    assert (
        list(map(spaced_words, words.without(words.runs(chosen)).to_pylist()))
        == expected
    )


def test_slices_cover_all_texts_and_stay_small():
    texts = pa.array(["x" * size for size in (3, 50, 0, 4, 4, 4, 9, 1)] + [None])
    parts = [texts[part].to_pylist() for part in slice_by_bytes(texts, 10)]
    assert sum(parts, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in part[1:]) <= 10 for part in parts)
    assert slice_by_bytes(texts[:0]) == []
