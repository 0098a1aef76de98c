import random

import pytest

from lapsewatch.llm.difference_cover import DifferenceCover
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    random_text,
    rows_equal,
    spaced_words,
    with_colliding_columns,
    with_edge_case_rows,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text):
        words = spaced_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_id_by_ngram |= dict.fromkeys(get_ngrams(text), doc_id)
    result = []
    for doc_id, text in rows:
        doc_ngrams = [] if doc_id is None else get_ngrams(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(doc_ngrams)
            if min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        words = spaced_words(text)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
            )
        )
    return result


def to_comparable_rows(result: list) -> list[tuple]:
    return [
        (
            *(row.doc_id, spaced_words(row.text), row.n_words, row.n_removed),
            [pos for start, end in row.removed_spans for pos in range(start, end)],
        )
        for row in result
    ]


@pytest.mark.parametrize("window", [1, 2, 5, 13, 50])
def test_any_two_positions_have_a_common_shift_into_difference_cover(window):
    period, residues = DifferenceCover.for_window(window)
    for left in range(period):
        for right in range(period):
            shifted_pairs = (
                {(left + shift) % period, (right + shift) % period}
                for shift in range(period)
            )
            assert any(pair <= set(residues) for pair in shifted_pairs)


def test_difference_cover_for_window_13_has_three_residues_mod_7():
    assert DifferenceCover.for_window(13) == (7, (0, 1, 3))


@pytest.mark.parametrize("window", [13, 4])
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(spark, window):
    rng = random.Random(window)
    texts = []
    # Passages just below, at and above the window size, at every pair of offsets within the period.
    for offset in range(49):
        for size in (window - 1, window, window + 1):
            passage = random_text(rng, size)
            for prefix_length in divmod(offset, 7):
                texts.append(
                    f"{random_text(rng, prefix_length)}\n{passage}  {random_text(rng, offset % 3)}"
                )
    # A tiny vocabulary produces many anchor matches, only some of which extend to a full window.
    texts += [
        random_text(rng, 60, vocabulary=2 if window == 13 else 9) for _ in range(60)
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(
        list(enumerate([random_text(rng, 40), random_text(rng, 40), *texts]))
    )
    rows.append((950_000, "again " * 40))
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    result = remove_repeated_passages(docs_df, window, group_bytes=10_000).collect()
    assert rows_equal(
        to_comparable_rows(result), reference_substring_dedup(rows, window)
    )
    assert {row[:2] for row in result if not row.n_removed} <= set(rows)
    assert_colliding_columns_preserved(result)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " One\n\na  b\tc two,\nthree "), (3, "A b c")]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window=3)
    texts = dict(result_df.select("doc_id", "text").collect())
    assert texts == dict(rows) | {2: " One\n\ntwo,\nthree "}


def test_preserves_row_count_when_duplicate_rows_exceed_group_size(spark):
    text = random_text(random.Random(0), 20)
    rows = [(1, text), *[(2, f"{text} more")] * 2500, *[(None, text)] * 3]
    result = remove_repeated_passages(
        make_documents_df(spark, rows), group_bytes=50_000
    ).collect()
    assert rows_equal(to_comparable_rows(result), reference_substring_dedup(rows, 13))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_is_unchanged(spark, rows):
    result = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert rows_equal(result, [(*row, 0, 0, []) for row in rows])
