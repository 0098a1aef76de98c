import random

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm.decontamination import (
    MAX_BLOCK_BYTES,
    BenchmarkNgramIndex,
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from lapsewatch.llm.words import Words
from lapsewatch.scratch import create_small_df
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    plain_words,
    random_text,
    rows_equal,
    with_colliding_columns,
    with_edge_case_rows,
)
from tests.support import plan_of

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(doc_id, text, items) -> tuple:
    words = plain_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(len(item), 10)
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hits.update(range(i, i + size))
                matched_ids.add(item_id)
    starts = sorted(hits - {n + 1 for n in hits})
    ends = sorted({n + 1 for n in hits} - hits)
    spans = list(zip(starts, ends, strict=True))
    return doc_id, len(words), len(hits), spans, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_block_bytes", [MAX_BLOCK_BYTES, 900])
def test_mark_contamination_matches_reference_with_one_or_multiple_broadcasts(
    spark, max_block_bytes
):
    rng = random.Random(0)
    source = random_text(rng, 130).split()
    # Adjacent items overlap so that an n-gram can belong to several items in different blocks.
    items = [(n, " ".join(source[9 * n : 9 * n + 24])) for n in range(12)]
    items += [
        (20, "Two, WORDS"),
        (21, "?!"),
        (22, None),
        (None, "again again"),
        (3, "é"),
        items[0],
    ]

    def make_text_with_excerpt() -> str:
        start = rng.randrange(120)
        excerpt = rng.choice([" ", ", ", "\n-"]).join(
            source[start : start + rng.randrange(40)]
        )
        return f"{random_text(rng, rng.randrange(3))} {excerpt.upper()}. {random_text(rng, 2)}"

    halves = [" ".join(source[:5]), " ".join(source[5:10])]
    texts = [
        *(make_text_with_excerpt() for _ in range(80)),
        *halves,
        "two words: É é two",
        "words",
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    benchmark_df = create_small_df(spark, items, ITEMS_SCHEMA)
    result = mark_contamination(
        docs_df, benchmark_df, max_block_bytes=max_block_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, list(map(tuple, r.spans)), r.item_ids)
        for r in result
    ]
    assert rows_equal(actual, [reference_contamination(*row, items) for row in rows])
    assert_colliding_columns_preserved(result)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.ones(len(words), np.uint64))
    index = BenchmarkNgramIndex(
        pa.table({"item_id": ["1"], "text": ["red green"]}), window=10
    )
    _, spans, _ = index.scan(pa.array(["blue red green red"]))
    assert spans.to_pylist() == [[{"start": 1, "end": 3}]]


def test_removes_contaminated_spans_or_documents_without_shuffle(spark):
    rows = [(1, "Keep; the Secret-answer! Keep too."), (2, " the secret "), (3, None)]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = create_small_df(spark, [(1, "the secret answer")], ITEMS_SCHEMA)
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert rows_equal(cleaned_df.collect(), [(1, "Keep; Keep too."), *rows[1:]])
    assert rows_equal(filtered_df.collect(), rows[1:])
    assert "Exchange" not in plan_of(cleaned_df) + plan_of(filtered_df)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    empty_df = create_small_df(spark, [], ITEMS_SCHEMA)
    one_item_df = create_small_df(spark, [(1, "a")], ITEMS_SCHEMA)
    (row,) = mark_contamination(
        make_documents_df(spark, [(1, "a b")]), empty_df
    ).collect()
    assert (row.n_words, row.n_hit, row.spans, row.item_ids) == (2, 0, [], [])
    assert drop_contaminated(make_documents_df(spark, []), one_item_df).count() == 0
