"""Corpus pipeline tests. The corpus, its insults and the benchmark are synthetic test data."""

import random

import pytest

import corpus_pipeline
from lapsewatch.llm.corpus import read_table
from lapsewatch.scratch import scratch_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    random_text,
    with_colliding_columns,
    write_corpus,
)

RNG = random.Random(0)
CLEAN_DOCS = {n: random_text(RNG, 100) for n in range(150)}
TOXIC_DOCS = {
    n: f"{random_text(RNG, 50)} you idiot {random_text(RNG, 47)} moron"
    for n in range(200, 250)
}
OWN = random_text(RNG, 90)
ITEM = random_text(RNG, 20)
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: f"{CLEAN_DOCS[2]} more", 401: ""}
OVERLAPPING_DOCS = {
    310: f"{OWN}\n{CLEAN_DOCS[3]}",
    311: " ".join(CLEAN_DOCS[4].split()[:30]),
}
OTHER_DOCS = {
    320: f"{random_text(RNG, 80)} {ITEM}",
    400: None,
    None: random_text(RNG, 100),
}
ALL_DOCS = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS | OTHER_DOCS


@pytest.fixture
def data(tmp_path) -> str:
    rows = [
        (doc_id, text, None, "made up", len(text or ""))
        for doc_id, text in ALL_DOCS.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    return write_corpus(
        tmp_path, documents=rows + rows[:1], labels=labels, benchmark=[(1, ITEM)]
    )


def test_each_stage_removes_only_its_target_content(spark, data):
    docs_df = with_colliding_columns(read_table(spark, data, "documents"))
    input_dtypes, expected = docs_df.dtypes, dict(ALL_DOCS)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        cleaning_stages, (TOXIC_DOCS, DUPLICATE_DOCS, [311], [320]), strict=True
    ):
        docs_df = scratch_table(stage(spark, docs_df, data))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "substring_dedup":
            expected[310] = f"{OWN}\n"
        rows = docs_df.collect()
        assert (
            docs_df.dtypes == input_dtypes
            and {row.doc_id: row.text for row in rows} == expected
        )
        assert len(rows) == len(expected) + (name == "toxicity")
        assert all(row.n_chars == len(row.text or "") for row in rows)
        assert_colliding_columns_preserved(rows)
    assert {row.doc_id for row in packing_stage(spark, docs_df, data).collect()} == set(
        expected
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.collect() == [] and result_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
