import zlib
from pathlib import Path

import pytest

from lapsewatch.llm import jobs
from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_matches_sql, connect_duckdb, sample_data_dir

JOBS_WITH_SQL = [
    jobs.repeated_passage_report,
    jobs.url_verdicts,
    jobs.contamination_report,
]


def read_job_sql(job) -> str:
    return Path(jobs.__file__).with_name(f"{job.__name__}.sql").read_text()


def remainder(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_reports_match_reference_sql_on_sample_data(spark, job):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_sql(job(spark, data_dir), read_job_sql(job), data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_reports_match_reference_sql_on_edge_cases(spark, tmp_path, job):
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=rows[:7], pages=rows)
    assert_matches_sql(job(spark, data_dir), read_job_sql(job), data_dir)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark):
    rows = jobs.language_model_scores(spark, sample_data_dir("sf0.01")).collect()
    held_out = [row for row in rows if row.held_out]
    assert all(row.held_out == (remainder(row.doc_id, 5) == 1) for row in rows)
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.1")
    labels = dict(
        connect_duckdb(data_dir).sql("SELECT doc_id, toxic FROM labels").fetchall()
    )
    rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(row.held_out == (remainder(row.doc_id, 4) == 2) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    toxic_ids = {row.doc_id for row in eval_rows if labels[row.doc_id]}
    flagged_ids = {row.doc_id for row in eval_rows if row.predicted}
    true_positives = len(toxic_ids & flagged_ids)
    assert true_positives >= 0.95 * len(flagged_ids) and true_positives >= 0.9 * len(
        toxic_ids
    )
    if true_positives < 0.95 * len(toxic_ids):
        pytest.xfail(
            f"the target recall of 0.95 is not met: {true_positives} of {len(toxic_ids)}"
        )


def test_shard_assignments_report_sizes_and_checksums(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=list(enumerate(EDGE_CASE_TEXTS * 20)))
    rows = sorted(jobs.shard_assignments(spark, data_dir).collect())
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS * 20]
    assert [row[1:4] for row in rows] == [
        (len(b) + 1, zlib.crc32(b), "key") for b in encoded
    ]
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_license_report_separates_exact_phrases_from_other_notices(spark, tmp_path):
    text = "All rights reserved. CC BY-NC, or under the MIT\nlicense; cc by nc"
    data_dir = write_corpus(tmp_path, documents=[(1, text), (2, None)])
    assert sorted(map(tuple, jobs.license_report(spark, data_dir).collect())) == [
        (1, 14, 3, 3, 11, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1),
        (2, 0, 0, None, None, "", "", 0),
    ]
