"""Tests for ingesting file deliveries. All lines, including the malformed ones, are synthetic."""

from datetime import date

import pytest

from lapsewatch.plans.features.blocks import assign_cohorts
from lapsewatch.plans.ingest import deliveries as jobs
from lapsewatch.plans.sql import load_sql
from lapsewatch.sources import deliveries, saved
from lapsewatch.sources.deliveries import (
    LoadedFeed,
    get_accepted_rows,
    validate_lines,
    read_delivery,
)
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.schemas import TRANSACTION
from tests.made_up import table, write_tables
from tests.support import Stopped, assert_matches_sql, assert_same_rows, settings, stop


def make_feed_lines(feed: str, **files: list[str]) -> list[tuple]:
    lines = [
        (feed, name, text) for name, file_lines in files.items() for text in file_lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def test_each_line_gets_first_matching_validation_status(spark):
    status_by_line = {
        ",is_churn,msno\r": "header",
        "0, 1.0 ,a\r": "accepted",
        " \t": "blank",
        "0,1": "wrong_width",
        "0,1,a,": "wrong_width",
        "0,x, ": "missing_key",
        "0,2,a": "bad_value",
        "0,,a": "bad_value",
        ",is_churn,msno": "bad_value",
    }
    lines_df = table(
        spark, "csv_lines", make_feed_lines("population", first=list(status_by_line))
    )
    validated_df = validate_lines(lines_df, deliveries.POPULATION_FEED)
    assert {
        row.line_text: row.finding for row in validated_df.collect()
    } == status_by_line


def test_fields_are_cast_and_missing_columns_are_null(spark):
    raw_lines = [
        "seconds_played,log_date,msno,log_date",
        "-1.25,20170228.0,a,junk",
        ",,b,",
        "1e3,,c,",
    ]
    accepted_df = get_accepted_rows(
        table(spark, "csv_lines", make_feed_lines("activity", logs=raw_lines)),
        deliveries.ACTIVITY_FEED,
    )
    expected = [(1, "a", date(2017, 2, 28), *[None] * 4, -1.25), (2, "b", *[None] * 6)]
    assert_same_rows(accepted_df.collect(), expected)


def test_files_are_loaded_exactly_once(spark, folder, monkeypatch):
    old_lines = ["msno,is_churn", "a,1", "a,1", "b,7"]
    new_lines = ["is_churn,msno", "0,c"]
    feed_table = LoadedFeed(spark, folder, deliveries.POPULATION_FEED)
    feed_table.load(
        table(spark, "csv_lines", make_feed_lines("population", old=old_lines))
    )
    all_lines_df = table(
        spark, "csv_lines", make_feed_lines("population", old=old_lines, new=new_lines)
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(saved, "write_note", stop)
        feed_table.load(all_lines_df)
    feed_table.load(all_lines_df)
    feed_table.load(all_lines_df)
    assert_same_rows(
        feed_table.accepted().collect(), [("old", "a", 1)] * 2 + [("new", "c", 0)]
    )
    assert feed_table.rejected().collect() == [("old", 3, "bad_value", "b,7")]


def test_line_ids_are_sequential_across_file_splits(spark, tmp_path):
    raw_lines = ["msno,is_churn"] + [f"user{i},0" for i in range(400)]
    (tmp_path / "population").mkdir()
    (tmp_path / "population" / "a.csv").write_text("\n".join(raw_lines))
    (tmp_path / "population" / "b.csv").write_text("is_churn,msno\r\n\r\n1,last\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_delivery(spark, str(tmp_path)).sort("line_id").collect()
        loaded_df = jobs.load_population_files(
            spark, "unused", delivery_dir=str(tmp_path)
        )
    assert [line.line_text for line in lines] == [
        *raw_lines,
        "is_churn,msno",
        "",
        "1,last",
    ]
    assert [line.line_id for line in lines] == list(range(1, 405))
    assert loaded_df.count() == 401


@pytest.mark.parametrize("job", [jobs.upsert_member_files, jobs.merge_payment_files])
def test_applying_delivery_is_idempotent(spark, folder, awkward_data, job):
    job(spark, awkward_data, folder)
    assert_matches_sql(
        job(spark, awkward_data, folder), load_sql(job.__name__), awkward_data
    )


def test_new_transactions_continue_stored_sequence(spark, tmp_path, monkeypatch):
    stored_rows = [(70, "a", 1, None, 9, 9, 1, 0, 20170101, None)]
    raw_lines = [
        ",".join(TRANSACTION),
        "b,,,,,,,,",
        "a,1,,9,9,1,0,20170101,",
        "a,,,,,,,,",
        "b,,,,,,,,",
    ]
    out_dir = str(tmp_path / "out")
    jobs.merge_payment_files(
        spark, write_tables(tmp_path / "before", payments=stored_rows), out_dir
    )
    data_dir = write_tables(
        tmp_path / "after", csv_lines=make_feed_lines("payments", new=raw_lines)
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(saved, "write_note", stop)
        jobs.merge_payment_files(spark, data_dir, out_dir)
    jobs.merge_payment_files(spark, data_dir, out_dir)
    merged_df = (
        SavedTable(spark, f"{out_dir}/current/payments")
        .read()
        .select("seq", "msno", "origin")
    )
    expected = [(70, "a", "stored"), (71, "b", "delivered"), (72, "a", "delivered")]
    assert_same_rows(merged_df.collect(), expected)


def test_downstream_features_include_applied_deliveries(spark, tmp_path):
    payments = make_feed_lines("payments", new=["msno,transaction_date", "a,20170105"])
    profiles = [(10, "members", "new", "msno"), (11, "members", "new", "b")]
    population = [(key, 0) for key in "abc"]
    data_dir = write_tables(
        tmp_path / "data", train_population=population, csv_lines=payments + profiles
    )
    out_dir = str(tmp_path / "out")
    jobs.merge_payment_files(spark, data_dir, out_dir)
    jobs.upsert_member_files(spark, data_dir, out_dir)
    cohorts = assign_cohorts(spark, data_dir, out_dir).sort("msno").collect()
    assert [row.cohort for row in cohorts] == ["history", "profile_only", "unknown"]
