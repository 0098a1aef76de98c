"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import date

import pytest

from lapsewatch.features.activity import MONTHS, WEEKS, activity_features
from lapsewatch.features.payments import payment_features
from lapsewatch.models.boosting import BoostedModel
from lapsewatch.models.cohort_models import CohortModels
from lapsewatch.plans import streams
from lapsewatch.plans.sql import inline_dependencies
from lapsewatch.scratch import create_small_df
from lapsewatch.snapshots import DEFAULT_CYCLE, Roster, Snapshot
from lapsewatch.sources import saved
from lapsewatch.sources.tables import ParquetTables
from lapsewatch.streaming.activity import PopulationExtract
from lapsewatch.streaming.follower import read_file_stream
from lapsewatch.streaming.payments import RecentChangeTracker
from lapsewatch.streaming.scoring import StreamingScorer, cluster_by_key_bucket
from tests.made_up import read_tables, table
from tests.support import Stopped, assert_matches_sql, assert_same_rows, plan_of

UNBOUNDED_SNAPSHOT = Snapshot("everyone", date.max, labelled=False)


@pytest.fixture
def replay(spark, folder, awkward_data, monkeypatch):
    """Stream a table in three shuffled batches. The second fails after commit and is replayed."""
    write_note = saved.write_note

    def commit_then_fail(*args):
        write_note(*args)
        raise Stopped

    def run_batches(table_name, job):
        rows = read_tables(awkward_data)[table_name]
        random.Random(1).shuffle(rows)
        paths = {"inbox": f"{folder}/inbox", "out_dir": f"{folder}/out"}
        for batch_index in range(3):
            table(spark, table_name, rows[batch_index::3]).write.parquet(
                paths["inbox"], mode="append"
            )
            if batch_index != 1:
                result = job(**paths)
                continue
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="Stopped"
            ):
                patch.setattr(saved, "write_note", commit_then_fail)
                job(**paths)
        return result

    return run_batches


def compute_batch_features(spark, data_dir, features):
    payments = ParquetTables(spark, data_dir).payments
    roster = Roster.of({UNBOUNDED_SNAPSHOT: payments.select("msno").distinct()})
    features_df = payment_features(roster, payments, [*features, "payment_rows"])
    return features_df.filter("payment_rows > 0").select("msno", *features).collect()


def test_payment_counters(spark, awkward_data, replay):
    result = replay(
        "payments", lambda **paths: streams.stream_payment_counters(spark, **paths)
    )
    features = result.columns[1:5]
    assert_same_rows(
        result.select("msno", *features).collect(),
        compute_batch_features(spark, awkward_data, features),
    )


def test_recent_changes(spark, awkward_data, replay):
    result = replay(
        "payments", lambda **paths: streams.stream_recent_changes(spark, **paths)
    )
    features = result.columns[3:]
    assert_same_rows(
        result.select("msno", *features).collect(),
        compute_batch_features(spark, awkward_data, features),
    )


def test_activity_windows(spark, awkward_data, replay):
    result = replay(
        "activity_logs", lambda **paths: streams.stream_activity_windows(spark, **paths)
    )
    logs = ParquetTables(spark, awkward_data).activity_logs
    roster = Roster.of({DEFAULT_CYCLE.score: logs.select("msno").distinct()})
    statistics = result.columns[3:]
    expected = [
        (row.msno, period.name, *(row[f"{period.name}_{name}"] for name in statistics))
        for row in activity_features(roster, logs, WEEKS + MONTHS).collect()
        for period in WEEKS + MONTHS
        if row[f"{period.name}_{statistics[0]}"] is not None
    ]
    assert_same_rows(result.drop("log_rows").collect(), expected)


def test_population_extract(spark, awkward_data, replay, as_if_large):
    result = replay(
        "activity_logs",
        lambda **paths: streams.stream_population_extract(spark, awkward_data, **paths),
    )
    expected_sql = """-- uses: roster, complete_logs
        SELECT DISTINCT * FROM complete_logs WHERE msno IN (SELECT msno FROM roster)"""
    assert_matches_sql(result, inline_dependencies(expected_sql), awkward_data)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_payment_counters,
        streams.stream_recent_changes,
        streams.stream_activity_windows,
    ],
)
def test_empty_input_dir_produces_empty_table(spark, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    assert job(spark, f"{tmp_path}/inbox", f"{tmp_path}/out").collect() == []


def test_running_stream_updates_table_after_each_micro_batch(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    tracker = RecentChangeTracker(spark, f"{tmp_path}/out")
    query = tracker.start(
        read_file_stream(spark, f"{tmp_path}/inbox", "payments"), every="0 seconds"
    )
    states = []
    try:
        # The second row arrives late; the fourth is too old to be among the latest three.
        for seq, (day, method) in enumerate(
            [(9, 41), (8, 41), (10, 41), (1, 38), (9, 38)]
        ):
            row = (seq, "a", method, 30, 99, 99, 1, 0, 20170100 + day, None)
            table(spark, "payments", [row]).write.parquet(
                f"{tmp_path}/inbox", mode="append"
            )
            query.processAllAvailable()
            (state,) = tracker.read().collect()
            states.append(
                (state.latest_seq, state.last_payment_method_id_123_exist_change)
            )
    finally:
        query.stop()
    assert states == [(0, 0), (0, 0), (2, 0), (2, 0), (2, 1)]


def test_key_without_features_is_scored_as_unknown(spark, folder):
    models = CohortModels(BoostedModel((), 0.1), BoostedModel((), 0.3))
    matrix = create_small_df(
        spark, [("a", "history"), ("b", "profile_only")], "msno string, cohort string"
    )
    scorer = StreamingScorer(spark, folder, models, cluster_by_key_bucket(matrix))
    for keys in (["a"], ["b", "new"], []):
        batch_df = table(spark, "score_population", [(key, None) for key in keys])
        batch_df.write.parquet(f"{folder}/inbox", mode="append")
        result = scorer.run(
            read_file_stream(spark, f"{folder}/inbox", "score_population")
        )
    expected = [
        ("a", "history", 0.1),
        ("b", "profile_only", 0.3),
        ("new", "unknown", 0.5),
    ]
    assert_same_rows(result.collect(), expected)


def test_small_batch_filters_state_with_semi_join_before_shuffle(
    spark, folder, monkeypatch
):
    tracker = RecentChangeTracker(spark, folder)
    plans = []
    rows = [
        (seq, f"user{seq}", 41, 30, 99, 99, 1, 0, 20170101, None) for seq in range(500)
    ]
    tracker.take_in(tracker.changes(table(spark, "payments", rows)))
    monkeypatch.setattr(
        tracker.table, "upsert", lambda updates_df: plans.append(plan_of(updates_df))
    )
    tracker.take_in(tracker.changes(table(spark, "payments", rows[:2])))
    plan_above_scan = plans[0].partition("Scan parquet")[0]
    assert "BroadcastHashJoin LeftSemi" in plan_above_scan.rpartition("Exchange")[2]


def test_extract_compacts_appends_without_losing_or_duplicating_rows(spark, folder):
    subscribers = create_small_df(spark, [("a",)], "msno string")
    extract = PopulationExtract(spark, folder, subscribers, fan_in=2)
    version_counts = []
    for month in range(1, 7):
        rows = [
            ("a", 20160001 + 100 * log_month, 1, 2, 3, 4, 5.0)
            for log_month in (1, month)
        ]
        extract.take_in(extract.changes(table(spark, "activity_logs", rows)))
        version_counts.append(len(extract.table.live_versions()))
    assert version_counts == [1, 1, 2, 1, 2, 2]
    assert sorted(row.log_date.month for row in extract.read().collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
