"""Tests for jobs whose inputs are non-standard or change between runs. All rows are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from lapsewatch.features.activity import WEEKS, metric_statistics
from lapsewatch.features.blocks import COHORTS
from lapsewatch.features.store import FeatureStore
from lapsewatch.plans.features import backfills, blocks, families
from lapsewatch.plans.ingest import deliveries, extracts
from lapsewatch.plans.modelling.labels import derive_churn_labels
from lapsewatch.plans.profiling import histories
from lapsewatch.scratch import create_small_df
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.schemas import ACTIVITY, TRANSACTION
from lapsewatch.sources.tables import ParquetTables
from lapsewatch.streaming.follower import read_file_stream
from tests.made_up import write_tables
from tests.support import get_file_mtimes, plan_of

LINES = [
    ("payments", ",".join(TRANSACTION)),
    ("payments", "a,41,30,99,99,1,1,20170120,20170220"),
    ("activity", ",".join(ACTIVITY)),
    ("activity", "a,20170227,1,1,1,1,900.5"),
    *(("population", line) for line in ("msno,is_churn", "new,1", "new,1", "a,0")),
]
TABLES = {
    "train_population": [("a", 0), ("b", 1)],
    "score_population": [("a", 0)],
    "payments": [
        (1, "a", 41, 30, 99, 99, 1, 0, 20170105, 20170205),
        (2, "a", 41, 30, 99, 99, 1, 0, 20170210, 20170310),
        (3, "b", 41, 30, 99, 99, 1, 2, 20170102, 20170202),
    ],
    "activity_logs": [("a", 20170226, 1, 2, 3, 4, 5.0)],
    "csv_lines": [
        (line_id, feed, "1.csv", text) for line_id, (feed, text) in enumerate(LINES)
    ],
}


@pytest.fixture
def data(tmp_path) -> str:
    return write_tables(tmp_path / "data", **TABLES)


@pytest.fixture
def out(tmp_path) -> str:
    return f"{tmp_path}/out"


def rename_columns(path: str, column_mapping: dict[str, str]) -> None:
    pq.write_table(pq.read_table(path).rename_columns(column_mapping), path)


def test_ingested_rows_propagate_to_downstream_jobs(spark, data, out):
    def get_max(job, column: str):
        return job(spark, data, out).agg({column: "max"}).first()[0]

    deliveries.merge_payment_files(spark, data, out)
    deliveries.load_activity_files(spark, data, out)
    deliveries.load_population_files(spark, data, out, population="train")
    for job in (
        blocks.transaction_profile,
        backfills.monthly_snapshot_backfill,
        backfills.advance_payment_snapshot,
    ):
        assert get_max(job, "trans_all_time") == 3
    for job in (
        extracts.extract_population_payments,
        histories.export_histories,
        histories.export_cancel_histories,
        histories.split_by_last_payment,
    ):
        assert get_max(job, "seq") == 4
    for job, column in (
        (blocks.activity_weekly, "last_1_week_max_seconds_played"),
        (backfills.weekly_activity_backfill, "max_seconds"),
        (extracts.extract_population_activity, "seconds_played"),
        (extracts.clean_activity_logs, "seconds_played"),
    ):
        assert get_max(job, column) == 900.5
    train_df = blocks.transaction_profile(spark, data, out).filter(
        DEFAULT_CYCLE.train.lists_row
    )
    assert sorted(row.msno for row in train_df.collect()) == ["a", "new"]


def test_metrics_are_inferred_from_log_schema(spark, data, out):
    rename_columns(f"{data}/activity_logs.parquet", {"plays_full": "laps run (99.5%)"})
    row = (
        blocks.feature_matrix(spark, data, out)
        .filter(DEFAULT_CYCLE.score.lists_row)
        .first()
    )
    assert (
        row["last_1_week_max_laps run (99.5%)"],
        row.last_1_month_mean_seconds_played,
    ) == (3, 5)
    stream_df = read_file_stream(
        spark, f"{data}/activity_logs.parquet", "activity_logs"
    )
    assert "laps run (99.5%)" in stream_df.columns


def test_rejects_table_missing_required_column(spark, data):
    rename_columns(f"{data}/payments.parquet", {"is_cancel": "cancelled"})
    with pytest.raises(ValueError, match="payments.parquet lacks .'is_cancel'"):
        blocks.transaction_profile(spark, data)


@pytest.mark.parametrize(
    ("columns", "named"),
    [
        ("day int, laps int", "msno"),
        ("msno string, laps int", "day"),
        ("msno string, day int, note string", "note"),
    ],
)
def test_invalid_log_schema_error_names_the_column(spark, data, columns, named):
    roster = ParquetTables(spark, data).roster(DEFAULT_CYCLE.score)
    with pytest.raises(ValueError, match=named):
        metric_statistics(roster, create_small_df(spark, [], columns), "day", WEEKS)


def test_joined_blocks_are_reused_until_stale_and_refreshed_by_rebuild(
    spark, data, out, tmp_path
):
    def load_matrix(data_dir: str):
        return FeatureStore.open(spark, data_dir, out).matrix(
            [DEFAULT_CYCLE.score], ["activity_weekly"]
        )

    load_matrix(data)
    mtimes_before = get_file_mtimes(out)
    assert (
        "features/activity_weekly" not in plan_of(load_matrix(data))
        and get_file_mtimes(out) == mtimes_before
    )

    updated_dir = write_tables(
        tmp_path / "grown", **TABLES | {"score_population": [("a", 0), ("b", 0)]}
    )
    for block in (COHORTS, "activity_weekly"):
        with pytest.raises(
            ValueError, match="{'score': 1}; rebuild cohorts, activity_weekly"
        ):
            load_matrix(updated_dir)
        FeatureStore.open(spark, updated_dir, out).build(
            [block], [DEFAULT_CYCLE.score], rebuild=[block]
        )
    assert load_matrix(updated_dir).filter("cohort = 'history'").count() == 2


def test_payment_snapshot_excludes_data_after_requested_cutoff(spark, data, out):
    backfills.advance_payment_snapshot(spark, data, out)
    earlier_df = backfills.advance_payment_snapshot(
        spark, data, out, Cycle.ending(DEFAULT_CYCLE.train.cutoff)
    )
    assert max(row.last_date for row in earlier_df.collect()) == date(2017, 1, 5)
    with pytest.raises(ValueError, match="no summary for 2016-12-31"):
        backfills.advance_payment_snapshot(
            spark, data, out, Cycle.ending(DEFAULT_CYCLE.prior.cutoff)
        )


def test_invalid_cancel_flag_does_not_count_as_cancellation(spark, data):
    row = families.ever_cancelled(spark, data).filter("msno = 'b'").first()
    assert (row.exist_cancel, row.has_cancelled) == (1, 0)


@pytest.mark.parametrize(
    ("options", "labels"),
    [
        ({}, {"a": 0, "b": 1}),
        ({"grace_days": 4}, {"a": 1, "b": 1}),
        ({"as_of": date(2017, 3, 3)}, {"a": 0}),
    ],
)
def test_derived_labels_are_used_as_populations(spark, tmp_path, out, options, labels):
    data_dir = write_tables(tmp_path / "unlisted", payments=TABLES["payments"])
    derive_churn_labels(spark, data_dir, out, adopt=True, **options)
    tables = FeatureStore.open(spark, data_dir, out).tables
    assert dict(tables.population(DEFAULT_CYCLE.train).collect()) == labels
    assert [row.msno for row in tables.population(DEFAULT_CYCLE.score).collect()] == [
        "a"
    ]
