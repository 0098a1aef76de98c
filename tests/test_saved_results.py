"""Tests for persisting results and resuming interrupted runs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lapsewatch.features.blocks import FEATURE_BLOCKS, PAYMENT_BLOCKS
from lapsewatch.features.store import FeatureStore
from lapsewatch.features.summaries import IncrementalSummary
from lapsewatch.plans.features import backfills, blocks
from lapsewatch.plans.sql import load_sql
from lapsewatch.scratch import get_checkpoint_dir, create_small_df
from lapsewatch.snapshots import DEFAULT_CYCLE
from lapsewatch.sources import saved
from lapsewatch.sources.saved import UpsertTable, PartitionedTable, SavedTable
from lapsewatch.sources.tables import ParquetTables
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    sample_data_dir,
    stop,
)


def make_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key string, value int")


def test_read_returns_last_overwrite_and_later_appends(spark, folder):
    table = SavedTable(spark, folder, partition_by=["key"])
    table.append(make_key_value_df(spark, ("gone", 0)))
    table.replace(make_key_value_df(spark, ("a", 1)))
    table.append(make_key_value_df(spark))
    table.append(make_key_value_df(spark, ("007", 2)))
    assert_same_rows(table.read().collect(), [("a", 1), ("007", 2)])


def test_failed_write_leaves_previous_version_readable(spark, folder):
    table = SavedTable(spark, folder)
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", F.expr("int(raise_error('lost'))"))
        )
    assert table.read().collect() == [("a", 1)]
    table.replace(make_key_value_df(spark, ("b", 2)))
    assert table.read().collect() == [("b", 2)]


def test_reading_missing_table_raises_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError):
        SavedTable(spark, folder).read()
    with pytest.raises(FileNotFoundError):
        PartitionedTable(spark, folder, ["key"]).read([("a",)])


def test_upserts_keep_latest_row_and_are_compacted(spark, folder):
    table = UpsertTable(spark, folder, ["key"], max_updates=2)
    for update in [("a", 1), ("b", 2), ("a", 3), ("b", None)]:
        table.upsert(make_key_value_df(spark, update))
    assert_same_rows(table.read().collect(), [("a", 3), ("b", None)])
    assert len(table.live_versions()) == 2


def test_partition_can_be_overwritten_with_no_rows(spark, folder):
    table = PartitionedTable(spark, folder, ["key"])
    table.save(make_key_value_df(spark, ("a", 1), ("b", 2)), [("a",), ("b",)])
    table.save(make_key_value_df(spark), [("b",)])
    assert table.read([("a",), ("b",)]).collect() == [("a", 1)]
    assert table.read([("b",)]).collect() == []


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_rerun_reuses_blocks_without_reading_sources(spark, folder, empty_data):
    data_dir = sample_data_dir("sf0.001")
    first_run = blocks.build_feature_snapshots(spark, data_dir, folder).collect()
    mtimes_before = get_file_mtimes(folder)
    assert_same_rows(
        blocks.build_feature_snapshots(spark, empty_data, folder).collect(), first_run
    )
    assert get_file_mtimes(folder) == mtimes_before

    blocks.feature_snapshot(
        spark, data_dir, folder, block="activity_weekly", rebuild=True
    )
    new_files = get_file_mtimes(folder).items() - mtimes_before.items()
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
    assert {Path(name).parts[1] for name, _ in new_files} == {"activity_weekly"}
    assert not any("population=train" in name for name, _ in new_files)
    assert_matches_sql(
        blocks.feature_matrix(spark, data_dir, folder),
        load_sql("feature_matrix"),
        data_dir,
    )


def test_interrupted_feature_run_is_resumed(spark, folder, monkeypatch):
    data_dir = sample_data_dir("sf0.001")
    store = FeatureStore(ParquetTables(spark, data_dir), folder)
    store.build(list(PAYMENT_BLOCKS), DEFAULT_CYCLE.current)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(saved, "write_note", stop)
        store.build(["activity_monthly"], [DEFAULT_CYCLE.train])
    for path in Path(folder).glob("features/activity_monthly/**/*.parquet"):
        path.write_bytes(path.read_bytes()[:100])
    mtimes_before = get_file_mtimes(folder)

    report = blocks.resume_feature_snapshots(spark, data_dir, folder).collect()
    assert {(row.block in PAYMENT_BLOCKS, row.status) for row in report} == {
        (True, "reused"),
        (False, "built"),
    }
    assert len(report) == 10
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
    for block in FEATURE_BLOCKS:
        assert_matches_sql(
            store.block(block, DEFAULT_CYCLE.current), load_sql(block), data_dir
        )


def test_cohorts_are_saved_as_separate_partitions(spark, folder, awkward_data):
    cohorts_df = blocks.assign_cohorts(spark, awkward_data, folder)
    (path,) = Path(folder).glob("**/population=score/*/cohort=unknown")
    unknown_df = cohorts_df.filter(
        "population = 'score' AND cohort = 'unknown'"
    ).select("msno")
    assert_same_rows(spark.read.parquet(str(path)).collect(), unknown_df.collect())


def test_unknown_names_are_rejected(spark, folder):
    store = FeatureStore(ParquetTables(spark, sample_data_dir("sf0.001")), folder)
    with pytest.raises(ValueError, match="activity_daily"):
        store.build(FEATURE_BLOCKS, DEFAULT_CYCLE.current, rebuild=["activity_daily"])
    with pytest.raises(ValueError, match="expiry"):
        store.names(without=["expiry"])


def test_backfill_writes_only_missing_and_requested_cutoffs(spark, folder):
    data_dir = sample_data_dir("sf0.001")
    backfills.monthly_snapshot_backfill(spark, data_dir, folder, months=10)
    mtimes_before = get_file_mtimes(folder)
    result = backfills.monthly_snapshot_backfill(
        spark, data_dir, folder, rebuild=(date(2016, 9, 30),)
    )
    written_partitions = sorted(
        path.name for path in Path(folder).glob("*/version=2/cutoff=*")
    )
    assert written_partitions == [
        "cutoff=2016-03-31",
        "cutoff=2016-04-30",
        "cutoff=2016-09-30",
    ]
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
    assert_matches_sql(result, load_sql("monthly_snapshot_backfill"), data_dir)


def test_summary_update_is_incremental_and_idempotent(spark, folder):
    data_dir = sample_data_dir("sf0.001")
    payments = ParquetTables(spark, data_dir).payments
    summary = IncrementalSummary(spark, f"{folder}/payment_summary")
    summary.advance(payments, to=DEFAULT_CYCLE.train.cutoff)
    summary.advance(
        payments.filter("transaction_date >= 20170201"), to=DEFAULT_CYCLE.score.cutoff
    )
    mtimes_before = get_file_mtimes(folder)
    rerun_df = backfills.advance_payment_snapshot(spark, data_dir, folder)
    assert get_file_mtimes(folder) == mtimes_before
    assert_matches_sql(rerun_df, load_sql("advance_payment_snapshot"), data_dir)
