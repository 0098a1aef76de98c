"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from lapsewatch.features.blocks import ACTIVITY_BLOCKS, PAYMENT_BLOCKS, Features
from lapsewatch.features.store import FeatureStore
from lapsewatch.operators import selection, skew
from lapsewatch.plans.features import families
from lapsewatch.snapshots import DEFAULT_CYCLE
from lapsewatch.sources.tables import ParquetTables
from tests.support import plan_of, sample_data_dir, settings


@pytest.fixture
def features(spark):
    return Features(ParquetTables(spark, sample_data_dir("sf0.001")))


@pytest.mark.parametrize(
    "blocks", [PAYMENT_BLOCKS, ACTIVITY_BLOCKS], ids=["payments", "activity"]
)
def test_blocks_from_same_source_share_one_shuffle(features, blocks):
    plan = plan_of(features.compute(list(blocks), DEFAULT_CYCLE.current))
    # One exchange for the source table and one for the subscriber roster.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_cutoff_filters_are_pushed_down_to_scans(features):
    payments_plan = plan_of(
        features.compute(["transaction_profile"], [DEFAULT_CYCLE.train])
    )
    logs_plan = plan_of(features.compute(["activity_weekly"], [DEFAULT_CYCLE.train]))
    assert "LessThanOrEqual(transaction_date,20170131)" in payments_plan
    assert "GreaterThanOrEqual(log_date,20170117)" in logs_plan


def test_each_log_date_is_parsed_once(features):
    plan = plan_of(features.compute(["activity_monthly"], [DEFAULT_CYCLE.train]))
    assert plan.count("make_timestamp") == 1


def test_single_family_reads_only_required_columns(spark):
    plan = plan_of(families.event_count(spark, sample_data_dir("sf0.001")))
    assert "ReadSchema: struct<msno:string,is_cancel:int,transaction_date:int>" in plan
    assert "Window" not in plan


def test_matrix_avoids_python_udfs_cross_joins_and_single_partitions(
    features, as_if_large
):
    plan = plan_of(features.matrix(DEFAULT_CYCLE.current))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_hot_key_detection_reads_only_key_and_raw_date(features, monkeypatch):
    probe_dfs, checkpoint = [], skew.checkpoint
    monkeypatch.setattr(
        skew, "checkpoint", lambda df: probe_dfs.append(df) or checkpoint(df)
    )
    for blocks in (PAYMENT_BLOCKS, ACTIVITY_BLOCKS):
        features.compute(list(blocks), DEFAULT_CYCLE.current)
    plans = "".join(map(plan_of, probe_dfs))
    assert re.findall("ReadSchema: struct<(.*)>", plans) == [
        "msno:string,transaction_date:int",
        "msno:string,log_date:int",
    ]
    assert "make_timestamp" not in plans


@pytest.mark.parametrize(
    "family",
    [
        *(families.event_count, families.flag_counts, families.event_shares),
        *(families.ever_cancelled, families.greatest_terms, families.first_terms),
        *(families.latest_terms, families.price_mismatch, families.history_tenure),
        *(
            families.event_recency,
            families.month_edge_counts,
            families.latest_date_edges,
        ),
    ],
)
def test_simple_families_use_one_scan_and_partial_aggregation(
    spark, monkeypatch, family
):
    monkeypatch.delattr(skew.HotKeys, "find")
    plan = plan_of(family(spark, sample_data_dir("sf0.001")))
    assert plan.count("payments.parquet") == 1
    assert re.search(r"Exchange \(\d+\)\n\W+(Hash|Sort)Aggregate", plan)


def test_saved_blocks_are_each_shuffled_once_by_subscriber_key_only(spark):
    matrix = FeatureStore.open(spark, sample_data_dir("sf0.001"), None).matrix(
        DEFAULT_CYCLE.current
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        keys = re.findall(r"Arguments: hashpartitioning\((.*), 8\)", plan_of(matrix))
    # One shuffle each for the roster, the profiles, the cohorts and the four blocks.
    assert len(keys) == 7 and all(re.fullmatch(r"_?msno#\d+", key) for key in keys)


def test_value_counts_are_computed_only_for_low_cardinality_features(
    spark, monkeypatch
):
    unpivoted_columns = []
    original_unpivot = selection.unpivot_features

    def spy_unpivot(df, names):
        unpivoted_columns.append(list(names))
        return original_unpivot(df, names)

    monkeypatch.setattr(selection, "unpivot_features", spy_unpivot)
    df = spark.range(1000).selectExpr("id AS many", "id % 8 AS few")
    assert [
        s.distinct_values for s in selection.measure_variability(df, df.columns)
    ] == [9, 8]
    assert unpivoted_columns == [["many", "few"], ["few"]]
