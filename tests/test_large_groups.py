"""Test the skew-handling operators against brute-force reference results."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.operators import skew
from lapsewatch.operators.groups import Groups, Statistic
from lapsewatch.operators.ordering import (
    range_partition_groups,
    with_running_total,
    with_lag_columns,
)
from lapsewatch.operators.quantiles import describe_by_group
from lapsewatch.operators.skew import (
    HotKeys,
    broadcast_if_small,
    rebalance_for_write,
    semi_join_if_broadcastable,
    skew_join,
)
from lapsewatch.scratch import create_small_df
from tests.support import assert_same_rows, plan_of, settings

key_value_pairs = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "a", "b", "", None]), st.none() | st.integers(-9, 30)
    ),
    max_size=60,
)

hypothesis_settings = trials(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def make_indexed_df(spark, pairs):
    rows = [(key, index, value) for index, (key, value) in enumerate(pairs)]
    return create_small_df(spark, rows[::-1], "key string, place int, value int")


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, a third of which share the same hot key and value."""
    return spark.range(0, 9000, 1, 24).selectExpr(
        "if(id % 3 = 0, 'hot', string(id DIV 6)) AS key",
        "if(id % 3 = 0, 0, id) AS value",
        "id",
    )


@hypothesis_settings
@given(pairs=key_value_pairs)
@example(pairs=[("a", value) for value in (1, 2, 3, 10)] + [("b", None)])
def test_quantiles(spark, as_if_large, pairs):
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "greatest": 1.0}
    expected = []
    for key, values in group_by_key(pairs).items():
        non_null = np.array(
            [value for value in values if value is not None], dtype=float
        )
        stats = [None] * 7
        if non_null.size:
            stats = [
                non_null.mean(),
                non_null.min(),
                non_null.max(),
                *np.quantile(non_null, [*quantiles.values()]),
            ]
        expected.append((key, non_null.size, *stats))
    assert_same_rows(
        describe_by_group(
            make_indexed_df(spark, pairs), ["key"], "value", quantiles
        ).collect(),
        expected,
    )


@hypothesis_settings
@given(pairs=key_value_pairs)
@example(pairs=[("a", value) for value in range(9)])
def test_lag_columns_across_range_and_block_boundaries(spark, as_if_large, pairs):
    expected = [
        (key, step, value, *([None, None] + values)[step - 1 : step + 1][::-1])
        for key, values in group_by_key(pairs).items()
        for step, value in enumerate(values, start=1)
    ]
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "3"}):
        lagged_df = with_lag_columns(
            make_indexed_df(spark, pairs), ["key"], ["place"], ["value"], depth=2
        )
    assert_same_rows(
        lagged_df.select(
            "key", "step", "value", "prev1_value", "prev2_value"
        ).collect(),
        expected,
    )


@hypothesis_settings
@given(pairs=key_value_pairs)
def test_running_totals(spark, as_if_large, pairs):
    pairs = [(key, value or 0) for key, value in pairs]
    expected = [
        (key, value, total)
        for key, values in group_by_key(pairs).items()
        for value, total in zip(values, accumulate(values), strict=True)
    ]
    totals_df = with_running_total(
        make_indexed_df(spark, pairs), ["key"], ["place"], "value", "total"
    )
    assert_same_rows(totals_df.drop("place").collect(), expected)


def test_large_group_is_split_into_small_partitions(skewed, as_if_large):
    sizes_df = range_partition_groups(skewed, ["key"], ["id"]).groupBy("_piece").count()
    assert sizes_df.agg(F.max("count")).first()[0] < 1800


def test_only_keys_above_threshold_are_hot(spark, skewed):
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "500"}):
        hot_keys = HotKeys.find(skewed, ["key"])
    assert hot_keys.hot(skewed).select("key").distinct().collect() == [("hot",)]
    assert not HotKeys.find(skewed, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = make_indexed_df(
        spark, [("a", 1)] * 99 + [("unlisted", 2)] * 99 + [(None, 3)] * 99 + [("b", 4)]
    )
    lookup_df = create_small_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, extra int"
    )
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_exact_duplicates(skewed, as_if_large):
    df = skewed.drop("id")
    joined_df = skew_join(df, df.select("key").distinct(), ["key"], "inner")
    counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(key = 'hot') AS hot")
    )
    assert counts_df.agg(F.max("hot")).first()[0] <= 1000


def test_hot_output_partition_is_written_by_multiple_tasks(skewed, as_if_large):
    rebalanced_df = rebalance_for_write(skewed, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    task_counts_df = rebalanced_df.groupBy("key").agg(
        F.count_distinct("task").alias("tasks")
    )
    assert 1 < task_counts_df.filter("key = 'hot'").first().tasks <= 8


def test_salted_join_rejects_full_outer_join(skewed, as_if_large):
    with pytest.raises(ValueError, match="unmatched"):
        skew_join(skewed, skewed, ["key"], "full")


def test_hot_keys_are_salted_when_too_many_to_broadcast(spark, as_if_large):
    # One key with 30,000 rows, 12,000 keys with 6 rows each, and 500 keys with a single row.
    key_expr = "CASE WHEN id < 72000 THEN id % 12000 WHEN id < 72500 THEN id ELSE -1 END AS key"
    df = spark.range(0, 102_500, 1, 6).selectExpr(key_expr, "id")
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "1"}):
        groups = Groups.by_key(df, "key")
    assert groups.hot_keys.count == 12_001
    assert (groups.ordinary.count(), groups.hot.count()) == (500, 102_000)

    joined_df = groups.hot_keys.join(df, df.select("key").distinct(), "inner")
    grouped = joined_df.withColumn("task", F.spark_partition_id()).groupBy("key")
    key_stats = grouped.agg(F.count("*"), F.count_distinct("task")).collect()
    assert sum(row_count for _, row_count, _ in key_stats) == 102_500
    assert sum(task_count > 1 for _, _, task_count in key_stats) > 11_500
    assert max(key_stats, key=lambda row: row[1])[2] >= 7


def test_hot_and_ordinary_aggregations_match_within_float_tolerance(spark, as_if_large):
    df = spark.range(600).selectExpr(
        "string(id % 3) AS key", "sqrt(id) * exp(id % 9) AS value"
    )
    keys_df = create_small_df(spark, zip("0123"), "key string")
    aggregations = {
        kind: Statistic(kind, "value") for kind in ("min", "max", "median", "mean")
    }

    def collect_aggregates(hot_key_rows: int) -> list:
        with settings(spark, {skew.HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
            groups = Groups.by_key(df, "key")
        assert (groups.hot is None) == (hot_key_rows > 200)
        result = groups.for_owners(keys_df).aggregate(
            {"n": "count(value)"} | aggregations
        )
        return sorted(result.rows().collect())

    ordinary = collect_aggregates(5000)
    hot = collect_aggregates(30)
    assert [row[:-1] for row in hot] == [row[:-1] for row in ordinary]
    assert hot.pop() == ordinary.pop() == ("3", 0, None, None, None, None)
    assert [row.mean for row in hot] == pytest.approx(
        [row.mean for row in ordinary], rel=1e-13
    )


def test_unmatched_hot_keys_are_dropped_before_sorting(spark, as_if_large):
    groups = Groups.by_key(make_indexed_df(spark, [("a", 1), ("b", 2)] * 40), "key")
    matched_groups = groups.skipping_unowned(
        create_small_df(spark, zip("aa"), "key string")
    )
    assert matched_groups.hot.groupBy("key").count().collect() == [("a", 40)]


@pytest.mark.parametrize(
    ("limit", "fits"), [("1MB", True), ("100k", False), ("-1", False)]
)
def test_broadcasts_only_within_threshold(spark, skewed, limit, fits):
    keys_df = skewed.select("key").filter("key != 'hot'")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        hinted_df = broadcast_if_small(keys_df)
        filtered_df = semi_join_if_broadcastable(skewed, keys_df)
        joined_df = skew_join(skewed, keys_df, ["key"], "left_semi")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert ("BroadcastHashJoin" in plan_of(skewed.join(hinted_df, "key"))) == fits
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == fits
    assert filtered_df.count() == (6000 if fits else 9000)
