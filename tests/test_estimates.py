"""Tests that approximate aggregations are within tolerance of the exact results."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from lapsewatch.operators.sketches import find_heavy_hitters
from lapsewatch.plans.profiling import estimates
from lapsewatch.plans.sql import load_sql
from lapsewatch.snapshots import DEFAULT_CYCLE
from lapsewatch.sources.schemas import ACTIVITY_METRICS
from tests.support import connect_duckdb, sample_data_dir


@pytest.fixture(params=["sample", "awkward"])
def data(request, awkward_data):
    return sample_data_dir("sf0.1") if request.param == "sample" else awkward_data


def rows_of(query_name: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(load_sql(query_name)).fetchall()


def count_below_and_above(values: list, estimate: float) -> tuple[int, int]:
    return sum(value < estimate for value in values), sum(
        value > estimate for value in values
    )


def test_active_subscribers(spark, data):
    keys_by_day = defaultdict(list)
    for key, day, *_ in rows_of("complete_logs", data):
        keys_by_day[day].append(key)
    actual = estimates.approx_active_subscribers(spark, data).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (d, len(k)) for d, k in keys_by_day.items()
    )
    for row in actual:
        for estimate, lookback_days in zip(row[2:], (0, 7, 30), strict=True):
            days = [
                row.log_date - timedelta(offset) for offset in range(lookback_days + 1)
            ]
            exact = len(set().union(*(keys_by_day[day] for day in days)))
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_activity_medians(spark, data):
    logs_by_key = defaultdict(list)
    for key, *rest in rows_of("complete_logs", data):
        logs_by_key[key].append(rest)
    actual = estimates.approx_activity_medians(spark, data).collect()
    assert len(actual) == len(rows_of("roster", data))
    for population, key, log_rows, *medians in actual:
        cutoff = DEFAULT_CYCLE.named(population).cutoff
        month_rows = [
            metrics
            for day, *metrics in logs_by_key[key]
            if 0 <= (cutoff - day).days <= 30
        ]
        assert log_rows == len(month_rows)
        for i, median in enumerate(medians):
            assert (median is None) == (not month_rows)
            assert (
                max(count_below_and_above([row[i] for row in month_rows], median))
                <= 0.51 * log_rows
            )


def test_metric_quantiles(spark, data):
    values = defaultdict(list)
    for _, day, *metrics in rows_of("complete_logs", data):
        for metric, value in zip(ACTIVITY_METRICS, metrics, strict=True):
            values[day.replace(day=1), metric].append(value)
    actual = estimates.approx_metric_quantiles(spark, data).collect()
    assert len(actual) == len(values)
    for month, metric, row_count, *quantiles in actual:
        assert row_count == len(values[month, metric])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            below, above = count_below_and_above(values[month, metric], estimate)
            assert below <= (probability + 0.005) * row_count + 1
            assert above <= (1 - probability + 0.005) * row_count + 1


def test_key_overlap(spark, data):
    keys_by_table = defaultdict(set)
    for name, key in rows_of("table_keys", data):
        keys_by_table[name].add(key)
    actual = estimates.approx_key_overlap(spark, data).collect()
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(keys_by_table), 2)
    )
    for row in actual:
        a = keys_by_table[row.table_a] - {None}
        b = keys_by_table[row.table_b] - {None}
        for estimate, exact in [
            (row.keys_a, a),
            (row.keys_b, b),
            (row.either_keys, a | b),
        ]:
            assert abs(estimate - len(exact)) <= max(0.03 * len(exact), 3)
        assert abs(row.both_keys - len(a & b)) <= max(0.05 * len(a | b), 3)


def test_key_overlap_is_zero_for_empty_tables(spark, empty_data):
    actual = estimates.approx_key_overlap(spark, empty_data).collect()
    assert [row[2:] for row in actual] == [(0, 0, 0, 0)] * 10


def test_finds_heavy_hitter_just_above_threshold_among_rare_keys(spark):
    key_expr = "CASE WHEN id % 199 = 0 THEN 'heavy' WHEN id % 201 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(0, 199_000, 1, 16).selectExpr(f"{key_expr} AS msno")
    assert find_heavy_hitters(df, "msno", 0.005).collect() == [("heavy", 1000, 199_000)]
