import numpy as np
import pytest

from lapsewatch.operators.selection import (
    correlation_matrix,
    drop_correlated,
    drop_near_constant,
    measure_redundancy,
    measure_variability,
)
from lapsewatch.plans.modelling.selection import design_matrix, pruned_feature_matrix
from lapsewatch.plans.sql import load_sql, inline_dependencies
from lapsewatch.scratch import create_small_df
from tests.support import (
    assert_matches_sql,
    read_csv_records,
    connect_duckdb,
    sample_data_dir,
)


def columns(spark, **values):
    schema = ", ".join(f"{name} int" for name in values)
    return create_small_df(spark, zip(*values.values(), strict=True), schema)


def test_drops_only_low_cardinality_features_with_dominant_value(spark):
    df = columns(
        spark,
        dominated=[0] * 81 + [1] * 19,
        at_the_threshold=[0] * 80 + [1] * 20,
        eight_values=[0] * 93 + list(range(1, 8)),
        nine_values=[0] * 92 + list(range(1, 9)),
        mostly_null=[None] * 90 + [1] * 10,
    )
    assert drop_near_constant(df, df.columns) == ["at_the_threshold", "nine_values"]
    (unfilled_stats,) = measure_variability(df, ["mostly_null"], nulls_as_zero=False)
    assert unfilled_stats[2:] == (2, 0.1, True)


@pytest.fixture
def related(spark):
    x, y = [1, 2, 3, 4, 5], [1, 2, 3, 5, 4]
    total = [a + b for a, b in zip(x, y, strict=True)]
    return columns(
        spark, x=x, y=y, total=total, minus_x=[-a for a in x], constant=[7] * 5
    )


def test_redundant_feature_reports_first_correlated_retained_feature(related):
    assert measure_redundancy(related, related.columns) == [
        ("x", True, None, None),
        ("y", True, None, None),
        ("total", False, "x", pytest.approx(0.974679)),
        ("minus_x", False, "x", pytest.approx(-1)),
        ("constant", True, None, None),
    ]


def test_feature_correlated_only_with_dropped_feature_is_retained(related):
    assert drop_correlated(related, ["x", "total", "y"]) == ["x", "y"]


def test_correlation_is_numerically_stable_for_large_values_in_sparse_rows(spark):
    zero_columns = {f"zero{i}": [0] * 3 for i in range(6)}
    df = columns(
        spark,
        day=[20170101, 20170102, 20170104],
        x=[1, 2, 4],
        same=[20170131] * 3,
        **zero_columns,
    )
    matrix = correlation_matrix(df, df.columns)
    assert matrix[0, 1] == pytest.approx(1, abs=1e-9)
    assert np.isnan(matrix[0, 2:]).all()


def test_pruned_matrix_contains_selected_features(spark):
    data_dir = sample_data_dir("sf0.001")
    correlation_rows = (
        connect_duckdb(data_dir).sql(load_sql("correlated_features")).fetchall()
    )
    pruned_df = pruned_feature_matrix(spark, data_dir)
    assert set(pruned_df.columns[3:]) == {
        feature for feature, is_kept, *_ in correlation_rows if is_kept
    }
    zero_fill_exprs = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in pruned_df.columns[3:]
    )
    expected_sql = f"""-- uses: feature_matrix, assign_cohorts
        SELECT population, msno, is_churn, {zero_fill_exprs}
        FROM feature_matrix JOIN assign_cohorts USING (population, msno)
        WHERE cohort = 'history'"""
    assert_matches_sql(pruned_df, inline_dependencies(expected_sql), data_dir)


def test_design_matrix_writes_feature_names_in_vector_order(spark, folder):
    data_dir = sample_data_dir("sf0.001")
    variability_rows = (
        connect_duckdb(data_dir)
        .sql(load_sql("near_constant_features"))
        .order("feature_no")
        .fetchall()
    )
    selected_features = [
        feature for feature, *_, is_kept in variability_rows if is_kept
    ]
    assert len(design_matrix(spark, data_dir, folder).first().features) == len(
        selected_features
    )
    assert [
        row["feature"] for row in read_csv_records(f"{folder}/design_features")
    ] == selected_features
