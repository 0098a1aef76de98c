"""Tests for the training rows assigned to each model in a bagged ensemble."""

import pytest
from lapsewatch.operators.sampling import ClassCounts, sample_bags, split_into_bags
from tests.support import assert_same_rows


def subscribers(spark, key_expr="id"):
    columns = f"string({key_expr}) AS msno", "int(id % 5 = 0) AS is_churn", "id"
    return spark.range(300).selectExpr(*columns)


@pytest.mark.parametrize(
    ("key", "size"),
    [("id", (70, 25)), ("id", (1, 0)), ("nullif(id % 200, 7)", (70, 25))],
)
def test_bags_contain_rows_of_sampled_subscribers(spark, key, size):
    df = subscribers(spark, key)
    size = ClassCounts(*size)
    sampled_df = df.join(sample_bags(df, 3, size).drop("is_churn"), "msno")
    bags = split_into_bags(df, 3, size)
    actual = [
        (*row, bag_id) for bag_id, bag in enumerate(bags) for row in bag.collect()
    ]
    assert_same_rows(actual, sampled_df.collect())
