"""Partitioning and shuffle cost of training boosted trees."""

import pytest

from lapsewatch.models import boosting
from lapsewatch.models.boosting import BoostingParams, grow_trees
from tests.support import Stopped, plan_of


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [
        (400, 1),
        (8_000, 4),
        (80_000, 8),
        (800_000, 8),
        (5_000_000, 20),
        (50_000_000, 200),
    ],
)
def test_partition_count_exceeds_eight_only_for_full_partitions(rows, partitions):
    assert boosting._choose_partition_count(rows) == partitions


def test_classifier_input_has_all_rows_and_no_exchange(spark, monkeypatch):
    fit_inputs = []

    def capture_fit_input(_, train_df):
        fit_inputs.append(train_df)
        raise Stopped

    monkeypatch.setattr(boosting.GBTClassifier, "fit", capture_fit_input)
    df = spark.range(5000).selectExpr(
        "string(id) AS msno", "id AS a", "int(id % 2) AS is_churn"
    )
    with pytest.raises(Stopped):
        grow_trees(
            df, ["a"], BoostingParams(rounds=1, rate=0.1, depth=1, min_leaf_rows=1)
        )
    assert "Exchange" not in plan_of(fit_inputs[0])
    assert sorted(vector[0] for _, vector in fit_inputs[0].collect()) == list(
        range(5000)
    )
