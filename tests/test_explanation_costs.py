"""Tests for how rows are batched when computing tree feature contributions."""

from lapsewatch.models import explanations
from lapsewatch.models.boosting import BoostingParams, grow_trees
from tests.support import plan_of


def test_explain_batches_rows_without_vector_conversion(spark, monkeypatch):
    df = spark.range(0, 300, 1, 1).selectExpr(
        "string(id) AS msno",
        "id % 7 AS a",
        "nullif(id % 5, 0) AS b",
        "int(id % 35 > 20) is_churn",
    )
    params = BoostingParams(
        rounds=2, rate=0.3, depth=3, min_leaf_rows=5, keep_missing=True
    )
    model = grow_trees(df, ["a", "b"], params)
    expected = explanations.explain(model, df).collect()
    monkeypatch.setattr(explanations, "BLOCK_ROWS", 7)
    batched_df = explanations.explain(model, df)
    assert "UDF(" not in plan_of(batched_df)
    assert batched_df.collect() == expected and any(
        all(row.contributions) for row in expected
    )
