"""Shuffle cost of looking up stored features for a micro-batch of keys."""

from lapsewatch.models.boosting import BoostedModel
from lapsewatch.models.cohort_models import CohortModels
from lapsewatch.operators import skew
from lapsewatch.scratch import scratch_table
from lapsewatch.streaming.scoring import StreamingScorer, cluster_by_key_bucket
from tests.support import plan_of


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(60_000).selectExpr(
        "string(id DIV 2) AS msno", "id DIV 2 % 3 = 0 AS wanted"
    )
    filtered_df = skew.apply_bloom_filter(df, df.filter("wanted").select("msno"))
    counts = dict(filtered_df.groupBy("wanted").count().collect())
    assert filtered_df.columns == df.columns
    assert counts[True] == 20_000 and counts.get(False, 0) < 400


def test_features_are_filtered_before_shuffle_when_keys_exceed_broadcast_threshold(
    spark, folder, monkeypatch, as_if_large
):
    matrix_df = spark.range(90).selectExpr("string(id) AS msno", "'history' AS cohort")
    models = CohortModels(BoostedModel((), 0.1), BoostedModel((), 0.3))
    scorer = StreamingScorer(
        spark, folder, models, scratch_table(cluster_by_key_bucket(matrix_df))
    )
    captured = []
    monkeypatch.setattr(
        scorer.table, "upsert", lambda df: captured.extend([plan_of(df), df.collect()])
    )
    scorer.take_in(spark.sql("VALUES ('7'), ('7'), ('new'), (NULL) AS batch(msno)"))
    plan, scores = captured
    assert "BroadcastHashJoin LeftSemi" in plan
    assert sorted(scores, key=lambda row: row.msno or "") == [
        (None, "unknown", 0.5),
        ("7", "history", 0.1),
        ("new", "unknown", 0.5),
    ]
