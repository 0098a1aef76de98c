"""Feature diagnostics and feature selection. Selection uses training rows only."""

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.cohorts import HISTORY, filter_by_cohort
from lapsewatch.features.store import open_features
from lapsewatch.functions.vectors import feature_array, unpivot_features
from lapsewatch.operators import selection
from lapsewatch.operators.metrics import TOLERANCE, class_separation_stats
from lapsewatch.scratch import (
    resolve_output_dir,
    scratch_table,
    create_small_df,
    temporary_tables,
)
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.csv_files import publish_report


def near_constant_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    max_top_share: float = selection.MAX_MODE_FRACTION,
) -> DataFrame:
    """Flag near-constant features to exclude from training."""
    feature_source = open_features(spark, data_dir, out_dir)
    with temporary_tables(spark) as materialize:
        train_df = materialize(
            filter_by_cohort(feature_source.matrix([cycle.train]), HISTORY)
        )
        variability_stats = selection.measure_variability(
            train_df, feature_source.names(), max_top_share
        )
    return create_small_df(
        spark,
        variability_stats,
        "feature string, feature_no int, distinct_values int, top_share double, kept boolean",
    )


def correlated_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    max_correlation: float = selection.MAX_CORRELATION,
) -> DataFrame:
    """Drop near-constant features, then flag those highly correlated with an earlier feature."""
    feature_source = open_features(spark, data_dir, out_dir)
    train_df = scratch_table(
        filter_by_cohort(feature_source.matrix([cycle.train]), HISTORY)
    )
    candidate_features = selection.drop_near_constant(train_df, feature_source.names())
    return create_small_df(
        spark,
        selection.measure_redundancy(train_df, candidate_features, max_correlation),
        "feature string, kept boolean, dropped_by string, correlation double",
    )


def feature_correlations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Compute pairwise correlations among the label and the features."""
    feature_source = open_features(spark, data_dir, out_dir)
    train_df = scratch_table(
        filter_by_cohort(feature_source.matrix([cycle.train]), HISTORY)
    )
    columns = ["is_churn", *feature_source.names()]
    corr_matrix = selection.correlation_matrix(train_df, columns)
    corr_matrix[abs(corr_matrix) < TOLERANCE] = 0
    return create_small_df(
        spark,
        (
            (
                columns[i],
                columns[j],
                None if math.isnan(corr_matrix[i, j]) else corr_matrix.item(i, j),
            )
            for i, j in combinations(range(len(columns)), 2)
        ),
        "feature_a string, feature_b string, correlation double",
    )


def pruned_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Return the feature matrix for subscribers with payments, with nulls filled with 0.

    Near-constant and highly correlated features are dropped.
    """
    feature_source = open_features(spark, data_dir, out_dir)
    features_df = scratch_table(
        filter_by_cohort(feature_source.matrix(cycle.current), HISTORY)
    )
    train_df = features_df.filter(cycle.train.lists_row)
    candidate_features = selection.drop_near_constant(train_df, feature_source.names())
    selected_features = selection.drop_correlated(train_df, candidate_features)
    return features_df.selectExpr(
        "population", "msno", "is_churn", *selected_features
    ).fillna(0, selected_features)


def design_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Assemble a feature array for each subscriber with payments, and write the array's layout.

    Near-constant features are dropped.
    """
    feature_source = open_features(spark, data_dir, out_dir)
    features_df = scratch_table(
        filter_by_cohort(feature_source.matrix(cycle.current), HISTORY)
    )
    selected_features = selection.drop_near_constant(
        features_df.filter(cycle.train.lists_row), feature_source.names()
    )
    layout_df = create_small_df(
        spark, enumerate(selected_features), "position int, feature string"
    )
    publish_report(
        layout_df, f"{resolve_output_dir(spark, out_dir)}/design_features", "position"
    )
    return features_df.select(
        "population",
        "msno",
        "is_churn",
        feature_array(selected_features).alias("features"),
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Compute each feature's mean shift from training to scoring, in training standard deviations."""
    feature_source = open_features(spark, data_dir, out_dir)
    features_df = feature_source.matrix(cycle.current).withColumn(
        "trains", cycle.train.lists_row
    )
    train_filter = "FILTER (WHERE trains)"
    score_filter = "FILTER (WHERE NOT trains)"
    has_variance = f"min(value) {train_filter} < max(value) {train_filter}"
    stats_df = (
        unpivot_features(features_df, feature_source.names(), "trains")
        .groupBy("place")
        .agg(
            F.expr(f"count_if(value IS NULL) {train_filter} AS train_nulls"),
            F.expr(f"count_if(value IS NULL) {score_filter} AS score_nulls"),
            F.expr(f"avg(value) {train_filter} AS train_mean"),
            F.expr(f"avg(value) {score_filter} AS score_mean"),
            F.expr(
                f"if({has_variance}, stddev_samp(value) {train_filter}, NULL) AS train_sd"
            ),
        )
        .withColumn("shift", F.expr("try_divide(score_mean - train_mean, train_sd)"))
        .withColumn("shift", F.expr(f"if(abs(shift) < {TOLERANCE}, 0D, shift)"))
    )
    return _join_feature_names(
        stats_df, feature_source.names(), "train_nulls", "score_nulls"
    )


def features_by_label(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    block: str = "transaction_profile",
) -> DataFrame:
    """Measure how well each individual feature in a block separates churners from non-churners."""
    feature_source = open_features(spark, data_dir, out_dir)
    labelled = feature_source.block(block, [cycle.train]).join(
        feature_source.tables.population(cycle.train), "msno"
    )
    unpivoted = unpivot_features(labelled, feature_source.columns(block), "is_churn")
    stats_df = class_separation_stats(unpivoted, ["place"], "value")
    return _join_feature_names(
        stats_df, feature_source.columns(block), "churners", "stayers"
    )


def _join_feature_names(
    stats_df: DataFrame, features: list[str], *counts: str
) -> DataFrame:
    """Replace feature indices with names, keeping one row per feature even if the input is empty."""
    names_df = create_small_df(
        stats_df.sparkSession, enumerate(features), "place int, feature string"
    )
    return (
        names_df.join(stats_df, "place", "left").drop("place").fillna(0, list(counts))
    )
