"""Baseline (non-tree) predictions and their evaluation.

A predictions file is rejected if it has duplicate keys or a score outside [0, 1]. The counts of
unknown keys and unscored subscribers are logged.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.cohorts import assign_cohorts
from lapsewatch.features.payments import payment_features
from lapsewatch.functions.losses import row_log_loss
from lapsewatch.models.baselines import UNSEEN_SCORE, carry_forward
from lapsewatch.models.logistic import logistic_scores
from lapsewatch.operators.distributions import summary_rows
from lapsewatch.operators.metrics import log_loss, summarise_scores, with_overall_group
from lapsewatch.scratch import checkpoint, resolve_output_dir, create_small_df
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.csv_files import read_predictions, write_predictions
from lapsewatch.sources.tables import ParquetTables

log = logging.getLogger(__name__)

LOGISTIC_FEATURES = (
    "is_autonew_freq",
    "cancel_freq",
    "tran_start_to_end",
    "last_no_cancel_to_end",
    "latest_payment_plan_days",
    "latest_actual_amount_paid",
)


def constant_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    score: float = UNSEEN_SCORE,
) -> DataFrame:
    """Write predictions that give every subscriber the same churn probability."""
    scores = (
        ParquetTables(spark, data_dir)
        .keys_of(cycle.score.table)
        .withColumn("score", F.lit(score))
    )
    return write_predictions(
        scores, f"{resolve_output_dir(spark, out_dir)}/constant/predictions"
    )


def carry_forward_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Write predictions that carry forward each subscriber's label from the previous period."""
    tables = ParquetTables(spark, data_dir)
    scores = carry_forward(
        tables.keys_of(cycle.score.table), tables.population(cycle.train)
    )
    return write_predictions(
        scores, f"{resolve_output_dir(spark, out_dir)}/carry_forward/predictions"
    )


def baseline_log_loss(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Compute the log loss of three baselines on the training labels, as a benchmark for models."""
    tables = ParquetTables(spark, data_dir)
    scored = carry_forward(
        tables.population(cycle.train), tables.population(cycle.prior)
    )
    baseline_exprs = {
        "all_zero": "0D",
        "constant": f"{UNSEEN_SCORE}D",
        "carry_forward": "score",
    }
    summaries = {
        scorer: {"subscribers": "count(*)", "log_loss": F.avg(row_log_loss(score_expr))}
        for scorer, score_expr in baseline_exprs.items()
    }
    return summary_rows(scored, "scorer", summaries)


def prediction_log_loss(
    spark: SparkSession,
    data_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    predictions: str | None = None,
) -> DataFrame:
    """Evaluate last month's ``predictions`` against the current labels, overall and per cohort.

    Labelled subscribers missing from the file are counted but excluded from the log loss. Defaults
    to the carry-forward predictions if no file is given.
    """
    tables = ParquetTables(spark, data_dir)
    labelled = assign_cohorts(
        tables.roster(cycle.train), tables.payments, tables.members
    )
    if predictions:
        scores = _join_predictions(labelled, predictions)
    else:
        scores = carry_forward(labelled, tables.population(cycle.prior))
    return log_loss(with_overall_group(scores, "cohort"), ["cohort"])


def score_summary(
    spark: SparkSession,
    data_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    predictions: str | None = None,
) -> DataFrame:
    """Summarise the scores in a ``predictions`` file, overall and per cohort.

    Defaults to the carry-forward predictions if no file is given.
    """
    tables = ParquetTables(spark, data_dir)
    cohorts = assign_cohorts(
        tables.roster(cycle.score), tables.payments, tables.members
    )
    if predictions:
        scores = _join_predictions(cohorts, predictions).filter("score IS NOT NULL")
    else:
        scores = carry_forward(cohorts, tables.population(cycle.train))
    scores = with_overall_group(checkpoint(scores.select("cohort", "score")), "cohort")
    # A null score does not affect the aggregates, but keeps the overall row if there are no scores.
    placeholder = create_small_df(spark, [("all", None)], "cohort string, score double")
    return summarise_scores(scores.union(placeholder), ["cohort"])


def logistic_baseline_fit(
    spark: SparkSession,
    data_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    penalty: float = 0.005,
) -> DataFrame:
    """Score subscribers with payments using a logistic regression on six payment features."""
    tables = ParquetTables(spark, data_dir)
    features = payment_features(
        tables.roster(*cycle.current),
        tables.payments,
        [*LOGISTIC_FEATURES, "payment_rows"],
    )
    payers = checkpoint(features.filter("payment_rows > 0"))
    train_df = payers.filter(cycle.train.lists_row)
    scoring_df = payers.filter(cycle.score.lists_row)
    return logistic_scores(train_df, scoring_df, LOGISTIC_FEATURES, penalty).select(
        "msno", "score"
    )


def _join_predictions(subscribers: DataFrame, path: str) -> DataFrame:
    """Validate the whole predictions file and left join its ``score`` onto ``subscribers``."""
    predictions_by_key = (
        read_predictions(subscribers.sparkSession, path)
        .groupBy("msno")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(score NOT BETWEEN 0 AND 1) AS impossible"),
            F.expr("max(score) AS score"),
        )
    )
    joined = checkpoint(subscribers.join(predictions_by_key, "msno", "full"))
    num_duplicate_keys, num_out_of_range, num_unknown_keys, num_unscored = (
        joined.selectExpr(
            "count_if(lines > 1)",
            "coalesce(sum(impossible), 0)",
            "count_if(cohort IS NULL)",
            "count_if(cohort IS NOT NULL AND score IS NULL)",
        ).first()
    )
    if num_duplicate_keys or num_out_of_range:
        error_details = f"repeats {num_duplicate_keys} keys and has {num_out_of_range} scores outside [0, 1]"
        raise ValueError(f"{path} {error_details}")
    if num_unknown_keys or num_unscored:
        log.warning(
            "%s has %d unknown keys and lacks %d subscribers",
            path,
            num_unknown_keys,
            num_unscored,
        )
    return joined.filter("cohort IS NOT NULL").drop("lines", "impossible")
