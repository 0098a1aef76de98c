"""Evaluation metrics. Inputs have a ``score`` column and, where needed, an ``is_churn`` label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.losses import row_log_loss
from lapsewatch.operators.ordering import with_row_number, with_running_total
from lapsewatch.operators.quantiles import describe_by_group

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Magnitudes below this threshold are floating-point noise and are reported as 0.
TOLERANCE = 1e-9


def with_overall_group(df: DataFrame, column: str) -> DataFrame:
    """Duplicate each row with ``column`` set to ``'all'``, so grouping yields an overall row."""
    return df.withColumn(column, F.expr(f"explode(array(string({column}), 'all'))"))


def log_loss(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``subscribers`` and ``unscored`` rows per group, with the scored rows' ``log_loss``."""
    losses_df = scores_df.select(*by, row_log_loss().alias("loss"))
    return losses_df.groupBy(*by).agg(
        F.expr("count(*) AS subscribers"),
        F.expr("count_if(loss IS NULL) AS unscored"),
        F.expr("avg(loss) AS log_loss"),
    )


def overall_log_loss(scores_df: DataFrame) -> float | None:
    """Return the log loss over all scored rows, or None if there are none."""
    return log_loss(scores_df).collect()[0].log_loss


def basic_score_stats(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the score count, mean, standard deviation, min, max and count above 0.5 per group."""
    return scores_df.groupBy(*by).agg(
        F.expr("count(score) AS subscribers"),
        F.expr("avg(score) AS mean_score"),
        F.expr(
            f"if(stddev_samp(score) < {TOLERANCE}, 0D, stddev_samp(score)) AS sd_score"
        ),
        F.expr("min(score) AS min_score"),
        F.expr("max(score) AS max_score"),
        F.expr("count_if(score > 0.5) AS above_half"),
    )


def summarise_scores(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return :func:`basic_score_stats` plus exact quartiles. Scans ``scores_df`` twice."""
    quartiles_df = describe_by_group(scores_df, by, "score", QUARTILES).select(
        *by, *QUARTILES
    )
    columns = [
        "subscribers",
        "mean_score",
        "sd_score",
        "min_score",
        *QUARTILES,
        "max_score",
    ]
    return (
        basic_score_stats(scores_df, by)
        .join(quartiles_df, list(by))
        .select(*by, *columns, "above_half")
    )


def class_separation_stats(
    df: DataFrame, by: Sequence[str], value_col: str = "score"
) -> DataFrame:
    """Compute class counts, class means and the ROC AUC (``roc_area``) of ``value_col`` per group.

    The AUC is the exact fraction of churner/non-churner pairs in which the churner has the higher
    value, with ties counting as half. It is derived from counts per distinct value, which avoids a
    cross join. Rows with a null value are ignored.
    """
    counts_df = df.groupBy(*by, value_col).agg(
        F.expr(f"count_if(is_churn = 1 AND {value_col} IS NOT NULL) AS churners"),
        F.expr(f"count_if(is_churn = 0 AND {value_col} IS NOT NULL) AS stayers"),
    )
    cumulative_df = with_running_total(
        counts_df, by, [value_col], "stayers", "stayers_so_far"
    )
    u_statistic = "sum(churners * (stayers_so_far - stayers / 2))"
    return cumulative_df.groupBy(*by).agg(
        F.expr("sum(churners) AS churners"),
        F.expr("sum(stayers) AS stayers"),
        F.expr(
            f"try_divide(sum(churners * double({value_col})), sum(churners)) AS churn_mean"
        ),
        F.expr(
            f"try_divide(sum(stayers * double({value_col})), sum(stayers)) AS stay_mean"
        ),
        F.expr(
            f"try_divide({u_statistic}, double(sum(churners)) * sum(stayers)) AS roc_area"
        ),
    )


def compute_roc_auc(scores_df: DataFrame) -> float | None:
    """Return the exact ROC AUC over all scored rows, or None unless both classes are present."""
    return class_separation_stats(scores_df, []).collect()[0].roc_area


def lift_by_decile(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute churn rate, lift and cumulative gain per group and score decile, riskiest first."""
    ranked_df = with_row_number(
        scores_df, by, [F.desc("score"), "msno"], "place", total="group_size"
    )
    decile = F.expr("int(10 * (place - 1) DIV group_size) + 1 AS decile")
    deciles_df = ranked_df.groupBy(*by, decile).agg(
        F.expr("count(*) AS subscribers"),
        F.expr("count_if(is_churn = 1) AS churners"),
        # Clamp so that rounding cannot push the mean of tied scores above the previous decile's.
        F.expr("greatest(least(avg(score), max(score)), min(score)) AS mean_score"),
        F.expr("count_if(is_churn = 1) / count(*) AS churn_rate"),
    )
    window = Window.partitionBy(*by)
    total_churners = F.sum("churners").over(window)
    lift = F.try_divide(
        "churn_rate", total_churners / F.sum("subscribers").over(window)
    )
    cumulative_gain = F.try_divide(
        F.sum("churners").over(window.orderBy("decile")), total_churners
    )
    return deciles_df.withColumns({"lift": lift, "captured_share": cumulative_gain})


def compute_churn_rates(labelled_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``subscribers``, ``churners`` and ``churn_rate`` per group."""
    return labelled_df.groupBy(*by).agg(
        F.expr("count(*) AS subscribers"),
        F.expr("count_if(is_churn = 1) AS churners"),
        F.expr("count_if(is_churn = 1) / count(*) AS churn_rate"),
    )
