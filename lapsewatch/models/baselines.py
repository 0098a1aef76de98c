"""Rule-based baselines that need no training, used to benchmark the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Churn probabilities for subscribers who churned, were retained or were absent in the last period.
PRIOR_CHURN_SCORE = 0.95
PRIOR_RETAINED_SCORE = 0.05
UNSEEN_SCORE = 0.1


def carry_forward(subscribers: DataFrame, previous_labels: DataFrame) -> DataFrame:
    """Add a ``score`` based on the last period's label. Conflicting labels count as retained."""
    outcomes = previous_labels.groupBy("msno").agg(F.min("is_churn").alias("_outcome"))
    score = (
        F.when(F.col("_outcome") == 1, PRIOR_CHURN_SCORE)
        .when(F.col("_outcome") == 0, PRIOR_RETAINED_SCORE)
        .otherwise(UNSEEN_SCORE)
    )
    return (
        subscribers.join(outcomes, "msno", "left")
        .withColumn("score", score)
        .drop("_outcome")
    )
