"""Loss function for evaluating churn probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities this far from 0 and 1 so that a confident wrong prediction has a finite loss.
CLIP_EPSILON = 1e-15


def row_log_loss(score_col: str = "score", label_col: str = "is_churn") -> Column:
    """Return the per-row log loss (natural log), or null if the score or label is missing."""
    clipped = f"greatest(least({score_col}, 1 - {CLIP_EPSILON}D), {CLIP_EPSILON}D)"
    # least and greatest skip nulls, so without the guard a missing score would count as 1.
    return F.expr(
        f"""CASE WHEN {score_col} IS NOT NULL AND NOT isnan({score_col})
                 THEN -({label_col} * ln({clipped}) + (1 - {label_col}) * ln(1 - {clipped})) END"""
    )
