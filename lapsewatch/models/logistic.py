"""L2-regularised logistic regression, converged tightly so that scores are solver-independent."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.vectors import feature_vector
from lapsewatch.operators.sampling import ClassCounts


def logistic_scores(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], penalty: float
) -> DataFrame:
    """Fit on ``train_df`` and add a ``score`` to ``scoring_df``, treating null features as 0.

    The fit minimises the mean log loss plus ``penalty`` times the sum of the squared weights of the
    standardised features. The minimum is unique, so the scores do not depend on a random seed.
    """
    counts = ClassCounts.of(train_df)
    if not (counts.stayers and counts.churners):
        return scoring_df.withColumn("score", F.lit(counts.churn_rate))
    feature_exprs = _standardise_features(train_df, features)
    vector = array_to_vector(F.array(*map(F.expr, feature_exprs))).alias("features")
    # MLlib halves its penalty term.
    estimator = LogisticRegression(labelCol="is_churn", regParam=2 * penalty, tol=1e-9)
    model = estimator.fit(train_df.select("is_churn", vector))
    terms = ["1D", *feature_exprs]
    weights = np.array([model.intercept, *model.coefficients])
    return scoring_df.withColumn(
        "score",
        _predict_probability(terms, _newton_step(train_df, terms, weights, penalty)),
    )


def _standardise_features(train_df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return a SQL z-score expression for each feature, or 0 for a constant feature."""
    summary = Summarizer.metrics("mean", "std").summary(feature_vector(features))
    means, stddevs = train_df.select(summary).collect()[0][0]
    return [
        f"(coalesce({feature}, 0) - ({mean}D)) / {stddev}D" if stddev else "0D"
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    ]


def _predict_probability(terms: Sequence[str], weights: np.ndarray) -> Column:
    margin = " + ".join(
        f"({w}D) * {term}" for w, term in zip(weights, terms, strict=True)
    )
    return F.expr(f"1 / (1 + exp(-({margin})))")


def _newton_step(
    train_df: DataFrame, terms: Sequence[str], weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Refine the weights with one Newton step, doubling MLlib's roughly seven correct digits."""
    gradient_exprs = [f"avg((_chance - is_churn) * {term})" for term in terms]
    hessian_exprs = [
        f"avg(_chance * (1 - _chance) * {a} * {b})" for a in terms for b in terms
    ]
    loss_gradient, loss_hessian = (
        train_df.withColumn("_chance", _predict_probability(terms, weights))
        .selectExpr(
            f"array({', '.join(gradient_exprs)})", f"array({', '.join(hessian_exprs)})"
        )
        .collect()[0]
    )
    ridge = np.diag([0] + [2 * penalty] * (len(terms) - 1))
    hessian = np.reshape(loss_hessian, ridge.shape) + ridge
    return (
        weights
        - np.linalg.lstsq(hessian, loss_gradient + ridge @ weights, rcond=None)[0]
    )
