"""Calibrate scores to observed churn rates with one isotonic regression per scorer."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.session import run_concurrently
from lapsewatch.sources.saved import VersionedFolder

# Each scorer needs a separate fit, so cap the number of scorers. Scores are not limited.
MAX_SCORERS = 1000


@dataclass(frozen=True)
class Calibration:
    """Isotonic models that calibrate ``score``, one for each value of the ``by`` column."""

    by: str
    mappings: dict[str, IsotonicRegressionModel]

    @classmethod
    def fit(cls, labelled_df: DataFrame, by: str) -> "Calibration":
        """Fit the non-decreasing mappings that minimise squared error against ``is_churn``."""
        scorers = sorted(
            name for (name,) in labelled_df.select(by).distinct().take(MAX_SCORERS + 1)
        )
        if len(scorers) > MAX_SCORERS:
            raise ValueError(f"{by} has more than {MAX_SCORERS} values")

        def fit_scorer(scorer: str) -> IsotonicRegressionModel:
            regression = IsotonicRegression(featuresCol="score", labelCol="is_churn")
            scorer_df = labelled_df.filter(F.col(by) == scorer)
            return regression.setPredictionCol("calibrated").fit(scorer_df)

        models = run_concurrently(
            labelled_df.sparkSession, [partial(fit_scorer, name) for name in scorers]
        )
        return cls(by, dict(zip(scorers, models, strict=True)))

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add a ``calibrated`` column, interpolating between fitted scores.

        The result is null if the score is null or NaN, or if the scorer has no model.
        """
        can_calibrate = (
            F.col(self.by).isin(*self.mappings)
            & F.nanvl("score", F.lit(None)).isNotNull()
        )
        calibrated_dfs = [
            model.transform(scores.filter(can_calibrate & (F.col(self.by) == scorer)))
            for scorer, model in self.mappings.items()
        ]
        uncalibrated_df = scores.filter(~can_calibrate.eqNullSafe(True)).selectExpr(
            "*", "double(NULL) AS calibrated"
        )
        return reduce(DataFrame.union, calibrated_dfs, uncalibrated_df)

    def save(self, spark: SparkSession, folder: str) -> None:
        def write_models(path: str) -> None:
            models = enumerate(self.mappings.values())
            run_concurrently(
                spark, [partial(model.save, f"{path}/{i}") for i, model in models]
            )

        VersionedFolder(spark, folder).publish(
            write_models, by=self.by, scorers=list(self.mappings)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Calibration":
        _, path, metadata = VersionedFolder(spark, folder).current()
        paths = {name: f"{path}/{i}" for i, name in enumerate(metadata["scorers"])}
        return cls(
            metadata["by"],
            {name: IsotonicRegressionModel.load(paths[name]) for name in paths},
        )
