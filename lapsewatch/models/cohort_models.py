"""Per-cohort models: all features for subscribers with payments, otherwise profile features."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.cohorts import HISTORY, PROFILE_ONLY, UNKNOWN, filter_by_cohort
from lapsewatch.features.profiles import CORE_PROFILE_FEATURES
from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models.bagging import BaggedModel
from lapsewatch.models.boosting import BoostedModel, fit_boosted_trees
from lapsewatch.models.presets import Preset
from lapsewatch.operators.sampling import is_holdout
from lapsewatch.operators.selection import drop_correlated, drop_near_constant
from lapsewatch.scratch import scratch_table
from lapsewatch.session import computing_features, run_concurrently
from lapsewatch.sources.saved import VersionedFolder

UNKNOWN_SCORE = 0.5


@dataclass(frozen=True)
class CohortModels:
    history: BoostedModel | BaggedModel
    profile_only: BoostedModel

    @property
    def by_cohort(self) -> dict[str, BoostedModel | BaggedModel]:
        fallback_model = BoostedModel((), UNKNOWN_SCORE)
        return {
            HISTORY: self.history,
            PROFILE_ONLY: self.profile_only,
            UNKNOWN: fallback_model,
        }

    def score(
        self, matrix: DataFrame, name: str = "score", nulls_as_zero: bool = False
    ) -> DataFrame:
        """Add each row's churn probability, using the model for its ``cohort``.

        The feature matrix is scanned once, so it need not be materialised. Any extra columns that
        a model adds are null for other cohorts.
        """
        df = matrix.filter(F.col("cohort").isin(*self.by_cohort))
        cols_by_output = defaultdict(list)
        for cohort, model in self.by_cohort.items():
            num_columns = len(df.columns)
            prefix = f"_{cohort}"
            df = model.score(df, prefix, nulls_as_zero, wanted=f"cohort = '{cohort}'")
            for added_col in df.columns[num_columns:]:
                cols_by_output[name + added_col.removeprefix(prefix)].append(added_col)
        coalesced = {
            output_col: F.coalesce(*cols) for output_col, cols in cols_by_output.items()
        }
        return df.withColumns(coalesced).drop(*df.columns[len(matrix.columns) :])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save both models as a new version in ``folder``."""

        def write_models(path: str) -> None:
            self.history.save(spark, f"{path}/{HISTORY}")
            self.profile_only.save(spark, f"{path}/{PROFILE_ONLY}")

        VersionedFolder(spark, folder).publish(
            write_models, bagged=isinstance(self.history, BaggedModel)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CohortModels":
        """Load the latest saved version of the models."""
        version = VersionedFolder(spark, folder).current()
        history_cls = BaggedModel if version.note["bagged"] else BoostedModel
        load_tasks = [
            partial(history_cls.load, spark, f"{version.path}/{HISTORY}"),
            partial(BoostedModel.load, spark, f"{version.path}/{PROFILE_ONLY}"),
        ]
        return cls(*run_concurrently(spark, load_tasks))


def with_holdout_flag(matrix: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Flag 20% of the trainable rows as ``held_out``."""
    is_trainable = F.expr(f"is_churn IS NOT NULL AND cohort != '{UNKNOWN}'")
    return matrix.withColumn("held_out", is_trainable & is_holdout(seed))


def modelling_table(matrix: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Materialise the feature matrix for reuse, with 20% of the trainable rows ``held_out``.

    Training, holdout and scoring rows are stored in separate files, since most queries read only
    one of these splits.
    """
    with computing_features(matrix.sparkSession):
        return scratch_table(
            with_holdout_flag(matrix, seed), split_by=["held_out", "population"]
        )


def split_train_holdout(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter("NOT held_out"), rows.filter("held_out")


def fit_history_model(
    training: DataFrame,
    features: Sequence[str],
    preset: Preset,
    seed: int = DEFAULT_SEED,
    decorrelate: bool = False,
) -> BoostedModel:
    """Fit the model for subscribers with payments, dropping features near-constant among them."""
    cohort_df = filter_by_cohort(training, HISTORY)
    selected_features = drop_near_constant(cohort_df, features)
    if decorrelate:
        selected_features = drop_correlated(cohort_df, selected_features)
    return fit_boosted_trees(
        *split_train_holdout(cohort_df), selected_features, preset.history, seed
    )


def fit_profile_model(
    training: DataFrame,
    features: Sequence[str],
    preset: Preset,
    seed: int = DEFAULT_SEED,
) -> BoostedModel:
    """Fit the model for profile-only subscribers on the core profile features in ``features``."""
    cohort_df = filter_by_cohort(training, PROFILE_ONLY)
    profile_features = [
        feature for feature in features if feature in CORE_PROFILE_FEATURES
    ]
    return fit_boosted_trees(
        *split_train_holdout(cohort_df), profile_features, preset.profile_only, seed
    )


def fit_cohort_models(
    training: DataFrame,
    features: Sequence[str],
    preset: Preset,
    seed: int = DEFAULT_SEED,
    decorrelate: bool = False,
) -> CohortModels:
    """Fit both models concurrently on the labelled rows of a :func:`modelling_table`."""
    fit_tasks = [
        partial(fit_history_model, training, features, preset, seed, decorrelate),
        partial(fit_profile_model, training, features, preset, seed),
    ]
    return CohortModels(*run_concurrently(training.sparkSession, fit_tasks))
