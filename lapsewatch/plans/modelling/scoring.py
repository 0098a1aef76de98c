"""Jobs that fit the cohort models and write a churn probability for every subscriber.

Each job writes under ``<out_dir>/<preset>/``: ``predictions`` and ``score_report`` as CSV,
and, where documented, ``feature_importance`` and ``models``. Any ``preset`` argument accepts
hyperparameter overrides after the name, as in ``default,rounds=80,history.depth=6``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.blocks import COHORTS, MATRIX_BLOCKS, WITH_PRIOR_YEARS
from lapsewatch.features.cohorts import HISTORY, filter_by_cohort
from lapsewatch.features.profiles import CORE_PROFILE_FEATURES, ENCODED_COLUMNS
from lapsewatch.features.store import FeatureStore
from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models.bagging import fit_bagged_trees
from lapsewatch.models.boosting import BoostedModel
from lapsewatch.models.cohort_models import (
    CohortModels,
    fit_cohort_models,
    fit_profile_model,
    split_train_holdout,
    modelling_table,
    with_holdout_flag,
)
from lapsewatch.models.outputs import RunOutputs
from lapsewatch.models.presets import Preset
from lapsewatch.scratch import checkpoint
from lapsewatch.session import computing_features, run_concurrently
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.schemas import quoted

BAGGED_BLOCKS = ("transaction_profile", "activity_monthly")

CUSTOM_PRESET = "default,rounds=60,rate=0.1,depth=6,min_leaf_rows=20,row_share=0.8,feature_share=0.8"

_SUBSCRIBER_COLUMNS = ("population", "msno", "cohort", "held_out")


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    preset: str = "default",
    without: tuple[str, ...] = (),
    prior_years: bool = False,
    decorrelate: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit one model per cohort, score both populations, and write predictions and importances.

    ``without`` lists features to exclude, ``prior_years`` adds that block, and ``decorrelate``
    drops highly correlated features. ``feature_set_ablation`` measures the effect of each option.
    """
    store = FeatureStore.open(spark, data_dir, out_dir)
    blocks = WITH_PRIOR_YEARS if prior_years else MATRIX_BLOCKS
    features = store.names(blocks, without)
    modelling_df = modelling_table(store.matrix(cycle.current, blocks), seed)
    train_df = modelling_df.filter(cycle.train.lists_row)
    models = fit_cohort_models(
        train_df, features, Preset.parse(preset), seed, decorrelate
    )
    scores = checkpoint(
        models.score(modelling_df).select(*_SUBSCRIBER_COLUMNS, "score")
    )
    outputs = RunOutputs(spark, store.folder, preset)
    outputs.write_scores(scores.filter(cycle.score.lists_row))
    outputs.write_importance(models.history)
    return scores


def train_and_score_alternate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and score with more rounds of shallower trees, and no subsampling in the main model."""
    return train_and_score(
        spark, data_dir, out_dir, cycle, preset="alternate", seed=seed
    )


def missing_aware_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    preset: str = CUSTOM_PRESET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and score with trees that distinguish missing values from 0, and report the effect.

    Each row also includes the model's rounds and depth, the subscriber's number of missing inputs,
    and the same model's score with those inputs filled with 0.
    """
    store = FeatureStore.open(spark, data_dir, out_dir)
    settings = Preset.parse(f"{preset},keep_missing=true")
    # Both populations share one scan of each source, but only the training rows are read twice.
    store.build([COHORTS, *MATRIX_BLOCKS], cycle.current)
    scoring_df = with_holdout_flag(store.matrix([cycle.score]), seed)
    train_df = modelling_table(store.matrix([cycle.train]), seed)
    models = fit_cohort_models(train_df, store.names(), settings, seed)
    with computing_features(spark):
        scores = checkpoint(
            _score_with_and_without_zero_fill(models, scoring_df.unionByName(train_df))
        )
    outputs = RunOutputs(spark, store.folder, "missing_aware")
    outputs.write_scores(scores.filter(cycle.score.lists_row))
    return scores


def bagged_train_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    bags: int = 2,
    preset: str = "bagged",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train one model per bag and average their scores for subscribers with payments.

    Bags are stratified. Only the payment profile, the monthly usage and the core profile
    features are used, unpruned; subscribers without payments are scored on the raw profile columns.
    """
    store = FeatureStore.open(spark, data_dir, out_dir)
    settings = Preset.parse(preset)
    modelling_df = modelling_table(store.matrix(cycle.current, BAGGED_BLOCKS), seed)
    train_df = modelling_df.filter(cycle.train.lists_row)
    fit_df, holdout_df = split_train_holdout(filter_by_cohort(train_df, HISTORY))
    features = [*store.columns(*BAGGED_BLOCKS), *CORE_PROFILE_FEATURES]
    fit_tasks = [
        partial(
            fit_bagged_trees,
            fit_df,
            holdout_df,
            features,
            settings.history,
            bags,
            seed=seed,
        ),
        partial(fit_profile_model, train_df, list(ENCODED_COLUMNS), settings, seed),
    ]
    scored = CohortModels(*run_concurrently(spark, fit_tasks)).score(modelling_df)
    bag_score_exprs = [
        f"if(cohort = '{HISTORY}', score_{bag}, NULL) AS score_{bag}"
        for bag in range(bags)
    ]
    scores = checkpoint(
        scored.selectExpr(*_SUBSCRIBER_COLUMNS, *bag_score_exprs, "score")
    )
    RunOutputs(spark, store.folder, preset).write_scores(
        scores.filter(cycle.score.lists_row)
    )
    return scores


def train_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    preset: str = "default",
    without: tuple[str, ...] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save the cohort models for later scoring. Returns the feature importances."""
    store = FeatureStore.open(spark, data_dir, out_dir)
    models = _fit_and_save(store, store.names(without=without), cycle, preset, seed)
    return RunOutputs(spark, out_dir, preset).write_importance(models.history)


def score_population(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    run: str = "default",
) -> DataFrame:
    """Write predictions from saved models, without reading any labels.

    ``run`` is the preset that ``train_models`` used, or ``tuned`` for the best model from a
    hyperparameter search.
    """
    outputs = RunOutputs(spark, out_dir, run)
    models = outputs.load_models()
    matrix = FeatureStore.open(spark, data_dir, out_dir).matrix([cycle.score])
    scores = _score_and_checkpoint(models, matrix)
    outputs.write_scores(scores)
    return scores


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    preset: str = "default",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit, save and reload the models, and return the in-memory and reloaded models' scores."""
    store = FeatureStore.open(spark, data_dir, out_dir)
    # Both populations share one scan of each source, but each is joined separately.
    store.build([COHORTS, *MATRIX_BLOCKS], cycle.current)
    scoring_df = store.matrix([cycle.score])
    models = _fit_and_save(store, store.names(), cycle, preset, seed)
    in_memory_scores = _score_and_checkpoint(models, scoring_df)
    reloaded_scores = score_population(spark, data_dir, store.folder, cycle, preset)
    return reloaded_scores.join(
        in_memory_scores.selectExpr("msno", "score AS score_before_saving"), "msno"
    )


def _score_and_checkpoint(models: CohortModels, matrix: DataFrame) -> DataFrame:
    return checkpoint(models.score(matrix).select("msno", "cohort", "score"))


def _score_with_and_without_zero_fill(
    models: CohortModels, table: DataFrame
) -> DataFrame:
    def build_diagnostics(model: BoostedModel) -> Column:
        null_checks = ", ".join(f"{quoted(name)} IS NULL" for name in model.features)
        return F.struct(
            F.lit(model.rounds or None).cast("int").alias("rounds_used"),
            F.lit(model.depth).cast("int").alias("depth_used"),
            F.expr(f"size(array_remove(array({null_checks or 'false'}), false))").alias(
                "missing_inputs"
            ),
        )

    cohort_diagnostics = (
        F.when(F.col("cohort") == cohort, build_diagnostics(model))
        for cohort, model in models.by_cohort.items()
    )
    scored = models.score(models.score(table), "zero_filled_score", nulls_as_zero=True)
    with_diagnostics = scored.withColumn("_sizes", F.coalesce(*cohort_diagnostics))
    return with_diagnostics.select(
        *_SUBSCRIBER_COLUMNS, "_sizes.*", "score", "zero_filled_score"
    )


def _fit_and_save(
    store: FeatureStore, features: list[str], cycle: Cycle, preset: str, seed: int
) -> CohortModels:
    train_df = modelling_table(store.matrix([cycle.train]), seed)
    models = fit_cohort_models(train_df, features, Preset.parse(preset), seed)
    RunOutputs(store.tables.spark, store.folder, preset).save_models(models)
    return models
