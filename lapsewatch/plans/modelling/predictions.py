"""Probability calibration and per-feature explanations for churn predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.cohorts import HISTORY, filter_by_cohort
from lapsewatch.features.store import open_features
from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.functions.vectors import feature_array
from lapsewatch.models.calibration import Calibration
from lapsewatch.models.cohort_models import fit_history_model, modelling_table
from lapsewatch.models.explanations import explain
from lapsewatch.models.outputs import RunOutputs
from lapsewatch.models.presets import Preset
from lapsewatch.scratch import resolve_output_dir, scratch_table, create_small_df
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.csv_files import read_predictions, write_predictions
from lapsewatch.sources.schemas import to_ddl
from lapsewatch.sources.tables import ParquetTables

_EXPLANATION_SCHEMA = {
    "msno": "string",
    "score": "double",
    "base_log_odds": "double",
    "contributions": "array<double>",
    "top_feature": "string",
    "top_value": "double",
}


def calibrate_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Fit a calibration mapping for each past predictions file against the training labels.

    Uses each subscriber's last score in a file, clipped to [0, 1]. Saves the mappings for
    ``calibrate_file``, and returns every labelled score with its calibrated value.
    """
    tables = ParquetTables(spark, data_dir, out_dir)
    latest_scores = (
        tables.read("past_predictions")
        .filter("score IS NOT NULL AND NOT isnan(score)")
        .groupBy("file_name", "msno")
        .agg(F.expr("max_by(if(score > 0, least(score, 1), 0), row_id) AS score"))
    )
    labelled = latest_scores.join(tables.population(cycle.train), "msno")
    labelled = scratch_table(labelled.select("file_name", "msno", "is_churn", "score"))
    calibration = Calibration.fit(labelled, by="file_name")
    calibration.save(
        spark, f"{resolve_output_dir(spark, out_dir)}/calibration/mappings"
    )
    return calibration.apply(labelled)


def calibrate_file(
    spark: SparkSession, predictions: str, out_dir: str, like: str
) -> DataFrame:
    """Calibrate new ``predictions`` using the saved mapping for the past file named by ``like``."""
    calibration = Calibration.load(spark, f"{out_dir}/calibration/mappings")
    if like not in calibration.mappings:
        raise ValueError(f"there are mappings only for {list(calibration.mappings)}")
    scores = read_predictions(spark, predictions).withColumn(
        calibration.by, F.lit(like)
    )
    calibrated = calibration.apply(scores).selectExpr("msno", "calibrated AS score")
    return write_predictions(calibrated, f"{out_dir}/calibration/predictions")


def explain_churn_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    preset: str = "default",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Decompose the score of each subscriber with payments into per-feature contributions.

    Includes the name and value of the feature with the largest positive contribution, and writes
    the feature names in the order of the ``contributions`` array. Returns no rows if the training
    data does not contain both classes, since no model can be fitted.
    """
    feature_source = open_features(spark, data_dir, out_dir)
    modelling_df = modelling_table(
        filter_by_cohort(feature_source.matrix(cycle.current), HISTORY), seed
    )
    train_df = modelling_df.filter(cycle.train.lists_row)
    model = fit_history_model(
        train_df, feature_source.names(), Preset.parse(preset), seed
    )
    names_df = create_small_df(
        spark, enumerate(model.features, start=1), "place int, feature string"
    )
    RunOutputs(spark, out_dir, preset).write_report(
        "explained_features", names_df, "place"
    )
    if not model.trees:
        return create_small_df(spark, [], to_ddl(_EXPLANATION_SCHEMA))

    max_contribution = F.array_max("contributions")
    top_index = F.when(
        max_contribution > 0, F.array_position("contributions", max_contribution) - 1
    ).cast("int")
    top_feature_cols = {
        "top_feature": F.get(F.lit(list(model.features)), top_index),
        "top_value": F.get(feature_array(model.features), top_index),
    }
    explained = explain(model, model.score(modelling_df.filter(cycle.score.lists_row)))
    return explained.withColumns(top_feature_cols).select(*_EXPLANATION_SCHEMA)
