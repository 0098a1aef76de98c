"""End-to-end pipeline from a directory of raw CSV files to the predictions file.

The directory contains ``train_population``, ``score_population``, ``members``, ``payments`` and
``activity_logs``, each as one ``.csv`` file or a directory of them. Every step saves its output in
``out_dir``, and a restarted run resumes after the last completed step.

Malformed rows are excluded and quarantined with their error in ``extracts/<cutoff>/damaged/``, and
their count is logged.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features.store import FeatureStore
from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.models.cohort_models import fit_cohort_models, modelling_table
from lapsewatch.models.outputs import RunOutputs
from lapsewatch.models.presets import Preset
from lapsewatch.scratch import checkpoint, temporary_tables
from lapsewatch.session import run_concurrently
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.csv_files import LINE_METADATA_COLUMNS
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.schemas import ACTIVITY_METRICS, SOURCE_TABLES
from lapsewatch.sources.tables import CsvTables

log = logging.getLogger(__name__)


def features_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    metrics: tuple[str, ...] = (),
    multiline: bool = False,
) -> DataFrame:
    """Extract the populations' rows from raw CSV files and save their features, without training.

    ``metrics`` overrides the five default numeric columns of the activity logs. ``multiline``
    allows line breaks in quoted fields. Returns the feature matrix.
    """
    return _extract_population_tables(
        spark, data_dir, out_dir, cycle, metrics, multiline
    ).matrix(cycle.current)


def churn_run_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    metrics: tuple[str, ...] = (),
    multiline: bool = False,
    preset: str = "default",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write predictions and feature importances from raw CSV files. Returns the predictions."""
    store = _extract_population_tables(
        spark, data_dir, out_dir, cycle, metrics, multiline
    )
    modelling_df = modelling_table(store.matrix(cycle.current), seed)
    train_df = modelling_df.filter(cycle.train.lists_row)
    scoring_df = modelling_df.filter(cycle.score.lists_row)
    models = fit_cohort_models(train_df, store.names(), Preset.parse(preset), seed)
    outputs = RunOutputs(spark, out_dir, preset)
    outputs.write_importance(models.history)
    return outputs.write_scores(
        checkpoint(models.score(scoring_df).select("msno", "cohort", "score"))
    )


def _extract_population_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cycle: Cycle,
    metrics: tuple[str, ...],
    multiline: bool,
) -> FeatureStore:
    """Save the populations' rows from each table as Parquet, skipping tables already extracted."""
    metric_types = dict.fromkeys(metrics, "double") or ACTIVITY_METRICS
    extracts_dir = f"{out_dir}/extracts/{cycle.score.cutoff}"
    tables = CsvTables(spark, data_dir, extracts_dir, metric_types, multiline)

    def extract_table(table_name: str) -> None:
        if tables.saved(table_name).latest():
            return
        with temporary_tables(spark) as materialize:
            parsed_df = materialize(tables.checked(table_name))
            quarantine = SavedTable(spark, f"{extracts_dir}/damaged/{table_name}")
            quarantine.replace(
                parsed_df.filter("fault IS NOT NULL").select(*LINE_METADATA_COLUMNS)
            )
            if error_counts := dict(
                quarantine.read().groupBy("fault").count().collect()
            ):
                log.warning(
                    "%s: set aside %s in %s",
                    table_name,
                    error_counts,
                    quarantine.folder,
                )
            valid_df = parsed_df.filter("fault IS NULL").drop(*LINE_METADATA_COLUMNS)
            extract_df = (
                valid_df
                if table_name in cycle.tables
                else tables.listed(valid_df, cycle.tables)
            )
            tables.saved(table_name).replace(extract_df, damaged_lines=error_counts)

    # Extract the population tables first so that the other extracts do not have to re-parse them.
    for table_names in (cycle.tables, SOURCE_TABLES):
        run_concurrently(spark, [partial(extract_table, name) for name in table_names])
    return FeatureStore(tables, out_dir)
