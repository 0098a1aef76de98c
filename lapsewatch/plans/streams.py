"""Streaming jobs that ingest the Parquet files arriving in an ``inbox`` directory.

Each job processes the files added since its last run in ``out_dir`` and returns its output table.
If ``every`` is set to a trigger interval, such as ``"5 minutes"``, the job keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features.store import FeatureStore
from lapsewatch.models.outputs import RunOutputs
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.tables import ParquetTables
from lapsewatch.streaming.activity import ActivityWindowAggregator, PopulationExtract
from lapsewatch.streaming.follower import read_file_stream
from lapsewatch.streaming.payments import PaymentCounters, RecentChangeTracker
from lapsewatch.streaming.scoring import StreamingScorer, cluster_by_key_bucket


def stream_payment_counters(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update each subscriber's payment, cancellation and auto-renewal counts."""
    job = PaymentCounters(spark, f"{out_dir}/streams/payment_counters")
    return job.run(read_file_stream(spark, inbox, "payments"), every)


def stream_recent_changes(
    spark: SparkSession, inbox: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Track each subscriber's latest subscription terms and whether they changed recently."""
    job = RecentChangeTracker(spark, f"{out_dir}/streams/recent_changes")
    return job.run(read_file_stream(spark, inbox, "payments"), every)


def stream_activity_windows(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate weekly and monthly usage up to the scoring cutoff."""
    cutoff = cycle.score.cutoff
    job = ActivityWindowAggregator(
        spark, f"{out_dir}/streams/activity_windows/{cutoff}", cutoff
    )
    return job.run(read_file_stream(spark, inbox, "activity_logs"), every)


def stream_population_extract(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    every: str | None = None,
) -> DataFrame:
    """Append the populations' complete log rows to an extract, deduplicating redelivered rows."""
    subscribers = ParquetTables(spark, data_dir, out_dir).keys_of(*cycle.tables)
    job = PopulationExtract(spark, f"{out_dir}/streams/population_extract", subscribers)
    return job.run(read_file_stream(spark, inbox, "activity_logs"), every)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    out_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    run: str = "default",
    every: str | None = None,
) -> DataFrame:
    """Score subscribers as their keys arrive, using the models saved by an earlier ``run``."""
    scores_dir = f"{out_dir}/streams/scores/{cycle.score.cutoff}"
    # Materialize the feature matrix once so micro-batches don't have to rejoin every feature block.
    feature_table = SavedTable(spark, f"{scores_dir}/features")
    if not feature_table.latest():
        features = FeatureStore.open(spark, data_dir, out_dir).matrix([cycle.score])
        feature_table.replace(cluster_by_key_bucket(features))
    models = RunOutputs(spark, out_dir, run).load_models()
    job = StreamingScorer(
        spark, f"{scores_dir}/predictions", models, feature_table.read()
    )
    return job.run(read_file_stream(spark, inbox, cycle.score.table), every)
