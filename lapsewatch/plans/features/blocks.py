"""Jobs that build the feature blocks and feature matrix for the training and scoring populations."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.activity import (
    MONTHS,
    PRIOR_YEARS,
    STATISTICS,
    WEEKS,
    metric_statistics,
)
from lapsewatch.features.blocks import (
    COHORTS,
    FEATURE_BLOCKS,
    MATRIX_BLOCKS,
    WITH_PRIOR_YEARS,
)
from lapsewatch.features.payments import most_frequent_plan_attributes
from lapsewatch.features.profiles import encode_profiles
from lapsewatch.features.store import FeatureStore, open_features
from lapsewatch.functions.vectors import unpivot_features
from lapsewatch.scratch import resolve_output_dir, create_small_df
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.saved import PartitionedTable
from lapsewatch.sources.schemas import quoted
from lapsewatch.sources.tables import ParquetTables

BILLING_LOG_COLUMNS = (
    *("msno", "transaction_date"),
    *("payment_plan_days", "plan_list_price", "actual_amount_paid"),
)


def transaction_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Save 54 features of each subscriber's payment history: counts, plans, changes and recency."""
    return FeatureStore.open(spark, data_dir, out_dir).block(
        "transaction_profile", cycle.current
    )


def transaction_dynamics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Save 32 features describing changes in each subscriber's plan, price and renewal interval."""
    return FeatureStore.open(spark, data_dir, out_dir).block(
        "transaction_dynamics", cycle.current
    )


def activity_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Save each subscriber's usage statistics for the two months before the cutoff."""
    return FeatureStore.open(spark, data_dir, out_dir).block(
        "activity_monthly", cycle.current
    )


def activity_weekly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Save each subscriber's usage statistics for the two weeks before the cutoff."""
    return FeatureStore.open(spark, data_dir, out_dir).block(
        "activity_weekly", cycle.current
    )


def activity_prior_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Save each subscriber's usage statistics for two long periods in earlier years."""
    return FeatureStore.open(spark, data_dir, out_dir).block(
        "activity_prior_years", cycle.current
    )


def any_metric_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Save statistics for every metric in the usage and billing logs, per subscriber and period.

    Every column other than the key and date is treated as a metric, so the output is in long
    format: one row per source, subscriber, non-empty period and metric.
    """
    tables = ParquetTables(spark, data_dir, out_dir)
    log_sources = {
        "usage": (tables.activity_logs, "log_date"),
        "billing": (tables.payments.select(*BILLING_LOG_COLUMNS), "transaction_date"),
    }
    table_path = f"{resolve_output_dir(spark, out_dir)}/metric_features"
    table = PartitionedTable(spark, table_path, ["source", "population", "cutoff"])
    roster = tables.roster(*cycle.current)
    partitions = []
    for source, (log_df, date_col) in log_sources.items():
        source_partitions = [
            (source, s.population, s.cutoff.isoformat()) for s in cycle.current
        ]
        stats_df = metric_statistics(
            roster, log_df, date_col, WEEKS + MONTHS + PRIOR_YEARS
        )
        table.save(stats_df.withColumn("source", F.lit(source)), source_partitions)
        partitions += source_partitions
    value_cols = (f"{stat}_value" for stat in STATISTICS)
    key_cols = "source", "population", "msno", "period", "metric"
    return table.read(partitions).select(*key_cols, "log_rows", *value_cols)


def assign_cohorts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    rebuild: bool = False,
) -> DataFrame:
    """Save one subscriber list per cohort: with payments, with only a profile, and with neither."""
    store = FeatureStore.open(spark, data_dir, out_dir)
    store.build([COHORTS], cycle.current, rebuild=[COHORTS] if rebuild else [])
    return store.block(COHORTS, cycle.current)


def feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    block: str = "transaction_profile",
    population: str = "score",
    rebuild: bool = False,
) -> DataFrame:
    """Save or rebuild one block for one population, leaving the rest of the feature store unchanged."""
    store = FeatureStore.open(spark, data_dir, out_dir)
    snapshots = [cycle.named(population)]
    store.build([block], snapshots, rebuild=[block] if rebuild else [])
    return store.block(block, snapshots)


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each member profile as 20 numeric features."""
    return encode_profiles(ParquetTables(spark, data_dir).members)


def usual_payment_values(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return each subscriber's most frequent payment method, plan length, price and amount paid."""
    tables = ParquetTables(spark, data_dir)
    return most_frequent_plan_attributes(tables.roster(*cycle.current), tables.payments)


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    prior_years: bool = False,
) -> DataFrame:
    """Join the label, feature blocks and profile features into one row per subscriber."""
    blocks = WITH_PRIOR_YEARS if prior_years else MATRIX_BLOCKS
    return (
        open_features(spark, data_dir, out_dir)
        .matrix(cycle.current, blocks)
        .drop("cohort")
    )


def build_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    rebuild: tuple[str, ...] = (),
) -> DataFrame:
    """Save all five blocks for both populations and return summary statistics per saved feature.

    Completed blocks are reused unless they are listed in ``rebuild``.
    """
    store = FeatureStore.open(spark, data_dir, out_dir)
    store.build(FEATURE_BLOCKS, cycle.current, rebuild)
    values_df = _map_feature_blocks(
        store,
        cycle,
        lambda df, feature_names: unpivot_features(df, feature_names, "population"),
    )
    stats_df = values_df.groupBy("population", "block", "place").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(value) AS filled_count"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("sum(abs(value)) AS abs_sum"),
    )
    expected_features_df = create_small_df(
        spark,
        [
            (snapshot.population, block, idx, feature, snapshot.cutoff)
            for snapshot in cycle.current
            for block in FEATURE_BLOCKS
            for idx, feature in enumerate(store.columns(block))
        ],
        "population string, block string, place int, feature string, cutoff date",
    )
    summary_df = expected_features_df.join(
        stats_df, ["population", "block", "place"], "left"
    ).drop("place")
    return summary_df.fillna(0, ["row_count", "filled_count"])


def resume_feature_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Resume an interrupted feature build and report whether each block was reused or built."""
    store = FeatureStore.open(spark, data_dir, out_dir)
    built_snapshots = store.build(FEATURE_BLOCKS, cycle.current)

    def count_non_null_cells(df: DataFrame, feature_names: list[str]) -> DataFrame:
        not_null_sql = ", ".join(
            f"{quoted(name)} IS NOT NULL" for name in feature_names
        )
        return df.selectExpr(
            "population", f"size(array_remove(array({not_null_sql}), false)) AS cells"
        )

    stats_df = (
        _map_feature_blocks(store, cycle, count_non_null_cells)
        .groupBy("population", "block")
        .agg(F.expr("count(*) AS row_count"), F.expr("sum(cells) AS filled_cells"))
    )
    status_df = create_small_df(
        spark,
        [
            (
                s.population,
                block,
                s.cutoff,
                "built" if s in built_snapshots[block] else "reused",
            )
            for s in cycle.current
            for block in FEATURE_BLOCKS
        ],
        "population string, block string, cutoff date, status string",
    )
    return status_df.join(stats_df, ["population", "block"], "left").fillna(0)


def _map_feature_blocks(
    store: FeatureStore,
    cycle: Cycle,
    transform: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each saved block and its feature names, and union the results."""

    def transform_block(block: str) -> DataFrame:
        block_df = store.read(block, cycle.current)
        return transform(block_df, store.columns(block)).withColumn(
            "block", F.lit(block)
        )

    return reduce(DataFrame.union, map(transform_block, FEATURE_BLOCKS))
