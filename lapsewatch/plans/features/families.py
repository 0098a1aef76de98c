"""Jobs that compute a single feature family, for analyses that do not need a whole block.

Results are not persisted, and only the columns and windows that the family needs are computed.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features import payments, profiles
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.tables import ParquetTables


def event_count(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count each subscriber's transactions that have a non-null cancellation flag."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.EVENT_COUNT
    )


def flag_counts(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count each subscriber's cancellation, non-cancellation, auto-renew and manual transactions."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.FLAG_COUNTS
    )


def event_shares(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return each subscriber's ratios of cancellation, renewal and month-boundary transactions."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.EVENT_RATIOS
    )


def ever_cancelled(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Flag subscribers who have cancelled at least once as ``has_cancelled``.

    The output also includes the model feature ``exist_cancel``, which additionally counts
    transactions whose cancellation flag is neither 0 nor 1.
    """
    flags = payments.EVER_CANCELLED | payments.HAS_CANCELLED
    return _select_payment_features(ParquetTables(spark, data_dir), cycle, flags)


def plan_length_stats(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return each subscriber's maximum, minimum and median plan length."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.PLAN_LENGTHS
    )


def greatest_terms(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return each subscriber's maximum payment method code, plan length, list price and amount paid."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.MAX_PLAN_ATTRIBUTES
    )


def first_terms(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the plan attributes of each subscriber's first transaction."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.FIRST_PLAN_ATTRIBUTES
    )


def latest_terms(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the plan attributes of each subscriber's latest transaction."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.LATEST_PLAN_ATTRIBUTES
    )


def previous_terms(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the plan attributes of each subscriber's second-last and third-last transactions."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.PREVIOUS_PLAN_ATTRIBUTES
    )


def recent_changes(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Flag the plan attributes that changed across each subscriber's last three transactions."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.RECENT_CHANGES
    )


def change_counts(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count how often each plan attribute did and did not change between consecutive transactions."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.CHANGE_COUNTS
    )


def price_mismatch(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count how often each subscriber's amount paid did and did not match the list price."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.PRICE_MISMATCH
    )


def history_tenure(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the number of days from each subscriber's first transaction to the cutoff."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.TENURE
    )


def event_recency(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the days since each subscriber's last transaction of each type, or 0 if there is none."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.RECENCY
    )


def gap_stats(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return statistics on the days between consecutive transactions and between their expiry dates."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.GAP_STATS
    )


def month_edge_counts(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count the payment and expiry dates that fall on the first or last day of a month."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.MONTH_BOUNDARY_COUNTS
    )


def latest_date_edges(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Flag whether the maximum payment and expiry dates fall on the first or last day of a month."""
    return _select_payment_features(
        ParquetTables(spark, data_dir), cycle, payments.LATEST_DATE_BOUNDARY_FLAGS
    )


def encoded_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the profile columns as numbers, with gender as 1 or 0 and invalid dates as null."""
    return _select_profile_features(
        ParquetTables(spark, data_dir), profiles.ENCODED_COLUMNS
    )


def profile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausible ages, missing gender, the main city and common registration channels."""
    return _select_profile_features(ParquetTables(spark, data_dir), profiles.FLAGS)


def profile_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration year, and the year, month and day of year of the expiry date."""
    return _select_profile_features(
        ParquetTables(spark, data_dir), profiles.YEARS | profiles.EXPIRY_CALENDAR
    )


def _select_payment_features(
    tables: ParquetTables, cycle: Cycle, feature_names: Iterable[str]
) -> DataFrame:
    features_df = payments.payment_features(
        tables.roster(*cycle.current), tables.payments, feature_names
    )
    return features_df.select("population", "msno", *feature_names)


def _select_profile_features(
    tables: ParquetTables, feature_names: Iterable[str]
) -> DataFrame:
    return profiles.encode_profiles(tables.members).select("msno", *feature_names)
