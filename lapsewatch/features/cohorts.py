"""Subscriber cohorts based on data availability. The cohort selects the scoring model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.features.payments import dated_payments
from lapsewatch.snapshots import Roster

HISTORY = "history"
PROFILE_ONLY = "profile_only"
UNKNOWN = "unknown"


def assign_cohorts(
    roster: Roster, payments: DataFrame, members: DataFrame
) -> DataFrame:
    """Add ``cohort``: ``history`` given a payment by the cutoff, else ``profile_only`` or ``unknown``."""
    first_payments_df = (
        dated_payments(payments, through=roster.last_cutoff)
        .groupBy("msno")
        .agg(F.min("transaction_date").alias("first_paid"))
    )
    profiles_df = members.selectExpr("msno", "true AS has_profile")
    cohort = (
        F.when(F.expr("first_paid <= cutoff"), HISTORY)
        .when(F.col("has_profile"), PROFILE_ONLY)
        .otherwise(UNKNOWN)
    )
    return (
        roster.rows.join(first_payments_df, "msno", "left")
        .join(profiles_df, "msno", "left")
        .select(*roster.rows.columns, cohort.alias("cohort"))
    )


def filter_by_cohort(df: DataFrame, cohort: str) -> DataFrame:
    return df.filter(F.col("cohort") == cohort)
