"""Row filters and subscriber key sets, used as starting points for other analyses."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.activity import MONTHS, complete_logs
from lapsewatch.features.payments import PAYMENT_DATES, dated_payments
from lapsewatch.functions.dates import month_boundary_conditions, parse_compact_date
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.tables import ParquetTables


def payments_as_of(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_CYCLE.train.cutoff
) -> DataFrame:
    """Return the payments dated on or before ``day``, with date columns parsed."""
    return dated_payments(ParquetTables(spark, data_dir).payments, through=day)


def cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation transactions."""
    return ParquetTables(spark, data_dir).payments.filter("is_cancel = 1")


def payment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction and expiry dates, and derive month boundary flags and days covered."""
    payments = ParquetTables(spark, data_dir).payments
    return payments.withColumns(
        {date_col: parse_compact_date(date_col) for date_col in PAYMENT_DATES}
    ).selectExpr(
        "seq",
        *PAYMENT_DATES,
        *(
            f"{condition} AS {date_col}_is_month_{boundary}"
            for date_col in PAYMENT_DATES
            for boundary, condition in month_boundary_conditions(date_col).items()
        ),
        "datediff(membership_expire_date, transaction_date) AS days_covered",
    )


def complete_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows usable for features: those with a valid date and no null or NaN."""
    return complete_logs(ParquetTables(spark, data_dir).activity_logs)


def recent_activity(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the complete log rows in the one-month window ending at the scoring cutoff."""
    return complete_logs(
        ParquetTables(spark, data_dir).activity_logs,
        [MONTHS[0].span(cycle.score.cutoff)],
    )


def all_listings(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Union the three populations, with their cutoffs and, where available, labels."""
    return ParquetTables(spark, data_dir).roster(cycle.prior, *cycle.current).rows


def stacked_tables(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = ("prior_population", "train_population", "members"),
) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    source = ParquetTables(spark, data_dir)
    tagged_dfs = (
        source.read(table).select(F.lit(table).alias("table_name"), "*")
        for table in tables
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def listed_in_either(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the distinct subscribers in the training or scoring population."""
    return ParquetTables(spark, data_dir).keys_of(*cycle.tables).distinct()


def listed_in_both(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the subscribers in both the training and scoring populations."""
    tables = ParquetTables(spark, data_dir)
    return tables.keys_of(cycle.train.table).intersect(
        tables.keys_of(cycle.score.table)
    )


def listed_profiles(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the member profiles of the subscribers in either population."""
    tables = ParquetTables(spark, data_dir)
    return tables.members.join(tables.keys_of(*cycle.tables), "msno", "left_semi")


def listed_without_profile(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the subscribers in either population who have no member profile."""
    members = ParquetTables(spark, data_dir).members
    return listed_in_either(spark, data_dir, cycle).join(members, "msno", "left_anti")


def paying_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subscribers with at least one transaction."""
    return ParquetTables(spark, data_dir).keys_of("payments").distinct()
