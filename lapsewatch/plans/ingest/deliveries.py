"""Jobs that validate and load delivered CSV files and merge them into the stored tables.

These jobs read the ``csv_lines`` table, or the files in ``<delivery_dir>/<feed>/`` if given.
Later jobs with the same ``out_dir`` see the updated profiles, merged payments and loaded activity.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.scratch import resolve_output_dir
from lapsewatch.session import run_concurrently
from lapsewatch.sources import deliveries
from lapsewatch.sources.deliveries import Feed, get_accepted_rows, validate_lines
from lapsewatch.sources.merges import merge_transactions, upsert_profiles
from lapsewatch.sources.tables import ParquetTables

_REPORTED_STATUSES = {
    "blank_lines": "blank",
    "wrong_width": "wrong_width",
    "missing_key": "missing_key",
    "bad_value": "bad_value",
    "accepted": "accepted",
}


def load_population_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
    population: str | None = None,
) -> DataFrame:
    """Load new files of labelled subscribers into a typed table, quarantining invalid lines.

    If ``population`` is given, all rows loaded so far are deduplicated and saved as that population
    for later jobs. A subscriber with conflicting labels is treated as not churned.
    """
    labels_df = _load_feed(
        spark, data_dir, out_dir, delivery_dir, deliveries.POPULATION_FEED
    )
    if population:
        deduplicated_df = labels_df.groupBy("msno").agg(
            F.min("is_churn").alias("is_churn")
        )
        ParquetTables(spark, data_dir, out_dir).saved(
            f"{population}_population"
        ).replace(deduplicated_df)
    return labels_df


def load_member_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Load new profile files into a typed table, quarantining invalid lines."""
    return _load_feed(spark, data_dir, out_dir, delivery_dir, deliveries.MEMBERS_FEED)


def load_payment_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Load new transaction files into a typed table, quarantining invalid lines."""
    return _load_feed(spark, data_dir, out_dir, delivery_dir, deliveries.PAYMENTS_FEED)


def load_activity_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Load new activity files into a typed table, quarantining invalid lines."""
    return _load_feed(spark, data_dir, out_dir, delivery_dir, deliveries.ACTIVITY_FEED)


def delivery_reject_report(
    spark: SparkSession, data_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """Count the lines in each delivered file that a load would accept or reject, by reject reason."""
    lines_df = _lines(spark, data_dir, delivery_dir)

    def validate_feed(feed: Feed) -> DataFrame:
        return validate_lines(lines_df, feed).selectExpr(
            f"'{feed.name}' AS feed", "file_name", "finding"
        )

    validated_dfs = run_concurrently(
        spark, [partial(validate_feed, feed) for feed in deliveries.FEEDS]
    )
    count_exprs = [
        f"count_if(finding = '{status}') AS {name}"
        for name, status in _REPORTED_STATUSES.items()
    ]
    return (
        reduce(DataFrame.union, validated_dfs)
        .groupBy("feed", "file_name")
        .agg(
            F.expr("count_if(finding != 'header') AS data_lines"),
            *map(F.expr, count_exprs),
        )
    )


def upsert_member_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered profiles into the stored profile table, which is seeded from ``members``."""
    tables = ParquetTables(spark, data_dir, resolve_output_dir(spark, out_dir))
    table = tables.saved("members")
    if not table.latest():
        table.replace(tables.members.withColumn("origin", F.lit("kept")))
    upsert_profiles(
        table,
        get_accepted_rows(
            _lines(spark, data_dir, delivery_dir), deliveries.MEMBERS_FEED
        ),
    )
    return table.read()


def merge_payment_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Merge new delivered transactions into the stored history, which is seeded from ``payments``."""
    tables = ParquetTables(spark, data_dir, resolve_output_dir(spark, out_dir))
    table = tables.saved("payments")
    if not table.latest():
        table.replace(tables.payments.withColumn("origin", F.lit("stored")))
    incoming_df = get_accepted_rows(
        _lines(spark, data_dir, delivery_dir), deliveries.PAYMENTS_FEED
    )
    merge_transactions(table, incoming_df)
    return table.read().drop("seq")


def _lines(spark: SparkSession, data_dir: str, delivery_dir: str | None) -> DataFrame:
    if delivery_dir:
        return deliveries.read_delivery(spark, delivery_dir)
    return ParquetTables(spark, data_dir).read("csv_lines")


def _load_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    delivery_dir: str | None,
    feed: Feed,
) -> DataFrame:
    feed_table = ParquetTables(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    ).loaded(feed)
    feed_table.load(_lines(spark, data_dir, delivery_dir))
    return feed_table.accepted()
