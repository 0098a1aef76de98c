"""Full payment histories for inspection. No cutoff is applied and rows are left as stored."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_compact_date
from lapsewatch.operators.ordering import with_row_number
from lapsewatch.operators.skew import skew_join
from lapsewatch.scratch import checkpoint, resolve_output_dir, scratch_table
from lapsewatch.sources.csv_files import publish_csv
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.tables import ParquetTables


def cancel_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each paying subscriber by whether they have ever cancelled."""
    return _classify_by_cancellation(ParquetTables(spark, data_dir).payments)


def export_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all histories as CSV, globally sorted by subscriber and date in file name order."""
    sorted_df = _range_partition_histories(
        ParquetTables(spark, data_dir, out_dir).payments
    )
    return publish_csv(sorted_df, f"{resolve_output_dir(spark, out_dir)}/histories")


def export_cancel_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export sorted histories as CSV, partitioned by whether the subscriber ever cancelled."""
    payments = ParquetTables(spark, data_dir, out_dir).payments
    status_df = scratch_table(_classify_by_cancellation(payments))
    classified_df = skew_join(payments, status_df, ["msno"], "inner").select(
        *payments.columns, "side"
    )
    export_dir = f"{resolve_output_dir(spark, out_dir)}/cancel_histories"
    exported_df = publish_csv(
        _range_partition_histories(classified_df, "side"),
        export_dir,
        partition_by=["side"],
    )
    # Safe to broadcast: `side` has only two values.
    counts_df = F.broadcast(
        status_df.groupBy("side").agg(F.expr("count(*) AS side_subscribers"))
    )
    return exported_df.join(counts_df, "side").select(
        "seq", "side", "side_subscribers", *payments.drop("seq").columns
    )


def cancel_history_preview(
    spark: SparkSession, data_dir: str, rows: int = 30_000
) -> DataFrame:
    """Return the first ``rows`` rows of the sorted histories of subscribers who ever cancelled."""
    payments = ParquetTables(spark, data_dir).payments
    # Each subscriber has at least one row, so the first N rows span at most N subscribers.
    subscribers = checkpoint(_first_cancellers(payments, rows))
    histories = skew_join(payments, subscribers, ["msno"], "left_semi")
    numbered_df = with_row_number(histories, [], ["msno", *_history_order()], "row_no")
    preview_df = numbered_df.filter(f"row_no <= {rows}")
    return preview_df.selectExpr("int(row_no) AS row_no", *payments.columns)


def subscriber_history(
    spark: SparkSession, data_dir: str, msno: str | None = None, place: int = 151
) -> DataFrame:
    """Return one subscriber's full payment history, numbered in chronological order.

    If ``msno`` is omitted, use the cancelled subscriber at 1-based position ``place`` in key
    order, or the last one if there are fewer.
    """
    payments = ParquetTables(spark, data_dir).payments
    if msno is None:
        msno = _first_cancellers(payments, place).agg(F.max("msno")).collect()[0][0]
    history = payments.filter(F.col("msno") == F.lit(msno))
    numbered_df = with_row_number(history, [], _history_order(), "row_no")
    return numbered_df.selectExpr("int(row_no) AS row_no", *payments.columns)


def split_by_last_payment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = date(2016, 6, 30),
) -> DataFrame:
    """Split subscribers who ever cancelled by whether their last transaction is before ``day``.

    Saves the keys of both groups and returns the full histories of the ``later`` group.
    """
    payments = ParquetTables(spark, data_dir, out_dir).payments
    group_expr = f"if(last_date < DATE '{day}', 'earlier', 'later') AS side"
    cancellers = (
        payments.groupBy("msno")
        .agg(
            F.max(parse_compact_date("transaction_date")).alias("last_date"),
            F.expr("bool_or(is_cancel = 1) AS cancelled"),
        )
        .filter("cancelled AND last_date IS NOT NULL")
        .selectExpr("msno", "last_date", group_expr)
    )
    table = SavedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/cancellers", ["side"]
    )
    table.replace(cancellers)
    later_df = table.read().filter("side = 'later'")
    return skew_join(payments, later_df, ["msno"], "inner").select(
        *payments.columns, "last_date"
    )


def _classify_by_cancellation(payments: DataFrame) -> DataFrame:
    status_expr = (
        "if(count_if(is_cancel = 1) > 0, 'cancelled', 'never_cancelled') AS side"
    )
    return payments.groupBy("msno").agg(F.expr(status_expr))


def _history_order() -> list[Column]:
    return [F.asc_nulls_last("transaction_date"), F.asc("seq")]


def _range_partition_histories(payments: DataFrame, *partition_cols: str) -> DataFrame:
    """Range-partition and sort by the full sort key, so a long history can span several files."""
    sort_cols = [*partition_cols, "msno", *_history_order()]
    return payments.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _first_cancellers(payments: DataFrame, limit: int) -> DataFrame:
    return (
        payments.filter("is_cancel = 1")
        .select("msno")
        .distinct()
        .orderBy("msno")
        .limit(limit)
    )
