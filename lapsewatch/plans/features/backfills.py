"""Feature backfills across multiple cutoffs, and incremental updates between cutoffs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features.activity import weekly_usage
from lapsewatch.features.summaries import IncrementalSummary, summarise_at_cutoffs
from lapsewatch.functions.dates import month_ends
from lapsewatch.operators.skew import rebalance_for_write
from lapsewatch.scratch import resolve_output_dir
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.saved import PartitionedTable, SavedTable
from lapsewatch.sources.tables import ParquetTables


def monthly_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    months: int = 12,
    rebuild: tuple[date, ...] = (),
) -> DataFrame:
    """Backfill payment features for each month end up to the scoring cutoff in a single pass.

    Only cutoffs that are missing or listed in ``rebuild`` are computed and written.
    """
    table_path = f"{resolve_output_dir(spark, out_dir)}/monthly_snapshots"
    table = PartitionedTable(spark, table_path, ["cutoff"])
    partitions = {
        cutoff: (cutoff.isoformat(),)
        for cutoff in month_ends(cycle.score.cutoff, months)
    }
    completed = table.finished()
    if pending_cutoffs := [
        day
        for day, partition in partitions.items()
        if partition not in completed or day in rebuild
    ]:
        features_df = summarise_at_cutoffs(
            ParquetTables(spark, data_dir, out_dir).payments, pending_cutoffs
        ).selectExpr(
            "cutoff",
            "msno",
            "trans_all_time",
            "trans_cancel_time",
            "is_auto_renew_count",
            "datediff(cutoff, first_date) AS tran_start_to_end",
            "datediff(cutoff, last_cancel_date) AS last_cancel_to_end",
            "coalesce(latest.payment_plan_days, 0) AS latest_payment_plan_days",
            "coalesce(latest.actual_amount_paid, 0) AS latest_actual_amount_paid",
        )
        table.save(features_df, [partitions[day] for day in pending_cutoffs])
    return table.read(list(partitions.values()))


def advance_payment_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Incrementally update the saved payment summary from the training cutoff to the scoring cutoff.

    The full history is read only if no summary exists yet; the update reads only new rows.
    Requesting an earlier cutoff returns the summary saved for it, or fails if there is none.
    """
    payments_df = ParquetTables(spark, data_dir, out_dir).payments
    summary = IncrementalSummary(
        spark, f"{resolve_output_dir(spark, out_dir)}/payment_summary"
    )
    for snapshot in cycle.current:
        summary.advance(payments_df, to=snapshot.cutoff)
    return summary.read(at=cycle.score.cutoff).selectExpr(
        "msno",
        "trans_all_time",
        "trans_cancel_time",
        "first_date",
        "last_date",
        "last_cancel_date",
        "coalesce(latest.payment_plan_days, 0) AS latest_payment_plan_days",
        "origin",
    )


def weekly_activity_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Backfill trailing-week usage at the scoring cutoff and at seven-day intervals before it."""
    usage_df = weekly_usage(
        ParquetTables(spark, data_dir, out_dir).activity_logs, cycle.score.cutoff
    )
    table = SavedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/weekly_usage", ["cutoff"]
    )
    table.replace(rebalance_for_write(usage_df, ["cutoff"], writers=1))
    return table.read().select("cutoff", *usage_df.drop("cutoff").columns)
