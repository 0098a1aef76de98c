"""A per-subscriber payment summary that can be updated incrementally without rereading history.

Every field is a mergeable aggregate, so the summary of two sets of rows equals the merge of their
summaries. Backfills, monthly updates and streaming all rely on this property.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.payments import dated_payments
from lapsewatch.sources.saved import SavedTable

# Field name -> (aggregate function, SQL expression evaluated for each payment).
COUNTERS = {
    "trans_all_time": ("sum", "if(is_cancel IS NULL, 0, 1)"),
    "trans_cancel_time": ("sum", "if(is_cancel = 1, 1, 0)"),
    "is_auto_renew_count": ("sum", "if(is_auto_renew = 1, 1, 0)"),
    "first_date": ("min", "transaction_date"),
    "last_date": ("max", "transaction_date"),
    "last_cancel_date": ("max", "if(is_cancel = 1, transaction_date, NULL)"),
}

SUMMARY = COUNTERS | {
    "latest": (
        "max",
        "struct(transaction_date, seq, payment_plan_days, actual_amount_paid)",
    )
}


def summarise_payments(
    payments: DataFrame,
    keys: Sequence[str] = ("msno",),
    fields: dict[str, tuple[str, str]] = SUMMARY,
) -> DataFrame:
    """Aggregate batch or streaming payments by ``keys``. Dates must already be parsed."""
    return payments.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_fn}({expr}) AS {name}")
            for name, (agg_fn, expr) in fields.items()
        )
    )


def summarise_at_cutoffs(payments: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute, in one pass, the summary at each ``cutoff`` for subscribers who had paid by then.

    Payments are aggregated under the earliest cutoff that includes them, giving at most one row per
    subscriber and cutoff. Running aggregates over those rows are then forward-filled to the cutoffs
    that have no new payments.
    """
    cutoff_literals = [f"DATE '{cutoff}'" for cutoff in sorted(cutoffs)]
    cutoff_index_sql = " + ".join(
        f"int(transaction_date > {literal})" for literal in cutoff_literals
    )
    indexed_df = dated_payments(payments, through=max(cutoffs)).withColumn(
        "place", F.expr(cutoff_index_sql)
    )
    window_sql = "OVER (PARTITION BY msno ORDER BY place)"
    cumulative_df = summarise_payments(indexed_df, ["msno", "place"]).selectExpr(
        "msno",
        "place",
        f"lead(place, 1, {len(cutoff_literals)}) {window_sql} - place AS stands_for",
        *(
            f"{agg_fn}({name}) {window_sql} AS {name}"
            for name, (agg_fn, _) in SUMMARY.items()
        ),
    )
    covered_cutoffs_sql = (
        f"slice(array({', '.join(cutoff_literals)}), place + 1, stands_for)"
    )
    return cumulative_df.selectExpr(
        f"explode({covered_cutoffs_sql}) AS cutoff", "msno", *SUMMARY
    )


class IncrementalSummary:
    """A persisted summary that is updated by reading only the payments after its last cutoff.

    Late-arriving payments dated before that cutoff are ignored; rebuild the summary in a new
    folder to include them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SavedTable(spark, folder)

    @property
    def cutoff(self) -> date | None:
        version = self.table.latest()
        return version and date.fromisoformat(version.note["cutoff"])

    def advance(self, payments: DataFrame, to: date) -> None:
        """Advance to a later cutoff, marking rows as ``inserted``, ``updated`` or ``kept``."""
        previous_cutoff = self.cutoff
        if previous_cutoff and previous_cutoff >= to:
            return
        increment_df = summarise_payments(
            dated_payments(payments, through=to, after=previous_cutoff)
        )
        summary_df = increment_df.withColumn("origin", F.lit("inserted"))
        if previous_cutoff:
            combined_df = (
                self.read(previous_cutoff)
                .withColumn("origin", F.lit("kept"))
                .unionByName(summary_df)
            )
            summary_df = combined_df.groupBy("msno").agg(
                *(
                    F.expr(f"{agg_fn}({name}) AS {name}")
                    for name, (agg_fn, _) in SUMMARY.items()
                ),
                F.expr("if(count(*) = 2, 'updated', min(origin)) AS origin"),
            )
        self.table.replace(summary_df, cutoff=to.isoformat())

    def read(self, at: date) -> DataFrame:
        """Read the summary snapshot saved for the given cutoff."""
        for version in self.table.newest_first():
            if version.note["cutoff"] == at.isoformat():
                return self.table.read_versions([version])
        raise ValueError(
            f"{self.table.folder} is at {self.cutoff} and holds no summary for {at}"
        )
