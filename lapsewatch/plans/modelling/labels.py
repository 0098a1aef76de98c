"""Derive subscriber populations and churn labels for months where none were provided."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features.labels import GRACE_DAYS, expiring_subscribers
from lapsewatch.operators.skew import rebalance_for_write
from lapsewatch.scratch import resolve_output_dir
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.tables import ParquetTables


def derive_churn_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    as_of: date = date(2017, 3, 15),
    grace_days: int = GRACE_DAYS,
    adopt: bool = False,
) -> DataFrame:
    """For each month end, save the subscribers expiring the next month and their churn labels.

    A subscriber has churned if they did not renew within ``grace_days``, based on payments up to
    ``as_of``. With ``adopt``, the results for the cycle's three cutoffs become the populations for
    later jobs in ``out_dir``; labelled populations exclude subscribers whose outcome is not yet known.
    """
    tables = ParquetTables(spark, data_dir, resolve_output_dir(spark, out_dir))
    expiring = expiring_subscribers(
        tables.payments, cycle.score.cutoff, as_of, grace_days
    )
    expiring_table = SavedTable(spark, f"{tables.out_dir}/expiring", ["cutoff"])
    expiring_table.replace(rebalance_for_write(expiring, ["cutoff"], writers=1))
    for snapshot in (cycle.prior, *cycle.current) if adopt else ():
        population = (
            expiring_table.read()
            .filter(f"cutoff = DATE '{snapshot.cutoff}'")
            .select("msno", "is_churn")
        )
        tables.saved(snapshot.table).replace(
            population.dropna() if snapshot.labelled else population
        )
    return expiring_table.read()
