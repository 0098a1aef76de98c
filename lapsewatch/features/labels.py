"""Churn labels derived from payments only, based on membership expiry and renewal."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.features.payments import dated_payments

GRACE_DAYS = 30


def expiring_subscribers(
    payments: DataFrame, last_cutoff: date, as_of: date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Label subscribers expiring in the month after each month-end cutoff up to ``last_cutoff``.

    ``expiry`` comes from the latest transaction on or before ``cutoff``. ``renewed_on`` is the first
    date after the cutoff, and at most ``grace_days`` after the expiry, on which a non-cancellation
    transaction extended the expiry. ``is_churn`` is null if renewal is still pending at ``as_of``.

    Payments are pre-aggregated by day, which bounds the history size even for shared accounts.
    """
    daily_df = (
        dated_payments(payments, through=as_of)
        .filter("membership_expire_date IS NOT NULL")
        .groupBy("msno", F.col("transaction_date").alias("day"))
        .agg(
            F.expr("max_by(membership_expire_date, seq) AS expiry"),
            F.expr(
                "max(if(is_cancel = 0, membership_expire_date, NULL)) AS paid_until"
            ),
        )
    )
    histories_df = daily_df.groupBy("msno").agg(
        F.expr("sort_array(collect_list(struct(day, expiry, paid_until))) AS days")
    )
    # Each expiry maps to one cutoff, and applies only if no later transaction supersedes it by then.
    expiry_cutoff = "trunc(d.expiry, 'month') - 1"
    valid_until = f"least(get(days, place + 1).day - 1, DATE '{last_cutoff}')"
    is_valid_at_cutoff = (
        f"{expiry_cutoff} >= d.day AND {expiry_cutoff} <= {valid_until}"
    )
    deadline = f"expiry + {grace_days}"
    is_renewal = f"d.day > cutoff AND d.day <= {deadline} AND d.paid_until > expiry"
    label_sql = f"CASE WHEN renewed_on IS NOT NULL THEN 0 WHEN {deadline} <= DATE '{as_of}' THEN 1 END"
    return (
        histories_df.withColumn(
            "d", F.expr(f"explode(filter(days, (d, place) -> {is_valid_at_cutoff}))")
        )
        .selectExpr(f"{expiry_cutoff} AS cutoff", "msno", "d.expiry", "days")
        .withColumn(
            "renewed_on", F.expr(f"get(filter(days, d -> {is_renewal}), 0).day")
        )
        .drop("days")
        .withColumn("is_churn", F.expr(label_sql))
    )
