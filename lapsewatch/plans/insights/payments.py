"""Payment behaviour analysis: plan transitions, renewal gaps, discounts and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.features.payments import (
    PAYMENT_DATES,
    PAYMENT_ORDER,
    PLAN_ATTRIBUTES,
    dated_payments,
    payment_histories,
)
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.tables import ParquetTables


def payment_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the previous two's plan attributes and the days since the last."""
    histories = payment_histories(ParquetTables(spark, data_dir).payments)
    lagged = histories.with_previous(
        PAYMENT_ORDER, PLAN_ATTRIBUTES + PAYMENT_DATES, depth=2
    ).rows()
    return lagged.selectExpr(
        "seq",
        "msno",
        "transaction_date",
        "step",
        *(f"prev{lag}_{attribute}" for attribute in PLAN_ATTRIBUTES for lag in (1, 2)),
        "datediff(transaction_date, prev1_transaction_date) AS payment_gap",
        "datediff(membership_expire_date, prev1_membership_expire_date) AS expiry_gap",
    )


def plan_transitions(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count payment method, plan and price transitions, and the churners for each transition."""
    stack_args = ", ".join(
        f"'{attribute}', prev1_{attribute}, {attribute}"
        for attribute in PLAN_ATTRIBUTES
    )
    transition_cols = ["attribute", "from_value", "to_value"]
    per_subscriber = (
        _consecutive_payments(ParquetTables(spark, data_dir), cycle, PLAN_ATTRIBUTES)
        .selectExpr(
            "msno",
            "is_churn",
            f"stack({len(PLAN_ATTRIBUTES)}, {stack_args}) AS ({', '.join(transition_cols)})",
        )
        .filter("from_value IS NOT NULL AND to_value IS NOT NULL")
        .groupBy("msno", "is_churn", *transition_cols)
        .count()
    )
    totals = per_subscriber.groupBy(*transition_cols).agg(
        F.expr("sum(count) AS pair_count"),
        F.expr("count(*) AS subscribers"),
        F.expr("count_if(is_churn = 1) AS churners"),
    )
    from_value_window = Window.partitionBy("attribute", "from_value")
    return totals.withColumn(
        "share", F.col("pair_count") / F.sum("pair_count").over(from_value_window)
    )


def renewal_gap_distribution(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Compute the distribution of days between consecutive transactions for each churn label."""
    gap_days = F.expr("datediff(transaction_date, prev1_transaction_date) AS gap_days")
    gap_counts = (
        _consecutive_payments(
            ParquetTables(spark, data_dir), cycle, ("transaction_date",)
        )
        .groupBy("is_churn", gap_days)
        .agg(F.expr("count(*) AS gap_count"))
    )
    # Each window partition has one row per gap length, so the date range bounds its size.
    label_window = Window.partitionBy("is_churn")
    total_gaps = F.sum("gap_count").over(label_window)
    return gap_counts.withColumns(
        {
            "share": F.col("gap_count") / total_gaps,
            "cumulative_share": F.sum("gap_count").over(
                label_window.orderBy("gap_days")
            )
            / total_gaps,
        }
    )


def price_mismatch_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise differences between amount paid and list price by month, payment method and plan."""
    payment_month = F.trunc("transaction_date", "month").alias("payment_month")
    return (
        dated_payments(ParquetTables(spark, data_dir).payments)
        .withColumn("unpaid", F.expr("bigint(plan_list_price) - actual_amount_paid"))
        .groupBy(payment_month, "payment_method_id", "payment_plan_days")
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count_if(unpaid = 0) AS equal_count"),
            F.expr("count_if(unpaid > 0) AS under_count"),
            F.expr("count_if(unpaid < 0) AS over_count"),
            F.expr("count_if(unpaid IS NULL) AS unknown_count"),
            F.expr("coalesce(sum(unpaid), 0) AS shortfall"),
        )
    )


def payment_cohort_retention(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Compute monthly payer retention for cohorts defined by first payment month."""
    non_cancel_payments = ParquetTables(spark, data_dir).payments.filter(
        "is_cancel = 0"
    )
    # The date range bounds the size of collect_set, however many rows a subscriber has.
    payment_months = (
        dated_payments(non_cancel_payments, through=cycle.score.cutoff)
        .groupBy("msno")
        .agg(F.collect_set(F.trunc("transaction_date", "month")).alias("months"))
        .selectExpr("array_min(months) AS first_month", "explode(months) AS month")
    )
    months_since = F.expr("int(months_between(month, first_month)) AS months_since")
    payer_counts = payment_months.groupBy("first_month", months_since).agg(
        F.expr("count(*) AS payers")
    )
    # Every subscriber pays in their first month, so the maximum payer count is the cohort size.
    cohort_size = F.max("payers").over(Window.partitionBy("first_month"))
    return payer_counts.withColumns(
        {"cohort_size": cohort_size, "share": F.col("payers") / cohort_size}
    )


def _consecutive_payments(
    tables: ParquetTables, cycle: Cycle, columns: tuple[str, ...]
) -> DataFrame:
    """Return each training subscriber's payments after the first, with label and lagged ``columns``."""
    labelled = tables.population(cycle.train)
    histories = payment_histories(tables.payments, cycle.train.cutoff).skipping_unowned(
        labelled
    )
    lagged = histories.with_previous(PAYMENT_ORDER, columns, depth=1)
    return lagged.for_owners(labelled).rows().filter("step > 1")
