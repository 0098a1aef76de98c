"""Exploratory analysis of the factors associated with churn and cancellation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.features.activity import MONTHS, WEEKS, complete_logs
from lapsewatch.features.payments import PAYMENT_ORDER, dated_payments
from lapsewatch.features.profiles import parse_member_dates
from lapsewatch.operators.distributions import unpivot_attributes
from lapsewatch.operators.metrics import compute_churn_rates
from lapsewatch.operators.skew import semi_join_if_broadcastable, skew_join
from lapsewatch.scratch import checkpoint
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.tables import ParquetTables

_PROFILE_SEGMENTS = {
    "city": "city",
    "registered_via": "registered_via",
    "gender": "if(gender IN ('male', 'female'), gender, NULL)",
    "register_init_year": "year(registered_on)",
}
_PAYMENT_SEGMENTS = (
    "payment_method_id",
    "payment_plan_days",
    "is_auto_renew",
    "is_cancel",
)


def churn_rate_by_segment(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Compute churn rate and lift by profile attribute and by attribute of the latest payment."""
    tables = ParquetTables(spark, data_dir)
    latest_payments = (
        dated_payments(tables.payments, through=cycle.train.cutoff)
        .groupBy("msno")
        .agg(F.max(F.struct(*PAYMENT_ORDER, *_PAYMENT_SEGMENTS)).alias("latest"))
    )
    subscribers = _get_labelled_profiles(tables, cycle).join(
        latest_payments, "msno", "left"
    )
    segments = _PROFILE_SEGMENTS | {
        name: f"latest.{name}" for name in _PAYMENT_SEGMENTS
    }
    string_exprs = {
        name: f"coalesce(string({sql}), 'missing')" for name, sql in segments.items()
    }
    rates = compute_churn_rates(
        unpivot_attributes(subscribers, string_exprs, "is_churn"),
        ["attribute", "value"],
    )
    # Every attribute covers the whole population, so summing its segments gives the overall rate.
    attribute_window = Window.partitionBy("attribute")
    overall_rate = F.sum("churners").over(attribute_window) / F.sum("subscribers").over(
        attribute_window
    )
    return rates.withColumn("lift", F.try_divide("churn_rate", overall_rate))


def churn_by_activity_trend(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Compute the churn rate by month-over-month usage trend."""
    tables = ParquetTables(spark, data_dir)
    date_ranges = [month.span(cycle.train.cutoff) for month in MONTHS]
    play_aggs = [
        F.sum(
            F.when(F.col("log_date").between(*date_range), F.col("plays_full"))
        ).alias(name)
        for name, date_range in zip(("recent", "earlier"), date_ranges, strict=True)
    ]
    usage = (
        complete_logs(tables.activity_logs, date_ranges).groupBy("msno").agg(*play_aggs)
    )
    trend_expr = """CASE WHEN recent IS NULL AND earlier IS NULL THEN 'inactive'
                    WHEN recent IS NULL THEN 'stopped'
                    WHEN earlier IS NULL THEN 'started'
                    WHEN recent < earlier THEN 'falling'
                    ELSE 'holding' END"""
    subscribers = tables.population(cycle.train).join(usage, "msno", "left")
    return compute_churn_rates(
        subscribers.withColumn("trend", F.expr(trend_expr)), ["trend"]
    )


def expiry_leakage_audit(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Compare the profile's expiry date with the expiry date in payments as of the cutoff.

    If subscribers with a later profile expiry rarely churn, the profile leaks post-cutoff data.
    """
    tables = ParquetTables(spark, data_dir)
    expiry_at_cutoff = (
        dated_payments(tables.payments, through=cycle.train.cutoff)
        .groupBy("msno")
        .agg(F.max("membership_expire_date").alias("known_expiry"))
    )
    subscribers = _get_labelled_profiles(tables, cycle).join(
        expiry_at_cutoff, "msno", "left"
    )
    rates_by_day_diff = compute_churn_rates(
        subscribers.withColumn("days", F.datediff("expires_on", "known_expiry")),
        ["days"],
    )
    relation_expr = """CASE WHEN days > 0 THEN 'later' WHEN days = 0 THEN 'equal'
                       WHEN days < 0 THEN 'earlier' ELSE 'missing' END AS relation"""
    # The exact median runs on one row per day difference, so the date range bounds its input size.
    return rates_by_day_diff.groupBy(F.expr(relation_expr)).agg(
        F.expr("sum(subscribers) AS subscribers"),
        F.expr("sum(churners) AS churners"),
        F.expr("sum(churners) / sum(subscribers) AS churn_rate"),
        F.expr("percentile(days, 0.5, subscribers) AS median_days"),
    )


def activity_before_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage over the two weeks before each cancellation.

    Logs and cancellations are both reduced to one row per subscriber and day before the join, so
    the join cost for an account with many of each is bounded by its number of days.
    """
    tables = ParquetTables(spark, data_dir)
    cancel_keys = ["msno", "cancel_date"]
    cancel_payments = dated_payments(tables.payments.filter("is_cancel = 1"))
    cancellations = checkpoint(
        cancel_payments.selectExpr("seq", "msno", "transaction_date AS cancel_date")
    )
    lookback_dates = (
        cancellations.select(*cancel_keys)
        .distinct()
        .withColumn("age", F.expr(f"explode(sequence(0, {WEEKS[-1].far}))"))
        .withColumn("log_date", F.date_sub("cancel_date", "age"))
    )
    logs = semi_join_if_broadcastable(
        tables.activity_logs, cancellations.select("msno").distinct()
    )
    daily_usage = (
        complete_logs(logs)
        .groupBy("msno", "log_date")
        .agg(F.expr("count(*) AS log_rows"), F.expr("sum(seconds_played) AS seconds"))
    )
    count_exprs, mean_exprs = {}, {}
    for week_number, week in enumerate(WEEKS, start=1):
        week_filter = f"FILTER (WHERE age BETWEEN {week.near} AND {week.far})"
        count_exprs[f"week_{week_number}_rows"] = f"sum(log_rows) {week_filter}"
        mean_exprs[f"week_{week_number}_mean_seconds"] = (
            f"sum(seconds) {week_filter} / sum(log_rows) {week_filter}"
        )
    usage = (
        daily_usage.join(lookback_dates, ["msno", "log_date"])
        .groupBy(*cancel_keys)
        .agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in (count_exprs | mean_exprs).items()
            )
        )
    )
    joined = skew_join(cancellations, checkpoint(usage), cancel_keys, "left")
    return joined.select(*cancellations.columns, *count_exprs, *mean_exprs).fillna(
        0, list(count_exprs)
    )


def _get_labelled_profiles(tables: ParquetTables, cycle: Cycle) -> DataFrame:
    return tables.population(cycle.train).join(
        parse_member_dates(tables.members), "msno", "left"
    )
