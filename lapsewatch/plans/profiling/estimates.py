"""Approximate statistics for the largest tables. Scans every row but shuffles only small sketches."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.activity import (
    MONTHS,
    WEEKS,
    complete_logs,
    get_metric_columns,
)
from lapsewatch.operators.sketches import (
    find_heavy_hitters,
    estimate_key_overlaps,
    estimate_rolling_distinct_keys,
)
from lapsewatch.session import run_concurrently
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.schemas import SOURCE_TABLES
from lapsewatch.sources.tables import ParquetTables

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

QUANTILES = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active subscribers for each day, with about 1% error."""
    logs = complete_logs(ParquetTables(spark, data_dir).activity_logs)
    lookback_days = {
        "day_active": 0,
        "week_active": WEEKS[0].far,
        "month_active": MONTHS[0].far,
    }
    return estimate_rolling_distinct_keys(
        logs, "msno", "log_date", lookback_days, "log_rows"
    )


def approx_activity_medians(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Estimate each subscriber's median usage in the last month, in one pass and bounded memory."""
    tables = ParquetTables(spark, data_dir)
    month_window = MONTHS[0]
    roster = tables.roster(*cycle.current)
    logs = complete_logs(
        tables.activity_logs, [month_window.span(s.cutoff) for s in cycle.current]
    )
    median_exprs = {
        f"median_{metric}": f"percentile_approx(double({metric}), 0.5, {QUANTILE_ACCURACY})"
        for metric in get_metric_columns(logs)
    }
    usage_df = (
        logs.withColumn("cutoff", F.explode(roster.cutoffs))
        .filter(
            f"datediff(cutoff, log_date) BETWEEN {month_window.near} AND {month_window.far}"
        )
        .groupBy("msno", "cutoff")
        .agg(
            F.expr("count(*) AS log_rows"),
            *(F.expr(f"{sql} AS {name}") for name, sql in median_exprs.items()),
        )
    )
    return roster.keys.join(usage_df, ["msno", "cutoff"], "left").selectExpr(
        "population", "msno", "coalesce(log_rows, 0) AS log_rows", *median_exprs
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly quantiles of every activity metric, to detect drift and outliers."""
    logs = complete_logs(ParquetTables(spark, data_dir).activity_logs)
    metrics = get_metric_columns(logs)
    probabilities = list(QUANTILES.values())
    quantile_exprs = [
        F.percentile_approx(
            F.col(metric).cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias(metric)
        for metric in metrics
    ]
    month_col = F.trunc("log_date", "month").alias("log_month")
    monthly_df = logs.groupBy(month_col).agg(
        F.expr("count(*) AS log_rows"), *quantile_exprs
    )
    return monthly_df.unpivot(
        ["log_month", "log_rows"], metrics, "metric", "found"
    ).selectExpr(
        "log_month",
        "metric",
        "log_rows",
        *(f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def approx_key_overlap(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Estimate the subscriber overlap of each pair of input tables, scanning each table once."""
    tables = ParquetTables(spark, data_dir)
    table_names = [*cycle.tables, *SOURCE_TABLES]
    return estimate_key_overlaps(
        {name: tables.read(name) for name in table_names}, "msno"
    )


def heavy_subscribers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find hot keys (shared accounts) with more than ``min_share`` of the log or payment rows."""
    tables = ParquetTables(spark, data_dir)

    def find_hot_keys(table: str) -> DataFrame:
        return find_heavy_hitters(tables.read(table), "msno", min_share).selectExpr(
            f"'{table}' AS table_name",
            "msno",
            "key_rows AS estimated_rows",
            "total_rows",
        )

    tasks = [partial(find_hot_keys, table) for table in ("activity_logs", "payments")]
    return reduce(DataFrame.union, run_concurrently(spark, tasks))
