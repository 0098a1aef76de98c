"""Size, data quality and key overlap reports for the input tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import parse_compact_date
from lapsewatch.operators.distributions import summary_rows, value_counts
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.schemas import ACTIVITY_METRICS, DATE_COLUMNS, SOURCE_TABLES
from lapsewatch.sources.tables import ParquetTables

_INVALID_VALUE_CONDITIONS = {
    "bd": "bd NOT BETWEEN 0 AND 100",
    "gender": "gender NOT IN ('male', 'female')",
    "is_auto_renew": "is_auto_renew NOT IN (0, 1)",
    "is_cancel": "is_cancel NOT IN (0, 1)",
} | {metric: f"{metric} < 0" for metric in ACTIVITY_METRICS}


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and invalid values in every column of the three source tables."""
    tables = ParquetTables(spark, data_dir)

    def build_table_report(table: str) -> DataFrame:
        df = tables.read(table)
        metrics = {
            name: _column_quality_metrics(name, dtype) for name, dtype in df.dtypes
        }
        return summary_rows(df, "column_name", metrics).selectExpr(
            f"'{table}' AS table_name", "*"
        )

    return reduce(DataFrame.union, map(build_table_report, SOURCE_TABLES))


def key_profile(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Report each table's size and the uniqueness, null count and skew of its subscriber key."""
    tables = ParquetTables(spark, data_dir)

    def profile_table(table: str) -> DataFrame:
        df = spark.read.parquet(tables.path(table))
        key_counts = df.groupBy("msno").count()
        return key_counts.selectExpr(
            f"'{table}' AS table_name",
            "coalesce(sum(count), 0) AS row_count",
            f"{len(df.columns)} AS column_count",
            "count(msno) AS distinct_keys",
            "coalesce(sum(count) FILTER (WHERE msno IS NULL), 0) AS null_keys",
            "count(msno) = coalesce(sum(count), 0) AS key_is_unique",
            "coalesce(max(count) FILTER (WHERE msno IS NOT NULL), 0) AS max_rows_per_key",
        )

    table_names = [*cycle.tables, *SOURCE_TABLES]
    return reduce(DataFrame.union, map(profile_table, table_names))


def population_overlap(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count the subscribers in both populations, in either, and in only one."""
    membership_df = (
        ParquetTables(spark, data_dir)
        .roster(*cycle.current)
        .rows.groupBy("msno")
        .agg(
            F.bool_or(cycle.train.lists_row).alias("in_train"),
            F.bool_or(cycle.score.lists_row).alias("in_score"),
        )
    )
    return membership_df.selectExpr(
        "count_if(in_train) AS train_keys",
        "count_if(in_score) AS score_keys",
        "count_if(in_train AND in_score) AS both_keys",
        "count(*) AS either_keys",
        "count_if(NOT in_score) AS train_only",
        "count_if(NOT in_train) AS score_only",
    )


def class_balance(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Return the count and share of training subscribers per churn label."""
    totals = (
        ParquetTables(spark, data_dir)
        .population(cycle.train)
        .selectExpr(
            "array(count_if(is_churn = 0), count_if(is_churn = 1)) AS by_label",
            "count(*) AS total",
        )
    )
    return (
        totals.selectExpr("posexplode(by_label) AS (is_churn, subscribers)", "total")
        .filter("subscribers > 0")
        .selectExpr("is_churn", "subscribers", "subscribers / total AS share")
    )


def coverage_by_label(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count, per label, the training subscribers in the scoring population and in ``members``."""
    tables = ParquetTables(spark, data_dir)
    return (
        tables.population(cycle.train)
        .join(
            tables.population(cycle.score).selectExpr("msno", "1 AS scored"),
            "msno",
            "left",
        )
        .join(tables.members.selectExpr("msno", "1 AS profiled"), "msno", "left")
        .groupBy("is_churn")
        .agg(
            F.expr("count(*) AS subscribers"),
            F.expr("count(scored) AS in_score"),
            F.expr("count(profiled) AS in_members"),
        )
    )


def payment_value_counts(
    spark: SparkSession, data_dir: str, cycle: Cycle = DEFAULT_CYCLE
) -> DataFrame:
    """Count the populations' transactions by payment method and by raw transaction date."""
    attributes = {name: name for name in ("payment_method_id", "transaction_date")}
    payments = ParquetTables(spark, data_dir).rows_of(
        "payments", cycle.tables, list(attributes)
    )
    return value_counts(payments, attributes, "payment_count")


def column_counts(
    spark: SparkSession,
    data_dir: str,
    table: str = "payments",
    column: str = "payment_plan_days",
) -> DataFrame:
    """Count the rows of ``table`` for each value of ``column``, including null."""
    df = ParquetTables(spark, data_dir).read(table)
    return df.groupBy(F.col(column).alias("value")).agg(F.expr("count(*) AS row_count"))


def numeric_summary(
    spark: SparkSession, data_dir: str, table: str = "activity_logs"
) -> DataFrame:
    """Compute the count, min, max and mean of a table's numeric columns, excluding dates."""
    df = ParquetTables(spark, data_dir).read(table)
    numeric_exprs = {
        name: f"nanvl(double({name}), NULL)"
        for name, dtype in df.dtypes
        if dtype != "string" and name not in DATE_COLUMNS
    }
    return summary_rows(
        df,
        "column_name",
        {
            name: {
                "filled_count": f"count({expr})",
                "min_value": f"min({expr})",
                "max_value": f"max({expr})",
                "mean_value": f"avg({expr})",
            }
            for name, expr in numeric_exprs.items()
        },
    )


def _column_quality_metrics(name: str, kind: str) -> dict[str, Column]:
    is_missing = F.isnull(name) | F.isnan(name) if kind == "double" else F.isnull(name)
    if name in DATE_COLUMNS:
        is_invalid = F.isnotnull(name) & F.isnull(parse_compact_date(name))
    else:
        is_invalid = F.expr(_INVALID_VALUE_CONDITIONS.get(name, "false"))
    return {
        "row_count": F.count("*"),
        "missing_count": F.count_if(is_missing),
        "invalid_count": F.count_if(is_invalid),
    }
