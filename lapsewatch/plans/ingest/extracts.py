"""Jobs that filter the raw tables to the rows needed to build features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.activity import get_metric_columns, with_validation_errors
from lapsewatch.features.payments import dated_payments
from lapsewatch.operators.skew import rebalance_for_write, skew_join
from lapsewatch.scratch import resolve_output_dir
from lapsewatch.session import run_concurrently
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.csv_files import MAX_ROWS_PER_FILE, publish_csv
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.schemas import SOURCE_TABLES
from lapsewatch.sources.tables import ParquetTables


def extract_by_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "payments",
    keys_from: tuple[str, ...] = ("train_population",),
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Export the rows of ``table`` whose key appears in ``keys_from`` as CSV files of bounded size.

    Rows are not cleaned, except that NaN is written as null.
    """
    df = ParquetTables(spark, data_dir, out_dir).rows_of(table, keys_from)
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    df = df.withColumns({name: F.expr(f"nanvl({name}, NULL)") for name in double_cols})
    output_path = f"{resolve_output_dir(spark, out_dir)}/csv_extracts/{table}"
    return publish_csv(df, output_path, max_rows_per_file)


def extract_population_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Export the logs, payments and profiles of both populations as CSV files of bounded size.

    Returns the activity log extract.
    """
    extract_table = partial(
        extract_by_keys,
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir),
        keys_from=cycle.tables,
        max_rows_per_file=max_rows_per_file,
    )
    extract_dfs = run_concurrently(
        spark, [partial(extract_table, table=table) for table in SOURCE_TABLES]
    )
    return extract_dfs[SOURCE_TABLES.index("activity_logs")]


def extract_population_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cycle: Cycle = DEFAULT_CYCLE,
) -> DataFrame:
    """Write each population's point-in-time payment history as of its cutoff."""
    tables = ParquetTables(spark, data_dir, out_dir)
    roster = tables.roster(*cycle.current)
    payments_df = dated_payments(tables.payments, through=roster.last_cutoff)
    history_df = skew_join(payments_df, roster.keys, ["msno"], "inner").filter(
        "transaction_date <= cutoff"
    )
    table = SavedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/known_payments", ["population"]
    )
    table.replace(history_df.select("population", *payments_df.columns))
    return table.read()


def clean_activity_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid log rows partitioned by month, and rejected rows partitioned by reject reason.

    Both are written in a single pass. Rejected rows keep their raw date in ``stored_date``.
    """
    logs_df = ParquetTables(spark, data_dir, out_dir).activity_logs
    validated_df = with_validation_errors(logs_df).selectExpr(
        "msno",
        "day AS log_date",
        *get_metric_columns(logs_df),
        "if(fault IS NULL, trunc(day, 'month'), NULL) AS log_month",
        "if(fault IS NULL, NULL, log_date) AS stored_date",
        "coalesce(fault, 'complete') AS outcome",
    )
    partition_cols = ["outcome", "log_month"]
    table = SavedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/clean_activity", partition_cols
    )
    table.replace(rebalance_for_write(validated_df, partition_cols))
    return table.read().filter("outcome = 'complete'").drop("outcome", "stored_date")
