"""Schemas of the input tables. Dates are stored as ``yyyyMMdd`` integers."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import NumericType, StructType

POPULATION = {"msno": "string", "is_churn": "int"}

MEMBERS = {
    "msno": "string",
    "city": "int",
    "bd": "int",
    "gender": "string",
    "registered_via": "int",
    "registration_init_time": "int",
    "expiration_date": "int",
}

TRANSACTION = {
    "msno": "string",
    "payment_method_id": "int",
    "payment_plan_days": "int",
    "plan_list_price": "int",
    "actual_amount_paid": "int",
    "is_auto_renew": "int",
    "is_cancel": "int",
    "transaction_date": "int",
    "membership_expire_date": "int",
}

# seq is unique and breaks ties between transactions on the same day.
PAYMENTS = {"seq": "bigint"} | TRANSACTION

ACTIVITY_KEYS = {"msno": "string", "log_date": "int"}

# Default metrics, used when there is no stored schema to infer them from.
ACTIVITY_METRICS = {
    "plays_skipped": "int",
    "plays_partial": "int",
    "plays_full": "int",
    "distinct_titles": "int",
    "seconds_played": "double",
}

ACTIVITY = ACTIVITY_KEYS | ACTIVITY_METRICS

CSV_LINES = {
    "line_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "line_text": "string",
}

PAST_PREDICTIONS = {
    "row_id": "bigint",
    "file_name": "string",
    "msno": "string",
    "score": "double",
}

SOURCE_TABLES = ("members", "payments", "activity_logs")

# Tables that can have multiple rows per key.
FACT_TABLES = frozenset({"payments", "activity_logs"})

DATE_COLUMNS = frozenset(
    {
        "registration_init_time",
        "expiration_date",
        "transaction_date",
        "membership_expire_date",
        "log_date",
    }
)

_TABLES = {
    "members": MEMBERS,
    "payments": PAYMENTS,
    "activity_logs": ACTIVITY,
    "csv_lines": CSV_LINES,
    "past_predictions": PAST_PREDICTIONS,
}


def get_table_schema(table: str) -> dict[str, str]:
    """Return the column names and types of an input table."""
    return POPULATION if table.endswith("_population") else _TABLES[table]


def require_columns(
    schema: StructType, required_columns: Iterable[str], source_name: str
) -> None:
    if missing := [name for name in required_columns if name not in schema.names]:
        raise ValueError(f"{source_name} lacks {missing}")


def log_metrics(schema: StructType, date_column: str = "log_date") -> dict[str, str]:
    """Return the names and types of a log's metrics: all columns except the key and the date."""
    require_columns(schema, ["msno", date_column], "the log")
    metrics = [field for field in schema if field.name not in ("msno", date_column)]
    if non_numeric := [
        field.name for field in metrics if not isinstance(field.dataType, NumericType)
    ]:
        raise ValueError(f"the metrics {non_numeric} are not numeric")
    if not metrics:
        raise ValueError("the log has no metrics")
    return {field.name: field.dataType.simpleString() for field in metrics}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
