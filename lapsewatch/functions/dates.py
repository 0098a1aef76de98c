"""Helpers for dates stored as ``yyyyMMdd`` integers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact(day: date) -> int:
    """Encode a date as ``yyyyMMdd``. Unlike parsed dates, this form allows predicate pushdown."""
    return day.year * 10_000 + day.month * 100 + day.day


def month_ends(end_date: date, count: int) -> list[date]:
    """Return the last ``count`` month ends on or before ``end_date``, oldest first."""
    dates = []
    day = end_date + timedelta(1)
    for _ in range(count):
        day = day.replace(day=1) - timedelta(1)
        dates.append(day)
    return dates[::-1]


def parse_compact_date(column: str) -> Column:
    """Parse a ``yyyyMMdd`` number, returning null unless it is a valid eight-digit date.

    Building the date from its components is three times as fast as parsing it as a string.
    """
    int_sql = f"try_cast({column} AS INT)"
    parts_sql = (
        f"int({int_sql} DIV 10000), int({int_sql} DIV 100) % 100, {int_sql} % 100"
    )
    date_sql = f"date(try_make_timestamp_ntz({parts_sql}, 0, 0, 0))"
    return F.expr(
        f"if({int_sql} >= 10000101 AND {int_sql} <= 99991231, {date_sql}, NULL)"
    )


def with_valid_date(df: DataFrame, column: str) -> DataFrame:
    """Convert a ``yyyyMMdd`` column to a date and drop the rows where it is invalid."""
    # Spark inlines a projected expression into every downstream filter and join condition that
    # uses it. It cannot inline a generator's output, so explode ensures each date is parsed once.
    parsed_date = F.explode(F.array(parse_compact_date(column)))
    return df.withColumn(column, parsed_date).filter(F.isnotnull(column))


def to_compact_date(column: str) -> Column:
    """Convert a date column to a ``yyyyMMdd`` integer."""
    return F.expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def month_boundary_conditions(date_sql: str) -> dict[str, str]:
    """Return SQL predicates for a date expression being the ``start`` or ``end`` of its month."""
    return {
        "start": f"day({date_sql}) = 1",
        "end": f"{date_sql} = last_day({date_sql})",
    }
