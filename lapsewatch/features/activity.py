"""Subscriber usage features computed from activity logs.

Every log column other than ``msno`` and ``log_date`` is a metric. Statistics cover existing rows
only: inactive days are not counted as zero, and a period with no rows yields null.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import compact, parse_compact_date, with_valid_date
from lapsewatch.operators.groups import Groups, Statistic
from lapsewatch.snapshots import ROSTER_KEYS, Roster
from lapsewatch.sources.schemas import ACTIVITY_KEYS, log_metrics, quoted

STATISTICS = ("mean", "max", "min", "median")


class Period(NamedTuple):
    """A lookback window from ``far`` to ``near`` days before a cutoff, inclusive."""

    name: str
    far: int
    near: int

    def span(self, cutoff: date) -> tuple[date, date]:
        return cutoff - timedelta(self.far), cutoff - timedelta(self.near)


# Adjacent weeks and months overlap on their boundary day, which is counted in both.
WEEKS = (Period("last_1_week", 7, 0), Period("last_2_week", 14, 7))
MONTHS = (Period("last_1_month", 30, 0), Period("last_2_month", 60, 30))
PRIOR_YEARS = (Period("last_1_year", 640, 305), Period("last_2_year", 1005, 670))


def get_metric_columns(logs: DataFrame) -> list[str]:
    return [column for column in logs.columns if column not in ACTIVITY_KEYS]


def with_validation_errors(logs: DataFrame) -> DataFrame:
    """Add ``day`` (the parsed date) and ``fault`` (the validation error, null for valid rows)."""
    error_sql = f"""CASE WHEN msno IS NULL THEN 'missing_key'
                     WHEN log_date IS NULL THEN 'missing_date'
                     WHEN day IS NULL THEN 'invalid_date'
                     WHEN NOT ({_has_all_metrics(logs)}) THEN 'missing_metric' END"""
    return logs.withColumn("day", parse_compact_date("log_date")).withColumn(
        "fault", F.expr(error_sql)
    )


def complete_logs(
    logs: DataFrame, spans: Iterable[tuple[date, date]] = ()
) -> DataFrame:
    """Return rows with a valid date and no null or NaN, optionally filtered to date ranges."""
    complete_df = _filter_to_date_ranges(logs, spans).filter(
        f"msno IS NOT NULL AND {_has_all_metrics(logs)}"
    )
    return with_valid_date(complete_df, "log_date")


def explode_by_period(
    logs: DataFrame, cutoff_sql: str, periods: Sequence[Period]
) -> DataFrame:
    """Explode each row into one row per period that contains it, relative to ``cutoff_sql``.

    ``period_no`` is the index into ``periods``. Rows outside every period are kept with null.
    """
    bounds = sorted(
        {age for period in periods for age in (period.near, period.far + 1)}
    )
    cases = [f"WHEN _age < {bounds[0]} THEN NULL"]
    for start, end in pairwise(bounds):
        matching_indices = [
            str(i) for i, (_, far, near) in enumerate(periods) if near <= start <= far
        ]
        cases.append(f"WHEN _age < {end} THEN array({', '.join(matching_indices)})")
    with_age_df = logs.withColumn("_age", F.expr(f"datediff({cutoff_sql}, log_date)"))
    period_indices = F.expr(f"CASE {' '.join(cases)} END")
    return with_age_df.withColumn("period_no", F.explode_outer(period_indices)).drop(
        "_age"
    )


def activity_feature_names(
    periods: Sequence[Period], metrics: Iterable[str]
) -> list[str]:
    return [
        f"{period.name}_{name}"
        for period in periods
        for name in _statistic_definitions(metrics)
    ]


def activity_features(
    roster: Roster, logs: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compute ``<period>_<statistic>_<metric>`` for every roster row. Medians are exact."""
    statistics = _statistic_definitions(get_metric_columns(logs))
    pivot_exprs = {
        f"{period.name}_{name}": f"max(if(period_no = {i}, {quoted(name)}, NULL))"
        for i, period in enumerate(periods)
        for name in statistics
    }
    period_stats = _group_by_subscriber_and_period(roster, logs, periods).aggregate(
        statistics
    )
    return period_stats.regroup(*ROSTER_KEYS).aggregate(pivot_exprs).rows()


def metric_statistics(
    roster: Roster, log_df: DataFrame, date_column: str, periods: Sequence[Period]
) -> DataFrame:
    """Compute statistics for any log table, per roster row, non-empty ``period`` and ``metric``."""
    metrics = list(log_metrics(log_df.schema, date_column))
    metric_cols = [
        F.col(quoted(metric)).alias(f"metric_{i}") for i, metric in enumerate(metrics)
    ]
    logs = log_df.select(
        "msno", F.col(quoted(date_column)).alias("log_date"), *metric_cols
    )
    aggregates = {"log_rows": "count(log_date)"} | _statistic_definitions(
        get_metric_columns(logs)
    )
    stats_df = (
        _group_by_subscriber_and_period(roster, logs, periods)
        .aggregate(aggregates)
        .rows()
    )
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            "log_rows",
            *(
                F.col(f"{stat}_metric_{i}").alias(f"{stat}_value")
                for stat in STATISTICS
            ),
        )
        for i, metric in enumerate(metrics)
    ]
    period_name = F.lit([period.name for period in periods])[F.col("period_no")]
    return stats_df.filter("period_no IS NOT NULL").select(
        *ROSTER_KEYS, period_name.alias("period"), F.inline(F.array(*metric_structs))
    )


def weekly_usage(logs: DataFrame, last_cutoff: date) -> DataFrame:
    """Compute trailing-week usage at weekly cutoffs up to ``last_cutoff``, omitting empty weeks."""
    week_days = WEEKS[0].far
    age_sql = f"datediff(DATE '{last_cutoff}', log_date)"

    def explode_by_cutoff(df: DataFrame) -> DataFrame:
        # A row dated on a cutoff also falls on the first day of the next cutoff's week.
        weeks_back = f"explode(sequence(greatest({age_sql} - 1, 0) DIV {week_days}, {age_sql} DIV {week_days}))"
        return df.selectExpr("*", f"{weeks_back} AS weeks_back").selectExpr(
            "*",
            f"date_sub(DATE '{last_cutoff}', int(weeks_back * {week_days})) AS cutoff",
        )

    aggregates = {
        "log_rows": "count(*)",
        "active_days": "bigint(bit_count(bit_or(shiftleft(1, datediff(cutoff, log_date)))))",
        **{f"{stat}_seconds": Statistic(stat, "seconds_played") for stat in STATISTICS},
    }
    grouped_logs = _group_by_subscriber(logs, [(date.min, last_cutoff)])
    return (
        grouped_logs.map_rows(explode_by_cutoff)
        .regroup("msno", "cutoff")
        .aggregate(aggregates)
        .rows()
    )


def _filter_to_date_ranges(
    logs: DataFrame, spans: Iterable[tuple[date, date]]
) -> DataFrame:
    predicates = [
        f"log_date BETWEEN {compact(start)} AND {compact(end)}" for start, end in spans
    ]
    return logs.filter(" OR ".join(predicates)) if predicates else logs


def _group_by_subscriber(logs: DataFrame, spans: Iterable[tuple[date, date]]) -> Groups:
    filtered_df = _filter_to_date_ranges(logs, spans).filter("msno IS NOT NULL")
    return Groups.by_key(filtered_df, "msno").map_rows(complete_logs)


def _group_by_subscriber_and_period(
    roster: Roster, logs: DataFrame, periods: Sequence[Period]
) -> Groups:
    spans = [
        period.span(snapshot.cutoff)
        for snapshot in roster.snapshots
        for period in periods
    ]
    min_age = min(p.near for p in periods)
    max_age = max(p.far for p in periods)
    return (
        _group_by_subscriber(logs, spans)
        .for_owners(
            roster.keys, f"datediff(cutoff, log_date) BETWEEN {min_age} AND {max_age}"
        )
        .map_rows(lambda df: explode_by_period(df, "cutoff", periods))
        .regroup(*ROSTER_KEYS, "period_no")
    )


def _statistic_definitions(metrics: Iterable[str]) -> dict[str, Statistic]:
    return {
        f"{stat}_{metric}": Statistic(stat, quoted(metric))
        for stat in STATISTICS
        for metric in metrics
    }


def _has_all_metrics(logs: DataFrame) -> str:
    dtypes = {
        quoted(name): dtype for name, dtype in logs.dtypes if name not in ACTIVITY_KEYS
    }
    null_checks = [f"{metric} IS NOT NULL" for metric in dtypes]
    nan_checks = [
        f"NOT isnan({metric})"
        for metric in dtypes
        if dtypes[metric] in ("float", "double")
    ]
    return " AND ".join(null_checks + nan_checks)
