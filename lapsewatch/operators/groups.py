"""Per-key windows and medians for tables skewed by a few hot keys.

Rows are split into two paths. Ordinary keys, whose size is known to be bounded, use a single
shuffle shared by the join, window and aggregation. Hot keys use the range-partitioned operators, so
no single task has to process a whole key. Callers define the work once and get one combined result.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import lag_expressions, with_lag_columns
from lapsewatch.operators.quantiles import describe_by_group
from lapsewatch.operators.skew import HotKeys
from lapsewatch.scratch import temporary_tables

ROWS_PER_TASK = 250_000
# Cap the task count to limit driver overhead; beyond this, each task processes more rows.
MAX_TASKS = 50_000


class Statistic(NamedTuple):
    """An exact statistic over the non-null values of a SQL expression, returned as a double."""

    kind: Literal["mean", "max", "min", "median"]
    of: str


# Maps each output column to a statistic or to a SQL aggregate with a fixed-size buffer.
Aggregates = Mapping[str, str | Statistic]

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys``. ``hot`` is None when there are no hot keys."""

    keys: tuple[str, ...]
    hot_keys: HotKeys
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def by_key(cls, df: DataFrame, key: str) -> "Groups":
        """Group ``df`` by ``key``, separating hot keys from ordinary ones.

        Hot key detection reads every column that ``df`` is filtered on, so defer parsing and
        cleaning to :meth:`map_rows`.
        """
        hot_keys = HotKeys.find(df, [key])
        hot_df = hot_keys.hot(df) if hot_keys else None
        ordinary_df = _repartition_by_row_count(
            hot_keys.ordinary(df), key, hot_keys.ordinary_rows
        )
        return cls((key,), hot_keys, ordinary_df, hot_df)

    def skipping_unowned(self, owners_df: DataFrame) -> "Groups":
        """Filter out the hot keys that :meth:`for_owners` would drop, to avoid sorting them."""
        keys_df = owners_df.select(*self.hot_keys.columns)
        return self._apply(
            lambda df: df, lambda df: self.hot_keys.join_hot(df, keys_df, "left_semi")
        )

    def with_previous(
        self, order_by: Sequence[str], columns: Sequence[str], depth: int
    ) -> "Groups":
        """Add a 1-based row number ``step`` and lags ``prev<n>_<column>`` for n up to ``depth``."""
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(order_by)}"
        step_sql = f"bigint(row_number() OVER ({window})) AS step"
        tasks = self.hot_keys.total_tasks

        def add_ordinary_lags(df: DataFrame) -> DataFrame:
            return df.selectExpr(
                "*", step_sql, *lag_expressions(window, columns, depth)
            )

        def add_hot_lags(df: DataFrame) -> DataFrame:
            # Materialise first so that sampling the range bounds does not rescan the whole source.
            with temporary_tables(df.sparkSession) as materialise:
                return with_lag_columns(
                    materialise(df), self.keys, order_by, columns, depth, tasks
                )

        return self._apply(add_ordinary_lags, add_hot_lags)

    def for_owners(self, owners_df: DataFrame, condition: str = "true") -> "Groups":
        """Create one group per row of ``owners_df``, joining on the key and the SQL ``condition``.

        Rows of ``owners_df`` must be unique. To guarantee a result for each, a group may contain
        one placeholder row in which all non-owner columns are null. Aggregates must ignore that
        row, so use ``count(column)`` rather than ``count(*)``.
        """
        (key,) = self.hot_keys.columns

        def join_ordinary(df: DataFrame) -> DataFrame:
            # A sort-merge join leaves the rows partitioned by key, as the aggregation requires.
            right_df = df.withColumnRenamed(key, "_key").hint("merge")
            join_condition = F.expr(f"{key} = _key AND ({condition})")
            return (
                self.hot_keys.ordinary(owners_df)
                .join(right_df, join_condition, "left")
                .drop("_key")
            )

        def join_hot(df: DataFrame) -> DataFrame:
            matched_df = self.hot_keys.join_hot(df, owners_df).filter(condition)
            return matched_df.unionByName(
                self.hot_keys.hot(owners_df), allowMissingColumns=True
            )

        return self._apply(join_ordinary, join_hot).regroup(*owners_df.columns)

    def map_rows(self, transform: Transform) -> "Groups":
        """Apply a row-wise transformation to both the ordinary and the hot rows."""
        return self._apply(transform, transform)

    def regroup(self, *keys: str) -> "Groups":
        """Change the grouping columns, which must include the original key."""
        return replace(self, keys=keys)

    def aggregate(self, aggregates: Aggregates) -> "Groups":
        """Reduce each group to one row: its keys, then the aggregates in the given order."""
        integer_means = _find_integer_means(self.ordinary, aggregates)
        agg_exprs = {
            name: _in_memory_sql(definition, integer_means)
            for name, definition in aggregates.items()
        }
        tasks = self.hot_keys.total_tasks
        return self._apply(
            lambda df: _aggregate(df, self.keys, agg_exprs),
            lambda df: _aggregate_large_groups(df, self.keys, aggregates, tasks),
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def _apply(
        self, transform_ordinary: Transform, transform_hot: Transform
    ) -> "Groups":
        hot_df = None if self.hot is None else transform_hot(self.hot)
        return replace(self, ordinary=transform_ordinary(self.ordinary), hot=hot_df)


def _repartition_by_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition a large table by ``key``, sized by row count. Small tables are left to Spark.

    Spark sizes tasks by compressed bytes. Narrow rows compress well and then expand many times over
    in windows and aggregations, each of which sorts them, so such tasks spill to disk repeatedly.
    """
    spark = df.sparkSession
    tasks = min(math.ceil(row_count / ROWS_PER_TASK), MAX_TASKS)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if tasks <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return df
    return df.repartition(tasks, key)


def _aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def _find_integer_means(df: DataFrame, aggregates: Aggregates) -> set[Statistic]:
    """Return the means over integers of up to 32 bits, whose sums are exact in any order."""
    statistics = (agg for agg in aggregates.values() if isinstance(agg, Statistic))
    means = [statistic for statistic in statistics if statistic.kind == "mean"]
    dtypes = df.selectExpr(*(mean.of for mean in means)).dtypes
    int_types = "tinyint", "smallint", "int"
    return {
        mean
        for mean, (_, dtype) in zip(means, dtypes, strict=True)
        if dtype in int_types
    }


def _in_memory_sql(
    definition: str | Statistic, integer_means: Collection[Statistic]
) -> str:
    """Build the SQL aggregate for ordinary keys, where each group's values fit in memory.

    All statistics of an expression share one ``collect_list``. On many small groups this is about
    three times as fast as Spark's median, and summing in sorted order keeps floating-point means
    independent of row order. Spark has no codegen for that sum, so ``integer_means``, which do not
    need it, use a plain ``sum``.
    """
    if isinstance(definition, str):
        return definition
    values = f"collect_list({definition.of})"
    sorted_values = f"sort_array({values})"
    count = f"size({values})"
    if definition in integer_means:
        return f"try_divide(sum({definition.of}), {count})"
    median_terms = (
        f"get({sorted_values}, int({n} DIV 2)) / 2" for n in (f"({count} - 1)", count)
    )
    return {
        "mean": f"try_divide(aggregate({sorted_values}, 0D, (total, value) -> total + value), {count})",
        "max": f"double(array_max({values}))",
        "min": f"double(array_min({values}))",
        "median": " + ".join(median_terms),
    }[definition.kind]


def _aggregate_large_groups(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates, tasks: int
) -> DataFrame:
    """Aggregate hot keys: SQL aggregates combine map-side; statistics use sorted value counts."""
    sql_aggs = {name: agg for name, agg in aggregates.items() if isinstance(agg, str)}
    statistics = {name: agg for name, agg in aggregates.items() if name not in sql_aggs}
    if not statistics:
        return _aggregate(df, keys, sql_aggs)

    measures = list(dict.fromkeys(statistic.of for statistic in statistics.values()))
    values_sql = ", ".join(f"double({measure})" for measure in measures)
    exploded_df = df.selectExpr(
        *keys, f"posexplode(array({values_sql})) AS (_measure, _measured)"
    )
    partials_df = describe_by_group(
        exploded_df, ["_measure", *keys], "_measured", {"median": 0.5}, tasks
    ).selectExpr(
        *keys,
        *(
            f"if(_measure = {measures.index(measure)}, {kind}, NULL) AS `{name}`"
            for name, (kind, measure) in statistics.items()
        ),
    )
    if sql_aggs:
        partials_df = partials_df.unionByName(
            _aggregate(df, keys, sql_aggs), allowMissingColumns=True
        )
    return _aggregate(
        partials_df, keys, {name: f"max(`{name}`)" for name in aggregates}
    )
