"""Usage features and extracts updated incrementally from a stream of activity logs."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.features.activity import (
    MONTHS,
    WEEKS,
    Period,
    explode_by_period,
    complete_logs,
    get_metric_columns,
)
from lapsewatch.operators.skew import (
    HotKeys,
    rebalance_for_write,
    semi_join_if_broadcastable,
)
from lapsewatch.scratch import temporary_tables
from lapsewatch.sources.saved import UpsertTable, SavedTable
from lapsewatch.sources.schemas import quoted
from lapsewatch.streaming.follower import StreamingTableWriter

ROWS_PER_TASK = 500_000


class ActivityWindowAggregator(StreamingTableWriter):
    """Maintains each metric's mean, max and min per subscriber and period before a fixed cutoff."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cutoff: date,
        periods: Sequence[Period] = WEEKS + MONTHS,
    ):
        super().__init__(UpsertTable(spark, folder, ["msno", "period"]))
        self.cutoff = cutoff
        self.periods = periods

    def changes(self, stream: DataFrame) -> DataFrame:
        aggregations = [
            F.expr(f"double({agg_name}({quoted(metric)}))").alias(
                f"{agg_name}_{metric}"
            )
            for metric in get_metric_columns(stream)
            for agg_name in ("mean", "max", "min")
        ]
        logs = complete_logs(
            stream, [period.span(self.cutoff) for period in self.periods]
        )
        period_names = F.lit([period.name for period in self.periods])
        return (
            explode_by_period(logs, f"DATE '{self.cutoff}'", self.periods)
            .groupBy("msno", period_names[F.col("period_no")].alias("period"))
            .agg(F.expr("count(*) AS log_rows"), *aggregations)
        )

    def take_in(self, batch: DataFrame) -> None:
        self.table.upsert(batch)


class PopulationExtract(StreamingTableWriter):
    """Maintains a deduplicated extract of the complete log rows of the given subscribers.

    Duplicates can arrive at any time, so Spark's state store would need a second copy of the whole
    extract. Instead, each batch is deduplicated against the stored rows for the same dates. The
    table is partitioned by month and compacted every ``fan_in`` appends.
    """

    def __init__(
        self, spark: SparkSession, folder: str, subscribers: DataFrame, fan_in: int = 8
    ):
        super().__init__(SavedTable(spark, folder, partition_by=["log_month"]))
        self.subscribers = subscribers
        self.fan_in = fan_in

    def changes(self, stream: DataFrame) -> DataFrame:
        return complete_logs(stream).withColumn(
            "log_month", F.trunc("log_date", "month")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("log_month")

    def take_in(self, batch: DataFrame) -> None:
        with temporary_tables(self.table.spark) as materialise:
            # The key dominates row size, so sorting by it improves file and shuffle compression.
            batch = materialise(batch.sortWithinPartitions("msno"))
            rows = batch.withColumn("_stored", F.lit(False))
            if self.table.latest():
                rows = rows.unionByName(
                    self._rivals_of(batch).withColumn("_stored", F.lit(True))
                )
            self.table.append(_sort_by_date(self._new_among(rows)))
        self.table.compact(_rebalance_and_sort, self.fan_in)

    def _new_among(self, rows: DataFrame) -> DataFrame:
        """Return the subscribers' distinct rows that have no ``_stored`` duplicate, in one shuffle.

        Non-skewed rows are shuffled by key, and both the join and the deduplication reuse that
        partitioning. Hot keys are joined without a shuffle, then partitioned by all columns.
        """
        hot_keys = HotKeys.find(rows, ["msno"])
        subscriber_keys = self.subscribers.select("msno")
        num_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
        if num_partitions > int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            # The rows adopt this partitioning. Repartitioning them would be moved after the join.
            subscriber_keys = subscriber_keys.repartition(num_partitions, "msno")
        new_df = _deduplicate_against_stored(
            hot_keys.ordinary(rows).join(subscriber_keys, "msno", "left_semi")
        )
        if not hot_keys:
            return new_df
        hot_df = hot_keys.join_hot(hot_keys.hot(rows), self.subscribers, "left_semi")
        return new_df.unionByName(_deduplicate_against_stored(hot_df))

    def _rivals_of(self, batch: DataFrame) -> DataFrame:
        """Return the stored rows that could be duplicates of rows in the batch."""
        # Safe to collect: at most one row per calendar day.
        days = {day for (day,) in batch.select("log_date").distinct().collect()}
        stored_df = self.table.read()
        months = {day.replace(day=1) for day in days}
        for column, dates in (("log_month", months), ("log_date", days)):
            date_literals = ", ".join(
                ["NULL", *(f"DATE '{day}'" for day in sorted(dates))]
            )
            stored_df = stored_df.filter(f"{column} IN ({date_literals})")
        return semi_join_if_broadcastable(stored_df, batch.select("msno", "log_date"))


def _deduplicate_against_stored(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy(*map(quoted, rows.drop("_stored").columns))
    return (
        grouped.agg(F.expr("max(_stored) AS _stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def _rebalance_and_sort(rows: DataFrame) -> DataFrame:
    return _sort_by_date(rebalance_for_write(rows, ["log_month"]))


def _sort_by_date(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("log_month", "log_date")
