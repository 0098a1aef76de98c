"""Readers for the input tables in a data directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.skew import skew_join
from lapsewatch.snapshots import Roster, Snapshot
from lapsewatch.sources.csv_files import validate_csv, read_csv
from lapsewatch.sources.deliveries import (
    ACTIVITY_FEED,
    Feed,
    LoadedFeed,
    to_storage_format,
)
from lapsewatch.sources.folders import exists
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.schemas import (
    ACTIVITY_KEYS,
    ACTIVITY_METRICS,
    FACT_TABLES,
    get_table_schema,
    log_metrics,
    quoted,
    require_columns,
)


@dataclass(frozen=True)
class ParquetTables:
    """Tables stored as ``<folder>/<table>.parquet``. A missing declared column raises an error.

    If ``out_dir`` is set, reads include the output of earlier jobs: a table saved in ``current/``
    overrides the original, and ingested activity files are unioned with the logs.
    """

    spark: SparkSession
    folder: str
    out_dir: str | None = None
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self, table: str) -> DataFrame:
        if self.out_dir and self.saved(table).latest():
            return self.saved(table).read().select(*map(quoted, self.columns(table)))
        df = self.original(table)
        if (
            self.out_dir
            and table == "activity_logs"
            and self.loaded(ACTIVITY_FEED).table.latest()
        ):
            return df.unionByName(
                to_storage_format(
                    self.loaded(ACTIVITY_FEED).accepted().drop("file_name")
                )
            )
        return df

    def original(self, table: str) -> DataFrame:
        stored_df = self._stored(table)
        columns = self.columns(table)
        if stored_df.dtypes == list(columns.items()):
            return stored_df
        require_columns(stored_df.schema, columns, self.path(table))
        return stored_df.select(
            *(F.col(quoted(name)).cast(dtype) for name, dtype in columns.items())
        )

    def loaded(self, feed: Feed) -> LoadedFeed:
        """Return a feed's ingested table. The activity feed uses the logs' schema, if available."""
        if feed == ACTIVITY_FEED and exists(self.spark, self.path("activity_logs")):
            feed = replace(feed, columns=self.columns("activity_logs"))
        return LoadedFeed(self.spark, self._below_out_dir("loaded"), feed)

    def saved(self, table: str) -> SavedTable:
        return SavedTable(self.spark, self._below_out_dir(f"current/{table}"))

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def columns(self, table: str) -> dict[str, str]:
        return (
            {**ACTIVITY_KEYS, **self.metrics}
            if table == "activity_logs"
            else get_table_schema(table)
        )

    @cached_property
    def metrics(self) -> Mapping[str, str]:
        """Metric names and types, inferred from the schema of the activity logs."""
        return log_metrics(self._stored("activity_logs").schema)

    @cached_property
    def members(self) -> DataFrame:
        return self.read("members")

    @cached_property
    def payments(self) -> DataFrame:
        return self.read("payments")

    @cached_property
    def activity_logs(self) -> DataFrame:
        return self.read("activity_logs")

    def population(self, snapshot: Snapshot) -> DataFrame:
        return self.read(snapshot.table)

    def roster(self, *snapshots: Snapshot) -> Roster:
        return Roster.of(
            {snapshot: self.population(snapshot) for snapshot in snapshots}
        )

    def keys_of(self, *tables: str) -> DataFrame:
        """Union the ``msno`` keys of the given tables without deduplicating them."""
        return reduce(
            DataFrame.union, (self.read(table).select("msno") for table in tables)
        )

    def rows_of(
        self, table: str, key_tables: Sequence[str], columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read rows whose key is in any of ``key_tables``, optionally selecting ``columns``."""
        df = self.read(table).select("msno", *columns) if columns else self.read(table)
        return self.listed(df, key_tables)

    def listed(self, df: DataFrame, key_tables: Sequence[str]) -> DataFrame:
        """Filter ``df`` to the rows whose key is in any of ``key_tables``."""
        keys_df = self.keys_of(*key_tables)
        if not FACT_TABLES.isdisjoint(key_tables):
            keys_df = keys_df.distinct()
        return skew_join(df, keys_df, ["msno"], "left_semi").select(*df.columns)

    def _stored(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self.spark.read.parquet(self.path(table))
        return self._opened[table]

    def _below_out_dir(self, relative_path: str) -> str:
        if not self.out_dir:
            raise ValueError("these tables have no folder to be saved in")
        return f"{self.out_dir}/{relative_path}"


@dataclass(frozen=True)
class CsvTables(ParquetTables):
    """Tables stored as ``<folder>/<table>.csv``, or as CSV files in ``<folder>/<table>/``."""

    metrics: Mapping[str, str] = field(default_factory=ACTIVITY_METRICS.copy)
    multiline: bool = False

    def checked(self, table: str) -> DataFrame:
        """Return the :func:`validate_csv` result for every line, including malformed ones."""
        return validate_csv(
            self.spark, self.path(table), self.columns(table), self.multiline
        )

    def original(self, table: str) -> DataFrame:
        return read_csv(
            self.spark, self.path(table), self.columns(table), self.multiline
        )

    def path(self, table: str) -> str:
        table_dir = f"{self.folder}/{table}"
        return table_dir if exists(self.spark, table_dir) else f"{table_dir}.csv"
