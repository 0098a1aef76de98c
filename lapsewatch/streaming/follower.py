"""Shared components for streaming jobs: a file source, a table sink and checkpointing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.scratch import create_small_df
from lapsewatch.sources.folders import list_dir
from lapsewatch.sources.saved import SavedTable
from lapsewatch.sources.schemas import (
    ACTIVITY_KEYS,
    get_table_schema,
    to_ddl,
    log_metrics,
    require_columns,
)


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using an input table's schema.

    Activity log metrics are inferred from existing files, falling back to the default metrics.
    """
    columns = get_table_schema(table)
    if any(not name.startswith(("_", ".")) for name in list_dir(spark, folder)):
        stored_schema = spark.read.parquet(folder).schema
        if table == "activity_logs":
            columns = ACTIVITY_KEYS | log_metrics(stored_schema)
        require_columns(stored_schema, columns, folder)
    reader = spark.readStream.schema(to_ddl(columns))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


class StreamingTableWriter(ABC):
    """Base class for incrementally updating a versioned table from a stream.

    The checkpoint is stored in the table's directory, so a restart resumes where the last run
    stopped. Spark then replays the in-flight micro-batch, so writes must be idempotent.
    """

    def __init__(self, table: SavedTable):
        self.table = table

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the stream of new rows or, for an aggregation, updated rows."""

    @abstractmethod
    def take_in(self, batch: DataFrame) -> None:
        """Apply one micro-batch of changes to the table. Must be idempotent."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), if given.

        Otherwise, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: self.take_in(batch))
            .option("checkpointLocation", f"{self.table.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the table."""
        self.start(stream, every).awaitTermination()
        if not self.table.latest():
            # No data has arrived yet, so create the table from an empty batch.
            self.take_in(
                create_small_df(
                    self.table.spark, [], to_ddl(dict(self.changes(stream).dtypes))
                )
            )
        return self.read()
