"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.sources.folders import get_filesystem_and_path
from lapsewatch.sources.schemas import quoted

# Materializes a DataFrame and returns it as read back from storage.
PersistFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lapsewatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return out_dir or f"{get_checkpoint_dir(spark)}/lapsewatch-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`checkpoint`, but stored as Parquet so that wide tables allow column pruning.

    The table is partitioned by ``split_by``, so filters on those columns get partition pruning.
    """
    materialized_df = _materialize_to_parquet(
        rows, resolve_output_dir(rows.sparkSession), split_by
    )
    return (
        materialized_df.selectExpr(*map(quoted, rows.columns))
        if split_by
        else materialized_df
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function like :func:`scratch_table` whose tables are deleted on exit.

    DataFrames used after the ``with`` block must not depend on these tables.
    """
    temp_dir = resolve_output_dir(spark)
    try:
        yield lambda df: _materialize_to_parquet(df, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        fs, temp_path = get_filesystem_and_path(spark, temp_dir)
        fs.delete(temp_path, True)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small in-memory data, such as a report with one row per feature."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _materialize_to_parquet(
    rows: DataFrame, path: str, split_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*split_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
