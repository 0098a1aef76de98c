"""Deterministic line numbers for text files, regardless of how Spark splits the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import with_running_total
from lapsewatch.operators.skew import broadcast_if_small
from lapsewatch.scratch import scratch_table

_FILE_BLOCK_KEYS = ("_file", "_block_start")


def with_line_numbers(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a file scan from 1, ordered by file path and position within the file.

    Only per-block row counts are shuffled. The rows are materialised first, because Spark may split
    the files into different blocks when it reads them again.
    """
    position_columns = {
        "_file": F.col("_metadata.file_path"),
        "_block_start": F.col("_metadata.file_block_start"),
        "_place": F.monotonically_increasing_id(),
    }
    lines = scratch_table(scan_df.withColumns(position_columns))
    block_sizes = lines.groupBy(*_FILE_BLOCK_KEYS).agg(
        F.expr("count(*) AS size"), F.expr("max(_place) AS last")
    )
    block_ends = with_running_total(
        block_sizes, [], _FILE_BLOCK_KEYS, "size", "through"
    )
    offsets = broadcast_if_small(
        block_ends.selectExpr(*_FILE_BLOCK_KEYS, "through - last AS _shift")
    )
    numbered_df = lines.join(offsets, list(_FILE_BLOCK_KEYS)).withColumn(
        output_col, F.expr("_place + _shift")
    )
    return numbered_df.drop(*position_columns, "_shift")
