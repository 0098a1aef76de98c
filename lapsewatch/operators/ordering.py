"""Row numbers, running totals and lags for groups of any size.

A window function sends each group to a single task. These operators range-partition the rows
instead, splitting a large group into *chunks*. Each chunk is processed independently, and a summary
table with one row per chunk carries totals across partition boundaries. With empty ``keys``, the
whole table is one group.

Spark sizes tasks by compressed bytes, and the rows of a single key compress so well that millions
can end up in one task. Callers that know the row count can set ``tasks`` explicitly instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.operators.skew import broadcast_if_small, hot_key_rows
from lapsewatch.scratch import checkpoint

SortOrder = Sequence[str | Column]

# Blocks are hash-partitioned, so many small blocks are needed to balance the tasks.
BLOCK_ROWS = 1000


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, tasks: int | None = None
) -> DataFrame:
    """Range-partition ``df``, adding the chunk ID ``_piece`` and a ``_position`` within the chunk.

    A chunk is the part of a group that falls in one partition, and its positions are consecutive.
    Spark resamples the range bounds on every evaluation, so the result is checkpointed.
    """
    partition_args = [tasks, *keys, *order_by] if tasks else [*keys, *order_by]
    sorted_df = df.repartitionByRange(*partition_args).sortWithinPartitions(
        *keys, *order_by
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    checkpointed_df = checkpoint(sorted_df.withColumns(id_cols | {"_all": F.lit(True)}))
    # A struct works as a join key even when the group keys are null or there are none.
    group_key = F.struct("_all", *keys).alias("_group")
    return checkpointed_df.withColumn("_piece", F.struct("_range", group_key)).drop(
        "_range", "_all"
    )


def repartition_for_window(
    df: DataFrame, tasks: int | None, *columns: str
) -> DataFrame:
    """Repartition by ``columns`` to set a downstream window's task count, if ``tasks`` is given."""
    return df.repartition(tasks, *columns) if tasks else df


def group_chunks_window() -> WindowSpec:
    """Return a window over a group's chunk summaries, of which there is at most one per partition."""
    return Window.partitionBy("_piece._group")


def sum_preceding_chunks(value_col: str) -> Column:
    """Sum ``value_col`` over the group's preceding chunks in a chunk summary table."""
    running_window = group_chunks_window().orderBy("_piece._range")
    return F.sum(value_col).over(running_window) - F.col(value_col)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    total: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not have ties.

    If ``total`` is given, also add the group size in a column of that name.
    """
    chunked_df = range_partition_groups(df, keys, order_by, tasks)
    chunk_stats_df = chunked_df.groupBy("_piece").agg(
        F.expr("count(*) AS size"), F.expr("min(_position) AS first")
    )
    offsets_df = chunk_stats_df.select(
        "_piece",
        (sum_preceding_chunks("size") - F.col("first") + 1).alias("_shift"),
        F.sum("size").over(group_chunks_window()).alias("_total"),
    )
    return chunked_df.join(broadcast_if_small(offsets_df), "_piece").selectExpr(
        *df.columns,
        f"_position + _shift AS {output_col}",
        *([f"_total AS {total}"] if total else []),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of the non-null column ``value_col`` within each group."""
    chunked_df = range_partition_groups(df, keys, order_by)
    chunk_totals_df = chunked_df.groupBy("_piece").agg(F.sum(value_col).alias("total"))
    offsets_df = chunk_totals_df.select(
        "_piece", sum_preceding_chunks("total").alias("_carried")
    )
    # Safe to broadcast: only the first group in a partition can continue from an earlier one.
    nonzero_offsets_df = F.broadcast(offsets_df.filter("_carried != 0"))
    chunk_cumsum = F.sum(value_col).over(
        Window.partitionBy("_piece").orderBy(*order_by)
    )
    total = chunk_cumsum + F.expr("coalesce(_carried, 0)")
    return chunked_df.join(nonzero_offsets_df, "_piece", "left").select(
        *df.columns, total.alias(output_col)
    )


def lag_expressions(window: str, columns: Sequence[str], depth: int) -> list[str]:
    """Build SQL for ``prev1_<column>`` to ``prev<depth>_<column>`` over a standard window."""
    return [
        f"lag({column}, {offset}) OVER ({window}) AS prev{offset}_{column}"
        for column in columns
        for offset in range(1, depth + 1)
    ]


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    depth: int,
    tasks: int | None = None,
) -> DataFrame:
    """Add the row number ``step`` and lags 1 to ``depth`` of ``columns`` within each group.

    Numbered rows are split into fixed-size blocks. The last ``depth`` rows of each block are
    replicated into the next one to supply its lag values, and the copies are then dropped.
    """
    block_size = max(min(hot_key_rows(df.sparkSession), BLOCK_ROWS), depth)
    block_id_sql = f"(step - 1) DIV {block_size}"
    window = f"PARTITION BY _block, {', '.join(keys)} ORDER BY step"
    blocks_df = with_row_number(df, keys, order_by, "step", tasks=tasks).selectExpr(
        "*",
        f"explode(sequence({block_id_sql}, (step - 1 + {depth}) DIV {block_size})) AS _block",
    )
    return (
        repartition_for_window(blocks_df, tasks, "_block", *keys)
        .selectExpr("*", *lag_expressions(window, columns, depth))
        .filter(f"_block = {block_id_sql}")
        .drop("_block")
    )
