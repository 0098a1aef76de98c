"""Exact quantiles for groups that are too large to fit in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import (
    range_partition_groups,
    group_chunks_window,
    repartition_for_window,
    sum_preceding_chunks,
)
from lapsewatch.operators.skew import broadcast_if_small


def describe_by_group(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    tasks: int | None = None,
) -> DataFrame:
    """Compute ``count``, ``mean``, ``min``, ``max`` and named quantiles per group, ignoring nulls.

    Quantile ``p`` is interpolated at position ``p * (count - 1)`` of the sorted values. Duplicate
    values are counted before the shuffle, the distinct values are range-partitioned, and only the
    chunks that contain a quantile position are processed further.
    """
    counts_df = df.groupBy(*keys, F.expr(f"double({column}) AS _value")).agg(
        F.count(column).alias("_rows")
    )
    chunked_df = range_partition_groups(counts_df, keys, ["_value"], tasks)
    positions = {name: f"{p}D * (count - 1)" for name, p in quantiles.items()}
    contains_quantile = " OR ".join(
        f"(ceil({position}) >= _before AND floor({position}) < _before + _size)"
        for position in positions.values()
    )
    target_chunks_df = _compute_chunk_stats(chunked_df).filter(
        f"count = 0 OR {contains_quantile}"
    )
    chunk_cumsum = F.sum("_rows").over(Window.partitionBy("_piece").orderBy("_value"))
    return (
        repartition_for_window(
            chunked_df.join(broadcast_if_small(target_chunks_df), "_piece"),
            tasks,
            "_piece",
        )
        .withColumn("_through", F.col("_before") + chunk_cumsum)
        .groupBy(*keys, "count", "mean", "min", "max")
        .agg(
            *(
                F.expr(f"{_interpolated_value_sql(position)} AS {name}")
                for name, position in positions.items()
            )
        )
    )


def _compute_chunk_stats(chunked_df: DataFrame) -> DataFrame:
    """Return each chunk's size and offset in its group, along with the group-level statistics."""
    window = group_chunks_window()
    chunk_stats_df = chunked_df.groupBy("_piece").agg(
        F.expr("sum(_rows) AS _size"),
        F.expr("sum(_rows * _value) AS total"),
        F.expr("min(_value) AS least"),
        F.expr("max(_value) AS greatest"),
    )
    count = F.sum("_size").over(window)
    return chunk_stats_df.select(
        "_piece",
        "_size",
        sum_preceding_chunks("_size").alias("_before"),
        count.alias("count"),
        F.try_divide(F.sum("total").over(window), count).alias("mean"),
        F.min("least").over(window).alias("min"),
        F.max("greatest").over(window).alias("max"),
    )


def _interpolated_value_sql(position: str) -> str:
    lower = f"min(if(_through > floor({position}), _value, NULL))"
    upper = f"min(if(_through > ceil({position}), _value, NULL))"
    fraction = f"({position} - floor({position}))"
    return f"if({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"
