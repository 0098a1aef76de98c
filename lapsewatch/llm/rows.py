"""Helpers for adding columns to a DataFrame regardless of the rest of its schema."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import with_row_number
from lapsewatch.operators.skew import skew_join
from lapsewatch.scratch import temporary_tables


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column and add its other columns. Handles key skew."""
    nested_df = df.select(F.struct("*").alias("row"), join_key.alias("key"))
    added_cols = [name for name in lookup_df.columns if name != "key"]
    return flatten_row_struct(
        skew_join(nested_df, lookup_df, ["key"], "left"), added_cols
    )


def row_number_within_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 0-based, gapless row number within each group. Tied rows get consecutive numbers.

    Both groups and ties are range-partitioned, so neither has to fit into a single task.
    """
    sort_keys = {f"order_{index}": sort_key for index, sort_key in enumerate(order_by)}
    sort_keys["tie_break"] = F.monotonically_increasing_id()
    nested_df = df.select(
        F.struct("*").alias("row"),
        F.col(group_col).alias("part"),
        *(sort_key.alias(name) for name, sort_key in sort_keys.items()),
    )
    with temporary_tables(df.sparkSession) as materialize:
        numbered_df = with_row_number(
            materialize(nested_df), ["part"], list(sort_keys), "number"
        )
    return flatten_row_struct(
        numbered_df.withColumn(output_col, F.col("number") - 1), [output_col]
    )


def flatten_row_struct(
    nested_df: DataFrame, added_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the ``row`` struct's fields, then ``added_cols``, which replace same-named fields."""
    passthrough_cols = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return nested_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )
