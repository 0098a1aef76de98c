"""Apply vectorised functions to a DataFrame's text column in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.rows import temp_column_name

# Intermediate arrays are about 20x the size of the input text. This keeps them near CPU cache size.
SLICE_BYTES = 256 << 10

Columns = Sequence[pa.Array | np.ndarray]

T = TypeVar("T")


def broadcast(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size value with its code, and return a loader to call once per task."""
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast_var.value)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split into slices of whole texts of at most ``size`` bytes, not counting the first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    slice_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)])]


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[..., Columns],
    schema: str,
    *extra_cols: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``batch_fn`` from ``text`` and ``extra_cols``.

    Only those input columns leave the JVM. ``batch_fn`` is broadcast, along with the model it is
    bound to if it is a method.
    """
    load_fn = broadcast(docs.sparkSession, batch_fn)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = load_fn()
        for batch in batches:
            for row_slice in slice_by_bytes(batch.field("text"), size):
                columns = compute(*batch[row_slice].flatten())
                yield pa.record_batch(list(columns), output_schema).to_struct_array()

    # Mark as nondeterministic so that a filter on an output column does not re-evaluate the UDF.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = temp_column_name()
    return (
        docs.withColumn(result_col, batch_udf(F.struct("text", *extra_cols)))
        .withColumns(
            {field.name: F.col(result_col)[field.name] for field in output_schema}
        )
        .drop(result_col)
    )


def flat_map_text_batches(
    df: DataFrame,
    batch_fn: Callable[..., Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice to any number of rows. ``batch_fn`` gets all columns; text must be first."""
    load_fn = broadcast(df.sparkSession, batch_fn)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = load_fn()
        for batch in batches:
            for row_slice in slice_by_bytes(batch.column(0), size):
                yield pa.record_batch(
                    list(compute(*batch[row_slice].columns)), output_schema
                )

    return df.mapInArrow(process_batches, schema)
