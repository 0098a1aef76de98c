"""Pack document chunks into training sequences as tightly as a single global best-fit pass.

Only a histogram of chunk lengths is collected to the driver. The resulting packing plan maps rank
ranges within each length to sequences, and is joined back to the ranked chunks.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.packing_plan import BinPattern, plan_bins
from lapsewatch.llm.rows import row_number_within_group, flatten_row_struct
from lapsewatch.scratch import create_small_df

SEQUENCE_TOKENS = 1024

_RUNS_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, start long"


def pack_chunks(chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, both 0-based and gapless.

    Requires the columns ``doc_id``, ``piece`` (the chunk index) and ``length``. Chunks of equal
    length are assigned in ``doc_id``, ``piece`` order. Those keys may be null or duplicated; every
    row still gets its own position. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``. Other columns pass through unless they share a name with an added column. Empty
    input produces empty output.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    nested_df = chunks_df.select(F.struct("*").alias("row"), length.alias("length"))
    ranked_df = row_number_within_group(
        nested_df, "length", [F.col("row.doc_id"), F.col("row.piece")], "rank"
    )
    histogram = dict(ranked_df.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    # The plan size is bounded by the capacity: each length produces at most four patterns.
    runs_df = create_small_df(
        chunks_df.sparkSession, _iter_runs(plan_bins(histogram, capacity)), _RUNS_SCHEMA
    )
    assigned_df = (
        ranked_df.join(F.broadcast(runs_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "start + (rank - first_rank) % each * length AS offset",
        )
    )
    return flatten_row_struct(assigned_df, ["sequence_id", "offset"])


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence with ``ids``, ``doc_ids``, ``offsets``."""
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _iter_runs(patterns: Sequence[BinPattern]) -> Iterator[tuple[int, ...]]:
    next_rank, first_sequence = Counter(), 0
    for runs, num_bins in patterns:
        start = 0
        for length, per_bin in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * num_bins, per_bin, first_sequence, start
            next_rank[length] += per_bin * num_bins
            start += per_bin * length
        first_sequence += num_bins
