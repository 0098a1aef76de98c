"""Detect and remove corpus passages that also appear in a benchmark.

Words are runs of letters and digits with A-Z lower-cased, so matching ignores ASCII case and
punctuation. The benchmark's n-gram hashes are broadcast, every document n-gram is looked up, and
each match is verified word by word. The corpus is not shuffled.

A benchmark too large for a single broadcast is split into blocks. The corpus is then scanned once
per block, and the few matches are joined back to it.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import Columns, build_list_array, map_text_batches
from lapsewatch.llm.rows import join_lookup, text_digest, temp_column_name
from lapsewatch.llm.words import (
    ALPHANUMERIC,
    SpanHasher,
    Spans,
    Words,
    first_occurrences,
    concat_ranges,
)
from lapsewatch.operators.ordering import with_running_total
from lapsewatch.scratch import scratch_table

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast. The index is about ten times as large.
MAX_BLOCK_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<start: long, end: long>>"


class BenchmarkNgramIndex:
    """An inverted index from distinct n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        self.words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        ngrams = self.words.windows(window, keep_short=True)
        item_indices, starts, lengths = (field[ngrams.lengths > 0] for field in ngrams)
        hashes = SpanHasher(self.words.hashes())(starts, lengths)
        first_indices, ngram_ids = first_occurrences(hashes)
        self.hashes = pd.Index(hashes[first_indices])
        self.starts = starts[first_indices]
        self.lengths = lengths[first_indices]
        self.distinct_lengths = np.unique(lengths).tolist()
        self.item_ids = items["item_id"].combine_chunks()
        ngram_ids, self.holders = _distinct_pairs(ngram_ids, item_indices)
        self.holder_bounds = np.searchsorted(
            ngram_ids, np.arange(len(first_indices) + 1)
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return each text's word count, matched word spans and matching benchmark item ids."""
        words = Words(texts, ALPHANUMERIC)
        hasher = SpanHasher(words.hashes())
        matches = [
            self._hits(words, hasher, length) for length in self.distinct_lengths
        ]
        row_indices, starts, ngram_ids = np.hstack(
            [np.empty((3, 0), np.int64), *matches]
        )
        match_mask = words.covered(starts, self.lengths[ngram_ids])

        row_indices, ngram_ids = _distinct_pairs(row_indices, ngram_ids)
        posting_starts = self.holder_bounds[ngram_ids]
        posting_counts = self.holder_bounds[ngram_ids + 1] - posting_starts
        postings = self.holders[concat_ranges(posting_starts, posting_counts)]
        row_indices, item_indices = _distinct_pairs(
            np.repeat(row_indices, posting_counts), postings
        )
        item_ids = build_list_array(
            self.item_ids.take(item_indices), row_indices, len(texts)
        )
        return words.counts, words.span_lists(words.runs(match_mask)), item_ids

    def _hits(self, words: Words, hasher: SpanHasher, length: int) -> np.ndarray:
        """Return the row index, start word and n-gram id of each match of the given length."""
        row_indices, starts, _ = words.windows(length)
        ngram_ids = self.hashes.get_indexer(hasher(starts, length))
        matches = np.flatnonzero(ngram_ids >= 0)
        matches = matches[self.lengths[ngram_ids[matches]] == length]
        if len(matches):
            word_offsets = np.arange(length)
            doc_words = words.strings(
                np.add.outer(starts[matches], word_offsets).ravel()
            )
            benchmark_words = self.words.strings(
                np.add.outer(self.starts[ngram_ids[matches]], word_offsets).ravel()
            )
            is_equal = pc.equal(doc_words, benchmark_words).to_numpy(
                zero_copy_only=False
            )
            matches = matches[is_equal.reshape(-1, length).all(axis=1)]
        return np.stack([row_indices[matches], starts[matches], ngram_ids[matches]])


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, matched ``spans``, the matched word count ``n_hit``, and ``item_ids``.

    ``benchmark`` has the columns ``item_id`` and ``text``. An n-gram is ``window`` consecutive
    words of an item, or the whole item if it is shorter; an item without words has no n-grams.
    Spans are zero-based, end-exclusive word ranges. ``item_ids`` holds distinct, sorted strings. An
    item with a null id still matches but is not listed, and items that share an id are listed once.

    Null text has no words, and long text is scanned in full. All rows are returned, including
    duplicates. Existing columns are preserved unless they share a name with an output column.
    Either table may be empty.
    """
    schema = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"

    def scan_block(df: DataFrame, block: DataFrame) -> DataFrame:
        return map_text_batches(
            df, BenchmarkNgramIndex(block.toArrow(), window).scan, schema
        )

    def find_matches_by_digest(block: DataFrame) -> DataFrame:
        matches_df = scan_block(docs.select("text"), block).where(F.size("spans") > 0)
        keyed_df = matches_df.select(text_digest().alias("key"), "spans", "item_ids")
        return scratch_table(keyed_df.distinct())

    *earlier_blocks, last_block = _split_benchmark(benchmark, max_block_bytes)
    earlier_matches = [find_matches_by_digest(block) for block in earlier_blocks]
    marked_df = scan_block(docs, last_block)
    if earlier_matches:
        marked_df = _merge_hits(marked_df, reduce(DataFrame.union, earlier_matches))
    return marked_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": F.aggregate(
                "spans",
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        }
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return, unchanged, the rows in which :func:`mark_contamination` finds no matches."""
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        mark_contamination(packed_df, benchmark, **options)
        .where("n_hit = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the spans found by :func:`mark_contamination` from each text, keeping all rows."""
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    is_contaminated = F.col("n_hit") > 0
    marked_df = mark_contamination(packed_df, benchmark, **options)
    masked_df = marked_df.withColumn("text", F.when(is_contaminated, F.col("text")))
    cleaned_df = map_text_batches(masked_df, _remove_spans, "rest string", "spans")
    text = F.when(is_contaminated, F.col("rest")).otherwise(F.col("row.text"))
    return cleaned_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split distinct items into blocks of at most ``max_bytes``, not counting the first item."""
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text != ''")
        .distinct()
    )
    sized_df = items_df.withColumn(
        "size", F.octet_length(F.concat_ws("", "item_id", "text"))
    )
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items_df]
    cumulative_df = scratch_table(
        with_running_total(sized_df, [], ["item_id", "text"], "size", "filled")
    )
    return [
        cumulative_df.where(
            F.col("filled").between(block_start, block_start + max_bytes - 1)
        )
        for block_start in range(1, total_bytes + 1, max_bytes)
    ]


def _merge_hits(marked_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    temp_cols = {"spans": temp_column_name(), "item_ids": temp_column_name()}
    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(temp_col)
        for name, temp_col in temp_cols.items()
    )
    joined_df = join_lookup(
        marked_df, text_digest(), matches_df.groupBy("key").agg(*agg_exprs)
    )
    merged_cols = {
        name: F.coalesce(F.concat(name, temp_col), name)
        for name, temp_col in temp_cols.items()
    }
    return (
        joined_df.withColumns(merged_cols)
        .drop(*temp_cols.values())
        .withColumn("spans", _merge_spans("spans"))
    )


def _merge_spans(spans: str) -> Column:
    """Merge overlapping or adjacent spans."""

    def add_span(merged: Column, span: Column) -> Column:
        last_span = F.try_element_at(merged, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        with_last_extended = F.array_append(
            F.slice(merged, 1, F.size(merged) - 1), extended_span
        )
        can_merge = span["start"] <= last_span["end"]
        return F.when(can_merge, with_last_extended).otherwise(
            F.array_append(merged, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_TYPE), add_span)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    words = Words(texts, ALPHANUMERIC, lower=False)
    row_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return [
        words.without(
            Spans(row_indices, words.bounds[row_indices] + starts, ends - starts)
        )
    ]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two parallel index arrays."""
    return np.divmod(np.unique((first << 32) + second), 1 << 32)
