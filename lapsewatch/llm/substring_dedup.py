"""Substring deduplication: remove passages found in an earlier document, using difference covers.

Initially only *anchors* are hashed: short word n-grams whose start positions lie on a difference
cover (3 of every 7 positions for 13-word windows). Any two copies of a window contain an anchor at
the same offset, so a window with no shared anchor is unique. Shared anchors are then expanded to
their enclosing windows, which are compared across the corpus.

Documents are hash-partitioned into *groups* of bounded size, in one shuffle reused by three passes:

1. Each group emits its distinct anchors; the response flags those that also occur in other groups.
2. It emits the distinct windows around shared anchors; the response flags those that occur in an
   earlier document.
3. It removes the flagged windows.

Emitted keys are hashed into *buckets* and shuffled as one array per bucket, and each response is a
bitmap with one bit per key. A passage therefore costs a few bytes per group, however often it
occurs. Responses are aligned with their keys by recomputing the keys, which is cheaper than storing
them. Windows are considered equal if they have the same bucket and the same second 64-bit hash. The
bucket count grows with the corpus, so the false positive rate stays near 10^-13 per window at any
scale.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.batches import arrow_schema, slice_by_bytes
from lapsewatch.llm.difference_cover import DifferenceCover
from lapsewatch.llm.rows import text_or_empty, flatten_row_struct
from lapsewatch.llm.words import (
    NON_SPACE,
    SpanHasher,
    Words,
    first_occurrences,
    counts_to_offsets,
    concat_ranges,
    texts_to_buffer,
)

WINDOW_WORDS = 13
GROUP_BYTES = 6 << 20

# Estimated row size excluding the text, so that groups of very short texts stay bounded too.
_ROW_OVERHEAD_BYTES = 100

_ANCHORS_SCHEMA = "bucket int, group int, keys array<int>"
_WINDOWS_SCHEMA = "bucket int, group int, keys array<long>, first_ids array<long>"
_RESPONSES_SCHEMA = "group int, bucket int, about string, entries long, bits binary"
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)


class _HashedNgrams(NamedTuple):
    """Hashed word n-grams in document order; ``ranks`` is each one's document rank by ID."""

    starts: np.ndarray
    ranks: np.ndarray
    buckets: np.ndarray
    keys: np.ndarray


class _DistinctNgrams:
    """A group's distinct n-grams; ``first_ranks`` is the rank of the first document with each."""

    def __init__(self, parts: Sequence[_HashedNgrams]):
        self.starts, *columns = zip(*parts, strict=True)
        ranks, buckets, keys = map(np.concatenate, columns)
        first_indices, self.entries = first_occurrences(keys)
        self.buckets = buckets[first_indices]
        self.keys = keys[first_indices]
        self.first_ranks = ranks[first_indices]
        self.is_later = ranks > self.first_ranks[self.entries]

    def by_bucket(self, group_id: int, *columns: np.ndarray) -> list:
        """Return columns with one row per non-empty bucket, collecting its values into lists."""
        order = self._order()
        counts = np.bincount(self.buckets)
        nonempty_buckets = np.flatnonzero(counts)
        offsets = counts_to_offsets(counts[nonempty_buckets])
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column[order]) for column in columns
        )
        return [
            nonempty_buckets,
            np.full(len(nonempty_buckets), group_id),
            *list_arrays,
        ]

    def confirmed(self, responses: pa.Table, ngram_type: str) -> np.ndarray:
        """Decode the buckets' response bitmaps into one flag per distinct n-gram."""
        responses = responses.filter(pc.equal(responses["about"], ngram_type)).sort_by(
            "bucket"
        )
        data, offsets = texts_to_buffer(responses["bits"].combine_chunks())
        bit_indices = concat_ranges(8 * offsets[:-1], responses["entries"].to_numpy())
        flags = np.zeros(len(self.keys), bool)
        flags[self._order()] = np.unpackbits(np.frombuffer(data, np.uint8))[bit_indices]
        return flags

    def starts_of(self, is_selected: np.ndarray) -> list[np.ndarray]:
        """Return the start positions of the selected n-grams in each batch."""
        masks = np.split(
            is_selected, np.cumsum([len(starts) for starts in self.starts])[:-1]
        )
        return [starts[mask] for starts, mask in zip(self.starts, masks, strict=True)]

    def _order(self) -> np.ndarray:
        return np.argsort(self.buckets, kind="stable")


class _HashingScheme(NamedTuple):
    window: int
    cover: DifferenceCover
    buckets: int

    @property
    def anchor(self) -> int:
        return self.window - self.cover.period + 1

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        return buckets.astype(np.min_scalar_type(self.buckets))


class _TextBatch:
    """A batch of a group's texts. Texts with a null ID have rank -1 and produce no anchors."""

    def __init__(self, texts: pa.Array, ranks: np.ndarray, scheme: _HashingScheme):
        self.words = Words(texts, NON_SPACE, lower=False)
        self.word_hashes = self.words.hashes()
        self.ranks, self.scheme = ranks, scheme

    def anchors(self) -> _HashedNgrams:
        words, scheme = self.words, self.scheme
        is_eligible = (self.ranks >= 0) & (words.counts >= scheme.window)
        limits = is_eligible * (words.counts - scheme.anchor + 1)
        text_indices, positions = scheme.cover.positions_below(limits)
        starts = words.bounds[text_indices] + positions
        hashes = SpanHasher(self.word_hashes)(starts, scheme.anchor)
        # Anchors only select candidates, so 32 bits within a bucket are enough.
        buckets = scheme.bucket_of(hashes)
        keys = buckets.astype(np.int64) << 32 | hashes.astype(np.uint32)
        return _HashedNgrams(
            starts.astype(np.int32), self.ranks[text_indices], buckets, keys
        )

    def windows_around(self, anchor_starts: np.ndarray) -> _HashedNgrams:
        words, scheme = self.words, self.scheme
        text_indices = np.searchsorted(words.bounds, anchor_starts, "right") - 1
        max_starts = np.minimum(
            anchor_starts, words.bounds[text_indices + 1] - scheme.window
        )
        min_starts = np.maximum(
            anchor_starts - scheme.cover.period + 1, words.bounds[text_indices]
        )
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        counts = max_starts - min_starts + 1
        starts = concat_ranges(min_starts, counts)
        ranks = np.repeat(self.ranks[text_indices], counts)
        bucket_hashes, key_hashes = (
            SpanHasher(self.word_hashes, n)(starts, scheme.window) for n in (1, 2)
        )
        return _HashedNgrams(
            starts.astype(np.int32),
            ranks,
            scheme.bucket_of(bucket_hashes),
            key_hashes.view(np.int64),
        )

    def without(self, window_starts: np.ndarray) -> list:
        """Remove the windows; return the texts, original and removed word counts, and the spans."""
        words = self.words
        spans = words.runs(words.covered(window_starts, self.scheme.window))
        removed_counts = np.bincount(
            spans.texts, spans.lengths, len(words.counts)
        ).astype(np.int64)
        return [
            words.without(spans),
            words.counts,
            removed_counts,
            words.span_lists(spans),
        ]


class _DocumentGroup:
    """The documents of one group, sorted so that every pass sees the same order."""

    def __init__(self, rows: pa.Table, scheme: _HashingScheme):
        self.rows = rows.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        ).combine_chunks()
        self.number = self.rows["group"][0].as_py()
        encoded_ids = self.rows["doc_id"].chunk(0).dictionary_encode()
        texts = self.rows["text"].chunk(0)
        self.ids = encoded_ids.dictionary.to_numpy()
        ranks = encoded_ids.indices.fill_null(-1).to_numpy()
        self.parts = [
            _TextBatch(texts[row_slice], ranks[row_slice], scheme)
            for row_slice in slice_by_bytes(texts)
        ]

    def anchors(self) -> _DistinctNgrams:
        return _DistinctNgrams([batch.anchors() for batch in self.parts])

    def candidates(self, responses: pa.Table) -> _DistinctNgrams:
        """Return the windows containing an anchor shared with another document in any group."""
        anchors = self.anchors()
        is_shared = anchors.confirmed(responses, "anchors")
        is_shared[anchors.entries[anchors.is_later]] = True
        starts = anchors.starts_of(is_shared[anchors.entries])
        return _DistinctNgrams(list(map(_TextBatch.windows_around, self.parts, starts)))

    def cleaned(self, responses: pa.Table) -> list[pa.ChunkedArray]:
        windows = self.candidates(responses)
        is_duplicate = (
            windows.is_later | windows.confirmed(responses, "windows")[windows.entries]
        )
        batch_results = map(
            _TextBatch.without, self.parts, windows.starts_of(is_duplicate)
        )
        result_columns = map(pa.chunked_array, zip(*batch_results, strict=True))
        return [*self.rows.drop_columns("text").columns, *result_columns]


def remove_repeated_passages(
    docs_df: DataFrame, window: int = WINDOW_WORDS, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove from each ``text`` the word windows found in a document with a smaller ``doc_id``.

    Words are split on whitespace and compared without normalization. Duplicates are detected on the
    original input, and repeats within a single document are kept. Whitespace following a removed
    span is also removed; all other bytes are preserved, and a null text stays null. Adds
    ``n_words``, ``n_removed`` and ``removed_spans`` (0-based word offsets, end exclusive).

    Rows with the same ID are not deduplicated against each other, and rows with a null ID are
    excluded from matching. Every input row is returned, including duplicates, and texts of any
    length are searched in full. Other columns pass through unless they share a name with an added
    column.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows_df, num_groups = _assign_groups(docs_df, group_bytes)
    scheme = _HashingScheme(
        window, DifferenceCover.for_window(window), buckets=num_groups
    )
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    output_schema = StructType([*rows_df.schema, *added_schema])
    anchors_arrow_schema = arrow_schema(_ANCHORS_SCHEMA)
    windows_arrow_schema = arrow_schema(_WINDOWS_SCHEMA)
    output_arrow_schema = to_arrow_schema(output_schema)

    def emit_anchors(table: pa.Table) -> pa.Table:
        group = _DocumentGroup(table, scheme)
        anchors = group.anchors()
        return pa.table(
            anchors.by_bucket(group.number, anchors.keys.astype(np.int32)),
            anchors_arrow_schema,
        )

    def emit_windows(table: pa.Table, responses: pa.Table) -> pa.Table:
        group = _DocumentGroup(table, scheme)
        windows = group.candidates(responses)
        columns = windows.by_bucket(
            group.number, windows.keys, group.ids[windows.first_ranks]
        )
        return pa.table(columns, windows_arrow_schema)

    def remove_duplicate_windows(table: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            _DocumentGroup(table, scheme).cleaned(responses), output_arrow_schema
        )

    grouped_docs = _group_round_robin("group", rows_df, num_groups)
    anchors_df = grouped_docs.applyInArrow(emit_anchors, _ANCHORS_SCHEMA)
    anchor_responses_df = _evaluate_buckets(
        _group_round_robin("bucket", anchors_df, num_groups), "anchors", _is_duplicated
    )
    windows_df = grouped_docs.cogroup(
        _group_round_robin("group", anchor_responses_df, num_groups)
    ).applyInArrow(emit_windows, _WINDOWS_SCHEMA)
    responses_df = anchor_responses_df.union(
        _evaluate_buckets(
            _group_round_robin("bucket", windows_df, num_groups),
            "windows",
            _has_earlier_occurrence,
        )
    )
    deduped_df = grouped_docs.cogroup(
        _group_round_robin("group", responses_df, num_groups)
    ).applyInArrow(remove_duplicate_windows, output_schema)
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    restored_df = deduped_df.withColumn("row", F.col("row").withField("text", text))
    return flatten_row_struct(_restore_duplicates(restored_df), added_schema.names)


def _assign_groups(docs_df: DataFrame, group_bytes: int) -> tuple[DataFrame, int]:
    """Hash documents into groups, and return the resulting DataFrame and the number of groups.

    The columns are ``group``, ``row`` (the input row with its text emptied), ``doc_id`` and
    ``text``. Rows with the same ID and text hash to the same group, so if they could make it too
    large, identical rows are first collapsed into one with a ``copies`` count.
    """
    row_without_text = F.struct("*").withField("text", F.left("text", F.lit(0)))
    text = text_or_empty().alias("text")
    rows_df = docs_df.select(
        row_without_text.alias("row"), F.col("doc_id").cast("long"), text
    )
    row_bytes = F.octet_length("text") + _ROW_OVERHEAD_BYTES
    sizes_df = rows_df.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("largest")
    )
    total_bytes, max_duplicate_bytes = (
        sizes_df.selectExpr("sum(total)", "max(total - largest)").fillna(0).first()
    )
    if max_duplicate_bytes > group_bytes / 2:
        rows_df = rows_df.groupBy(*rows_df.columns).agg(F.count("*").alias("copies"))
    num_groups = max(
        math.ceil(total_bytes / group_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    group_id = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_groups))
        .cast("int")
        .alias("group")
    )
    return rows_df.select(group_id, *rows_df.drop("text").columns, "text"), num_groups


def _restore_duplicates(rows: DataFrame) -> DataFrame:
    """Explode collapsed rows back into their copies, in two steps to bound array and task sizes."""
    if "copies" not in rows.columns:
        return rows
    copy_ranges_df = rows.withColumn(
        "first", F.expr("explode(sequence(1, copies, 1000))")
    )
    repartitioned_df = copy_ranges_df.repartition("doc_id", "first", F.xxhash64("text"))
    return repartitioned_df.withColumn(
        "copy", F.expr("explode(sequence(first, least(first + 999, copies)))")
    )


def _group_round_robin(id_col: str, rows: DataFrame, num_ids: int) -> GroupedData:
    """Group by an integer ID below ``num_ids``, partitioning round-robin to avoid hash skew."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(min(num_ids, shuffle_partitions), id_col).groupBy(
        id_col
    )


def _evaluate_buckets(
    grouped_keys: GroupedData, ngram_type: str, predicate: Callable[..., np.ndarray]
) -> DataFrame:
    """Apply ``predicate`` across all keys in each bucket and return a bitmap per source group."""
    response_schema = arrow_schema(_RESPONSES_SCHEMA)

    def evaluate_bucket(table: pa.Table) -> pa.Table:
        buckets, groups, *columns = (
            column.combine_chunks() for column in table.columns
        )
        key_counts = columns[0].value_lengths().to_numpy()
        flags = predicate(*(column.flatten().to_numpy() for column in columns))
        bitmaps = [
            np.packbits(group_flags).tobytes()
            for group_flags in np.split(flags, np.cumsum(key_counts)[:-1])
        ]
        return pa.table(
            [groups, buckets, [ngram_type] * len(table), key_counts, bitmaps],
            response_schema,
        )

    return grouped_keys.applyInArrow(evaluate_bucket, _RESPONSES_SCHEMA)


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    return pd.Index(keys).duplicated(keep=False)


def _has_earlier_occurrence(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    first_indices, inverse_indices = first_occurrences(keys)
    min_ids = ids[first_indices]
    np.minimum.at(min_ids, inverse_indices, ids)
    return min_ids[inverse_indices] < ids
