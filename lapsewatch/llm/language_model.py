"""Score texts with a hidden Markov language model trained on the whole corpus with Baum-Welch.

A text is tokenized by splitting on whitespace, lowercasing A-Z and appending one end token.

The vocabulary grows with the corpus, so the model is split into two parts. States emit a bounded
set of *symbols*: the end token, one symbol per common word, and suffix classes for all other words.
Within a class, each word's probability is proportional to its count plus 0.5, including one entry
for unseen words. That probability is the same in every state, so it factors out of the forward
algorithm: tasks run the recursion with the broadcast part, and a join adds the counts of the words
that are too rare to broadcast. The likelihood is exact either way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import (
    Columns,
    arrow_schema,
    broadcast,
    build_list_array,
    map_text_batches,
    slice_by_bytes,
    flat_map_text_batches,
)
from lapsewatch.llm.hidden_markov import ExpectedCounts, HiddenMarkov
from lapsewatch.llm.words import (
    NON_SPACE,
    Words,
    first_occurrences,
    concat_ranges,
    texts_to_buffer,
)
from lapsewatch.operators.skew import skew_join
from lapsewatch.scratch import scratch_table, temporary_tables

SMOOTHING = 0.5

# Symbol id order: suffix classes, then the end token, then the common words.
SUFFIX_BYTES = 3
SUFFIX_CLASSES = 1024
END_SYMBOL = SUFFIX_CLASSES
MAX_SYMBOLS = 1 << 16
MIN_COMMON_COUNT = 3

# Training restarts the chain after this many tokens to bound memory use. Scoring never restarts it.
SEGMENT_TOKENS = 256

# Larger slices pre-aggregate more repeated words and vectorize over more sequences.
_TEXT_SLICE_BYTES = 6 << 20
_SYMBOL_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast words, most frequent first, and the smoothed count of every symbol."""

    hashes: pd.Index
    counts: np.ndarray
    mass: np.ndarray

    def symbols(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' symbols, their offsets, and each word's count (0 if not broadcast)."""
        indices = self.hashes.get_indexer(words.hashes())
        word_symbols = END_SYMBOL + 1 + indices
        symbols = np.where(
            (indices >= 0) & (word_symbols < len(self.mass)),
            word_symbols,
            _suffix_classes(words),
        )
        terminated = np.insert(symbols.astype(np.uint16), words.bounds[1:], END_SYMBOL)
        return (
            terminated,
            words.bounds + np.arange(len(words.bounds)),
            np.append(self.counts, 0)[indices],
        )

    def encode(self, texts: pa.Array) -> Columns:
        """Encode the texts as symbols, split into binary segments for training."""
        symbols, offsets, _ = self.symbols(Words(texts, NON_SPACE))
        n_segments = -(-np.diff(offsets) // SEGMENT_TOKENS)
        local_offsets = (
            concat_ranges(np.zeros_like(n_segments), n_segments) * SEGMENT_TOKENS
        )
        segment_offsets = np.append(
            np.repeat(offsets[:-1], n_segments) + local_offsets, len(symbols)
        )
        buffers = [
            None,
            pa.py_buffer(segment_offsets * symbols.itemsize),
            pa.py_buffer(symbols),
        ]
        return [
            pa.Array.from_buffers(pa.large_binary(), len(segment_offsets) - 1, buffers)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the text, token and distinct token counts of its training data."""

    chain: HiddenMarkov
    vocabulary: Vocabulary
    rare_words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score every input row, including rows with a null or duplicate ``doc_id``.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``
        (the log10 probability of the text) and ``base_score`` (the same under a unigram baseline
        with add-0.5 smoothing). A null or empty text consists of just the end token, and texts are
        never truncated. Other columns are ignored, and empty input produces empty output.
        """
        partial_scores_df = map_text_batches(
            docs_df.select("doc_id", "text"),
            partial(_compute_partial_scores, self.chain, self.vocabulary),
            "n_words long, n_listed long, log_counts double, context double, rare array<string>",
            size=_TEXT_SLICE_BYTES,
        )
        indexed_df = scratch_table(
            partial_scores_df.drop("text").withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        occurrences_df = indexed_df.select("serial", F.explode("rare").alias("word"))
        rare_stats_df = (
            skew_join(occurrences_df, self.rare_words, ["word"], "inner")
            .groupBy("serial")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("rare_gain"),
            )
        )
        n_tokens = F.col("n_words") + 1
        n_known = (
            F.col("n_listed") + F.coalesce("n_rare", F.lit(0)) + int(self.texts > 0)
        )
        log_counts = F.col("log_counts") + F.coalesce("rare_gain", F.lit(0.0))
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        return indexed_df.join(rare_stats_df, "serial", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
            (log_counts + F.col("context")).alias("score"),
        )


def fit_language_model(
    docs_df: DataFrame,
    states: int = 8,
    passes: int = 5,
    common_words: int = 30_000,
    broadcast_words: int = 500_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token of every row, including duplicates. Empty input gives a uniform model.

    Each of the ``passes`` is one Baum-Welch iteration over all the data. At most ``common_words``
    words get their own symbol, and the counts of at most ``broadcast_words`` words are broadcast.
    """
    if not 0 <= common_words < MAX_SYMBOLS - END_SYMBOL:
        raise ValueError(
            f"common_words must be from 0 to {MAX_SYMBOLS - END_SYMBOL - 1}"
        )
    texts_df = docs_df.select("text")
    partial_counts_df = flat_map_text_batches(
        texts_df, _count_words, "word string, ending int, count long", _TEXT_SLICE_BYTES
    )
    counts_df = scratch_table(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    n_texts = texts_df.count()
    suffix_stats = (
        counts_df.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    )
    is_broadcast = F.col("count") >= _min_broadcast_count(counts_df, broadcast_words)
    vocabulary = _build_vocabulary(
        counts_df.where(is_broadcast).toArrow(), suffix_stats, n_texts, common_words
    )

    chain = HiddenMarkov.initial(vocabulary.mass, states, seed)
    with temporary_tables(docs_df.sparkSession) as persist:
        segments_df = persist(
            flat_map_text_batches(texts_df, vocabulary.encode, "symbols binary")
        )
        for _ in range(passes):
            chain = HiddenMarkov.estimated(
                _expected_counts(segments_df, chain), vocabulary.mass
            )
    return LanguageModel(
        chain,
        vocabulary,
        rare_words=counts_df.where(~is_broadcast).select("word", "count"),
        texts=n_texts,
        tokens=n_texts + sum(n_tokens for _, n_tokens, _ in suffix_stats),
        distinct_tokens=int(n_texts > 0)
        + sum(n_distinct for _, _, n_distinct in suffix_stats),
    )


def _suffix_classes(words: Words) -> np.ndarray:
    return (words.hashes(last=SUFFIX_BYTES) % np.uint64(SUFFIX_CLASSES)).astype(
        np.int32
    )


def _count_words(texts: pa.Array) -> Columns:
    words = Words(texts, NON_SPACE)
    first_indices, codes = first_occurrences(words.hashes())
    return (
        words.strings(first_indices),
        _suffix_classes(words)[first_indices],
        np.bincount(codes),
    )


def _min_broadcast_count(counts_df: DataFrame, limit: int) -> int:
    """Find a count that at most ``limit`` words reach, using a histogram of at most 1,000 bins."""
    histogram_df = counts_df.groupBy(F.floor(16 * F.log2("count"))).agg(
        F.max("count"), F.count("*")
    )
    for _, max_count, n_words in sorted(histogram_df.collect(), reverse=True):
        limit -= n_words
        if limit < 0:
            return max_count + 1
    return 1


def _build_vocabulary(
    word_counts: pa.Table, suffix_stats: list, n_texts: int, common_words: int
) -> Vocabulary:
    word_counts = word_counts.sort_by([("count", "descending"), ("word", "ascending")])
    counts = word_counts["count"].to_numpy()
    common_mass = counts[counts >= MIN_COMMON_COUNT][:common_words] + SMOOTHING
    suffix_mass = np.full(SUFFIX_CLASSES, SMOOTHING)
    for suffix_class, n_tokens, n_distinct in suffix_stats:
        suffix_mass[suffix_class] += n_tokens + SMOOTHING * n_distinct
    np.subtract.at(
        suffix_mass, word_counts["ending"].to_numpy()[: len(common_mass)], common_mass
    )
    hashes = Words(word_counts["word"].combine_chunks(), NON_SPACE).hashes()
    mass = np.concatenate([suffix_mass, [n_texts + SMOOTHING], common_mass])
    return Vocabulary(pd.Index(hashes), counts, mass)


def _expected_counts(segments_df: DataFrame, chain: HiddenMarkov) -> ExpectedCounts:
    """Sum the expected counts within each partition, then across partitions, as rows of one matrix."""
    n_states = len(chain.start)
    shape = (1 + n_states + len(chain.emit), n_states)
    state_columns = [f"state_{state}" for state in range(n_states)]
    schema = ", ".join(["line long", *(f"{name} double" for name in state_columns)])
    output_schema = arrow_schema(schema)
    load_model = broadcast(
        segments_df.sparkSession, HiddenMarkov(*(p.astype(np.float32) for p in chain))
    )

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model, totals = load_model(), np.zeros(shape)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["symbols"], _SYMBOL_SLICE_BYTES):
                data, offsets = texts_to_buffer(batch["symbols"][row_slice])
                symbols = np.frombuffer(data, np.uint16)
                totals += np.vstack(
                    model.expected_counts(symbols, offsets // symbols.itemsize)
                )
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch([nonzero_rows, *totals[nonzero_rows].T], output_schema)

    summed_rows = (
        segments_df.mapInArrow(accumulate_counts, schema)
        .groupBy("line")
        .sum(*state_columns)
        .toArrow()
    )
    matrix = np.zeros(shape)
    matrix[summed_rows["line"].to_numpy()] = np.column_stack(summed_rows.columns[1:])
    return ExpectedCounts(matrix[0], matrix[1 : 1 + n_states], matrix[1 + n_states :])


def _compute_partial_scores(
    chain: HiddenMarkov, vocabulary: Vocabulary, texts: pa.Array
) -> Columns:
    """Compute each text's score terms, treating non-broadcast words as unseen until the later join."""
    words = Words(texts, NON_SPACE)
    symbols, offsets, counts = vocabulary.symbols(words)
    log_mass = np.log10(vocabulary.mass)
    log_counts = words.totals(np.log10(counts + SMOOTHING)) + log_mass[END_SYMBOL]
    log_mass_per_text = np.add.reduceat(log_mass[symbols], offsets[:-1])
    rare_indices = np.flatnonzero(counts == 0)
    return (
        words.counts,
        words.totals(counts > 0).astype(np.int64),
        log_counts,
        chain.log10_likelihoods(symbols, offsets) - log_mass_per_text,
        build_list_array(
            words.strings(rare_indices), words.texts()[rare_indices], len(texts)
        ),
    )
