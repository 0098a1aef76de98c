"""Vectorised tokenisation of text batches into offsets and hashes, with no Python object per word.

All operations work on UTF-8 bytes. This is safe because word delimiters are always ASCII.
"""

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for :func:`byte_mask` that marks the bytes matching a regex."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Word character classes: any non-whitespace byte, or letters, digits and all non-ASCII bytes.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# SplitMix64 constants, which are odd and have well-distributed bits.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def byte_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to the byte class ``table``."""
    return np.frombuffer(data.translate(table), bool)


def texts_to_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated text bytes and their offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def buffer_to_texts(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying. This is the inverse of :func:`texts_to_buffer`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def first_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, ascending, and the group code of every key."""
    codes, unique_keys = pd.factorize(keys)
    first_indices = np.full(len(unique_keys), len(keys))
    np.minimum.at(first_indices, codes, np.arange(len(keys)))
    return first_indices, codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values + np.uint64(_MULTIPLIERS[0])
    for shift, multiplier in zip((30, 27), _MULTIPLIERS[1:], strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class Spans(NamedTuple):
    """Spans of consecutive words, ordered by text index."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    ``bounds[t]``. ``made_of`` is the byte class of word characters. ``lower`` affects only A-Z.
    """

    def __init__(self, texts: pa.Array, made_of: bytes, lower: bool = True):
        data, self.offsets = texts_to_buffer(texts)
        self.data = data.lower() if lower else data
        is_word_byte = np.pad(byte_mask(self.data, made_of), 1)
        before = is_word_byte[:-1]
        after = is_word_byte[1:]
        is_boundary = before != after
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & after)
        self.ends = np.flatnonzero(is_boundary & before)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.texts(), values, len(self.counts))

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return buffer_to_texts(self.data, boundaries).take(2 * indices)

    def hashes(self, first: int | None = None, last: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of up to its ``first`` or ``last`` N bytes."""
        starts = np.maximum(self.starts, self.ends - last) if last else self.starts
        lengths = np.minimum(self.ends - starts, first) if first else self.ends - starts
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index, start, length in zip(
            pending, starts[pending], lengths[pending], strict=True
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes + lengths.astype(np.uint64) * np.uint64(_MULTIPLIERS[0])

    def windows(self, length: int, keep_short: bool = False) -> Spans:
        """Return every sliding window of ``length`` words within each text.

        With ``keep_short``, a text with fewer words yields a single window.
        """
        counts = np.maximum(self.counts - length + 1, int(keep_short))
        return Spans(
            np.repeat(np.arange(len(counts)), counts),
            concat_ranges(self.bounds[:-1], counts),
            np.repeat(np.minimum(self.counts, length), counts),
        )

    def covered(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given spans."""
        start_counts = np.bincount(starts, minlength=len(self) + 1)
        end_counts = np.bincount(starts + lengths, minlength=len(self) + 1)
        return np.cumsum(start_counts - end_counts)[:-1] > 0

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal spans of words where ``mask`` is true, split at text boundaries."""
        padded = np.pad(mask, 1)
        before, after = padded[:-1], padded[1:]
        is_boundary = before != after
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return Spans(
            np.searchsorted(self.bounds, starts, "right") - 1, starts, ends - starts
        )

    def span_lists(self, spans: Spans) -> pa.ListArray:
        """Group spans by text, as text-relative ``start`` and exclusive ``end`` word indices."""
        starts = spans.starts - self.bounds[spans.texts]
        pairs = pa.StructArray.from_arrays(
            [starts, starts + spans.lengths], ["start", "end"]
        )
        offsets = np.searchsorted(spans.texts, np.arange(len(self.bounds)))
        return pa.ListArray.from_arrays(offsets, pairs)

    def without(self, spans: Spans) -> pa.Array:
        """Return the texts with the given disjoint spans and their trailing delimiters removed."""
        next_word_starts = np.append(self.starts, len(self.data))[
            spans.starts + spans.lengths
        ]
        starts = self.starts[spans.starts]
        ends = np.minimum(next_word_starts, self.offsets[spans.texts + 1])
        boundaries = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_bytes = np.bincount(
            spans.texts, ends - starts, len(self.counts)
        ).astype(np.int64)
        data = np.frombuffer(self.data, np.uint8)[keep_mask]
        return buffer_to_texts(data, self.offsets - counts_to_offsets(removed_bytes))


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of words in constant time.

    Each ``variant``, from 0 to 2, selects a different hash function.
    """

    def __init__(self, word_hashes: np.ndarray, variant: int = 0):
        base = _MULTIPLIERS[variant]
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(size, base, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(size + 1, pow(base, -1, 1 << 64), np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )


def ngram_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes of the lower-cased texts, and each text's offsets into them.

    A text with fewer than ``length`` words, including an empty one, yields a single n-gram.
    """
    words = Words(texts, NON_SPACE)
    ngrams = words.windows(length, keep_short=True)
    hashes = SpanHasher(words.hashes())(ngrams.starts, ngrams.lengths)
    return hashes, np.searchsorted(ngrams.texts, np.arange(len(texts) + 1))
