"""Turning texts into pieces of token ids that fit into a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lapsewatch.llm.batches import arrow_schema, broadcast, slice_by_bytes
from lapsewatch.llm.words import (
    byte_class,
    byte_mask,
    counts_to_offsets,
    concat_ranges,
    buffer_to_texts,
    texts_to_buffer,
)

ID_TYPE = np.dtype("<u4")

# Within so much text, each distinct word is encoded only once.
_WORD_DEDUP_BATCH_BYTES = 32 << 20
_WORDS_PER_CALL = 64

_LETTER = byte_class(rb"[A-Za-z]")
_ASCII_NON_LETTER = byte_class(rb"[^A-Za-z\x80-\xFF]")
_BLANK = byte_class(rb"[ \n]")
# No white space character of Unicode starts with one of these bytes.
_VISIBLE = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")

# Some of the texts, their ids end to end, and the offsets that bound those of each.
_EncodedBatch = tuple[slice, np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, by default in the one named by ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece`` from 0, its ``start``, ``length`` and ``ids``.

    A document is the ids of its text, in which the names of special tokens are ordinary text,
    followed by ``end_id``; a null or empty text is that id alone. Only a document of more than
    ``max_tokens`` is cut, into full pieces of which the first may be shorter. ``ids`` is binary,
    four little-endian bytes each. Every row is a document, also if its id is null or repeats.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    load = broadcast(docs.sparkSession, definition)
    encode = _encode_by_words if _is_plain_byte_level(definition) else _encode_whole
    schema = "doc_id long, piece int, start long, length long, ids binary"
    result = arrow_schema(schema)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(load())
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        for batch in batches:
            for part in slice_by_bytes(batch["text"], _WORD_DEDUP_BATCH_BYTES):
                doc_ids, texts = batch[part].columns
                for rows, ids, offsets in encode(tokenizer, texts):
                    ended = np.insert(ids, offsets[1:], end_id)
                    owners, *pieces = _split_into_chunks(
                        ended, np.diff(offsets) + 1, max_tokens
                    )
                    yield pa.record_batch([doc_ids[rows].take(owners), *pieces], result)

    return docs.select("doc_id", "text").mapInArrow(tokenize, schema)


def _is_plain_byte_level(definition: str) -> bool:
    """Whether tokens are made of bytes, in a way that :func:`_encode_by_words` can rely on."""
    settings = json.loads(definition)
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in settings["added_tokens"])
    )


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[_EncodedBatch]:
    for part in slice_by_bytes(texts):
        ids = _encode_texts(tokenizer, texts[part].fill_null(""))
        yield part, ids.values.to_numpy(), ids.offsets.to_numpy()


def _encode_by_words(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[_EncodedBatch]:
    """The same ids as :func:`_encode_whole`, several times faster: each word is encoded once.

    Whatever surrounds them, the byte-level split pattern cuts at the end of a run of letters and
    before a blank that a visible character follows. The texts are cut into words there.
    """
    parts, words, bounds = slice_by_bytes(texts), [], []
    for part in parts:
        data, offsets = texts_to_buffer(texts[part])
        edges = _blanks_before_visible(data, offsets)
        edges[1:-1] |= (
            byte_mask(data, _LETTER)[:-1] & byte_mask(data, _ASCII_NON_LETTER)[1:]
        )
        edges[offsets] = True
        cuts = np.flatnonzero(edges)
        words.append(buffer_to_texts(data, cuts))
        bounds.append(np.searchsorted(cuts, offsets))
    firsts = counts_to_offsets([len(part) for part in words])
    if not firsts[-1]:
        yield from _encode_whole(tokenizer, texts)
        return
    words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    ids_of_word = _encode_words(tokenizer, words.dictionary)
    for part, first, text_bounds in zip(parts, firsts, bounds, strict=False):
        ids = ids_of_word.take(words.indices[first : first + text_bounds[-1]])
        yield part, ids.values.to_numpy(), ids.offsets.to_numpy()[text_bounds]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode many words per call where they cannot merge, and part their ids again by length."""
    data, offsets = texts_to_buffer(words)
    may_follow = _blanks_before_visible(data, offsets)[offsets]
    may_follow[::_WORDS_PER_CALL] = False
    ids = _encode_texts(tokenizer, buffer_to_texts(data, offsets[~may_follow])).values
    used = pc.dictionary_encode(ids)
    sizes = np.array(
        [len(tokenizer.id_to_token(token)) for token in used.dictionary.to_pylist()]
    )
    token_offsets = counts_to_offsets(sizes[used.indices.to_numpy()])
    return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """One text per call, so that the tokenizer keeps to the task's own core."""
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    ids = [np.array(encode([text])[0].ids, ID_TYPE) for text in texts.to_pylist()]
    return pa.array(ids, pa.list_(pa.uint32()))


def _blanks_before_visible(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Where a blank stands that a visible character of the same text follows."""
    edges = np.zeros(len(data) + 1, bool)
    edges[:-2] = byte_mask(data, _BLANK)[:-1] & byte_mask(data, _VISIBLE)[1:]
    edges[offsets - 1] = False
    return edges


def _split_into_chunks(ids: np.ndarray, lengths: np.ndarray, max_tokens: int) -> list:
    """The document number, piece number, start, length and ids of each piece."""
    counts = -(-lengths // max_tokens)
    owners = np.repeat(np.arange(len(lengths)), counts)
    pieces = concat_ranges(np.zeros_like(counts), counts)
    ends = lengths[owners] - (counts[owners] - 1 - pieces) * max_tokens
    starts = np.maximum(ends - max_tokens, 0)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(ends - starts) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    content = pa.Array.from_buffers(pa.large_binary(), len(owners), buffers)
    return [owners, pieces, starts, ends - starts, content]
