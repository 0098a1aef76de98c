"""Detect license notices using a positional inverted index of their rarest words.

A template matches at the position of its first key phrase if its other key phrases and most of its
words occur near their expected positions. A match therefore contains at least two of the template's
few rarest words, ranked by inverse document frequency (IDF) in the corpus, so only those are
indexed. Each occurrence votes for a template start position, and a candidate is verified only if
two votes agree on it. IDF thus affects only how many candidates are verified, never the results.
"""

import math
import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.llm.batches import (
    Columns,
    build_list_array,
    map_text_batches,
    flat_map_text_batches,
)
from lapsewatch.llm.license_templates import TEMPLATES, LicenseTemplate
from lapsewatch.llm.words import ALPHANUMERIC, Words, counts_to_offsets, concat_ranges

MIN_COVERAGE = 0.75

# Maximum distance, in words, between a template word's actual and expected positions.
SLACK = 3

_MATCH_TYPE = "struct<template: long, label: string, word: long, coverage: double>"


class _CompiledTemplate(NamedTuple):
    """A template's term ids, key phrase ranges and minimum number of matching words."""

    terms: np.ndarray
    phrases: list[range]
    needed: int


class LicenseIndex:
    """An inverted index from each template's rarest words to (template, position) postings."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], idf: np.ndarray, min_coverage: float
    ):
        self.vocabulary = _build_vocabulary(templates)
        self.labels = pa.array([template.label for template in templates])
        self.patterns = [
            self._pattern(template, min_coverage) for template in templates
        ]
        postings = sorted(
            (terms[position], template_id, position)
            for template_id, (terms, _, min_matches) in enumerate(self.patterns)
            for position in np.argsort(-idf[terms], kind="stable")[
                : len(terms) - min_matches + 2
            ]
        )
        terms, self.posted_templates, self.posted_positions = np.array(postings).T
        self.posting_bounds = np.searchsorted(
            terms, np.arange(len(self.vocabulary) + 1)
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return each text's word count and its matches, ordered by position."""
        words = Words(texts, ALPHANUMERIC)
        terms = self.vocabulary.get_indexer(words.hashes())
        positions = np.flatnonzero(terms >= 0)
        posting_counts = np.diff(self.posting_bounds)[terms[positions]]
        postings = concat_ranges(self.posting_bounds[terms[positions]], posting_counts)
        template_ids = self.posted_templates[postings]
        votes = np.repeat(positions, posting_counts) - self.posted_positions[postings]
        hits = [
            self._matches(
                template_id, votes[template_ids == template_id], terms, words.bounds
            )
            for template_id in np.flatnonzero(np.bincount(template_ids))
        ]
        hits = np.hstack([np.empty((4, 0), np.int64), *hits])
        text_indices, positions, template_ids, n_matched = hits[
            :, np.lexsort(hits[::-1])
        ]
        template_lengths = np.array([len(pattern.terms) for pattern in self.patterns])
        matches = pa.StructArray.from_arrays(
            [
                template_ids,
                self.labels.take(template_ids),
                positions,
                n_matched / template_lengths[template_ids],
            ],
            ["template", "label", "word", "coverage"],
        )
        return words.counts, build_list_array(matches, text_indices, len(texts))

    def _pattern(
        self, template: LicenseTemplate, min_coverage: float
    ) -> _CompiledTemplate:
        wording = (
            template.wording if "[" in template.wording else f"[{template.wording}]"
        )
        words = Words(pa.array(re.split(r"[\[\]]", wording)), ALPHANUMERIC)
        offsets = counts_to_offsets(words.counts)
        phrases = list(map(range, offsets[1:-1:2], offsets[2::2]))
        if not all(phrases):
            raise ValueError(f"a key phrase of {template.label!r} has no words")
        min_matches = max(math.ceil(min_coverage * len(words)), sum(map(len, phrases)))
        return _CompiledTemplate(
            self.vocabulary.get_indexer(words.hashes()), phrases, min_matches
        )

    def _matches(
        self,
        template_id: int,
        votes: np.ndarray,
        terms: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the text index, position, template id and matched word count of each verified match."""
        pattern = self.patterns[template_id]
        shifts = np.arange(-SLACK, SLACK + 1)
        votes = np.sort(votes)
        if pattern.needed > 1:
            votes = votes[:-1][np.diff(votes) <= 2 * SLACK]
        anchor = pattern.phrases[0].start
        positions = np.unique(np.add.outer(votes + anchor, shifts))
        positions = positions[(positions >= 0) & (positions < len(terms))]
        positions = positions[terms[positions] == pattern.terms[anchor]]
        text_indices = np.searchsorted(offsets, positions, "right") - 1

        # Axes: [candidate position, shift, position in the template]
        expected = np.add.outer(
            np.add.outer(positions - anchor, shifts), np.arange(len(pattern.terms))
        )
        start = offsets[text_indices, None, None]
        end = offsets[text_indices + 1, None, None]
        in_bounds = (expected >= start) & (expected < end)
        term_matches = in_bounds & (terms.take(expected, mode="clip") == pattern.terms)
        n_matched = term_matches.any(axis=1).sum(axis=1)
        is_match = term_matches[:, SLACK, pattern.phrases[0]].all(axis=1) & (
            n_matched >= pattern.needed
        )
        for phrase in pattern.phrases[1:]:
            is_match &= term_matches[:, :, phrase].all(axis=2).any(axis=1)
        candidates = np.stack(
            [
                text_indices,
                positions - offsets[text_indices],
                np.full_like(text_indices, template_id),
                n_matched,
            ]
        )
        return candidates[:, is_match]


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` columns, using two scans and without shuffling the text.

    Words are runs of letters and digits, with A-Z lowercased. Each match has a ``template`` index,
    its ``label``, the zero-based ``word`` position of its first key phrase, and ``coverage``, the
    fraction of the template's words that matched. Matches may overlap. Null or empty texts have no
    matches, and long texts are never truncated. All rows are returned, including duplicates, and all
    columns are preserved unless replaced by the new ones. Empty input produces empty output.
    """
    if not templates:
        raise ValueError("there are no templates to look for")
    index = LicenseIndex(
        templates, _compute_idf(docs_df, _build_vocabulary(templates)), min_coverage
    )
    return map_text_batches(
        docs_df, index.scan, f"n_words long, licenses array<{_MATCH_TYPE}>"
    )


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> pd.Index:
    wordings = pa.array([template.wording for template in templates])
    return pd.Index(Words(wordings, ALPHANUMERIC).hashes()).unique()


def _compute_idf(docs_df: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Compute the inverse document frequency of each template word over all documents."""
    partial_counts_df = flat_map_text_batches(
        docs_df.select("text"),
        partial(_count_document_frequencies, vocabulary),
        "term long, texts long",
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, n_texts in partial_counts_df.groupBy("term").sum("texts").collect():
        doc_freqs[term] = n_texts
    return np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1))


def _count_document_frequencies(vocabulary: pd.Index, texts: pa.Array) -> Columns:
    """Count the texts containing each term. The sentinel term -1 holds the total number of texts."""
    words = Words(texts, ALPHANUMERIC)
    terms = vocabulary.get_indexer(words.hashes())
    text_term_pairs = pd.unique((words.texts() * len(vocabulary) + terms)[terms >= 0])
    unique_terms, doc_freqs = np.unique(
        text_term_pairs % len(vocabulary), return_counts=True
    )
    return np.append(unique_terms, -1), np.append(doc_freqs, len(texts))
