"""Dense features for the toxicity classifier, computed only from the bytes of each text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.batches import Columns
from lapsewatch.llm.words import (
    ALPHANUMERIC,
    Words,
    byte_class,
    byte_mask,
    mix64,
    buffer_to_texts,
    texts_to_buffer,
)

# Seed list of common English insults. All other terms are learned from the labels.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dimwit",
        "dumbass",
        "idiot",
        "idiots",
        "imbecile",
    ),
    *("jackass", "jerk", "loser", "losers", "moron", "morons", "scumbag", "stupid"),
)

# Second-person pronouns and possessives in English, French, German and Spanish.
SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "yourselves"),
    *("tu", "toi", "ton", "tes", "vous", "votre", "vos"),
    *("du", "dich", "dir", "dein", "deine", "euch", "euer"),
    *("tú", "tus", "contigo", "usted", "ustedes", "vosotros"),
)

# Stem length in bytes for each learned lexicon (None for whole words). Stems match inflected forms.
LEXICON_STEM_LENGTHS = {"word": None, "long_stem": 6, "short_stem": 4}

# Minimum weights for a strong match ("hit") and a weak match ("hint"). Languages with few labels
# get only weak matches.
STRONG_TERM_WEIGHT = 0.5
WEAK_TERM_WEIGHT = 0.3
PROXIMITY_WORDS = 5
PASSAGE_WORDS = 100

FEATURES = (
    "words",
    *(
        f"{lexicon}_{statistic}"
        for lexicon in LEXICON_STEM_LENGTHS
        for statistic in ("density", "strongest")
    ),
    *("insult_density", "hits", "hit_density", "hits_in_worst_passage"),
    *("hints", "hint_density"),
    *("second_person_density", "hits_near_second_person"),
    *("capitals", "exclamations", "punctuation", "masked_letters", "stretched_letters"),
)

_LETTER = byte_class(rb"[A-Za-z]")
_CAPITAL = byte_class(rb"[A-Z]")
_EXCLAMATION = byte_class(rb"[!?]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_OBFUSCATION_CHARS = byte_class(rb"[0-9@$*!#]")

# Leetspeak digits and symbols, mapped to the letters they replace.
_LEET_DIGITS = bytes.maketrans(b"013457", b"oieast")
_LEET_SYMBOLS = {"@": "a", "$": "s"}


def normalise_words(texts: pa.Array) -> Words:
    """Lower-case the texts, decode leetspeak and tokenise them into words."""
    data, offsets = texts_to_buffer(pc.utf8_lower(texts))
    normalised = np.frombuffer(data.translate(_LEET_DIGITS), np.uint8).copy()
    letter_follows = np.append(byte_mask(data, _LETTER), False)
    letter_follows[offsets] = False
    for symbol, letter in _LEET_SYMBOLS.items():
        normalised[(normalised == ord(symbol)) & letter_follows[1:]] = ord(letter)
    return Words(buffer_to_texts(normalised, offsets), ALPHANUMERIC, lower=False)


def term_hashes(words: Words) -> list[np.ndarray]:
    """Return the lookup hash of every word, as one array per lexicon."""
    return [
        mix64(words.hashes(first=length) + np.uint64(length or 0))
        for length in LEXICON_STEM_LENGTHS.values()
    ]


def hash_word_list(words: Sequence[str]) -> pd.Index:
    return pd.Index(
        term_hashes(normalise_words(pa.array(words, pa.string())))[0]
    ).unique()


@dataclass(frozen=True)
class Lexicon:
    """Seed ``insults`` and learned ``terms``, with one row of ``weights`` per term.

    Column 0 of ``weights`` is fitted on all examples. Column ``k`` excludes fold ``k``, so it
    gives out-of-fold features for that fold. The last row is all zeros, for unknown terms.
    """

    insults: pd.Index
    second_person: pd.Index
    terms: pd.Index
    weights: np.ndarray

    def features(self, texts: pa.Array, folds: pa.Array | None = None) -> Columns:
        """Compute one feature vector per text, in ``FEATURES`` order."""
        words = normalise_words(texts)
        fold = 0 if folds is None else np.repeat(folds.to_numpy(), words.counts)
        values = self._word_features(words, fold) | _character_features(texts)
        matrix = np.column_stack([values[name] for name in FEATURES])
        offsets = np.arange(0, matrix.size + 1, len(FEATURES))
        return [pa.ListArray.from_arrays(offsets, matrix.ravel())]

    def _word_features(
        self, words: Words, fold: np.ndarray | int
    ) -> dict[str, np.ndarray]:
        text_ids = words.texts()
        num_words = np.maximum(words.counts, 1)
        terms = term_hashes(words)

        def sum_per_text(
            indices: np.ndarray, values: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(text_ids[indices], values, len(num_words))

        def max_per_text(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            result = np.zeros(len(num_words))
            np.maximum.at(result, text_ids[indices], values)
            return result

        def count_in_window(
            indices: np.ndarray, targets: np.ndarray, before: int, after: int
        ) -> np.ndarray:
            start = np.maximum(indices - before, words.bounds[text_ids[indices]])
            end = np.minimum(indices + after + 1, words.bounds[text_ids[indices] + 1])
            return np.searchsorted(targets, end) - np.searchsorted(targets, start)

        values = {"words": words.counts}
        weights = [
            self.weights[self.terms.get_indexer(hashes), fold] for hashes in terms
        ]
        for lexicon, weight in zip(LEXICON_STEM_LENGTHS, weights, strict=True):
            matches = np.flatnonzero(weight)
            values[f"{lexicon}_density"] = (
                sum_per_text(matches, weight[matches]) / num_words
            )
            values[f"{lexicon}_strongest"] = max_per_text(matches, weight[matches])
        is_insult = self.insults.get_indexer(terms[0]) >= 0
        max_weight = np.maximum.reduce([is_insult, *weights])
        hits, hints = (
            np.flatnonzero(max_weight >= cutoff)
            for cutoff in (STRONG_TERM_WEIGHT, WEAK_TERM_WEIGHT)
        )
        pronoun_indices = np.flatnonzero(self.second_person.get_indexer(terms[0]) >= 0)
        is_near_pronoun = (
            count_in_window(hits, pronoun_indices, PROXIMITY_WORDS, PROXIMITY_WORDS) > 0
        )
        return values | {
            "insult_density": sum_per_text(is_insult) / num_words,
            "hits": sum_per_text(hits),
            "hit_density": sum_per_text(hits) / num_words,
            "hits_in_worst_passage": max_per_text(
                hits, count_in_window(hits, hits, 0, PASSAGE_WORDS - 1)
            ),
            "hints": sum_per_text(hints),
            "hint_density": sum_per_text(hints) / num_words,
            "second_person_density": sum_per_text(pronoun_indices) / num_words,
            "hits_near_second_person": sum_per_text(hits[is_near_pronoun]),
        }


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = texts_to_buffer(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_letter = byte_mask(data, _LETTER)
    num_bytes = np.maximum(np.diff(offsets), 1)

    def match_rate(start_mask: np.ndarray, length: int = 1) -> np.ndarray:
        """Return each text's matches per byte, ignoring matches that cross a text boundary."""
        positions = np.flatnonzero(start_mask)
        ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        return (
            np.searchsorted(positions, ends) - np.searchsorted(positions, offsets[:-1])
        ) / num_bytes

    is_repeated = byte_values[:-1] == byte_values[1:]
    return {
        "capitals": match_rate(byte_mask(data, _CAPITAL)),
        "exclamations": match_rate(byte_mask(data, _EXCLAMATION)),
        "punctuation": match_rate(byte_mask(data, _PUNCTUATION)),
        "masked_letters": match_rate(
            is_letter[:-2] & byte_mask(data, _OBFUSCATION_CHARS)[1:-1] & is_letter[2:],
            3,
        ),
        "stretched_letters": match_rate(
            is_letter[2:] & is_repeated[:-1] & is_repeated[1:], 3
        ),
    }
