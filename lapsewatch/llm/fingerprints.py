"""A homomorphic multiset hash of a text's paragraphs, implemented with built-in Spark expressions.

Each paragraph (a non-empty line) is hashed to a wide vector. A fingerprint is the lane-wise sum of
those vectors modulo a power of two, encoded as hexadecimal. It is independent of paragraph order,
and paragraphs can be added or subtracted without access to the rest of the text.

The vector has two sections. The eight identity lanes each take 32 bits of the hash and distinguish
multisets. The other 128 lanes each take one bit, as +1 or -1, so their sums form a random
projection for estimating the similarity of two multisets. The hash protects against accidental
collisions, not adversarial ones.

All functions are column expressions and require no shuffle. Null text is treated as empty, text
without paragraphs has an all-zero fingerprint, and a null fingerprint yields null.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_BREAK = r"\r?\n"


class _FingerprintSection(NamedTuple):
    """A section of ``lanes`` lanes, each ``digits`` hex digits wide, starting at ``offset``."""

    offset: int
    lanes: int
    digits: int

    @property
    def modulus(self) -> int:
        return 16**self.digits

    def each(self, lane_fn: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(self.lanes - 1)), lane_fn)

    def read(self, hex_string: Column, lane: Column) -> Column:
        lane_hex = F.substring(
            hex_string, self.offset + lane * self.digits + 1, self.digits
        )
        return F.conv(lane_hex, 16, 10).cast("long")

    def write(self, lane_fn: Callable[[Column], Column]) -> Column:
        def encode_lane(lane: Column) -> Column:
            return F.lpad(
                F.hex(F.pmod(lane_fn(lane), F.lit(self.modulus))), self.digits, "0"
            )

        return F.lower(F.array_join(self.each(encode_lane), ""))


_IDENTITY = _FingerprintSection(offset=0, lanes=8, digits=8)
_PROJECTION = _FingerprintSection(offset=64, lanes=128, digits=4)

# The 32-bit words of a paragraph's SHA-384: one per identity lane, then the projection bits.
_HASH = _FingerprintSection(offset=0, lanes=12, digits=8)


def fingerprint(text: Column, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """Compute the fingerprint of a text, splitting paragraphs on the ``paragraph_break`` regex."""
    paragraphs = F.array_remove(
        F.split(F.coalesce(text, F.lit("")), paragraph_break), ""
    )
    digests = F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 384))
    hashes = F.transform(
        digests, lambda digest: _HASH.each(lambda lane: _HASH.read(digest, lane))
    )
    by_word = _evaluate_once(
        hashes,
        lambda rows: _HASH.each(lambda lane: F.transform(rows, lambda h: h[lane])),
    )
    return _evaluate_once(by_word, _sum_hash_vectors)


def add(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of ``left`` and ``right``."""
    return _combine_lanes(left, right, operator.add)


def subtract(whole: Column, part: Column) -> Column:
    """Return the fingerprint of ``whole`` with the paragraphs of ``part`` removed."""
    return _combine_lanes(whole, part, operator.sub)


def likeness(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity, in [0, 1], of the paragraph counts of two fingerprints.

    Equal fingerprints give exactly 1. Otherwise the standard error is at most 0.09, provided the
    lanes do not overflow, which requires more than 32,767 paragraphs.
    """

    def decode_projection(hex_string: Column) -> Column:
        sign_bit = _PROJECTION.modulus // 2
        return _PROJECTION.each(
            lambda lane: _PROJECTION.read(hex_string, lane).bitwiseXOR(sign_bit)
            - sign_bit
        )

    def cosine(vectors: Column) -> Column:
        def dot(i: int, j: int) -> Column:
            return _array_sum(F.zip_with(vectors[i], vectors[j], lambda x, y: x * y))

        return F.try_divide(dot(0, 1), F.sqrt(dot(0, 0)) * F.sqrt(dot(1, 1)))

    def estimate_similarity(pair: Column) -> Column:
        estimate = F.coalesce(
            _evaluate_once(F.transform(pair, decode_projection), cosine), F.lit(0.0)
        )
        clipped = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
        return F.when(pair[0] == pair[1], 1.0).when(pair[0] != pair[1], clipped)

    return _evaluate_once(F.array(left, right), estimate_similarity)


def _sum_hash_vectors(by_word: Column) -> Column:
    """Sum paragraph hashes into a fingerprint. ``by_word[i]`` holds word ``i`` of every hash."""

    def sum_signs(lane: Column) -> Column:
        words = by_word[_IDENTITY.lanes + F.shiftright(lane, 5)]
        set_bit_count = F.aggregate(
            words, F.lit(0), lambda acc, word: acc + F.getbit(word, lane % 32)
        )
        return 2 * set_bit_count - F.size(words)

    return F.concat(
        _IDENTITY.write(lambda lane: _array_sum(by_word[lane])),
        _PROJECTION.write(sum_signs),
    )


def _combine_lanes(left: Column, right: Column, op: Callable) -> Column:
    def combine_section(pair: Column, section: _FingerprintSection) -> Column:
        return section.write(
            lambda lane: op(*(section.read(pair[i], lane) for i in (0, 1)))
        )

    def combine_pair(pair: Column) -> Column:
        hex_string = F.concat(
            combine_section(pair, _IDENTITY), combine_section(pair, _PROJECTION)
        )
        return F.when(pair[0].isNotNull() & pair[1].isNotNull(), hex_string)

    return _evaluate_once(F.array(left, right), combine_pair)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``fn``; inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), fn)[0]
