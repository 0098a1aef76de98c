import hashlib
import re
import struct
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.fingerprints import add, fingerprint, likeness, subtract
from lapsewatch.scratch import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.support import plan_of


def reference_fingerprint(text: str | None) -> str:
    identity, projection = [0] * 8, [0] * 128
    for paragraph in filter(None, re.split(r"\r?\n", text or "")):
        digest_words = struct.unpack(
            ">12I", hashlib.sha384(paragraph.encode()).digest()
        )
        for lane in range(8):
            identity[lane] += digest_words[lane]
        for lane in range(128):
            projection[lane] += (
                1 if digest_words[8 + lane // 32] >> lane % 32 & 1 else -1
            )
    lanes = [f"{v % 2**32:08x}" for v in identity] + [
        f"{v % 2**16:04x}" for v in projection
    ]
    return "".join(lanes)


def compare_fingerprints(spark, pairs, *functions) -> list:
    texts_df = create_small_df(spark, pairs, "a string, b string")
    fingerprints_df = texts_df.select(
        *(fingerprint(F.col(name)).alias(name) for name in "ab")
    )
    return fingerprints_df.select(
        *(function(F.col("a"), F.col("b")) for function in functions)
    ).collect()


def test_fingerprint_sums_paragraph_hashes_without_python_udf_or_shuffle(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "a\nb\na", "a\r\n\nb", "same\n" * 3000]))
    result_df = make_documents_df(spark, rows).select(
        "doc_id", fingerprint(F.col("text"))
    )
    assert dict(result_df.collect()) == {
        doc_id: reference_fingerprint(text) for doc_id, text in rows
    }
    assert not re.search("Python|Exchange", plan_of(result_df))
    assert make_documents_df(spark, []).select(fingerprint(F.col("text"))).count() == 0


def test_fingerprint_ignores_paragraph_order_but_not_multiplicity(spark):
    pairs = [
        ("a\nb\nc", "c\n\na\nb\n"),
        (None, ""),
        ("b", "b\nb"),
        ("a\na", ""),
        ("ab", "ba"),
    ]
    result = compare_fingerprints(spark, pairs, lambda a, b: a == b)
    assert [is_equal for (is_equal,) in result] == [True, True, False, False, False]


def test_add_and_subtract_update_fingerprint_incrementally(spark):
    def add_null(a, _):
        return add(a, F.lit(None).cast("string"))

    (row,) = compare_fingerprints(
        spark, [("a\nb\nc\nb", "b\nc")], add, subtract, add_null
    )
    assert tuple(row) == (
        reference_fingerprint("a\nb\nb\nb\nc\nc"),
        reference_fingerprint("a\nb"),
        None,
    )


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    def make_text(trial: int, offset: int) -> str:
        return "\n".join(f"paragraph {trial} {n}" for n in range(offset, offset + 20))

    shifts = (0, 4, 10, 20)
    pairs = [
        (make_text(trial, 0), make_text(trial, shift))
        for shift in shifts
        for trial in range(25)
    ]
    *similarities, both_empty, one_empty = (
        value
        for (value,) in compare_fingerprints(
            spark, [*pairs, (None, ""), ("a", "")], likeness
        )
    )
    means = [mean(similarities[start : start + 25]) for start in range(0, 100, 25)]
    assert means == pytest.approx([1, 0.8, 0.5, 0], abs=0.06)
    assert (means[0], min(similarities), both_empty, one_empty) == (1, 0, 1, 0)
