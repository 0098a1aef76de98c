import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm.license_templates import TEMPLATES, LicenseTemplate
from lapsewatch.llm.licenses import MIN_COVERAGE, SLACK, LicenseIndex, scan_licenses
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    plain_words,
    random_text,
    rows_equal,
    with_colliding_columns,
    with_edge_case_rows,
)


def plain_matches(text: str | None) -> list[tuple]:
    """Find license matches by brute force, trying every template at every word position."""
    words = dict(enumerate(plain_words(text)))
    matches = []
    shifts = range(-SLACK, SLACK + 1)

    def matches_at(phrase: list[str], pos: int) -> bool:
        return all(
            words.get(pos + offset) == word for offset, word in enumerate(phrase)
        )

    def matches_near(phrase: list[str], pos: int) -> bool:
        return any(matches_at(phrase, pos + shift) for shift in shifts)

    for template_id, (label, template_text) in enumerate(TEMPLATES):
        template_words = plain_words(template_text)
        bracketed = re.finditer(r"\[(.*?)\]", template_text)
        key_phrases = [
            (len(plain_words(template_text[: m.start()])), plain_words(m[1]))
            for m in bracketed
        ]
        (anchor_offset, anchor), *other_keys = key_phrases or [(0, template_words)]
        for start in (pos - anchor_offset for pos in words if matches_at(anchor, pos)):
            num_matched = sum(
                matches_near([word], start + offset)
                for offset, word in enumerate(template_words)
            )
            has_keys = all(
                matches_near(key, start + offset) for offset, key in other_keys
            )
            if has_keys and num_matched >= math.ceil(
                MIN_COVERAGE * len(template_words)
            ):
                matches.append(
                    (
                        template_id,
                        label,
                        start + anchor_offset,
                        num_matched / len(template_words),
                    )
                )
    return sorted(matches, key=lambda match: (match[2], match[0]))


def make_corrupted_notices(count: int) -> list[str]:
    """Generate license notices with random word deletions, insertions and substitutions."""
    rng, texts = random.Random(0), []
    for _ in range(count):
        words = re.sub(r"[\[\]]", "", rng.choice(TEMPLATES).wording).split()
        words *= rng.choice([1, 2])
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = random_text(
                rng, rng.randrange(3)
            ).split()
        texts.append(f"{random_text(rng, rng.randrange(2))} {' '.join(words)}")
    return texts


def scanned(texts: list[str], seed: int = 0, templates=TEMPLATES) -> list[list[tuple]]:
    index = LicenseIndex(
        templates, np.random.default_rng(seed).random(1000), MIN_COVERAGE
    )
    return [
        [tuple(m.values()) for m in row]
        for row in index.scan(pa.array(texts))[1].to_pylist()
    ]


def test_index_matches_brute_force_regardless_of_word_frequencies():
    texts = [
        *make_corrupted_notices(500),
        "under the",
        "mit license",
        "cc by nc cc by nc",
    ]
    expected = list(map(plain_matches, texts))
    assert 200 < sum(map(bool, expected)) < 480
    assert all(scanned(texts, seed) == expected for seed in range(3))


@pytest.mark.parametrize("version", ["2", "3"])
def test_key_phrases_distinguish_notices_that_differ_by_one_word(version):
    notice = (
        "modify it under the terms of the GNU General Public License (GPL) as published by\n"
        f" * the Free Software Foundation; version {version} of the License."
    )
    assert [label for _, label, *_ in scanned([notice])[0]] == [f"gpl-{version}"]


def test_matches_single_word_template():
    assert scanned(["a WTFPL b"], templates=[LicenseTemplate("own", "wtfpl")]) == [
        [(0, "own", 1, 1)]
    ]


def test_scan_licenses_matches_brute_force_for_every_row(spark):
    rows = with_edge_case_rows(list(enumerate(make_corrupted_notices(60))))
    result = scan_licenses(
        with_colliding_columns(make_documents_df(spark, rows))
    ).collect()
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.licenses))) for row in result
    ]
    assert rows_equal(
        actual,
        [
            (doc_id, len(plain_words(text)), plain_matches(text))
            for doc_id, text in rows
        ],
    )
    assert_colliding_columns_preserved(result)
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
