import random

import numpy as np
import pytest

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.jaccard_join import JaccardJoin
from lapsewatch.llm.minhash import Banding
from lapsewatch.scratch import create_small_df
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    lower,
    random_text,
    rows_equal,
    spaced_words,
    with_colliding_columns,
    with_edge_case_rows,
)


def make_corpus() -> list[tuple]:
    """Build a corpus with exact duplicates, borderline near-duplicates, an edit chain and shared boilerplate."""
    rng = random.Random(0)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = random_text(rng, 1)
        return " ".join(words)

    base_text = random_text(rng, 150)
    boilerplate = random_text(rng, 100)
    edit_chain = [random_text(rng, 120)]
    for _ in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2))
    nine_words = random_text(rng, 9)
    texts = [
        *(replace_random_words(base_text, rng.randrange(5)) for _ in range(90)),
        *(f"{boilerplate} {random_text(rng, 20)}" for _ in range(40)),
        *[random_text(rng, 30)] * 60,
        *(random_text(rng, size) for size in range(30)),
        *edit_chain,
        # This pair shares four of five n-grams, so its Jaccard similarity equals the threshold.
        *(nine_words, nine_words.rpartition(" ")[0].upper()),
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(list(enumerate(texts))) + [(None, "only without an id")]


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    def get_ngrams(text):
        words = spaced_words(lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    ngram_sets = [get_ngrams(text) for _, text in rows]
    neighbours = [
        {n for n, b in enumerate(ngram_sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in ngram_sets
    ]

    def find_cluster_id(start: int):
        visited = {start}
        while frontier := set().union(*(neighbours[n] for n in visited)) - visited:
            visited |= frontier
        return min(
            (rows[n][0] for n in visited if rows[n][0] is not None), default=None
        )

    return [
        (doc_id, find_cluster_id(n), len(neighbours[n]) - 1)
        for n, (doc_id, _) in enumerate(rows)
    ]


def test_clusters_and_neighbour_counts_match_brute_force_across_blocks(
    spark, as_if_large
):
    rows = make_corpus()
    actual = (
        JaccardJoin(block_texts=12).classes(make_documents_df(spark, rows)).collect()
    )
    assert rows_equal(actual, reference_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = list(dict(make_corpus()).items())
    cluster_ids = {cluster_id for _, cluster_id, _ in reference_clusters(rows)}
    expected = [(doc_id, text) for doc_id, text in rows if doc_id in cluster_ids]
    deduplicated = (
        JaccardJoin()
        .keep_one(with_colliding_columns(make_documents_df(spark, rows * 2)))
        .collect()
    )
    assert rows_equal([row[:2] for row in deduplicated], expected)
    assert_colliding_columns_preserved(deduplicated)


def test_deduplication_matches_brute_force_with_skewed_buckets(spark, as_if_large):
    rows = list(dict(make_corpus()).items())
    cluster_ids = {cluster_id for _, cluster_id, _ in reference_clusters(rows)}
    deduplicated = (
        JaccardJoin(block_texts=4).keep_one(make_documents_df(spark, rows)).collect()
    )
    assert rows_equal(deduplicated, [row for row in rows if row[0] in cluster_ids])


def test_deduplication_replicates_each_near_duplicate_to_few_tiles(spark, monkeypatch):
    base_text = random_text(random.Random(0), 200)
    replica_counts = []
    original_verify = JaccardJoin._verified

    def spy_verify(self, tile_assignments_df):
        replica_counts.append(tile_assignments_df.selectExpr("explode(others)").count())
        return original_verify(self, tile_assignments_df)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verify)
    rows = [(doc_id, f"{base_text} {doc_id}") for doc_id in range(1000)]
    assert (
        JaccardJoin(block_texts=20).keep_one(make_documents_df(spark, rows)).collect()
        == rows[:1]
    )
    assert sum(replica_counts) <= 3 * len(rows)


def test_empty_corpus_has_no_clusters(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).count() == 0


def test_uses_most_selective_banding_that_meets_target_recall():
    assert JaccardJoin().banding == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= Banding(31, 6).recall(0.8)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, max_hashes=8)


@pytest.mark.parametrize("common", [40, 60, 80])
def test_band_collision_rate_matches_theoretical_recall(common):
    banding = Banding(31, 6)
    num_pairs = 4000
    set_size = (100 + common) // 2
    elements = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 100), np.uint64)
    offsets = np.arange(num_pairs + 1) * set_size
    left = banding.hashes(elements[:, :set_size].ravel(), offsets)
    right = banding.hashes(elements[:, -set_size:].ravel(), offsets)
    collision_rate = (left == right).any(axis=1).mean()
    assert collision_rate == pytest.approx(
        banding.recall(common / 100), abs=0.02 if common < 80 else 0.001
    )


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:], strict=False), *((200, n) for n in range(100, 200))]
    edges_df = create_small_df(
        spark, [*edges, (300, 300), (301, None)], "a long, b long"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 201), 100)
    assert rows_equal(connected_components(edges_df).collect(), expected.items())
