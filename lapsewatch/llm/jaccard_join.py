"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute band hashes for every text and collapse exact duplicates into one *node*.
2. Shuffle on the band hashes to find the *buckets* that contain more than one node.
3. Partition those nodes into *blocks* of bounded size, co-locating nodes that share a bucket.
4. Form a *tile* from each two blocks that share a bucket. Its task verifies the pairs between them
   on their full n-gram sets, and returns only a link count and one connected node for each node.
5. Compute the connected components of those edges to get the near-duplicate classes.

A pair is compared in one tile regardless of how many bands it shares, so links are counted exactly
once and pairs are never materialized as rows. A large group of near-duplicates has quadratically
many links; they are counted with matrix products, distributed over many equally sized tiles.

Deduplication needs only the classes, not the link counts. It first verifies a tree of tiles
spanning each large bucket, which is linear work. A resulting component that exceeds one block is a
*cluster* (the ``clan`` column). Links within a cluster cannot change any class, so only the
remaining pairs need to be verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import (
    Columns,
    arrow_schema,
    map_text_batches,
    slice_by_bytes,
)
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.minhash import Banding
from lapsewatch.llm.rows import text_digest
from lapsewatch.llm.words import ngram_hashes, concat_ranges
from lapsewatch.operators.skew import skew_join
from lapsewatch.scratch import PersistFn, scratch_table, temporary_tables

# N-grams above this document frequency in a tile are counted by a matrix product, not pairwise.
_SPARSE_DOC_FREQ_THRESHOLD = 8
_MATRIX_CELLS = 1 << 22
_RESULT_ROWS = 10_000

# Up to this many blocks, verifying every tile of a bucket is cheaper than searching for clusters.
_SMALL_BUCKET_BLOCKS = 8
# Block lists are paginated, with at most this many blocks of one home bucket per page.
_BLOCKS_PER_PAGE = 1024
_NO_CLUSTER = -1


class _TileNode(NamedTuple):
    """A node and its n-gram set within one tile."""

    tile: tuple[int, int]
    block: int
    node: int
    copies: int
    ngrams: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on whitespace and A-Z is lowercased. A text with fewer than ``ngram_words``
    words is a single n-gram, so all null, empty and blank texts are duplicates of each other.
    There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, and a more similar pair with much higher probability.
    A block holds about ``block_texts`` texts or ``block_ngrams`` n-grams, whichever is less.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 256
    block_ngrams: int = 250_000

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)

    def classes(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` and ``n_links`` (number of other linked rows).

        A class is a connected component of the links, identified by its smallest ``doc_id``, which
        is null only if all its ids are null. Repeated rows count as duplicates, and texts are never
        truncated. Other columns are ignored, and empty input produces empty output.
        """
        with temporary_tables(docs_df.sparkSession) as persist:
            sketches_df = persist(self._sketches(docs_df))
            texts_df = persist(_deduplicate_texts(sketches_df))
            edges_df = self._all_links(
                docs_df, texts_df, self._candidates(texts_df, persist), persist
            )
            link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
            classes_df = persist(
                _with_representatives(texts_df, edges_df, persist)
                .join(link_counts_df, "node", "left")
                .selectExpr(
                    "digest",
                    "leader.doc_id AS class_id",
                    "copies - 1 + coalesce(links, 0) AS n_links",
                )
            )
            result_df = skew_join(
                sketches_df.select("doc_id", "digest"), classes_df, ["digest"], "inner"
            )
            return scratch_table(result_df.drop("digest"))

    def keep_one(self, docs_df: DataFrame) -> DataFrame:
        """Return the row with the smallest ``doc_id`` in each class, with all columns unchanged.

        Null ids sort last, and ties are broken by the smaller SHA-256 of the text. Rows with the
        same id and text are deduplicated. Empty input produces empty output.
        """
        with temporary_tables(docs_df.sparkSession) as persist:
            texts_df = persist(_deduplicate_texts(self._sketches(docs_df)))
            edges_df = self._connecting_links(
                docs_df, texts_df, self._candidates(texts_df, persist), persist
            )
            representatives_df = _with_representatives(
                texts_df, edges_df, persist
            ).filter("digest = leader.digest")
            keys_df = scratch_table(
                representatives_df.select(_row_key(F.col("digest")))
            )
        return (
            _deduplicate_rows(docs_df).join(keys_df, "key", "left_semi").select("row.*")
        )

    def _sketches(self, docs_df: DataFrame) -> DataFrame:
        banding = self.banding
        ngram_words = self.ngram_words

        def compute_sketches(texts: pa.Array) -> Columns:
            ngrams, offsets = ngram_hashes(texts, ngram_words)
            hashes = banding.hashes(ngrams, offsets)
            hash_offsets = np.arange(0, hashes.size + 1, banding.bands)
            return np.diff(offsets), pa.ListArray.from_arrays(
                hash_offsets, hashes.ravel()
            )

        input_df = docs_df.select("doc_id", "text", text_digest().alias("digest"))
        return map_text_batches(
            input_df, compute_sketches, "n_ngrams long, buckets array<long>"
        ).drop("text")

    def _candidates(self, texts_df: DataFrame, persist: PersistFn) -> DataFrame:
        """Return the nodes that share a bucket, with their ``shared`` buckets and assigned block."""
        weight = F.greatest("n_ngrams", F.lit(self.block_ngrams / self.block_texts))
        node_buckets_df = texts_df.select("node", F.explode("buckets").alias("bucket"))
        bucket_sizes_df = persist(
            node_buckets_df.groupBy("bucket").count().filter("count > 1")
        )
        # Use each node's largest bucket as its home bucket, so that a large bucket spans few blocks.
        nodes_df = (
            skew_join(node_buckets_df, bucket_sizes_df, ["bucket"], "inner")
            .groupBy("node")
            .agg(
                F.collect_list("bucket").alias("shared"),
                F.max(F.struct("count", "bucket"))["bucket"].alias("home"),
                F.max("count").alias("crowd"),
            )
            .join(texts_df.select("node", weight.alias("weight")), "node")
        )
        return self._placed(
            nodes_df.withColumn("clan", F.lit(_NO_CLUSTER).cast("long")), persist
        )

    def _placed(self, nodes_df: DataFrame, persist: PersistFn) -> DataFrame:
        """Hash-partition each ``home`` into blocks, adding their count ``parts`` and index ``part``."""
        nodes_df = persist(nodes_df)
        n_blocks = F.ceil(F.sum("weight") / self.block_ngrams).alias("parts")
        sized_df = skew_join(
            nodes_df, nodes_df.groupBy("home").agg(n_blocks), ["home"], "inner"
        )
        return persist(sized_df.withColumn("part", F.pmod(F.xxhash64("node"), "parts")))

    def _all_links(
        self,
        docs_df: DataFrame,
        texts_df: DataFrame,
        candidates_df: DataFrame,
        persist: PersistFn,
    ) -> DataFrame:
        """Verify all tiles so that every link is counted."""
        return persist(
            self._verified(
                _with_texts(
                    _candidate_blocks(candidates_df, persist), texts_df, docs_df
                )
            )
        )

    def _connecting_links(
        self,
        docs_df: DataFrame,
        texts_df: DataFrame,
        candidates_df: DataFrame,
        persist: PersistFn,
    ) -> DataFrame:
        """Return ``node`` to ``root`` edges with the same components as the full link graph."""
        large_buckets_df = candidates_df.filter(
            F.col("crowd") * F.col("weight") > _SMALL_BUCKET_BLOCKS * self.block_ngrams
        )
        if large_buckets_df.isEmpty():
            return self._all_links(docs_df, texts_df, candidates_df, persist)
        node_texts_df = persist(
            _with_texts(candidates_df.select("node"), texts_df, docs_df)
        )

        def find_edges(blocks_df: DataFrame) -> DataFrame:
            # Force a sort-merge join: near-duplicates compress so well that Spark might broadcast them.
            return self._verified(
                node_texts_df.hint("merge").join(blocks_df, "node")
            ).select("node", "root")

        roots_df = connected_components(
            find_edges(_tree_candidate_blocks(large_buckets_df, persist)), persist
        )
        clustered_df = self._placed(
            self._moved_into_clans(candidates_df, roots_df, persist), persist
        )
        return roots_df.unionByName(
            find_edges(_candidate_blocks(clustered_df, persist, has_clans=True))
        )

    def _moved_into_clans(
        self, candidates_df: DataFrame, roots_df: DataFrame, persist: PersistFn
    ) -> DataFrame:
        """Assign each large component its own ``home``, so that its blocks contain no other nodes."""
        components_df = persist(
            _with_roots(
                candidates_df.select("node", "shared", "home", "weight"), roots_df
            )
        )
        weights_df = components_df.groupBy("root").agg(F.sum("weight").alias("total"))
        clusters_df = weights_df.filter(F.col("total") > self.block_ngrams).selectExpr(
            "root", "root AS clan"
        )
        return skew_join(components_df, clusters_df, ["root"], "left").withColumns(
            {
                "home": F.coalesce("clan", "home"),
                "clan": F.coalesce("clan", F.lit(_NO_CLUSTER)),
            }
        )

    def _verified(self, nodes_df: DataFrame) -> DataFrame:
        """Verify each tile, returning every linked node's link count and ``root`` in that tile."""
        ngram_words = self.ngram_words
        threshold = self.threshold
        schema = "node long, links long, root long"
        output_schema = arrow_schema(schema)

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiles = groupby(
                _iter_tile_nodes(batches, ngram_words), lambda node: node.tile
            )
            rows = (
                row
                for _, nodes in tiles
                for row in _link_similar_nodes(list(nodes), threshold)
            )
            while chunk := list(islice(rows, _RESULT_ROWS)):
                yield pa.record_batch(list(np.array(chunk).T), output_schema)

        return (
            nodes_df.withColumn("other", F.explode("others"))
            .selectExpr(
                "least(block, other) AS low",
                "greatest(block, other) AS high",
                *("block", "node", "copies", "text"),
            )
            .repartition("low", "high")
            .sortWithinPartitions("low", "high", "node")
            .mapInArrow(verify_tiles, schema)
        )


def _deduplicate_texts(sketches_df: DataFrame) -> DataFrame:
    """Return one ``node`` per text with its minimum ``doc_id``. Node ids are stable once persisted."""
    return (
        sketches_df.groupBy("digest", "n_ngrams", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _block(part: Column) -> Column:
    return F.xxhash64("home", part)


def _candidate_blocks(
    candidates_df: DataFrame, persist: PersistFn, has_clans: bool = False
) -> DataFrame:
    """Return each node, its ``block``, and pages of the blocks to compare it with (``others``).

    These are the blocks with a node that shares one of its buckets and is outside its cluster.
    """
    node_buckets_df = candidates_df.select(
        *("node", "clan"),
        _block(F.col("part")).alias("block"),
        F.floor(F.col("part") / _BLOCKS_PER_PAGE).alias("page"),
        F.explode("shared").alias("bucket"),
    )
    blocks = F.collect_set("block").alias("blocks")
    pages_df = persist(node_buckets_df.groupBy("bucket", "clan", "page").agg(blocks))
    target_pages_df = persist(_cross_cluster_pages(pages_df)) if has_clans else pages_df
    return (
        skew_join(
            node_buckets_df.drop("page"), target_pages_df, ["bucket", "clan"], "inner"
        )
        .groupBy("node", "block", "page")
        .agg(F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("others"))
    )


def _cross_cluster_pages(pages_df: DataFrame) -> DataFrame:
    """Join each cluster to the pages in its bucket except its own. Unclustered nodes get all pages."""
    clusters_df = pages_df.select("bucket", "clan").distinct().hint("merge")
    joined_df = clusters_df.join(pages_df.withColumnRenamed("clan", "holder"), "bucket")
    return joined_df.filter(f"clan != holder OR clan = {_NO_CLUSTER}").drop("holder")


def _tree_candidate_blocks(candidates_df: DataFrame, persist: PersistFn) -> DataFrame:
    """Return each node, its ``block``, and the adjacent blocks (``others``) in a binary tree.

    There is one tree per home bucket. Near-duplicates that differ in a band can have different home
    buckets, so the root blocks of the trees are also compared with each other.
    """
    neighbours = F.filter(
        F.expr("array(shiftright(part - 1, 1), 2 * part + 1, 2 * part + 2)"),
        lambda part: (part >= 0) & (part < F.col("parts")),
    )
    neighbour_blocks = F.transform(neighbours, _block).alias("others")
    trees_df = candidates_df.select(
        "node", _block(F.col("part")).alias("block"), neighbour_blocks
    )
    return trees_df.unionByName(
        _candidate_blocks(candidates_df.filter("part = 0"), persist).drop("page")
    )


def _with_texts(
    nodes_df: DataFrame, texts_df: DataFrame, docs_df: DataFrame
) -> DataFrame:
    """Add each node's ``text`` and number of ``copies``."""
    keyed_nodes_df = texts_df.select("node", "copies", _row_key(F.col("digest"))).join(
        nodes_df, "node"
    )
    keyed_texts_df = _deduplicate_rows(docs_df.select("text", "doc_id")).select(
        "key", "row.text"
    )
    return keyed_nodes_df.join(keyed_texts_df, "key").drop("key")


def _with_roots(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _with_representatives(
    texts_df: DataFrame, edges_df: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return each ``node`` with its ``digest``, ``copies`` and class representative (``leader``)."""
    roots_df = connected_components(edges_df.select("node", "root"), persist)
    components_df = persist(
        _with_roots(texts_df.select("node", "digest", "doc_id", "copies"), roots_df)
    )
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")
    )
    return skew_join(
        components_df,
        components_df.groupBy("root").agg(representative.alias("leader")),
        ["root"],
        "inner",
    )


def _row_key(digest: Column) -> Column:
    """Build a join key from the text digest and id, so that duplicate texts do not cause skew."""
    return F.concat(digest, F.concat_ws("", "doc_id").cast("binary")).alias("key")


def _deduplicate_rows(docs_df: DataFrame) -> DataFrame:
    """Return one ``row`` per ``key``, already partitioned for a join on that key."""
    return docs_df.select(
        _row_key(text_digest()), F.struct("*").alias("row")
    ).dropDuplicates(["key"])


def _iter_tile_nodes(
    batches: Iterator[pa.RecordBatch], ngram_words: int
) -> Iterator[_TileNode]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            *numeric_columns, texts = batch[row_slice].columns
            low, high, *node_fields = (column.to_pylist() for column in numeric_columns)
            ngrams, offsets = ngram_hashes(texts, ngram_words)
            ngram_sets = map(_sorted_unique, np.split(ngrams, offsets[1:-1]))
            yield from map(
                _TileNode, zip(low, high, strict=True), *node_fields, ngram_sets
            )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _link_similar_nodes(tile_nodes: list[_TileNode], threshold: float) -> np.ndarray:
    """Return the id, linked row count and smallest connected node of each linked node in a tile."""
    tiles, *numeric_fields, ngram_sets = zip(*tile_nodes, strict=True)
    blocks, nodes, copies = map(np.array, numeric_fields)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    intersections = _intersection_sizes(
        np.concatenate(ngram_sets), np.repeat(np.arange(len(ngram_sets)), sizes)
    )
    adjacency = (
        intersections / (np.add.outer(sizes, sizes) - intersections) >= threshold
    )
    low, high = tiles[0]
    group_ids = nodes if low == high else blocks
    adjacency &= np.not_equal.outer(group_ids, group_ids)
    result = np.column_stack(
        [nodes, adjacency @ copies, nodes[_component_labels(adjacency)]]
    )
    return result[adjacency.any(axis=1)]


def _intersection_sizes(elements: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from flattened set elements and their ascending set ids."""
    n_sets = set_ids[-1] + 1
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = set_ids[order]
    run_starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1]))
    doc_freqs = np.diff(run_starts, append=len(elements))
    intersections = np.zeros((n_sets, n_sets))
    for doc_freq in (
        np.flatnonzero(np.bincount(doc_freqs)[2 : _SPARSE_DOC_FREQ_THRESHOLD + 1]) + 2
    ):
        postings = set_ids[
            np.add.outer(run_starts[doc_freqs == doc_freq], np.arange(doc_freq))
        ]
        pairs = postings[:, :, None] * n_sets + postings[:, None, :]
        intersections += np.bincount(
            pairs.ravel(), minlength=intersections.size
        ).reshape(n_sets, n_sets)
    frequent = np.flatnonzero(doc_freqs > _SPARSE_DOC_FREQ_THRESHOLD)
    chunk_size = max(_MATRIX_CELLS // n_sets, 1)
    for start in range(0, len(frequent), chunk_size):
        chunk = frequent[start : start + chunk_size]
        columns = np.repeat(np.arange(len(chunk)), doc_freqs[chunk])
        incidence = np.zeros((n_sets, len(chunk)), np.float32)
        incidence[
            set_ids[concat_ranges(run_starts[chunk], doc_freqs[chunk])], columns
        ] = 1
        intersections += incidence @ incidence.T
    return intersections


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
