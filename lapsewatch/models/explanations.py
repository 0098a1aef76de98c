"""Decompose a boosted model's log-odds into per-feature contributions.

Along a row's decision path, each split changes the expected output from the parent node's value to
the child's. That delta is attributed to the split feature, so a tree's contributions sum to the
leaf value minus the root value.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.vectors import model_inputs
from lapsewatch.models.boosting import BoostedModel
from lapsewatch.scratch import resolve_output_dir

# Small enough that a block and its contributions stay in the CPU cache while traversing all trees.
BLOCK_ROWS = 1024


class _TreeNodes(NamedTuple):
    """Node arrays for all trees, indexed globally. Both children of a leaf point to itself."""

    roots: np.ndarray
    log_odds: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    right: np.ndarray


class _TreeBranches(NamedTuple):
    """Branch arrays for all trees: node ``n`` has left branch ``2n`` and right branch ``2n + 1``.

    ``roots`` and ``following`` identify a node by its left branch index. ``moves`` holds each
    branch's log-odds delta, which is zero for the branches of a leaf.
    """

    roots: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    following: np.ndarray
    moves: np.ndarray


def explain(model: BoostedModel, rows: DataFrame) -> DataFrame:
    """Add ``base_log_odds`` and a ``contributions`` array in the model's feature order.

    Together they sum to the log-odds of the model's score. The model must have fitted trees.
    """
    nodes = _extract_nodes(rows.sparkSession, model)
    input_to_feature = np.array(
        [model.features.index(name) for name in model.features + model.flagged]
    )
    num_features = len(model.features)
    depth = model.depth
    roots, input_indices, thresholds, next_branches, deltas = _build_branches(nodes)
    feature_indices = input_to_feature[input_indices]

    def compute_block_contributions(values: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(values))
        contributions = np.zeros(len(values) * num_features)
        input_offsets = row_indices * values.shape[1]
        output_offsets = row_indices * num_features
        for root in roots:
            branches = np.full(len(values), root)
            for _ in range(depth):
                branches += (
                    values.take(input_offsets + input_indices[branches])
                    > thresholds[branches]
                )
                np.add.at(
                    contributions,
                    output_offsets + feature_indices[branches],
                    deltas[branches],
                )
                branches = next_branches[branches]
        return contributions

    def compute_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().to_numpy().reshape(len(batch), -1)
            blocks = np.split(values, range(BLOCK_ROWS, len(batch), BLOCK_ROWS))
            contributions = np.concatenate(
                [compute_block_contributions(block) for block in blocks]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * num_features, contributions
            )

    inputs_col = model_inputs(model.features, model.flagged)
    return rows.withColumns(
        {
            "base_log_odds": F.lit(float(nodes.log_odds[nodes.roots].sum())),
            "contributions": F.arrow_udf(compute_contributions, "array<double>")(
                inputs_col
            ),
        }
    )


def _build_branches(nodes: _TreeNodes) -> _TreeBranches:
    children = np.column_stack([nodes.left, nodes.right]).ravel()
    deltas = nodes.log_odds[children] - nodes.log_odds.repeat(2)
    inputs = nodes.inputs.repeat(2)
    thresholds = nodes.thresholds.repeat(2)
    return _TreeBranches(
        2 * nodes.roots, inputs.astype(np.intp), thresholds, 2 * children, deltas
    )


def _extract_nodes(spark: SparkSession, model: BoostedModel) -> _TreeNodes:
    """Save the model and read its nodes back, as MLlib only exposes internal node values there."""
    model_dir = resolve_output_dir(spark)
    model.trees.save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data").selectExpr(
        "treeID",
        *(
            f"nodeData.{name}"
            for name in ("id", "prediction", "leftChild", "rightChild")
        ),
        "greatest(nodeData.split.featureIndex, 0) AS input",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids, node_ids, predictions, left, right, inputs, thresholds = map(
        np.asarray, table.columns
    )
    indices = np.arange(len(node_ids))
    left, right = (
        np.where(child < 0, indices, indices - node_ids + child)
        for child in (left, right)
    )
    # MLlib's margin is half the log-odds.
    log_odds = 2 * np.array(model.trees.treeWeights)[tree_ids] * predictions
    return _TreeNodes(indices[node_ids == 0], log_odds, inputs, thresholds, left, right)
