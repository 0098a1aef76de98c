"""Vectorised batch inference for fitted gradient-boosted trees.

MLlib builds a full feature vector for each row, boxing every value, and then traverses each tree
one node object at a time. This module reads only the columns used in splits, without assembling
vectors, and advances a block of rows through all trees one level at a time.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.sources.schemas import quoted

# Small enough that a block and its current node in every tree stay in the CPU cache.
BLOCK_ROWS = 128

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def churn_probability(
    model: GBTClassificationModel,
    features: Sequence[str],
    flagged_features: Sequence[str] = (),
    nulls_as_zero: bool = False,
    condition: str = "true",
) -> Column:
    """Return the probability of label 1 from a model fitted on ``model_inputs``.

    The result is null for rows that do not match the SQL ``condition``. With ``nulls_as_zero``, no
    null indicator is set. The UDF input is the same either way, so Spark sends it to Python only
    once when both scores are computed.
    """
    roots, feature_indices, thresholds, children, predictions = _parse_nodes(model)
    columns, input_indices = np.unique(
        np.array([*features, *flagged_features])[feature_indices], return_inverse=True
    )
    num_columns = len(columns)
    weights = np.array(model.treeWeights)
    input_indices[feature_indices >= len(features)] += num_columns
    depth, level = 0, roots
    while (level := level[children[2 * level] != level]).size:
        depth, level = depth + 1, children.reshape(-1, 2)[level].ravel()

    # Nested so that executors do not need to import this package.
    def predict_block_margins(values: np.ndarray, null_mask: np.ndarray) -> np.ndarray:
        inputs = np.hstack(
            [np.where(np.isfinite(values), values, 0), null_mask & (not nulls_as_zero)]
        )
        row_offsets = np.arange(len(inputs))[:, None] * 2 * num_columns
        nodes = np.tile(roots, (len(inputs), 1))
        for _ in range(depth):
            go_right = inputs.take(
                row_offsets + input_indices.take(nodes)
            ) > thresholds.take(nodes)
            nodes = children.take(nodes + nodes + go_right)
        return (predictions.take(nodes) * weights).sum(axis=1)

    def predict_margins(batch: pa.Array) -> pa.Array:
        flat_values = batch.flatten()
        skip_mask = np.asarray(batch.is_null())
        values = np.asarray(flat_values).reshape(-1, num_columns)
        null_mask = np.asarray(flat_values.is_null()).reshape(-1, num_columns)
        scored_indices = np.flatnonzero(~skip_mask)
        margins = np.zeros(len(batch))
        for start in range(0, len(scored_indices), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            margins[scored_indices[block]] = predict_block_margins(
                values[block], null_mask[block]
            )
        return pa.array(margins, mask=skip_mask)

    inputs_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    margin = F.arrow_udf(predict_margins, "double")(
        F.expr(f"if({condition}, array({inputs_sql}), NULL)")
    )
    # MLlib's margin is half the log-odds.
    return 1 / (1 + F.exp(-2 * margin))


def _parse_nodes(model: GBTClassificationModel) -> list[np.ndarray]:
    """Return the roots and each node's feature index, threshold, two children and prediction.

    MLlib's debug string lists nodes in pre-order. Both children of a leaf point to the leaf itself,
    and its feature index is 0.
    """
    roots, feature_indices, thresholds, children, predictions, parent_stack = (
        [],
        [],
        [],
        [],
        [],
        [],
    )
    for node, (feature_index, threshold, prediction) in enumerate(
        _NODE_PATTERN.findall(model.toDebugString)
    ):
        if not parent_stack:
            roots.append(node)
        elif parent_stack[-1] != node - 1:
            children[2 * parent_stack.pop() + 1] = node
        if feature_index:
            parent_stack.append(node)
        feature_indices.append(int(feature_index or 0))
        thresholds.append(float(threshold or 0))
        children += [node + 1 if feature_index else node, node]
        predictions.append(float(prediction or 0))
    return [
        np.array(values)
        for values in (roots, feature_indices, thresholds, children, predictions)
    ]
