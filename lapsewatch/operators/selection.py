"""Feature selection that removes near-constant and highly correlated features.

Aggregation runs in Spark. Only per-feature and pairwise statistics are collected to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import StandardScaler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.vectors import feature_vector, unpivot_features

LOW_CARDINALITY_THRESHOLD = 8
MAX_MODE_FRACTION = 0.8
MAX_CORRELATION = 0.95


class FeatureVariability(NamedTuple):
    """Result of the near-constant check for one feature.

    ``distinct_values`` is capped at ``LOW_CARDINALITY_THRESHOLD + 1``.
    """

    feature: str
    feature_no: int
    distinct_values: int
    top_share: float | None
    kept: bool


class FeatureRedundancy(NamedTuple):
    """Whether a feature is kept and, if not, the earlier feature it is correlated with."""

    feature: str
    kept: bool
    dropped_by: str | None
    correlation: float | None


def measure_variability(
    rows: DataFrame,
    features: Sequence[str],
    max_mode_fraction: float = MAX_MODE_FRACTION,
    nulls_as_zero: bool = True,
) -> list[FeatureVariability]:
    """Flag low-cardinality features whose mode covers more than ``max_mode_fraction`` of the rows.

    Unless ``nulls_as_zero`` is set, null counts as a distinct value but is never the mode.

    The first pass hashes each feature's values into a 64-bit bitmap. The number of set bits is a
    lower bound on cardinality, so exact value counts are only needed for features with at most
    ``LOW_CARDINALITY_THRESHOLD`` bits set. Scans ``rows`` twice.
    """

    def unpivot_values(names: Sequence[str]) -> DataFrame:
        values_df = unpivot_features(rows, names)
        return values_df.fillna(0) if nulls_as_zero else values_df

    bit_count = F.expr("bit_count(bit_or(shiftleft(1L, pmod(hash(value), 64))))")
    lower_bounds = dict(
        unpivot_values(features).groupBy("place").agg(bit_count).collect()
    )
    candidates = [
        name
        for idx, name in enumerate(features)
        if lower_bounds.get(idx, 0) <= LOW_CARDINALITY_THRESHOLD
    ]
    stats_df = (
        unpivot_values(candidates)
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.expr("count(*)"), F.expr("max(if(value IS NULL, 0, count)) / sum(count)")
        )
    )
    stats_by_index = {
        idx: (cardinality, mode_fraction)
        for idx, cardinality, mode_fraction in stats_df.collect()
    }
    stats_by_feature = {
        name: stats_by_index.get(idx, (0, None)) for idx, name in enumerate(candidates)
    }
    high_cardinality_stats = LOW_CARDINALITY_THRESHOLD + 1, None

    def build_result(idx: int, feature: str) -> FeatureVariability:
        cardinality, mode_fraction = stats_by_feature.get(
            feature, high_cardinality_stats
        )
        if cardinality > LOW_CARDINALITY_THRESHOLD:
            cardinality, mode_fraction = high_cardinality_stats
        return FeatureVariability(
            feature,
            idx + 1,
            cardinality,
            mode_fraction,
            mode_fraction is None or mode_fraction <= max_mode_fraction,
        )

    return [build_result(idx, feature) for idx, feature in enumerate(features)]


def drop_near_constant(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features that are not near-constant, preserving their order."""
    return [
        result.feature for result in measure_variability(rows, features) if result.kept
    ]


def correlation_matrix(rows: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute Pearson correlations, treating nulls as 0. Pairs with a constant feature are NaN."""
    if len(features) < 2 or len(rows.select().take(2)) < 2:
        return np.full((len(features), len(features)), np.nan)
    vectors_df = rows.select(feature_vector(features).alias("raw"))
    # Standardise first so that columns of large, similar values, such as dates, do not lose
    # their variance to floating-point rounding.
    scaler = StandardScaler(inputCol="raw", outputCol="standard", withMean=True).fit(
        vectors_df
    )
    return (
        Correlation.corr(scaler.transform(vectors_df), "standard")
        .collect()[0][0]
        .toArray()
    )


def measure_redundancy(
    rows: DataFrame, features: Sequence[str], max_correlation: float = MAX_CORRELATION
) -> list[FeatureRedundancy]:
    """Check features in order, flagging any that is highly correlated with an earlier kept one."""
    correlations = correlation_matrix(rows, features)
    selected_mask = np.zeros(len(features), dtype=bool)
    results = []
    for idx, feature in enumerate(features):
        correlated_indices = np.flatnonzero(
            selected_mask & (np.abs(correlations[idx]) > max_correlation)
        )
        if correlated_indices.size:
            first_idx = correlated_indices[0]
            results.append(
                FeatureRedundancy(
                    feature,
                    False,
                    features[first_idx],
                    correlations.item(idx, first_idx),
                )
            )
        else:
            selected_mask[idx] = True
            results.append(FeatureRedundancy(feature, True, None, None))
    return results


def drop_correlated(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features left after dropping highly correlated ones, preserving their order."""
    return [
        result.feature for result in measure_redundancy(rows, features) if result.kept
    ]
