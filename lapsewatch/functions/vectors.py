"""Assemble feature columns into model inputs."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features, in order, into an array of doubles, replacing null and NaN with 0."""
    return _array_of("nanvl(coalesce({0}, 0D), 0D)", features)


def feature_vector(
    features: Sequence[str], indicator_features: Sequence[str] = ()
) -> Column:
    """Return :func:`model_inputs` as an MLlib vector."""
    return array_to_vector(model_inputs(features, indicator_features))


def model_inputs(
    features: Sequence[str], indicator_features: Sequence[str] = ()
) -> Column:
    """Assemble a feature array, replacing null, NaN and infinity (which MLlib rejects) with 0.

    A missing-value indicator is appended for each of ``indicator_features``: 1 if null, else 0.
    """
    values = _array_of("if(abs({0}) < double('inf'), {0}, 0D)", features)
    null_indicators = _array_of("double({0} IS NULL)", indicator_features)
    return F.concat(values, null_indicators) if indicator_features else values


def unpivot_features(rows: DataFrame, features: Sequence[str], *kept: str) -> DataFrame:
    """Unpivot to one row per feature, with its zero-based index in ``place`` and its ``value``.

    A single narrow aggregation grouped by ``place`` then covers all features. It compiles much
    faster than a wide aggregation with hundreds of expressions.
    """
    # Packing the features into an array first gives a narrow row, which Spark compiles together
    # with the aggregation. posexplode_outer avoids building the array again for a non-empty check.
    packed_df = rows.select(*kept, _array_of("{0}", features).alias("_values"))
    return packed_df.select(
        *kept, F.posexplode_outer("_values").alias("place", "value")
    )


def _array_of(template: str, features: Sequence[str]) -> Column:
    elements = ", ".join(template.format(f"double(`{name}`)") for name in features)
    return F.expr(
        f"array({elements})" if features else "CAST(array() AS ARRAY<DOUBLE>)"
    )
