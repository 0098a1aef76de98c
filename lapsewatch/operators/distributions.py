"""Aggregations for frequency plots, histograms and density curves."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Densities below this threshold are reported as 0.
MIN_DENSITY = 1e-12


def unpivot_attributes(
    df: DataFrame, attributes: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot named SQL expressions into ``attribute`` and ``value`` rows, dropping null values."""
    stack_args = ", ".join(f"'{name}', {sql}" for name, sql in attributes.items())
    stacked_df = df.selectExpr(
        *id_cols, f"stack({len(attributes)}, {stack_args}) AS (attribute, value)"
    )
    return stacked_df.filter("value IS NOT NULL")


def value_counts(
    df: DataFrame, attributes: Mapping[str, str], count_col: str
) -> DataFrame:
    """Count value frequencies for several SQL expressions of the same type in a single pass."""
    values_df = unpivot_attributes(df, attributes)
    return values_df.groupBy("attribute", "value").agg(F.count("*").alias(count_col))


def summary_rows(
    df: DataFrame, name_col: str, summaries: Mapping[str, Mapping[str, str | Column]]
) -> DataFrame:
    """Return one row per named set of global aggregates, even if ``df`` is empty."""

    def build_summary_struct(
        name: str, aggregates: Mapping[str, str | Column]
    ) -> Column:
        fields = (
            (F.expr(aggregate) if isinstance(aggregate, str) else aggregate).alias(
                field
            )
            for field, aggregate in aggregates.items()
        )
        return F.struct(F.lit(name).alias(name_col), *fields)

    structs = F.array(
        *(
            build_summary_struct(name, aggregates)
            for name, aggregates in summaries.items()
        )
    )
    return df.agg(structs.alias("summaries")).select(F.inline("summaries"))


def histogram(
    df: DataFrame, by: Sequence[str], num_bins: int, count_col: str
) -> DataFrame:
    """Compute an equal-width histogram of the integer ``value`` per group, including empty bins.

    The maximum falls in the last bin, and a group with a constant value has one bin of width 1.
    ``density`` is normalised so that each histogram has an area of 1.
    """
    counts_df = df.groupBy(*by, F.expr("bigint(value) AS value")).count()
    ranges_df = counts_df.groupBy(*by).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) - min(value) AS extent"),
        F.expr("sum(count) AS total"),
    )
    bin_sql = f"if(extent = 0, 0, int(least({num_bins} * (value - low) DIV extent, {num_bins - 1})))"
    binned_df = counts_df.join(ranges_df, list(by)).selectExpr(
        *ranges_df.columns, f"{bin_sql} AS bin", "count"
    )
    all_bins_df = ranges_df.selectExpr(
        "*",
        f"explode(sequence(0, if(extent = 0, 0, {num_bins - 1}))) AS bin",
        "0L AS count",
    )
    width_sql = f"if(extent = 0, 1D, extent / {num_bins})"
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("count").alias(count_col))
        .selectExpr(
            *by,
            "bin",
            f"low + bin * {width_sql} AS bin_low",
            count_col,
            f"{count_col} / ({width_sql} * total) AS density",
        )
    )


def kernel_density(df: DataFrame, by: Sequence[str], num_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate of ``value`` per group on an evenly spaced grid.

    The bandwidth follows Scott's rule, and the grid extends three bandwidths beyond the data. Each
    distinct value is evaluated once, weighted by its count. Groups with a constant value are
    omitted. Scans ``df`` twice.
    """
    grids_df = (
        df.groupBy(*by)
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("count(*) AS total"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        )
        .filter("low < high")
    )
    x_sql = f"low - 3 * bandwidth + point * (double(high) - low + 6 * bandwidth) / {num_points - 1}"
    kernel_sql = (
        "exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    )
    return (
        df.groupBy(*by, "value")
        .count()
        .join(grids_df, list(by))
        .withColumn("point", F.expr(f"explode(sequence(0, {num_points - 1}))"))
        .withColumn("x", F.expr(x_sql))
        .groupBy(*by, "point", "bandwidth", "x")
        .agg(F.expr(f"sum(count / total * {kernel_sql}) AS density"))
        .withColumn("density", F.expr(f"if(density < {MIN_DENSITY}, 0D, density)"))
    )
