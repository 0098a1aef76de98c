"""Aggregations based on mergeable sketches, for queries that would otherwise shuffle every key."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hll_sketch(key_col: str, precision: int) -> Column:
    """Build a HyperLogLog sketch with a standard error of about ``1.04 / sqrt(2 ** precision)``."""
    # Hash the key first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(key_col), F.xxhash64(key_col)), precision
    ).alias("sketch")


def _approx_distinct_if_sql(condition: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg(if({condition}, sketch, NULL)))"


def estimate_rolling_distinct_keys(
    df: DataFrame,
    key_col: str,
    date_col: str,
    lookback_days: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Return the row count and approximate rolling distinct key counts for each date in ``df``.

    Each date is sketched once, and its sketch is replicated to later dates whose windows include it.
    """
    daily_df = df.groupBy(date_col).agg(
        F.expr("count(*) AS day_rows"), _hll_sketch(key_col, precision=14)
    )
    exploded_df = daily_df.withColumn(
        "age", F.expr(f"explode(sequence(0, {max(lookback_days.values())}))")
    )
    return (
        exploded_df.groupBy(F.expr(f"date_add({date_col}, age) AS {date_col}"))
        .agg(
            F.expr(f"max(if(age = 0, day_rows, NULL)) AS {count_col}"),
            *(
                F.expr(_approx_distinct_if_sql(f"age <= {days}")).alias(name)
                for name, days in lookback_days.items()
            ),
        )
        .filter(f"{count_col} IS NOT NULL")
    )


def estimate_key_overlaps(tables: Mapping[str, DataFrame], key_col: str) -> DataFrame:
    """Estimate distinct keys for each pair of tables: per table, in the union and in the intersection."""
    table_names = sorted(tables)

    def build_pair_sketches(name: str) -> DataFrame:
        pairs = [sorted((name, other)) for other in table_names if other != name]
        pairs_sql = ", ".join(f"('{a}' AS table_a, '{b}' AS table_b)" for a, b in pairs)
        sketch_df = tables[name].agg(_hll_sketch(key_col, precision=16))
        return sketch_df.selectExpr(
            f"'{name}' AS source", "sketch", f"inline(array({pairs_sql}))"
        )

    sketches_df = reduce(DataFrame.union, map(build_pair_sketches, table_names))
    estimates_df = sketches_df.groupBy("table_a", "table_b").agg(
        F.expr(_approx_distinct_if_sql("source = table_a")).alias("keys_a"),
        F.expr(_approx_distinct_if_sql("source = table_b")).alias("keys_b"),
        F.expr(_approx_distinct_if_sql("true")).alias("either_keys"),
    )
    intersection_sql = (
        "least(greatest(keys_a + keys_b - either_keys, 0), keys_a, keys_b)"
    )
    return estimates_df.withColumn("both_keys", F.expr(intersection_sql))


def find_heavy_hitters(df: DataFrame, key_col: str, min_share: float) -> DataFrame:
    """Return the keys that account for more than ``min_share`` of the rows with a non-null key.

    The result includes ``key_rows`` and ``total_rows``. The first pass finds candidates using
    ``2 / min_share`` counters, which can give false positives but no false negatives. The second
    pass counts the candidates exactly. Neither pass shuffles the other keys.
    """
    keys_df = df.select(key_col).filter(F.isnotnull(key_col))
    candidates = keys_df.freqItems([key_col], support=min_share / 2).collect()[0][0]
    counts_df = keys_df.groupBy(
        F.when(F.col(key_col).isin(candidates), F.col(key_col)).alias(key_col)
    ).count()
    summary_df = counts_df.agg(
        F.expr(f"collect_list(struct({key_col}, count AS key_rows)) AS candidates"),
        F.expr("sum(count) AS total_rows"),
    )
    return summary_df.selectExpr("inline(candidates)", "total_rows").filter(
        f"{key_col} IS NOT NULL AND key_rows > {min_share} * total_rows"
    )
