"""Reproducible holdouts, folds and training bags for tables with ``msno`` and ``is_churn``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.draws import DEFAULT_SEED, seeded_hash, seeded_uniform
from lapsewatch.operators.ordering import with_row_number
from lapsewatch.scratch import scratch_table

HOLDOUT_FRACTION = 0.2

_NON_CHURNER_POOL = -1


def is_holdout(seed: int = DEFAULT_SEED, fraction: float = HOLDOUT_FRACTION) -> Column:
    """Return true for a random ``fraction`` of subscribers, without stratifying by label."""
    return seeded_uniform("holdout", seed, "msno") < fraction


def assign_fold(num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each subscriber a random 0-based fold index."""
    return F.pmod(seeded_hash("fold", seed, "msno"), F.lit(num_folds)).cast("int")


def with_random_row_number(
    df: DataFrame,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    output_col: str = "row_no",
) -> DataFrame:
    """Add a random 1-based row number per group. The order varies by group and ``output_col``."""
    hashed_df = df.withColumn("_draw", seeded_hash(output_col, seed, *keys, "msno"))
    return with_row_number(hashed_df, keys, ["_draw", "msno"], output_col).drop("_draw")


class ClassCounts(NamedTuple):
    stayers: int
    churners: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "ClassCounts":
        counts_df = labelled_df.selectExpr(
            "count_if(is_churn = 0)", "count_if(is_churn = 1)"
        )
        return cls(*counts_df.collect()[0])

    @property
    def total(self) -> int:
        return self.stayers + self.churners

    @property
    def churn_rate(self) -> float:
        """The fraction of churners, or 0.5 if there are no labelled rows."""
        return self.churners / self.total if self.total else 0.5

    def per_bag(
        self,
        num_bags: int,
        stayers_per_churner: int | None = None,
        stayers: int | None = None,
    ) -> "ClassCounts":
        """Return per-bag counts; by default, split non-churners evenly at the current ratio."""
        max_stayers = self.stayers // num_bags
        stayers = max_stayers if stayers is None else min(stayers, max_stayers)
        if stayers_per_churner is None:
            stayers_per_churner = max(self.stayers // max(self.churners, 1), 1)
        return ClassCounts(stayers, min(stayers // stayers_per_churner, self.churners))


def sample_bags(
    labelled_df: DataFrame,
    num_bags: int,
    bag_size: ClassCounts,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample bags of exactly ``bag_size``, returning ``bag``, ``msno`` and ``is_churn``.

    Non-churners are randomly ordered once and split into disjoint bags. Churners are sampled
    independently for each bag, so they can appear in more than one.
    """
    pools_df = labelled_df.filter("is_churn IN (0, 1)").selectExpr(
        "msno",
        "is_churn",
        f"explode(if(is_churn = 1, sequence(0, {num_bags - 1}), array({_NON_CHURNER_POOL}))) AS pool",
    )
    non_churner_bag_sql = f"int((place - 1) DIV {max(bag_size.stayers, 1)})"
    return (
        with_random_row_number(pools_df, ["pool"], seed, "place")
        .filter(
            f"place <= if(is_churn = 1, {bag_size.churners}, {bag_size.stayers * num_bags})"
        )
        .selectExpr(
            f"if(is_churn = 1, pool, {non_churner_bag_sql}) AS bag", "msno", "is_churn"
        )
    )


def split_into_bags(
    labelled_df: DataFrame,
    num_bags: int,
    bag_size: ClassCounts,
    seed: int = DEFAULT_SEED,
) -> list[DataFrame]:
    """Return one DataFrame of full rows for each bag from :func:`sample_bags`.

    Each bag scans ``labelled_df``, so materialise it first.

    Within a bag, each class is a contiguous range of a random sort order. Only the range bounds are
    collected, and a filter selects the rows between them without a shuffle. Duplicate or null keys
    have no unique position in that order, so tables that contain them fall back to a join.
    """
    assignments_df = sample_bags(labelled_df, num_bags, bag_size, seed)
    if labelled_df.selectExpr("count(*) > count(DISTINCT msno)").first()[0]:
        joined_df = scratch_table(
            labelled_df.join(assignments_df.selectExpr("msno", "bag AS _bag"), "msno")
        )
        return [
            joined_df.filter(f"_bag = {bag}").drop("_bag") for bag in range(num_bags)
        ]

    def build_sort_key(hash_value: Column, key: Column) -> Column:
        return F.struct(hash_value.cast("bigint").alias("draw"), key.alias("msno"))

    def build_bag_sort_key(bag: Column) -> Column:
        pool = F.when(F.col("is_churn") == 1, bag).otherwise(_NON_CHURNER_POOL)
        return build_sort_key(seeded_hash("place", seed, pool, "msno"), F.col("msno"))

    sort_key = build_bag_sort_key(F.col("bag"))
    predicates = [F.lit(False)] * num_bags
    bounds_df = assignments_df.groupBy("bag", "is_churn").agg(
        F.min(sort_key), F.max(sort_key)
    )
    for bag, label, *bounds in bounds_df.collect():
        lower, upper = (build_sort_key(*map(F.lit, bound)) for bound in bounds)
        predicates[bag] |= (F.col("is_churn") == label) & build_bag_sort_key(
            F.lit(bag)
        ).between(lower, upper)
    return [labelled_df.filter(predicate) for predicate in predicates]
