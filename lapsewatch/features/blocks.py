"""Named feature blocks and the feature matrix built by joining them."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.features import activity, payments
from lapsewatch.features.cohorts import assign_cohorts
from lapsewatch.features.profiles import PROFILE_FEATURES, encode_profiles
from lapsewatch.session import run_concurrently
from lapsewatch.snapshots import ROSTER_KEYS, Snapshot
from lapsewatch.sources.schemas import quoted
from lapsewatch.sources.tables import ParquetTables

PAYMENT_BLOCKS = {
    "transaction_profile": payments.TRANSACTION_PROFILE,
    "transaction_dynamics": payments.TRANSACTION_DYNAMICS,
}
ACTIVITY_BLOCKS = {
    "activity_monthly": activity.MONTHS,
    "activity_weekly": activity.WEEKS,
    "activity_prior_years": activity.PRIOR_YEARS,
}
COHORTS = "cohorts"

FEATURE_BLOCKS = (*PAYMENT_BLOCKS, *ACTIVITY_BLOCKS)
MATRIX_BLOCKS = (
    "transaction_profile",
    "activity_monthly",
    "transaction_dynamics",
    "activity_weekly",
)
WITH_PRIOR_YEARS = (*MATRIX_BLOCKS, "activity_prior_years")

_STRUCT_PREFIX = "_features_"


def group_blocks_by_source(blocks: Iterable[str]) -> list[list[str]]:
    """Group blocks by source table, so each group can be computed in a single scan."""
    groups = defaultdict(list)
    for block in blocks:
        groups[block in PAYMENT_BLOCKS, block in ACTIVITY_BLOCKS].append(block)
    return list(groups.values())


class Features:
    """Computes features on demand from the input tables, without caching."""

    def __init__(self, tables: ParquetTables):
        self.tables = tables

    def columns(self, *blocks: str) -> list[str]:
        """Return the blocks' column names in order, excluding the key columns."""
        columns_by_block = {COHORTS: ["cohort"], **PAYMENT_BLOCKS} | {
            block: activity.activity_feature_names(periods, self.tables.metrics)
            for block, periods in ACTIVITY_BLOCKS.items()
            if block in blocks
        }
        return [column for block in blocks for column in columns_by_block[block]]

    def names(
        self, blocks: Sequence[str] = MATRIX_BLOCKS, without: Collection[str] = ()
    ) -> list[str]:
        """Return the feature names of :meth:`matrix`, in column order."""
        names = [*self.columns(*blocks), *PROFILE_FEATURES]
        if unknown := sorted(set(without).difference(names)):
            raise ValueError(f"there are no features named {unknown}")
        return [name for name in names if name not in without]

    def compute(
        self, blocks: Sequence[str], snapshots: Sequence[Snapshot]
    ) -> DataFrame:
        """Compute the key and feature columns for blocks that share a source table."""
        tables = self.tables
        roster = self.tables.roster(*snapshots)
        columns = self.columns(*blocks)
        if blocks[0] in PAYMENT_BLOCKS:
            df = payments.payment_features(roster, tables.payments, columns)
        elif blocks[0] in ACTIVITY_BLOCKS:
            periods = [period for block in blocks for period in ACTIVITY_BLOCKS[block]]
            df = activity.activity_features(roster, tables.activity_logs, periods)
        else:
            df = assign_cohorts(roster, tables.payments, tables.members)
        return df.selectExpr(*ROSTER_KEYS, *map(quoted, columns))

    def frames(
        self, blocks: Sequence[str], snapshots: Sequence[Snapshot]
    ) -> list[DataFrame]:
        """Return DataFrames keyed by ``population`` and ``msno`` that together cover the blocks."""
        tasks = [
            partial(self.compute, group, snapshots)
            for group in group_blocks_by_source(blocks)
        ]
        return [df.drop("cutoff") for df in run_concurrently(self.tables.spark, tasks)]

    def block(self, block: str, snapshots: Sequence[Snapshot]) -> DataFrame:
        (df,) = self.frames([block], snapshots)
        return df.selectExpr("population", "msno", *map(quoted, self.columns(block)))

    def matrix(
        self, snapshots: Sequence[Snapshot], blocks: Sequence[str] = MATRIX_BLOCKS
    ) -> DataFrame:
        """Return each subscriber's ``population``, ``msno``, ``is_churn``, ``cohort`` and features."""
        blocks, columns = [COHORTS, *blocks], map(quoted, self.names(blocks))
        roster_df = self.tables.roster(*snapshots).rows
        df = roster_df.join(encode_profiles(self.tables.members), "msno", "left")
        df = flatten_features(
            _join_by_subscriber(df, self.joined(blocks, snapshots), "left")
        )
        return df.selectExpr("population", "msno", "is_churn", "cohort", *columns)

    def joined(self, blocks: Sequence[str], snapshots: Sequence[Snapshot]) -> DataFrame:
        """Inner-join the blocks by subscriber, with features nested by :func:`nest_features`."""
        indexed_dfs = enumerate(self.frames(blocks, snapshots))
        return reduce(
            _join_by_subscriber, (nest_features(df, i) for i, df in indexed_dfs)
        )


def nest_features(df: DataFrame, index: int = 0) -> DataFrame:
    """Nest the features in one struct, which a join copies whole instead of field by field.

    The key and cohort columns stay at the top level to preserve predicate pushdown.
    """
    top_level_cols = [
        name for name in df.columns if name in ("population", "msno", "cohort")
    ]
    features_sql = ", ".join(
        quoted(name) for name in df.columns if name not in top_level_cols
    )
    if not features_sql:
        return df
    return df.selectExpr(
        *top_level_cols, f"struct({features_sql}) AS {_STRUCT_PREFIX}{index}"
    )


def flatten_features(df: DataFrame) -> DataFrame:
    """Expand the structs created by :func:`nest_features` back into top-level columns."""
    return df.select(
        *(
            f"{name}.*" if name.startswith(_STRUCT_PREFIX) else name
            for name in df.columns
        )
    )


def _join_by_subscriber(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``msno`` and ``population``, with both sides partitioned by ``msno`` only.

    Block computation and the profile join already partition by ``msno``. An equality condition on
    ``population`` would make it a join key, and Spark would reshuffle both sides by both columns.
    """
    renamed_right = right.withColumnsRenamed(
        {"msno": "_msno", "population": "_population"}
    )
    join_condition = F.expr(
        "msno = _msno AND array_contains(array(population), _population)"
    )
    return left.join(renamed_right, join_condition, how).drop("_msno", "_population")
