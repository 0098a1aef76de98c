"""Feature store that persists blocks partitioned by population and cutoff."""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features.blocks import (
    COHORTS,
    Features,
    group_blocks_by_source,
    nest_features,
    flatten_features,
)
from lapsewatch.scratch import checkpoint, resolve_output_dir
from lapsewatch.session import computing_features, run_concurrently
from lapsewatch.snapshots import ROSTER_KEYS, Snapshot
from lapsewatch.sources.saved import PartitionedTable
from lapsewatch.sources.schemas import quoted
from lapsewatch.sources.tables import ParquetTables

log = logging.getLogger(__name__)


class FeatureStore(Features):
    """Reads materialized feature blocks from a directory and builds any that are missing.

    A block is identified by its name, population and cutoff. Once committed, it is reused until a
    rebuild is requested; changes to the input tables do not invalidate it.
    """

    def __init__(self, tables: ParquetTables, out_dir: str | None):
        super().__init__(tables)
        self.folder = resolve_output_dir(tables.spark, out_dir)
        self.serves_later_jobs = bool(out_dir)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> "FeatureStore":
        """Open a store over the Parquet tables in ``data_dir``, at ``out_dir`` or a new scratch path."""
        return cls(ParquetTables(spark, data_dir, out_dir), out_dir)

    def build(
        self,
        blocks: Sequence[str],
        snapshots: Sequence[Snapshot],
        rebuild: Collection[str] = (),
    ) -> dict[str, tuple[Snapshot, ...]]:
        """Build missing partitions and the blocks in ``rebuild``; return built snapshots by block.

        Blocks with the same source table and the same missing snapshots share a single scan.
        """
        if unknown := sorted(set(rebuild).difference(blocks)):
            raise ValueError(f"there are no blocks named {unknown}")
        pending = {}
        blocks_by_snapshots = defaultdict(list)
        for block in blocks:
            committed = {} if block in rebuild else self._table(block).finished()
            pending[block] = tuple(
                snapshot
                for snapshot in snapshots
                if _partition_key(snapshot) not in committed
            )
            log.info(
                "%s: %d of %d snapshots to build",
                block,
                len(pending[block]),
                len(snapshots),
            )
            if pending[block]:
                blocks_by_snapshots[pending[block]].append(block)
        tasks = [
            partial(self._save, group, missing_snapshots)
            for missing_snapshots, pending_blocks in blocks_by_snapshots.items()
            for group in group_blocks_by_source(pending_blocks)
        ]
        with computing_features(self.tables.spark):
            run_concurrently(self.tables.spark, tasks)
        return pending

    def read(self, block: str, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Read a committed block, returning ``population``, ``msno`` and its feature columns."""
        return (
            self._table(block)
            .read([_partition_key(snapshot) for snapshot in snapshots])
            .drop("cutoff")
        )

    def frames(
        self, blocks: Sequence[str], snapshots: Sequence[Snapshot]
    ) -> list[DataFrame]:
        self.build(blocks, snapshots)
        return [self.read(block, snapshots) for block in blocks]

    def joined(self, blocks: Sequence[str], snapshots: Sequence[Snapshot]) -> DataFrame:
        """Join the blocks, raising if they lack subscribers added to a population after saving."""
        if not self.serves_later_jobs:
            return super().joined(blocks, snapshots)
        joined_df = self._saved_join(blocks, snapshots)
        roster_df = self.tables.roster(*snapshots).keys
        unmatched_df = roster_df.join(joined_df, ["msno", "population"], "left_anti")
        if missing_counts := dict(unmatched_df.groupBy("population").count().collect()):
            stale_blocks = ", ".join(blocks)
            raise ValueError(
                f"the saved blocks lack subscribers, {missing_counts}; rebuild {stale_blocks}"
            )
        return nest_features(joined_df)

    def _saved_join(
        self, blocks: Sequence[str], snapshots: Sequence[Snapshot]
    ) -> DataFrame:
        """Return the materialized join, refreshing it if any of its blocks has been rebuilt."""
        self.build(blocks, snapshots)
        block_commits = [self._table(block).finished() for block in blocks]
        versions = {
            s.population: [
                commits[_partition_key(s)].number for commits in block_commits
            ]
            for s in snapshots
        }
        table = self._table(f"joined/{'-'.join(blocks)}")
        saved_versions = {
            key: commit.note["made_of"][key[0]]
            for key, commit in table.finished().items()
        }
        if pending := [
            s
            for s in snapshots
            if saved_versions.get(_partition_key(s)) != versions[s.population]
        ]:
            map_entries = ", ".join(
                f"'{s.population}', DATE '{s.cutoff}'" for s in pending
            )
            cutoff_sql = f"map({map_entries})[population] AS cutoff"
            df = flatten_features(super().joined(blocks, pending)).selectExpr(
                "*", cutoff_sql
            )
            table.save(df, list(map(_partition_key, pending)), made_of=versions)
        return table.read(list(map(_partition_key, snapshots))).drop("cutoff")

    def _save(self, blocks: Sequence[str], snapshots: Sequence[Snapshot]) -> None:
        df = self.compute(blocks, snapshots)
        if len(blocks) > 1:
            df = checkpoint(df)

        def save_block(block: str) -> None:
            self._table(block).save(
                df.selectExpr(*ROSTER_KEYS, *map(quoted, self.columns(block))),
                [_partition_key(snapshot) for snapshot in snapshots],
                split_by=["cohort"] if block == COHORTS else [],
            )

        run_concurrently(
            self.tables.spark, [partial(save_block, block) for block in blocks]
        )

    def _table(self, block: str) -> PartitionedTable:
        path = f"{self.folder}/features/{block}"
        return PartitionedTable(self.tables.spark, path, ["population", "cutoff"])


def open_features(spark: SparkSession, data_dir: str, out_dir: str | None) -> Features:
    """Open the store in ``out_dir``. If unset, skip persistence, as no later run could reuse it."""
    if out_dir:
        return FeatureStore.open(spark, data_dir, out_dir)
    return Features(ParquetTables(spark, data_dir))


def _partition_key(snapshot: Snapshot) -> tuple[str, str]:
    return snapshot.population, snapshot.cutoff.isoformat()
