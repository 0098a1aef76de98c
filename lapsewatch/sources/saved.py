"""Crash-safe versioned storage with atomic commits.

Nothing is overwritten or deleted. Every write goes to a new ``version=N`` directory and is
committed by a marker file created after the data. Readers skip directories without a marker, so an
incomplete write leaves them with the previously committed state.
"""

import logging
import math
import re
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.operators.skew import semi_join_if_broadcastable
from lapsewatch.sources.folders import exists, list_dir, read_json, write_note
from lapsewatch.sources.schemas import to_ddl

log = logging.getLogger(__name__)

COMMIT_MARKER = "_finished.json"


class Version(NamedTuple):
    """A committed write and its metadata (``note``)."""

    number: int
    path: str
    note: dict[str, Any]


class VersionedFolder:
    """A directory of immutable versions in any format. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known: dict[int, Version] = {}

    def publish(self, write_fn: Callable[[str], Any], **note: Any) -> Version:
        """Call ``write_fn`` with the path of a new version, then commit that version."""
        number = max(self._numbers(), default=0) + 1
        path = self._path(number)
        write_fn(path)
        write_note(self.spark, f"{path}/{COMMIT_MARKER}", note)
        log.info("saved %s", path)
        return Version(number, path, note)

    def newest_first(self) -> Iterator[Version]:
        for number in sorted(self._numbers(), reverse=True):
            path = self._path(number)
            if number not in self._known and exists(
                self.spark, f"{path}/{COMMIT_MARKER}"
            ):
                note = read_json(self.spark, f"{path}/{COMMIT_MARKER}")
                self._known[number] = Version(number, path, note)
            if number in self._known:
                yield self._known[number]

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing finished is saved in {self.folder}")
        return version

    def _path(self, number: int) -> str:
        return f"{self.folder}/version={number}"

    def _numbers(self) -> list[int]:
        names = list_dir(self.spark, self.folder)
        return [
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"version=(\d+)", name))
        ]


class _ParquetVersions(VersionedFolder):
    def _write(
        self, rows: DataFrame, partition_by: Sequence[str], **note: Any
    ) -> Version:
        writer = rows.write.partitionBy(*partition_by)
        return self.publish(writer.parquet, columns=dict(rows.dtypes), **note)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read the given versions, with the ``version`` number as the last column."""
        if not versions:
            raise FileNotFoundError(f"nothing finished is saved in {self.folder}")
        columns = versions[0].note["columns"] | {"version": "int"}
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.folder)
        rows = reader.parquet(*sorted({version.path for version in versions}))
        return rows.selectExpr(*(f"`{name}`" for name in columns))


class SavedTable(_ParquetVersions):
    """A Parquet table with atomic replace and append operations."""

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, folder)
        self.partition_by = partition_by

    def replace(self, rows: DataFrame, **note: Any) -> None:
        self._write(rows, self.partition_by, replaces=True, **note)

    def append(self, rows: DataFrame, **note: Any) -> None:
        self._write(rows, self.partition_by, replaces=False, **note)

    def read(self) -> DataFrame:
        return self.read_versions(self.live_versions())

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan(versions).drop("version")

    def live_versions(self) -> list[Version]:
        """Return the versions not superseded by a replace or a compaction, newest first."""
        live, merged_from = [], math.inf
        for version in self.newest_first():
            if version.number < merged_from:
                live.append(version)
                merged_from = version.note.get("merged_from", merged_from)
            if version.note["replaces"]:
                break
        return live

    def compact(
        self, layout_fn: Callable[[DataFrame], DataFrame], fan_in: int = 8
    ) -> None:
        """Run tiered compaction: merge the newest ``fan_in`` versions while they share a level.

        Both the number of live versions and the write amplification grow logarithmically with the
        number of appends. ``layout_fn`` partitions and sorts the rows before they are written.
        """
        while len(candidates := self.live_versions()[:fan_in]) == fan_in:
            oldest = candidates[-1]
            level = candidates[0].note.get("level", 0)
            if oldest.note.get("level", 0) > level:
                break
            first_version = oldest.note.get("merged_from", oldest.number)
            self.append(
                layout_fn(self.read_versions(candidates)),
                level=level + 1,
                merged_from=first_version,
            )


class UpsertTable(SavedTable):
    """A merge-on-read table with one current row per key. Upserts append only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        max_updates: int = 16,
    ):
        super().__init__(spark, folder)
        self.keys = keys
        self.max_updates = max_updates

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows by key, compacting beyond ``max_updates`` versions to keep reads fast."""
        self.append(updates_df)
        if len(self.live_versions()) > self.max_updates:
            self.replace(self.read())

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, pre-filtering by ``wanted`` if it can be broadcast."""
        stored_df = self._scan(self.live_versions())
        if wanted is not None:
            stored_df = semi_join_if_broadcastable(stored_df, wanted)
        latest_window = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        ranked_df = stored_df.withColumn("version", F.row_number().over(latest_window))
        return ranked_df.filter("version = 1").drop("version")


class PartitionedTable(_ParquetVersions):
    """A table whose partitions, such as one per cutoff, are written and rebuilt independently.

    A partition is identified by its ``part_columns`` values as strings. The commit marker lists the
    partitions that a write covered, so empty partitions also count as committed.
    """

    def __init__(self, spark: SparkSession, folder: str, part_columns: Sequence[str]):
        super().__init__(spark, folder)
        self.part_columns = part_columns

    def save(
        self,
        rows: DataFrame,
        parts: Sequence[tuple[str, ...]],
        split_by: Sequence[str] = (),
        **note: Any,
    ) -> None:
        """Replace the partitions in ``parts`` with ``rows``, leaving all others untouched."""
        self._write(rows, [*self.part_columns, *split_by], parts=parts, **note)

    def finished(self) -> dict[tuple[str, ...], Version]:
        """Map each committed partition to the latest version that contains it."""
        oldest_first = reversed(list(self.newest_first()))
        return {
            tuple(part): version
            for version in oldest_first
            for part in version.note["parts"]
        }

    def read(self, parts: Sequence[tuple[str, ...]]) -> DataFrame:
        committed = self.finished()
        if missing := [part for part in parts if part not in committed]:
            raise FileNotFoundError(f"{self.folder} lacks {missing}")
        partition_key = F.concat_ws("/", "version", *self.part_columns)
        requested_keys = [
            "/".join([str(committed[part].number), *part]) for part in parts
        ]
        return (
            self._scan([committed[part] for part in parts])
            .filter(partition_key.isin(requested_keys))
            .drop("version")
        )
