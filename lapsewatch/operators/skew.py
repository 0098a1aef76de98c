"""Hot key detection, and joins and writes that tolerate data skew."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StructType

from lapsewatch.scratch import checkpoint

HOT_KEY_ROWS_SETTING = "spark.lapsewatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Materialised tables up to this size are broadcast even if automatic broadcast joins are disabled.
SMALL_TABLE_BYTES = 64 * 1024

# Expected number of sampled rows for a key at the hot key threshold. A key three times that size
# is then missed with a probability below 10^-20.
_HOT_KEY_SAMPLE_HITS = 50

_BROADCAST_KEY_BYTES = 32

# Bloom filter size in 64-bit words. The false positive rate is about 10% at three million keys.
_BLOOM_FILTER_WORDS = 2**18


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, each with its 64-bit ``_hash`` and target number of ``_tasks``.

    The list only determines the execution path for each row. All paths give the same result, except
    for floating-point rounding differences in means of non-integer values.
    ``ordinary_rows`` is the estimated total row count of the non-hot keys.
    """

    columns: tuple[str, ...]
    listed: DataFrame
    count: int
    task_count: int
    ordinary_rows: int

    @classmethod
    def find(cls, rows: DataFrame, columns: Sequence[str]) -> "HotKeys":
        threshold = hot_key_rows(rows.sparkSession)
        sample_hits = min(_HOT_KEY_SAMPLE_HITS, threshold)
        task_counts_df = checkpoint(
            rows.select(*columns)
            .sample(fraction=sample_hits / threshold, seed=0)
            .groupBy(F.xxhash64(*columns).alias("_hash"))
            .count()
            # Aggregate all non-hot keys into a single row with a null hash.
            .groupBy(F.expr(f"if(count > {sample_hits}, _hash, NULL) AS _hash"))
            .agg(F.expr(f"ceil(sum(count) / {sample_hits}) AS _tasks"))
        )
        (totals,) = task_counts_df.selectExpr(
            "count(_hash)",
            "coalesce(sum(_tasks) FILTER (WHERE _hash IS NOT NULL), 0)",
            f"coalesce(sum(_tasks) FILTER (WHERE _hash IS NULL), 0) * {threshold}",
        ).collect()
        return cls(tuple(columns), task_counts_df.filter("_hash IS NOT NULL"), *totals)

    def __bool__(self) -> bool:
        return self.count > 0

    @property
    def total_tasks(self) -> int:
        return min(self.task_count, self._partitions)

    def hot(self, rows: DataFrame) -> DataFrame:
        return self._matched(rows, "left_semi")

    def ordinary(self, rows: DataFrame) -> DataFrame:
        return self._matched(rows, "left_anti") if self else rows

    def join(self, rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join by salting hot keys in ``rows`` and replicating their lookup rows for each salt."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted {how} join would repeat unmatched lookup rows")
        if not self:
            return rows.join(lookup_df, list(self.columns), how)
        join_sides = self._matched(rows, "left"), self._matched(lookup_df, "left")
        return self._salted_join(*join_sides, "_tasks", self.columns, how)

    def join_hot(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows containing only hot keys to a lookup table with a few narrow rows per key."""
        if self.count > self._most_broadcast:
            return self.join(rows, lookup_df, how)
        return rows.join(F.broadcast(self.hot(lookup_df)), list(self.columns), how)

    @property
    def _partitions(self) -> int:
        return int(self.listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @property
    def _most_broadcast(self) -> int:
        return (
            max(_get_broadcast_threshold(self.listed.sparkSession), SMALL_TABLE_BYTES)
            // _BROADCAST_KEY_BYTES
        )

    def _matched(self, rows: DataFrame, how: str) -> DataFrame:
        """Join ``rows`` to the hot key list, broadcasting only the hottest keys if it is too large.

        That subset is used to salt the join to the full list. Fewer than n keys can each have more
        than 1/n of the hot rows, so its size is bounded, and no other key can cause a straggler task.
        """
        hashed_df = rows.withColumn("_hash", F.xxhash64(*self.columns))
        if self.count <= self._most_broadcast:
            return hashed_df.join(F.broadcast(self.listed), "_hash", how).drop("_hash")
        num_salts = F.expr(
            f"if(_tasks > {self.task_count / self._most_broadcast}, _tasks, NULL)"
        )
        hot_keys_df = self.listed.withColumn("_salts", num_salts)
        hottest_keys_df = F.broadcast(
            hot_keys_df.filter("_salts IS NOT NULL").drop("_tasks")
        )
        tagged_df = hashed_df.join(hottest_keys_df, "_hash", "left")
        return self._salted_join(tagged_df, hot_keys_df, "_salts", ["_hash"], how).drop(
            "_hash"
        )

    def _salted_join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        wanted: str,
        on: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Run a salted join. Column ``wanted`` holds each key's salt count on both sides (null is 1)."""
        # Salts are hash-partitioned, so an even distribution needs several salts per partition.
        num_salts = F.expr(f"int(least(coalesce({wanted}, 1), {4 * self._partitions}))")
        # Including the partition ID also distributes exact duplicate rows. Spark cannot hash maps.
        hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
        salted_df = rows.withColumn(
            "_salt", F.when(num_salts > 1, salt).otherwise(0)
        ).drop(wanted)
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop(wanted)
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with a few rows per join key.

    Broadcasts the lookup table if it is small, otherwise salts hot keys. Scans ``lookup_df`` twice.
    """
    if _is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return HotKeys.find(rows, on).join(rows, lookup_df, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if the measured size is small enough.

    Spark would make the same choice at runtime, but only after shuffling the other side of the join.
    """
    rows = checkpoint(rows)
    return (
        F.broadcast(rows)
        if _is_broadcastable(rows, at_least=SMALL_TABLE_BYTES)
        else rows
    )


def semi_join_if_broadcastable(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop rows with no match in ``wanted``, but only if a broadcast semi join can avoid a shuffle.

    Use as a pre-filter for a join that would drop those rows anyway. Scans ``wanted`` twice.
    """
    if not _is_broadcastable(wanted):
        return rows
    return rows.join(F.broadcast(wanted), wanted.columns, "left_semi")


def apply_bloom_filter(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop most rows with no match in ``wanted``, regardless of its size, without shuffling ``rows``.

    Use as a pre-filter for a join that removes the false positives. Each key in ``wanted`` sets
    three bits in a Bloom filter of bounded size, so there are no false negatives. The key columns
    must have the same types on both sides.
    """
    key_hash = F.xxhash64(*wanted.columns)
    word_index = F.expr(f"pmod(_hash >> 18, {_BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    grouped_hashes = wanted.select(key_hash.alias("_hash")).groupBy(
        word_index.alias("_word")
    )
    bloom_filter_df = F.broadcast(grouped_hashes.agg(F.bit_or(bitmask).alias("_bits")))
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return (
        rows.withColumn("_hash", key_hash)
        .join(bloom_filter_df, might_contain, "left_semi")
        .drop("_hash")
    )


def rebalance_for_write(
    rows: DataFrame, partition_cols: Sequence[str], writers: int = 8
) -> DataFrame:
    """Rebalance rows by output partition so that not every task writes a file to every partition.

    Each partition starts with up to ``writers`` tasks, and Spark splits any that are still too large.
    """
    salted_df = rows.withColumn("_writer", F.spark_partition_id() % writers)
    return salted_df.hint("rebalance", *partition_cols, "_writer").drop("_writer")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _is_broadcastable(rows: DataFrame, at_least: int = -1) -> bool:
    """Check the measured size against the session's broadcast threshold, or ``at_least`` if larger."""
    threshold = max(_get_broadcast_threshold(rows.sparkSession), at_least)
    if threshold < 0:
        return False
    row_bytes_sql = " + ".join(
        _estimated_bytes_sql(field.name, field.dataType) for field in rows.schema
    )
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").collect()[0][0]
        <= threshold
    )


def _estimated_bytes_sql(column: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in a broadcast table."""
    if isinstance(kind, StructType):
        return " + ".join(
            _estimated_bytes_sql(f"{column}.{field.name}", field.dataType)
            for field in kind
        )
    if isinstance(kind, (NumericType, DateType, BooleanType)):
        return "16"
    return f"16 + coalesce(octet_length(string({column})), 0)"
