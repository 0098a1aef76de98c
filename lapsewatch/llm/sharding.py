"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child's score is an exponential variate derived from a hash of the row key and
the child's name, with the child's weight as the rate. The lowest score wins, so children are
selected in proportion to their weight. Scores are independent of siblings, so a topology change
only moves rows into or out of subtrees whose weight changed. Adding a shard in a new region moves
rows only to that shard; adding one to an existing region also moves some rows to the other shards
in that region.

Only built-in Spark expressions are used.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.rows import row_number_within_group

_LEVEL_TYPE = "array<array<struct<name: string, weight: double, number: int>>>"


class Shard(NamedTuple):
    """A leaf of the tree. Rack and region weights sum their shards'; weight 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_shards(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Keys are hashed as strings, and null is a valid key.

    Each row requires one hash per child of the three nodes on its path.
    """
    node = F.lit(0)
    for level in _build_tree_levels(shards):
        children = F.get(F.from_json(F.lit(json.dumps(level)), _LEVEL_TYPE), node)
        scores = F.transform(
            children,
            lambda child: F.struct(
                _rendezvous_score(key, child), child["number"].alias("number")
            ),
        )
        node = F.array_min(scores)["number"]
    return node


def assign_shards(
    df: DataFrame, shards: Sequence[Shard], key_col: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its 0-based, gapless position within the shard.

    Slots are ordered by a hash of the key, giving each shard a reproducible pseudorandom order.
    Rows with the same key, including null, share a shard and get consecutive slots. Other columns
    pass through without affecting the assignment; an existing ``shard`` or ``slot`` is replaced.
    Empty input produces empty output.
    """
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key_col), shards))
    return row_number_within_group(
        sharded_df, "shard", [F.xxhash64(key_col), F.col(key_col)], "slot"
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder as Parquet, partitioned by shard.

    Each file under ``shard=N`` holds a sorted range of slots.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _rendezvous_score(key: Column, child: Column) -> Column:
    hash_bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), child["name"]), 11)
    return -F.ln((hash_bits + 1) / 2.0**53) / child["weight"]


def _build_tree_levels(shards: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return, for each tree level, the lists of child nodes indexed by parent node number."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("shard numbers must not repeat")
    if not all(0 <= shard.weight < math.inf for shard in shards):
        raise ValueError("weights must be finite and not negative")
    active_shards = sorted(shard for shard in shards if shard.weight)
    if not active_shards:
        raise ValueError("at least one shard must have weight")

    levels, parent_ids = [], {(): 0}
    for depth in (1, 2, 3):
        weights = defaultdict(float)
        for shard in active_shards:
            weights[(shard.region, shard.rack, shard.number)[:depth]] += shard.weight
        node_ids = {
            path: path[2] if depth == 3 else index for index, path in enumerate(weights)
        }
        level = [[] for _ in parent_ids]
        for path, weight in weights.items():
            child = {
                "name": json.dumps(path),
                "weight": weight,
                "number": node_ids[path],
            }
            level[parent_ids[path[:-1]]].append(child)
        levels.append(level)
        parent_ids = node_ids
    return levels
