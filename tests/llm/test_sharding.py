from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_shards,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    rows_equal,
    with_colliding_columns,
    with_edge_case_rows,
)
from tests.support import plan_of

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *trees) -> list[tuple]:
    return (
        spark.range(NUM_KEYS)
        .select(*(shard_for_key(F.col("id"), tree) for tree in trees))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        *(
            Shard(10, "east", "a", 1),
            Shard(11, "east", "a", 3),
            Shard(12, "east", "b", 2),
        ),
        *(Shard(13, "west", "a", 4), Shard(14, "west", "a", 0)),
    ]
    fractions = {
        shard: count / NUM_KEYS
        for (shard,), count in Counter(collect_shard_assignments(spark, tree)).items()
    }
    assert fractions == pytest.approx({10: 0.1, 11: 0.3, 12: 0.2, 13: 0.4}, abs=0.015)


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    destinations = [
        new
        for old, new in collect_shard_assignments(
            spark, build_uniform_shards(8), build_uniform_shards(9)
        )
        if old != new
    ]
    assert set(destinations) == {8}
    assert len(destinations) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_increasing_weight_moves_rows_only_into_reweighted_subtrees(spark):
    reweighted = [
        shard._replace(weight=3) if shard.number == 5 else shard
        for shard in build_uniform_shards(12)
    ]
    moves = {
        (old, new)
        for old, new in collect_shard_assignments(
            spark, build_uniform_shards(12), reweighted
        )
        if old != new
    }
    assert moves
    for old, new in moves:
        # Size of the largest subtree the row moved out of: a region, a rack or a shard.
        subtree_size = next(size for size in (4, 2, 1) if old // size != new // size)
        assert new // subtree_size == 5 // subtree_size


def test_slots_are_contiguous_with_skewed_null_and_duplicate_keys(
    spark, as_if_large, folder
):
    rows = with_edge_case_rows(
        [(n, f"text {n}") for n in range(400)] + [(7, "hot")] * 200
    )
    sharded_df = assign_shards(
        with_colliding_columns(make_documents_df(spark, rows)), build_uniform_shards(8)
    )
    result = sharded_df.collect()
    slots_by_shard = defaultdict(list)
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in result}) == len(dict(rows))
    assert rows_equal([row[:2] for row in result], rows)
    assert_colliding_columns_preserved(result)
    assert "Python" not in plan_of(sharded_df)

    write_shards(sharded_df, f"{folder}/shards")
    written_df = spark.read.parquet(f"{folder}/shards").select(
        "doc_id", "text", "shard", "slot"
    )
    assert rows_equal(
        written_df.collect(), [(*row[:2], row.shard, row.slot) for row in result]
    )


def test_handles_empty_input_and_replaces_existing_slot_column(spark):
    sharded_df = assign_shards(
        make_documents_df(spark, []).withColumn("slot", F.lit("old")),
        build_uniform_shards(3),
    )
    assert (sharded_df.count(), sharded_df.dtypes[2:]) == (
        0,
        [("shard", "int"), ("slot", "bigint")],
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "r", "a", -1)], build_uniform_shards(1) * 2]
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)
