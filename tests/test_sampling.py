import math
from collections import Counter

import pytest

from lapsewatch.operators.sampling import (
    ClassCounts,
    sample_bags,
    assign_fold,
    is_holdout,
    with_random_row_number,
)
from lapsewatch.plans.modelling import samples
from tests.made_up import read_tables, table, write_tables
from tests.support import assert_same_rows, sample_data_dir


def labelled(non_churners: int, churners: int) -> list[tuple]:
    return [(f"user{i}", int(i < churners)) for i in range(non_churners + churners)]


def assert_about_one_fifth(count: int, total: int) -> None:
    assert abs(count - total / 5) <= 2 * math.sqrt(total) + 1


def test_holdout_contains_one_fifth_of_each_class(spark):
    rows = samples.holdout_split(spark, sample_data_dir("sf0.1")).collect()
    for label in (0, 1):
        subset_counts = Counter(row.subset for row in rows if row.is_churn == label)
        assert_about_one_fifth(subset_counts["valid"], subset_counts.total())


def test_folds_and_other_seeds_are_independent_of_holdout(spark):
    holdout_df = table(spark, "train_population", labelled(20_000, 0)).filter(
        is_holdout()
    )
    for _, fold_size in holdout_df.groupBy(assign_fold(5)).count().collect():
        assert_about_one_fifth(fold_size, holdout_df.count())
    assert_about_one_fifth(
        holdout_df.filter(is_holdout(seed=1)).count(), holdout_df.count()
    )


@pytest.mark.parametrize(
    ("counts", "plan", "size"),
    [
        ((100, 10), (5, 4), (20, 5)),
        ((100, 10), (2,), (50, 5)),
        ((100, 10), (5, 2, 10), (10, 5)),
        ((109, 3), (10, 2), (10, 3)),
        ((10, 50), (2,), (5, 5)),
        ((10, 0), (2,), (5, 0)),
        ((9, 4), (10, 2), (0, 0)),
    ],
)
def test_bag_sizes(counts, plan, size):
    assert ClassCounts(*counts).per_bag(*plan) == size


@pytest.mark.parametrize(
    ("job", "population", "bags", "stayers", "churners"),
    [
        (samples.rebalanced_bags, (1005, 80), 10, 100, 50),
        (samples.rebalanced_bags, (100, 3), 10, 10, 3),
        (samples.rebalanced_bags, (9, 3), 0, 0, 0),
        (samples.stratified_bags, (1005, 80), 2, 502, 41),
        (samples.stratified_bags, (7, 0), 2, 3, 0),
    ],
)
def test_bag_composition(
    spark, as_if_large, tmp_path, job, population, bags, stayers, churners
):
    subscribers = labelled(*population)
    rows = job(spark, write_tables(tmp_path, train_population=subscribers)).collect()
    assert (
        len(rows)
        == len({(row.bag, row.msno) for row in rows})
        == bags * (stayers + churners)
    )
    assert {(row.msno, row.is_churn) for row in rows} <= set(subscribers)
    assert len({row.msno for row in rows if not row.is_churn}) == bags * stayers
    for bag in range(bags):
        bag_rows = [row for row in rows if row.bag == bag]
        assert sorted(row.row_no for row in bag_rows) == list(
            range(1, stayers + churners + 1)
        )
        assert sum(row.is_churn for row in bag_rows) == churners


def test_churners_are_resampled_and_shuffled_in_each_bag(spark):
    rows = samples.rebalanced_bags(spark, sample_data_dir("sf0.1")).collect()
    churners = [row for row in rows if row.is_churn]
    assert (
        len(
            {
                frozenset(row.msno for row in churners if row.bag == bag)
                for bag in range(10)
            }
        )
        == 10
    )
    mean_row_no = sum(row.row_no for row in churners) / len(churners)
    assert mean_row_no == pytest.approx(len(rows) / 10 / 2, rel=0.05)


def test_bags_depend_on_seed_but_not_partitioning(spark):
    def collect_bags(df, seed):
        return sorted(
            with_random_row_number(
                sample_bags(df, 3, ClassCounts(20, 5), seed), ["bag"], seed
            ).collect()
        )

    df = table(spark, "train_population", labelled(100, 20))
    assert (
        collect_bags(df, 1) == collect_bags(df.repartition(7), 1) != collect_bags(df, 2)
    )


def test_shuffled_population_is_permutation_of_input(spark, awkward_data, as_if_large):
    rows = samples.shuffled_population(spark, awkward_data).sort("row_no").collect()
    assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
    assert_same_rows(
        [row[1:] for row in rows], read_tables(awkward_data)["train_population"]
    )
    assert [row.msno for row in rows] != sorted(row.msno for row in rows)
