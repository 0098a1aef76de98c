"""Reproducible random splits and samples of the training population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.draws import DEFAULT_SEED
from lapsewatch.operators.sampling import (
    HOLDOUT_FRACTION,
    ClassCounts,
    sample_bags,
    is_holdout,
    with_random_row_number,
)
from lapsewatch.snapshots import DEFAULT_CYCLE, Cycle
from lapsewatch.sources.tables import ParquetTables


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    share: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each labelled subscriber to validation with probability ``share``, else to training."""
    subset = F.when(is_holdout(seed, share), "valid").otherwise("fit")
    return (
        ParquetTables(spark, data_dir)
        .population(cycle.train)
        .withColumn("subset", subset)
    )


def shuffled_population(
    spark: SparkSession,
    data_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign 1-based row numbers to the labelled subscribers in random order."""
    labelled = ParquetTables(spark, data_dir).population(cycle.train)
    return with_random_row_number(labelled, [], seed).select(
        "row_no", "msno", "is_churn"
    )


def rebalanced_bags(
    spark: SparkSession,
    data_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    bags: int = 10,
    stayers_per_churner: int = 2,
    stayers_per_bag: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split non-churners into shuffled bags and sample churners into each up to the target ratio.

    Non-churners are split evenly, unless ``stayers_per_bag`` sets a lower limit.
    """
    labelled = ParquetTables(spark, data_dir).population(cycle.train)
    bag_size = ClassCounts.of(labelled).per_bag(
        bags, stayers_per_churner, stayers_per_bag
    )
    return _sample_shuffled_bags(labelled, bags, bag_size, seed)


def stratified_bags(
    spark: SparkSession,
    data_dir: str,
    cycle: Cycle = DEFAULT_CYCLE,
    bags: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample shuffled bags that preserve the population's class ratio."""
    labelled = ParquetTables(spark, data_dir).population(cycle.train)
    return _sample_shuffled_bags(
        labelled, bags, ClassCounts.of(labelled).per_bag(bags), seed
    )


def _sample_shuffled_bags(
    labelled: DataFrame, bags: int, size: ClassCounts, seed: int
) -> DataFrame:
    sampled = sample_bags(labelled, bags, size, seed)
    return with_random_row_number(sampled, ["bag"], seed).select(
        "bag", "row_no", "msno", "is_churn"
    )
