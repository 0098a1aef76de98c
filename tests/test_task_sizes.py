"""Tests for the number of rows each task sorts when keys are not skewed."""

import re

from pyspark.sql import functions as F

from lapsewatch.operators.groups import Groups
from tests.support import plan_of, settings


def test_large_table_is_split_into_small_partitions_with_one_shuffle(spark):
    df = spark.range(1_200_000).selectExpr("id % 5000 AS key", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        lagged_df = (
            Groups.by_key(df, "key").with_previous(["id"], ["id"], depth=1).rows()
        )
        assert (
            len(re.findall(r"^\(\d+\) Exchange", plan_of(lagged_df), re.MULTILINE)) == 1
        )
        by_partition = lagged_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task"
        )
        partition_sizes = dict(
            by_partition.agg(F.expr("count_if(step > 0)")).collect()
        ).values()
    assert sum(partition_sizes) == 1_200_000 and max(partition_sizes) < 300_000
