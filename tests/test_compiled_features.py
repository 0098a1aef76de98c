"""Per-row expressions avoid higher-order functions, which Spark evaluates without codegen."""

from lapsewatch.operators.groups import Groups, Statistic
from lapsewatch.plans.features.blocks import resume_feature_snapshots
from tests.support import plan_of


def test_integer_mean_is_exact_without_higher_order_functions(spark):
    df = spark.sql(
        "VALUES ('a', 2147483647), ('a', 2147483646), ('a', NULL), ('b', NULL) AS logs(msno, plays)"
    )
    means_df = (
        Groups.by_key(df, "msno").aggregate({"mean": Statistic("mean", "plays")}).rows()
    )
    assert "lambdafunction" not in plan_of(means_df)
    assert dict(means_df.collect()) == {"a": 2147483646.5, "b": None}


def test_non_null_count_avoids_higher_order_functions(spark, awkward_data, folder):
    assert "lambdafunction" not in plan_of(
        resume_feature_snapshots(spark, awkward_data, folder)
    )
