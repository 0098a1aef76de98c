"""Width of the rows copied by the feature matrix joins."""

import re

from lapsewatch.features.store import FeatureStore
from lapsewatch.snapshots import DEFAULT_CYCLE
from tests.support import plan_of, settings


def test_feature_blocks_stay_packed_through_joins_and_are_flattened_once(
    spark, awkward_data
):
    store = FeatureStore.open(spark, awkward_data, None)
    matrix_df = store.matrix(DEFAULT_CYCLE.current)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        widths = re.findall(
            r"^\(\d+\) Project.*\nOutput \[(\d+)\]", plan_of(matrix_df), re.MULTILINE
        )
    assert [width for width in map(int, widths) if width > 30] == [
        len(matrix_df.columns)
    ]
    assert matrix_df.columns == [
        "population",
        "msno",
        "is_churn",
        "cohort",
        *store.names(),
    ]
