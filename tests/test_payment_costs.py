"""Size of the aggregation state that the payment features update for each payment."""

import re

from lapsewatch.features.blocks import Features
from lapsewatch.features.payments import PLAN_ATTRIBUTES
from lapsewatch.snapshots import DEFAULT_CYCLE
from lapsewatch.sources.tables import ParquetTables
from tests.support import plan_of


def test_only_latest_plan_attributes_use_min_by_or_max_by(spark, awkward_data):
    features_df = Features(ParquetTables(spark, awkward_data)).compute(
        ["transaction_profile"], DEFAULT_CYCLE.current
    )
    assert re.findall(r"partial_m.._by\((\w+)", plan_of(features_df)) == list(
        PLAN_ATTRIBUTES
    )
