"""Spark settings applied when computing features in a caller-provided session."""

import pytest
from pyspark.sql import DataFrameWriter

from lapsewatch.features.blocks import Features
from lapsewatch.features.store import FeatureStore
from lapsewatch.models.cohort_models import modelling_table
from lapsewatch.session import FEATURE_SETTINGS, computing_features
from lapsewatch.snapshots import DEFAULT_CYCLE
from lapsewatch.sources.tables import ParquetTables
from tests.support import Stopped, plan_of

WRITERS = {
    "block": lambda tables: FeatureStore(tables, None).build(
        ["activity_monthly"], DEFAULT_CYCLE.current
    ),
    "matrix": lambda tables: modelling_table(
        Features(tables).matrix(DEFAULT_CYCLE.current)
    ),
}


@pytest.mark.parametrize("writer", WRITERS)
def test_writers_use_sort_aggregate_and_restore_session_config(
    spark, awkward_data, monkeypatch, writer
):
    session, plans = spark.newSession(), []

    def capture_plan(df_writer, _):
        plans.append(plan_of(df_writer._df))
        raise Stopped

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with pytest.raises(Stopped):
        WRITERS[writer](ParquetTables(session, awkward_data))
    assert "SortAggregate" in plans[0] and "ObjectHashAggregate" not in plans[0]
    assert {session.conf.get(config_key, None) for config_key in FEATURE_SETTINGS} == {
        None
    }


def test_caller_config_is_not_overridden(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.useObjectHashAggregateExec"
    session.conf.set(config_key, "true")
    with computing_features(session):
        assert session.conf.get(config_key, None) == "true"
    assert session.conf.get(config_key, None) == "true"


def test_codegen_methods_are_capped_at_8000_byte_jit_limit(spark):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    with computing_features(session):
        assert int(session.conf.get(config_key)) <= 8000
    assert int(session.conf.get(config_key)) > 8000
