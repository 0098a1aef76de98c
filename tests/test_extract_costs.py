"""Shuffle cost of a micro-batch in the streaming extract."""

import re

from lapsewatch.streaming import activity
from tests.made_up import table
from tests.support import plan_of, settings


def test_batch_is_shuffled_once_into_bounded_partitions(spark, folder, monkeypatch):
    subscribers = spark.range(90).selectExpr("string(id) AS msno")
    extract = activity.PopulationExtract(spark, folder, subscribers)
    appended = []
    rows = [(str(key), 20170101, 1, 2, 3, 4, 5.0) for key in range(100)]
    extract.take_in(extract.changes(table(spark, "activity_logs", rows[:40])))

    monkeypatch.setattr(activity, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(
        extract.table, "append", lambda df: appended.append((plan_of(df), df.collect()))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        extract.take_in(extract.changes(table(spark, "activity_logs", rows * 2)))
    ((plan, new_rows),) = appended
    assert sorted(int(row.msno) for row in new_rows) == list(range(40, 90))
    # The 200 incoming rows and the 40 stored rows are each joined to the subscriber list;
    # no exchange follows the joins.
    assert re.findall(r"Arguments: hashpartitioning\(.*, (\d+)\)", plan) == ["12"] * 4
