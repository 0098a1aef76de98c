"""Check that results are unchanged when shuffle files are lost mid-job, as on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from lapsewatch.llm import jobs
from tests.support import sample_data_dir, settings

# Shorter than the runtime of nearly every Spark job.
SHUFFLE_LOSS_INTERVAL_SECONDS = 0.02

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle map outputs, at most once per Spark job."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()

    def inject_shuffle_loss() -> set[int]:
        affected_job_ids = set()
        while not stop_event.wait(SHUFFLE_LOSS_INTERVAL_SECONDS):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids |= active_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no job was running when the files were to be lost"


def but_for_rounding(row: tuple) -> tuple:
    """Wrap floats in pytest.approx, as summation order affects rounding. Other values must match exactly."""
    return tuple(
        pytest.approx(x, rel=1e-10) if isinstance(x, float) else x for x in row
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "job",
    [
        jobs.shard_assignments,
        jobs.repeated_passage_report,
        jobs.packing_layout,
        jobs.near_duplicate_classes,
        jobs.url_verdicts,
        jobs.toxicity_scores,
        jobs.language_model_scores,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, job):
    data_dir = sample_data_dir("sf0.01")
    with settings(spark, NO_COALESCE_SETTINGS):
        expected = sorted(job(spark, data_dir).collect())
        with losing_shuffle_files(spark):
            actual = sorted(job(spark, data_dir).collect())
    assert expected and list(map(tuple, actual)) == list(
        map(but_for_rounding, expected)
    )
