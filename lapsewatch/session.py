"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

# Defaults, applied only if not already set. They do not affect results.
RECOMMENDED_SETTINGS = {
    # Whole-stage codegen over wider rows generates methods too large for the JVM to compile.
    "spark.sql.codegen.maxFields": "30",
    # Streams keep one state row per subscriber, which the default state store holds on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Also defaults that do not affect results, but applied to any session, and only while features
# are being computed.
FEATURE_SETTINGS = {
    # ObjectHashAggregate falls back to sorting after 128 groups. It then sorts before both the
    # partial and final aggregation and allocates a buffer per group. SortAggregate needs only one
    # sort and one buffer.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # The JVM does not JIT-compile longer methods, so skip whole-stage codegen for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Parquet looks up every value in its column's dictionary. A wide table's dictionaries fit in
    # the CPU cache only if high-cardinality columns fall back to plain encoding early.
    "parquet.dictionary.page.size": "32768",
}

T = TypeVar("T")


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("lapsewatch").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def computing_features(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``FEATURE_SETTINGS`` that are not already set on the session."""
    unset_keys = [key for key in FEATURE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, FEATURE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Fitting a boosted model runs many short stages that leave most cores idle between them, so
    running several fits concurrently takes little longer than the slowest one. Every task
    inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
