"""Spark session setup, configuration accessors and helpers for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SLICE_ROWS_CONF = "spark.parcelflow.sliceRows"
MATCH_ROWS_CONF = "spark.parcelflow.matchRows"
DATABASE_URL_CONF = "spark.parcelflow.databaseUrl"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each micro-batch runs dozens of small plans. Cache their generated code for the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "parcelflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``.

    ``settings`` override ``_SESSION_DEFAULTS``, which in turn override ``spark-submit --conf``. Jobs also run on
    sessions created without this helper.
    """
    builder = SparkSession.builder.appName(name).config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_slice_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows a key can have before its ordered scan is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_CONF, "100000"))


def get_match_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of pickups, and of couriers, that one task matches at a time within a zone."""
    return max(2, int(spark.conf.get(MATCH_ROWS_CONF, "200000")))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's disk and memory."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


@contextmanager
def in_background(
    spark: SparkSession, *calls: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run each callable in its own thread during the ``with`` block, and wait for all of them on exit."""
    with ThreadPoolExecutor(len(calls)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *calls: Callable[[], object]) -> list:
    """Run callables concurrently, so that small jobs do not leave the cluster idle, and return their results."""
    with in_background(spark, *calls) as futures:
        return [future.result() for future in futures]
