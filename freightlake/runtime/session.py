"""Helpers for working with the caller's Spark session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    # The time zone affects only how timestamps are displayed, not any result.
    "spark.sql.session.timeZone": "UTC",
    # Spark's default (INT96) has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle so that a hot key does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the project defaults for settings that the session has not set."""
    unset = {
        name: value
        for name, value in _DEFAULT_SETTINGS.items()
        if not spark.conf.get(name, None)
    }
    return settings(spark, unset)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run one Spark action per item concurrently, so that small jobs share the cluster.

    Waits for all of them, then returns their results or raises the first failure. The jobs inherit
    the caller's job group.
    """

    def run_in_session(item: object) -> object:
        # A new thread has no active session, which Spark needs to look up registered data sources.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action(item)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), item)
            for item in items
        ]
    return [future.result() for future in futures]
