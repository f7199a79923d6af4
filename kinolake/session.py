"""Spark session configuration and helpers. Jobs can also run on a caller-provided session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A table or region has about 130 year partitions, too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_INPUT_BYTES_PER_PARTITION = 64 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple] = Counter()
_original_settings: dict[tuple, str | None] = {}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("kinolake").config(map=merged).getOrCreate()


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    The estimate errs on the high side, since adaptive query execution coalesces small partitions.
    """
    key = "spark.sql.shuffle.partitions"
    if spark.conf.get(key, None) is None:
        num_partitions = min(
            input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            key, max(num_partitions, 2 * spark.sparkContext.defaultParallelism)
        )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the original values on exit.

    Settings are reference-counted so threads can share them; the last to exit restores the value.
    """
    with _settings_lock:
        for key, value in settings.items():
            if not _setting_ref_counts[spark, key]:
                _original_settings[spark, key] = spark.conf.get(key, None)
                spark.conf.set(key, value)
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    _restore_setting(spark, key)


def _restore_setting(spark: SparkSession, key: str) -> None:
    del _setting_ref_counts[spark, key]
    if (value := _original_settings.pop((spark, key))) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    after: Mapping[Item, Iterable[Item]] | None = None,
) -> list[Result]:
    """Run one Spark job per item concurrently, so straggler tasks do not leave cores idle.

    ``after`` maps an item to its dependencies, which must precede it in ``items``. An item waits
    for its dependencies and fails if any of them fails. All other jobs run to completion before
    the first failure is raised.
    """
    futures: dict[Item, Future] = {}

    def run_job(item: Item) -> Result:
        for dependency in (after or {}).get(item, ()):
            if dependency in futures:
                futures[dependency].result()
        return job(item)

    with ThreadPoolExecutor() as pool:
        for item in items:
            futures[item] = pool.submit(inheritable_thread_target(spark)(run_job), item)
    return [future.result() for future in futures.values()]
