"""Spark session configuration and concurrent execution of independent Spark actions."""

import contextlib
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# Track the number of active overrides and the original value for each (session, setting) pair.
_OPEN_BLOCKS = Counter()
_ORIGINALS = {}
_OVERRIDE_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillstone").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextlib.contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily override session settings. If overrides overlap, a setting is restored when the last one exits."""
    override_keys = [(spark, name) for name in settings]
    with _OVERRIDE_LOCK:
        for name in settings:
            _ORIGINALS.setdefault((spark, name), spark.conf.get(name, None))
        _OPEN_BLOCKS.update(override_keys)
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        with _OVERRIDE_LOCK:
            _OPEN_BLOCKS.subtract(override_keys)
            for name in [name for name in settings if not _OPEN_BLOCKS[spark, name]]:
                del _OPEN_BLOCKS[spark, name]
                if (original := _ORIGINALS.pop((spark, name))) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that small tables are not blocked by large ones.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
