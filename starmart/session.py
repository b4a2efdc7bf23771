"""Helpers for creating and configuring a Spark session and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Above 2,000 shuffle partitions Spark otherwise reports average block sizes, which hides skewed partitions from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A refresh generates far more classes than the default codegen cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # JDBC converts timezone-naive timestamps using the JVM's default time zone.
    "spark.driver.defaultJavaOptions": "-Duser.timezone=UTC",
    "spark.executor.defaultJavaOptions": "-Duser.timezone=UTC",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs can use the task slots that large ones leave idle.

    All tasks finish before the first failure is raised, so no write is left running in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Run ``action`` for each name using ``run_concurrently``, and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, [partial(action, name) for name in names]))
    )
