"""Run Spark actions concurrently so that small ones do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

MAX_CONCURRENT_ACTIONS = 16

Result = TypeVar("Result")


class PendingTables(Mapping[str, Result]):
    """A mapping of tables being written concurrently. A lookup blocks until its table is ready.

    An action may depend on any table submitted before it. Exiting the ``with`` block waits for
    all actions and raises the first failure.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
        self._futures: dict[str, Future] = {}

    def start(self, names: Iterable[str], action: Callable[[str], Result]) -> None:
        """Submit ``action`` for each name, inheriting the caller's job group and scratch scope."""
        for name in names:
            target = inheritable_thread_target(self._spark)(action)
            self._futures[name] = self._pool.submit(copy_context().run, target, name)

    def wait_for(self, name: str) -> Result:
        return self._futures[name].result()

    def __getitem__(self, name: str) -> Result:
        return self.wait_for(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._futures)

    def __len__(self) -> int:
        return len(self._futures)

    def __enter__(self) -> PendingTables:
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._pool.shutdown()
        if exc_type is None:
            for future in self._futures.values():
                future.result()


def run_in_parallel(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run independent actions concurrently and return their results by name."""
    with PendingTables(spark) as results:
        results.start(names, action)
    return dict(results)
