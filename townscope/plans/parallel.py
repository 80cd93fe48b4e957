"""Run independent Spark actions concurrently so that small writes do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def background_executor(
    spark: SparkSession, at_once: int = 1
) -> Iterator[Callable[[Callable], Future]]:
    """Yield a function that submits actions to a thread pool of `at_once` workers.

    Actions start in submission order and inherit the caller's job group. On exit, the context
    manager waits for all of them and raises the first error, if any.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(at_once) as pool:

        def submit(action: Callable) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run actions concurrently and return their results in input order."""
    with background_executor(spark, _MAX_CONCURRENT_ACTIONS) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
