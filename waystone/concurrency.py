"""Submit independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps concurrently and return their results in order.

    A failing step does not interrupt the others. Once all have finished, the first exception in step order is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        # Wrap each step separately so it gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, items: Iterable[Item], *steps: Callable[[Item], object]
) -> None:
    """Apply the steps to each item as a pipeline, overlapping the processing of consecutive items.

    Each step processes the items one at a time and in order. No further steps are scheduled after a failure.
    """
    items = list(items)
    for cycle in range(len(items) + len(steps) - 1 if items else 0):
        ready_steps = [
            partial(step, items[cycle - offset])
            for offset, step in enumerate(steps)
            if 0 <= cycle - offset < len(items)
        ]
        run_concurrently(spark, *ready_steps)
