"""Run independent steps concurrently and retry failed steps."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_RETRIES = 2


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Submit the steps' Spark jobs concurrently. Wait for all steps to finish before raising the first failure."""
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def with_retries(step: Callable[[], object], retries: int = MAX_RETRIES) -> object:
    """Run an idempotent step with retries. Only the final error is raised, so the step must log its own failures."""
    for _ in range(retries):
        with suppress(Exception):
            return step()
    return step()
