"""Submit independent Spark jobs concurrently."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run steps concurrently, so that straggler tasks do not leave executors idle, and return their results.

    Steps inherit the caller's job group and scratch scope. An error is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(inherit_properties(contextvars.copy_context().run), step)
            for step in steps
        ]
        return [future.result() for future in futures]
