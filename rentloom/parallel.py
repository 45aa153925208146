"""Submit independent Spark jobs concurrently so that short jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import Context, copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run the functions concurrently and return their results in input order.

    Worker threads inherit the caller's job group, so cancelling it also cancels their jobs.
    """

    def run_with_session(func: Callable[[], Any], context: Context) -> Any:
        # A new thread has no active session, so Spark would otherwise plan with default settings.
        jvm_session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
        jvm_session_class.setActiveSession(spark._jsparkSession)
        return context.run(func)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(partial(run_with_session, func))
            for func in funcs
        )
        futures = [pool.submit(target, copy_context()) for target in thread_targets]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to every item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
