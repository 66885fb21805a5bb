"""Independent jobs at the same time in one session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name, Result = TypeVar("Name", bound=Hashable), TypeVar("Result")


def run_together(spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]) -> dict[Name, Result]:
    """What each job returns, by name, with all of them running side by side.

    Boosting runs thousands of small jobs one after another, which leaves most of a
    cluster idle; several models share it well. If one job fails, the others are
    cancelled, and its error is raised once they have ended.
    """
    context, tag = spark.sparkContext, f"together-{uuid.uuid4().hex}"

    def tagged(job: Callable[[], Result]) -> Result:
        context.addJobTag(tag)
        try:
            return job()
        finally:
            context.removeJobTag(tag)

    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(tagged), job) for name, job in jobs.items()}
        done, running = wait(started.values(), return_when=FIRST_EXCEPTION)
        failed = next((f for f in done if f.exception()), None)
        while running:
            # A cancelled job's thread may start another one before it notices.
            context.cancelJobsWithTag(tag)
            _, running = wait(running, timeout=1)
        if failed:
            raise failed.exception()
        return {name: future.result() for name, future in started.items()}
