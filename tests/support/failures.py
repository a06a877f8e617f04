"""Fault injection: simulate shuffle file loss from a worker failure in a local Spark session."""

from __future__ import annotations

import random
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Report Spark's only worker as lost at a random point during each job in the block.

    Each job gets at most one injected failure, so it can finish. Asserts that a stage was actually retried.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()
    rng = random.Random(0)

    def inject_failures() -> None:
        while not stop_event.wait(rng.uniform(0, 0.01)):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    jobs = filter(None, map(tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(stage.currentAttemptId for stage in stages), "no stage had to run again"
