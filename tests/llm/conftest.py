from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest


@pytest.fixture
def lost_shuffles(spark):
    """Simulate the loss of all executors by repeatedly dropping shuffle output while jobs run.

    Each job is disrupted at most once, because Spark aborts a stage after repeated failures.
    """
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def drop_shuffle_output() -> None:
        disrupted_job_ids = set()
        while not stop_event.wait(0.25):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(disrupted_job_ids):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                disrupted_job_ids |= active_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        yield
        stop_event.set()
        future.result()
