"""Helpers for counting the rows that Spark reads and shuffles."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Input and shuffle write record counts, summed across tasks."""

    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield metrics for the jobs this thread runs in the block. They are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = TaskMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage_data.inputRecords()
        metrics.rows_shuffled += stage_data.shuffleWriteRecords()
