"""Collect Spark stage metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_read_by_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    row_counts = []
    sc.addJobTag(job_tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(job_tag)

    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    # In a long-running session, skipped stages are quickly evicted from the status store.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    row_counts.extend(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
