"""Capture Spark stage metrics for a job run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run inside the block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_infos = filter(
        None,
        map(
            sc.statusTracker().getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    stages += [
        jvm_sc.statusStore().lastStageAttempt(stage.stageId)
        for stage in stage_infos
        if stage.numCompletedTasks
    ]
