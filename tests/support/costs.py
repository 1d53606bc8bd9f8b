"""Measure the cost of a block of code using Spark's stage metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def costs(spark) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with metric totals for the block's stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().nextJobId())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in map(tracker.getJobInfo, job_ids)
        for stage_id in job.stageIds
    }
    # In a long-running session, Spark may evict skipped stages from its status store at any time.
    retained_stages = filter(None, map(tracker.getStageInfo, stage_ids))
    for stage_id in [
        info.stageId for info in retained_stages if info.numCompletedTasks
    ]:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled_bytes=stage.shuffleWriteBytes(),
            shuffled_rows=stage.shuffleWriteRecords(),
            working_bytes=stage.peakExecutionMemory(),
            written_bytes=stage.outputBytes(),
        )
