"""Helpers for reading executed plans and metrics from Spark's in-memory status stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _wait_for_listeners(spark: SparkSession):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plans run in the block, including writes and checkpoints."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def run_marker_query() -> int:
        spark.range(1).collect()
        _wait_for_listeners(spark)
        return store.executionsList().last().executionId()

    start_execution_id = run_marker_query()
    yield plans
    executions = map(store.execution, range(start_execution_id + 1, run_marker_query()))
    plans.extend(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def count_jobs(spark: SparkSession, action) -> int:
    """Run the action and count the Spark jobs it triggers."""
    scheduler = _wait_for_listeners(spark).dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - first_job_id


def _collect_stage_metrics(spark: SparkSession, action) -> list:
    scheduler = _wait_for_listeners(spark).dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    action()
    store = _wait_for_listeners(spark).statusStore()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in range(first_job_id, scheduler.numTotalJobs())
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffle_write_rows(spark: SparkSession, action) -> int:
    """Run the action and count the shuffle rows written across all stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_shuffle_read_rows(spark: SparkSession, action) -> int:
    """Run the action and count the shuffle rows read across all stages. A reused shuffle is counted on each read."""
    return sum(
        stage.shuffleReadRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_input_rows(spark: SparkSession, action) -> int:
    """Run the action and count the rows read from data sources across all stages."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_codegen_compilations(spark: SparkSession, action) -> int:
    """Run the action and count the compilations caused by misses in Spark's codegen cache."""
    compilation_metric = getattr(
        spark._jvm, "org.apache.spark.metrics.source.CodegenMetrics"
    ).METRIC_COMPILATION_TIME()
    count_before = compilation_metric.getCount()
    action()
    return compilation_metric.getCount() - count_before
