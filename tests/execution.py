"""Helpers for inspecting Spark execution: physical plan operators, shuffles and jobs."""

import uuid
from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def find_plan_operators(df: DataFrame, prefix: str) -> list[JavaObject]:
    """Return the operators whose names start with ``prefix`` in the executed plan of an already collected ``df``."""

    def walk(node: JavaObject) -> Iterator[JavaObject]:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return [
        node
        for node in walk(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(prefix)
    ]


def rows_shuffled(df: DataFrame, column: str) -> int:
    """Count the rows containing ``column`` that were shuffled when ``df`` was collected."""
    exchanges = (
        node
        for node in find_plan_operators(df, "Exchange")
        if column in list(node.schema().fieldNames())
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the Spark jobs it triggers."""
    return len(_run_and_get_job_ids(spark, action))


def stage_totals(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Run ``action`` and return a ``metric``, such as ``inputRecords``, for each of its stages."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = {
        stage
        for job in _run_and_get_job_ids(spark, action)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        getattr(store.lastStageAttempt(stage), metric)() for stage in sorted(stages)
    ]


def _run_and_get_job_ids(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(group_id)
