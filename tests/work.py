"""Capture the Spark job count and physical plans for a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ExecutionStats:
    n_jobs: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[ExecutionStats]:
    """Yield execution stats that are populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        sc.listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    stats = ExecutionStats()
    jobs_before = sc.dagScheduler().numTotalJobs()
    first_execution_id = get_latest_execution_id() + 1
    yield stats
    stats.n_jobs = sc.dagScheduler().numTotalJobs() - jobs_before
    stats.plans = [
        status_store.execution(n).get().physicalPlanDescription()
        for n in range(first_execution_id, get_latest_execution_id() + 1)
    ]
