"""Helpers for measuring how much data Spark reads, shuffles and returns to the driver."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

# Allowance for the metrics overhead included in each task's result size.
_METRICS_BYTES = 20_000


class ExecutionCost(NamedTuple):
    read: int
    shuffled: int
    shuffled_bytes: int
    fetched_bytes: int
    tasks: int


def measure_cost(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> ExecutionCost:
    """Run ``action`` and sum its task metrics from an event log in a newly created ``log_dir``."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_dir.mkdir()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(
        json.loads, (log_dir / "events").read_text(encoding="utf-8").splitlines()
    )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return ExecutionCost(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
        sum(max(task["Result Size"] - _METRICS_BYTES, 0) for task in task_metrics),
        len(task_metrics),
    )
