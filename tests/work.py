"""Capture task metrics and query plans for a block of code from a Spark event log."""

from __future__ import annotations

import contextlib
import json
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Per-task metrics (``tasks``) and final query plans keyed by execution ID (``plans``)."""

    tasks: list[dict] = field(default_factory=list)
    plans: dict[int, dict] = field(default_factory=dict)

    @property
    def shuffled_bytes(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self.tasks
        )

    @property
    def shuffled_rows(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self.tasks
        )

    @property
    def task_memory(self) -> int:
        """The highest peak execution memory (sorts and hash tables) of any task, in bytes."""
        return max(task["Peak Execution Memory"] for task in self.tasks)

    def below(self, node_name: str) -> str:
        """Return the plan subtrees rooted at operators named ``node_name``, as text."""
        nodes = [
            node for plan in self.plans.values() for node in _iter_plan_nodes(plan)
        ]
        roots = [node for node in nodes if node["nodeName"] == node_name]
        return "\n".join(
            node["simpleString"] for root in roots for node in _iter_plan_nodes(root)
        )


def _iter_plan_nodes(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _iter_plan_nodes(child)


@contextlib.contextmanager
def recorded(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record execution metrics for a ``with`` block. The result is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "log").read_bytes().splitlines()):
            if "Task Metrics" in event:
                metrics.tasks.append(event["Task Metrics"])
            elif "sparkPlanInfo" in event:
                metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
