"""Collect execution metrics for a block of Spark code from a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    events: list[dict] = field(default_factory=list)

    def shuffled(self, unit: str) -> int:
        """Return the total shuffle write in ``unit``, either ``Bytes`` or ``Records``."""
        return sum(
            task["Task Metrics"]["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
            for task in self._tasks()
        )

    def read_rows(self) -> int:
        """Return the number of rows read from files, including intermediate tables."""
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in self._tasks()
        )

    def written_rows(self) -> int:
        """Return the number of rows written to files, including intermediate tables."""
        return sum(
            task["Task Metrics"]["Output Metrics"]["Records Written"]
            for task in self._tasks()
        )

    def python_rows(self) -> int:
        """Return the number of rows processed by Arrow-based Python UDFs."""
        accumulator_ids = self._row_counters("ArrowEvalPython")
        updates = (
            update
            for task in self._tasks()
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def largest_task_memory(self) -> int:
        """Return the highest peak execution memory (sorts, aggregations and joins) of any task, in bytes."""
        return max(
            task["Task Metrics"]["Peak Execution Memory"] for task in self._tasks()
        )

    def largest_sort(self) -> int:
        """Return the maximum number of rows read by any task that performs a sort."""
        sort_task_metrics = (
            task["Task Metrics"]
            for task in self._tasks()
            if any(
                accumulator.get("Name") == "sort time"
                for accumulator in task["Task Info"]["Accumulables"]
            )
        )
        return max(
            metrics["Input Metrics"]["Records Read"]
            + metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in sort_task_metrics
        )

    def largest_broadcast(self) -> int:
        """Return the maximum number of rows on the broadcast side of any join."""
        accumulator_ids = self._row_counters("BroadcastExchange")
        updates = (
            update for event in self.events for update in event.get("accumUpdates", ())
        )
        return max(
            (
                row_count
                for accumulator_id, row_count in updates
                if accumulator_id in accumulator_ids
            ),
            default=0,
        )

    def _row_counters(self, operator: str) -> set[int]:
        nodes = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        ids = set()
        while nodes:
            node = nodes.pop()
            nodes += node["children"]
            if node["nodeName"] == operator:
                ids |= {
                    m["accumulatorId"]
                    for m in node["metrics"]
                    if m["name"] == "number of output rows"
                }
        return ids

    def _tasks(self) -> list[dict]:
        return [event for event in self.events if "Task Metrics" in event]


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[WorkloadMetrics]:
    """Record Spark events for the ``with`` block. The yielded metrics are populated on exit."""
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = WorkloadMetrics()
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.listenerBus().waitUntilEmpty()
    scala_sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        scala_sc.listenerBus().waitUntilEmpty()
        scala_sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as event_log:
        metrics.events += map(json.loads, event_log)
