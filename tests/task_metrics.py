"""Capture Spark task metrics for a block of test code from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    rows_received: int
    rows_shuffled: int
    rows_written: int
    peak_memory: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for each task run inside the block."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        spark_context.hadoopConfiguration(),
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "tasks").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            tasks.append(
                Task(
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                    metrics["Output Metrics"]["Records Written"],
                    metrics["Peak Execution Memory"],
                )
            )
