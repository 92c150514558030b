"""Numbers for the batches that streaming queries write to one target.

A query counts its batches from 0 for as long as its checkpoint lasts. A query
with a new checkpoint starts at 0 again, although the target may hold batches
of earlier ones. Every query therefore gets a run number from the target, and
its batches are numbered after those of all runs that began before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Batch numbers set aside for one run.
RUN = 1 << 32
#: The property of a thread that names its run.
RUN_NAME = "changeloom.run"


def current_query(spark: SparkSession) -> str:
    """Id of the streaming query whose batch is being written; it lasts as long as the query's checkpoint."""
    context = spark.sparkContext
    return context.getLocalProperty(RUN_NAME) or context.getLocalProperty("sql.streaming.queryId") or "none"


@contextmanager
def named_run(spark: SparkSession, name: str) -> Iterator[None]:
    """Batches written inside belong to the run ``name`` instead of a streaming query."""
    spark.sparkContext.setLocalProperty(RUN_NAME, name)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(RUN_NAME, None)


def _files(spark: SparkSession, folder: str) -> tuple[object, list[str]]:
    """The file system of a folder, and the names of what is in it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, [x.getPath().getName() for x in system.listStatus(path)] if system.exists(path) else []


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Leave an empty file that :func:`marks` finds."""
    system, _ = _files(spark, folder)
    system.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), True).close()


def marks(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marks in a folder, of which there may be none."""
    return _files(spark, folder)[1]


def batch_number(spark: SparkSession, target: str, batch_id: int, query: str | None = None) -> int:
    """The number of a query's batch in a target; a query that is new to it gets the next run number."""
    query, folder = query or current_query(spark), f"{target.rstrip('/')}/_runs"
    runs = dict(reversed(name.split("-", 1)) for name in marks(spark, folder))
    if query not in runs:
        runs[query] = str(max(map(int, runs.values()), default=-1) + 1)
        mark(spark, folder, f"{runs[query]}-{query}")
    return int(runs[query]) * RUN + batch_id
