"""Backfill of a target from a long archive, in the order of the log.

A stream of archive files takes them in the order in which they were written,
a whole file at least. Files that hold days of changes, or that were written
out of order, then make large batches and changes that look late. A backfill
cuts the archive by offsets instead: each batch takes the same part of every
topic partition, so that all partitions move on together.

The cuts are stored before the first batch, and every finished batch leaves a
mark. A backfill that was stopped goes on with the batch it was in, as a
streaming query would. Records added to the archive later belong to the next
backfill, or to a Kafka query that starts at the offsets returned.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from changeloom.sinks.runs import mark, marks, named_run

#: Records in a batch, on average at most.
BATCH_RECORDS = 50_000_000
PLAN_SCHEMA = "topic STRING, kafka_partition INT, first BIGINT, past BIGINT, batches BIGINT, run STRING"


def _plan(raw: DataFrame, folder: str, batch_records: int) -> list[Row]:
    """One row for each topic partition: its offsets and the number of batches. Made once, then read."""
    if "_SUCCESS" not in marks(raw.sparkSession, folder):
        ends = raw.groupBy("topic", "kafka_partition").agg(
            F.min("kafka_offset").alias("first"), (F.max("kafka_offset") + 1).alias("past"), F.count("*").alias("n")).collect()
        batches = -(-sum(x.n for x in ends) // batch_records)
        run = str(uuid.uuid4())
        raw.sparkSession.createDataFrame(
            [(x.topic, x.kafka_partition, x.first, x.past, batches, run) for x in ends], PLAN_SCHEMA,
        ).coalesce(1).write.mode("overwrite").json(folder)
    return raw.sparkSession.read.schema(PLAN_SCHEMA).json(folder).collect()


def _part(plan: list[Row], batch: int) -> Column:
    """The condition for records of a batch, in a form that Parquet files can be skipped by."""
    def of(x: Row) -> Column:
        first, past = (x.first + (x.past - x.first) * k // x.batches for k in (batch, batch + 1))
        return ((F.col("topic") == x.topic) & (F.col("kafka_partition") == x.kafka_partition)
                & (F.col("kafka_offset") >= first) & (F.col("kafka_offset") < past))
    return reduce(Column.__or__, map(of, plan))


def backfill(raw: DataFrame, apply: Callable[[DataFrame, int], None], work: str,
             batch_records: int = BATCH_RECORDS) -> str:
    """Hand the records of ``raw`` to a ``foreachBatch`` function and return where Kafka readers go on.

    ``work`` keeps the cuts and the marks. The result is the JSON that Kafka
    sources take as ``startingOffsets``; an empty archive gives ``earliest``.
    """
    spark, work = raw.sparkSession, work.rstrip("/")
    plan = _plan(raw, f"{work}/plan", batch_records)
    if not plan:
        return "earliest"
    done = set(marks(spark, f"{work}/done"))
    with named_run(spark, plan[0].run):
        for batch in range(plan[0].batches):
            if f"batch-{batch}" not in done:
                apply(raw.where(_part(plan, batch)), batch)
                mark(spark, f"{work}/done", f"batch-{batch}")
    following: dict[str, dict[str, int]] = {}
    for x in plan:
        following.setdefault(x.topic, {})[str(x.kafka_partition)] = x.past
    return json.dumps(following, sort_keys=True)
