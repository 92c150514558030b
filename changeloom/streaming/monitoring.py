"""Streaming monitoring jobs over change topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeloom.functions.envelope import decode, valid
from changeloom.sinks.keyed import KeyedTable
from changeloom.sources.topics import RECORD_ID
from changeloom.streaming.replication import Trigger

RATE_SCHEMA = "topic STRING, window_start TIMESTAMP_NTZ, op STRING, changes BIGINT"


def change_rate_stream(raw_streams: list[tuple[DataFrame, object]]) -> DataFrame:
    """Valid changes per topic, one-minute window of source time and op, as a
    running aggregation. No watermark: a record is never dropped as late, and
    copies of a record are counted once (their identities are kept in state)."""
    parts = [valid(decode(raw, spec)).select(*RECORD_ID, "op", "source_time") for raw, spec in raw_streams]
    changes = reduce(lambda a, b: a.unionByName(b), parts).dropDuplicates(RECORD_ID)
    return (changes.groupBy("topic", F.window("source_time", "1 minute").alias("w"), "op")
            .agg(F.count(F.lit(1)).alias("changes"))
            .select("topic", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "op", "changes"))


def start_change_rate(raw_streams, target: KeyedTable, checkpoint: str, query_name: str = "change_rate_per_minute",
                      trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep a window-count table up to date: each micro-batch's updated windows
    replace their rows in ``target`` (keyed on topic, window_start, op). The
    counts live in checkpointed state, so a restart continues them."""
    counts = change_rate_stream(raw_streams)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch.select("topic", "window_start", "op", "changes",
                                  F.lit(batch_id).cast("long").alias("_seq"), F.lit(False).alias("_deleted")), target.number(batch_id))

    writer = (counts.writeStream.queryName(query_name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    return trigger.apply(writer).start()
