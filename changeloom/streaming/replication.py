"""Streaming replication into keyed targets.

One named streaming query per job reads a change topic from its earliest
offset (Kafka, or an archive folder followed as files arrive), and each
micro-batch, inside ``foreachBatch``:

* quarantines invalid records into ``<quarantine>/batch=<id>`` (overwritten on
  replay, so never doubled),
* expands the valid ones into a changelog and adds it to the keyed target.

Progress is in the checkpoint location, so a restart resumes after the last
committed batch. A batch that failed mid-write is replayed and replaces what
it had written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeloom.functions.changelog import WRITE_KINDS, to_changelog
from changeloom.functions.envelope import decode, invalid, to_persist, valid
from changeloom.sinks.keyed import KeyedTable
from changeloom.spec import FeedSpec

# Default cadence: one checkpointed micro-batch per second.
CHECKPOINT_INTERVAL = "1 second"


@dataclass
class Trigger:
    """``available_now`` drains what exists and stops; otherwise ``interval``."""

    available_now: bool = False
    interval: str = CHECKPOINT_INTERVAL

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def write_quarantine(decoded: DataFrame, path: str, batch_id: int) -> None:
    bad = invalid(decoded).select("topic", "kafka_partition", "kafka_offset", "kafka_value", "reason")
    bad.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def _changes(log: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    # The write of an update in place says all that its retraction does.
    return log.where(~F.col("same_key_update")).select(*key_cols, *value_cols,
                      F.struct("kafka_offset", "image_seq", "kafka_partition").alias("_seq"),
                      (~F.col("kind").isin(*WRITE_KINDS)).alias("_deleted"))


def mirror_batch(spec: FeedSpec, target: KeyedTable, quarantine: str | None, key_type: str | None = None,
                 time_key: str | None = None):
    """A ``foreachBatch`` function applying one batch of raw records to ``target``.

    With ``time_key`` the target is keyed on ``(source time, key)`` so that
    versions accumulate (the history job).
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        decoded, number = to_persist(decode(batch, spec)).persist(), target.number(batch_id)
        try:
            if quarantine:
                write_quarantine(decoded, quarantine, number)
            log = to_changelog(valid(decoded), spec)
            if key_type:
                log = log.withColumn(spec.key, F.col(spec.key).cast(key_type))
            if time_key:
                log = log.withColumnRenamed("source_time", time_key)
            target.merge(_changes(log, target.keys, target.values), number)
        finally:
            decoded.unpersist()
    return apply


def start_mirror(raw_stream: DataFrame, spec: FeedSpec, target: KeyedTable, checkpoint: str,
                 query_name: str, quarantine: str | None = None, trigger: Trigger = Trigger(),
                 key_type: str | None = None, time_key: str | None = None) -> StreamingQuery:
    """Start the mirror (or, with ``time_key``, history) query."""
    writer = (raw_stream.writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
              .foreachBatch(mirror_batch(spec, target, quarantine, key_type, time_key)))
    return trigger.apply(writer).start()
