"""The changing member join as a change topic of its own.

The events have the format of the captured topics, so every job that follows
a feed (mirror, history, reports) can follow the join as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.envelope import ntz_millis, utc_millis_to_ntz
from changeloom.operators.ordered import rank_in_key
from changeloom.plans import joins
from changeloom.session import new_work_dir
from changeloom.sources.topics import RAW_COLUMNS

JOIN_TOPIC = "joined.members"
#: Ids in a row that are numbered together, within one minute, when offsets are given out.
IDS_TOGETHER = 1 << 16


def _json(**fields: Column) -> Column:
    return F.to_json(F.struct(*(value.alias(name) for name, value in fields.items())), {"ignoreNullFields": "false"})


def as_topic(events: DataFrame, topic: str = JOIN_TOPIC, partitions: int = 6) -> DataFrame:
    """Raw records for :func:`~changeloom.plans.joins.join_events`, with their ``event_no``; all events of an id are in one partition, in order."""
    schema = F.struct(F.lit("struct").alias("type"))
    images = (F.col(c).withField("source_time", ntz_millis(F.col(f"{c}.source_time"))).alias(c) for c in ("before", "after"))
    value = _json(schema=schema, payload=F.struct(
        *images, F.struct(ntz_millis(F.col("changed")).alias("ts_ms")).alias("source"), "op", F.col("_run_ms").alias("ts_ms")))
    records = events.select(
        "id", "event_no", "op", _json(schema=schema, payload=F.struct("id")).cast("binary").alias("kafka_key"),
        F.when(F.col("op").isNotNull(), value.cast("binary")).alias("kafka_value"), F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("kafka_partition"),
        utc_millis_to_ntz(F.col("_run_ms")).alias("kafka_timestamp"), F.lit(0).alias("timestamp_type"),
        F.struct("minute", F.floor(F.col("id") / IDS_TOGETHER)).alias("stretch"))
    return rank_in_key(records, ["kafka_partition"], "stretch", [F.col("id"), F.col("event_no")], "kafka_offset").select(
        "id", "event_no", "op", *RAW_COLUMNS)


def publish_join_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Write every change of the member join to an archived topic and list its records."""
    archive = f"{new_work_dir(spark, 'publish_join_feed')}/archive"
    as_topic(joins.join_events(joins.left_log(spark, tables), joins.right_log(spark, tables))).write.parquet(archive)
    return spark.read.parquet(archive).select("id", "event_no", "op", "kafka_key", "kafka_value")
