"""Decoding jobs: raw records, typed envelopes, quarantine and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.envelope import HOUR_MS, invalid, reason_code, truncate_ntz, valid
from changeloom.plans import feeds
from changeloom.session import new_work_dir
from changeloom.sources.topics import RECORD_ID, distinct_records

DECODED_COLUMNS = ["kafka_partition", "kafka_offset", "op",
                   "before_id", "before_uid", "before_name", "before_age",
                   "after_id", "after_uid", "after_name", "after_age",
                   "source_ts_ms", "envelope_ts_ms"]


def source_change_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The MySQL member topic from its earliest offset, one row per record.

    Copies of a record collapse to one; tombstones and malformed values are
    kept, since this step neither decodes nor validates.
    """
    raw = feeds.raw_topic(spark, tables, feeds.MYSQL_ARCHIVE)
    return distinct_records(raw).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_key", "kafka_value", "kafka_timestamp")


def _flat_images(df: DataFrame, names: list[str]) -> list:
    return ([F.col(f"before.{n}").alias(f"before_{n}") for n in names]
            + [F.col(f"after.{n}").alias(f"after_{n}") for n in names])


def cdc_decode_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Valid MySQL member envelopes as typed before and after images; the others go to a quarantine folder."""
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    work = new_work_dir(spark, "cdc_decode_envelope")
    found = feeds.decoded(spark, tables, feeds.MYSQL_ARCHIVE, spec).where("NOT is_tombstone")
    # Decoded once and written; only invalid records keep their raw value.
    flat = found.select(*RECORD_ID, "op", *_flat_images(found, spec.column_names), "source_ts_ms", "envelope_ts_ms", "valid",
                        F.when(~F.col("valid"), F.col("kafka_value")).alias("kafka_value"), "reason").dropDuplicates(RECORD_ID)
    flat.write.partitionBy("valid").parquet(f"{work}/decoded")
    written = spark.read.schema(flat.schema).parquet(f"{work}/decoded")
    written.where("NOT valid").select(*RECORD_ID, "kafka_value", "reason").write.parquet(f"{work}/quarantine")
    return written.where("valid").select(*DECODED_COLUMNS)


def quarantined(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed records of both member topics with the first rule they fail and their broker time."""
    parts = []
    for archive, feed in ((feeds.MYSQL_ARCHIVE, feeds.MYSQL_MEMBERS),
                          (feeds.SQLSERVER_ARCHIVE, feeds.SQLSERVER_MEMBERS)):
        spec = feeds.mirror_spec(feed)
        parts.append(invalid(feeds.decoded(spark, tables, archive, spec))
                     .select("topic", "kafka_partition", "kafka_offset", "kafka_value", "reason", "kafka_timestamp"))
    out = parts[0].unionByName(parts[1])
    return out.dropDuplicates(RECORD_ID)


def cdc_to_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """The MySQL member changelog: +I, -U, +U and -D rows in log order."""
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    log = feeds.distinct_changelog(spark, tables, feeds.MYSQL_ARCHIVE, spec)
    return log.select("kind", "id", "uid", "name", "age", "source_time",
                      "kafka_partition", "kafka_offset", "image_seq")


def cdc_quarantine(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the quarantined records of both topics to their own table and read it back."""
    out = out or f"{new_work_dir(spark, 'quarantine')}/records"
    quarantined(spark, tables).drop("kafka_timestamp").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def quarantine_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid records per topic, partition, hour of broker time and rule, to alert on faulty encoders."""
    found = quarantined(spark, tables)
    return found.groupBy("topic", "kafka_partition", truncate_ntz(F.col("kafka_timestamp"), HOUR_MS).alias("hour_start"),
                         reason_code(F.col("reason")).alias("reason")).agg(F.count("*").alias("records"))


def compacted(raw: DataFrame) -> DataFrame:
    """Key-based log compaction: the latest record per partition and key.

    A key whose latest record is a tombstone disappears; records without a key
    are dropped; values are not decoded. One ``max_by`` aggregation, combined
    map-side, so a hot key costs one partial row per input partition.
    """
    keyed = raw.where(F.col("kafka_key").isNotNull())
    packed = F.struct(*[F.col(c) for c in raw.columns])
    last = keyed.groupBy("topic", "kafka_partition", "kafka_key").agg(
        F.max_by(packed, F.col("kafka_offset")).alias("_r"))
    return last.select("_r.*").where(F.col("kafka_value").isNotNull())


def compact_topic(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Compact the MySQL member topic and write the result as a new topic archive."""
    out = out or f"{new_work_dir(spark, 'compacted')}/mysql_topic"
    raw = feeds.raw_topic(spark, tables, feeds.MYSQL_ARCHIVE)
    compacted(raw).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("topic", "kafka_partition", "kafka_offset", "kafka_key",
                                          "kafka_value", "kafka_timestamp")
