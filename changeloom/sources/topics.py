"""Change topic sources.

Every reader returns the same raw record frame, the columns a Kafka reader
returns, renamed: ``kafka_key, kafka_value, topic, kafka_partition,
kafka_offset, kafka_timestamp, timestamp_type``. Archived topics are tables
with exactly those columns, so a bounded backfill, a file stream and a live
Kafka stream all feed the same decoding code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_COLUMNS = ["kafka_key", "kafka_value", "topic", "kafka_partition", "kafka_offset",
               "kafka_timestamp", "timestamp_type"]

# A record's identity. Archives may hold a record more than once; the copies
# are equal in every column, so one copy per identity is kept.
RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]

RAW_SCHEMA = ("kafka_key BINARY, kafka_value BINARY, topic STRING, kafka_partition INT, "
              "kafka_offset BIGINT, kafka_timestamp TIMESTAMP_NTZ, timestamp_type INT")


#: Most bytes of an archive's files in one micro-batch; a single larger file is a batch of its own.
BATCH_BYTES = 1 << 36


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """A bounded read of an archived topic, from its earliest offset."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def stream_archive(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An archived topic read as a stream from its earliest file; files added
    later are followed. ``path`` is a folder of archive files, or one file,
    which is followed through its folder with a name filter. A long backlog is
    read over several micro-batches of ``BATCH_BYTES``, or of so many files."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    folder, name_filter = folder_and_filter(spark, path)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder).select(*RAW_COLUMNS)


def folder_and_filter(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Streams read folders: a single file becomes its folder and a name filter."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def kafka_options(topic: str, bootstrap_servers: str, group_id: str | None = None,
                  starting_offsets: str = "earliest", records_per_batch: int = 5_000_000) -> dict[str, str]:
    """Kafka source options for a change topic read from its earliest offset.

    A long backlog is read over several micro-batches of ``records_per_batch``.

    Progress lives in the streaming checkpoint, so the consumer group only
    names the reader (``groupIdPrefix``); each source of a job gets its own.
    """
    opts = {
        "subscribe": topic,
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": str(records_per_batch),
        "includeHeaders": "false",
    }
    if group_id:
        opts["groupIdPrefix"] = group_id
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str], streaming: bool = True) -> DataFrame:
    """Read a Kafka topic (needs the spark-sql-kafka package) as raw records."""
    reader = spark.readStream if streaming else spark.read
    df = reader.format("kafka").options(**options).load()
    return df.select(
        F.col("key").alias("kafka_key"),
        F.col("value").alias("kafka_value"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        # Kafka timestamps are instants; keep their UTC wall time.
        F.expr("timestampadd(MICROSECOND, unix_micros(timestamp), "
               "TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("kafka_timestamp"),
        F.col("timestampType").alias("timestamp_type"),
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per record identity (copies are equal, so any copy will do).

    Records are dealt out first. Spark would otherwise sort each part of an
    archive as it is read, and a small compressed file can hold many records.
    """
    return raw.repartition(*RECORD_ID).dropDuplicates(RECORD_ID)
