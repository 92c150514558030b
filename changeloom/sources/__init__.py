"""Readers for change topics: Kafka, or archived topics stored as tables."""

from changeloom.sources.topics import (
    RAW_COLUMNS, RECORD_ID, distinct_records, kafka_options, read_archive, read_kafka,
    stream_archive,
)
