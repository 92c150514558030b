"""Raw values repeat their table's schema: jobs hold none of them between passes and parse each one once."""

import datetime as dt
import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from changeloom.plans import erasure, feeds
from changeloom.plans.accounts import ACCOUNTS
from changeloom.sources.topics import RAW_SCHEMA, RECORD_ID

RECORDS, SCHEMA_BYTES = 100, 50_000


def large_records(spark, topic=feeds.MYSQL_MEMBERS.topic):
    """Made-up changes, each with a long schema beside a short row."""
    def value(i):
        row, source = {"id": i, "uid": i, "balance": i, "name": f"n{i}"}, {"ts_ms": i, "file": "f", "pos": i, "row": 0}
        return json.dumps({"schema": {"doc": "x" * SCHEMA_BYTES}, "payload": {"op": "c", "after": row, "source": source}}).encode()
    return spark.createDataFrame([(None, value(i), topic, 0, i, dt.datetime(2024, 3, 4), 0) for i in range(RECORDS)], RAW_SCHEMA)


def persisted_bytes(spark):
    return sum(x.memSize() + x.diskSize() for x in spark.sparkContext._jsc.sc().getRDDStorageInfo())


def watch_writes(spark, monkeypatch):
    """A list that gets the number of bytes persisted at the end of every write."""
    before, write, seen = persisted_bytes(spark), DataFrameWriter.parquet, []

    def parquet(self, *args, **options):
        write(self, *args, **options)
        seen.append(persisted_bytes(spark) - before)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return seen


def count_parsed(spark):
    """An accumulator, and a function that counts there each value it passes on."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        read.add(1)
        return value

    return read, counted


def test_erasure_does_not_sort_whole_records(spark):
    raw = large_records(spark)
    ids = raw.where("kafka_offset < 10").select(RECORD_ID)
    found = erasure._matching(raw, ids, "left_anti")
    assert found.count() == RECORDS - 10
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
