"""Merged member sources, inserts by position, changed definitions and rerun days."""

import json

import pytest
from pyspark.sql import functions as F
from changeloom.plans import feeds, history, merge, reports
from changeloom.session import new_work_dir
from tests import bruteforce as bf
from tests.helpers import rows

COLUMNS = {"id": "INT", "uid": "INT", "name": "STRING", "age": "INT"}


def test_each_value_comes_from_the_source_that_set_it_last(spark, tables):
    current = []
    for archive in ("mysql_topic", "sqlserver_topic"):
        logs, found = {}, {}
        for row in sorted(bf.changelog(bf.load(feeds.table_path(tables, archive)), COLUMNS), key=bf.order):
            logs.setdefault(row["id"], []).append(row)
        for key, log in logs.items():
            if log[-1]["kind"] not in ("+I", "+U"):
                continue
            found[key] = {}
            for c in ("uid", "name", "age"):
                for row in reversed(log):
                    if row["kind"] == "-D" or row["kind"] != "-U" and row[c] != log[-1][c]:
                        break
                    if row["kind"] != "-U":
                        found[key][c] = log[-1][c], row["source_time"]
        current.append(found)
    wanted = {}
    for key in current[0].keys() | current[1].keys():
        l, r = (side.get(key) for side in current)
        taken = [("mysql", l[c]) if r is None or l is not None and l[c][1] >= r[c][1] else ("sqlserver", r[c]) for c in ("uid", "name", "age")]
        wanted[(key, *(v[0] for _, v in taken), *(name for name, _ in taken))] = 1
    assert rows(merge.merge_member_sources(spark, tables)) == wanted


def test_a_day_without_rows_loses_those_of_an_earlier_run(spark, sf001):
    out = new_work_dir(spark, "days")
    first = rows(history.daily_delta_export(spark, sf001, out))
    day = sorted(first)[-1][0]
    none = spark.createDataFrame([], "day DATE, id INT, change STRING, uid INT, name STRING, age INT")
    left = rows(history._by_day(none, spark.createDataFrame([(day,)], "day DATE"), out))
    assert left == {k: n for k, n in first.items() if k[0] != day} != first


def test_only_strict_json_declares_a_schema(spark):
    good = json.dumps({"schema": {"fields": [{"field": "after", "fields": [{"field": "id"}]}]}})
    folder = new_work_dir(spark, "schemas")
    raw = spark.createDataFrame([(v.encode(), "t", 0, i) for i, v in enumerate([good, good.replace('"', "'"), good + " x", good + good, "{}", good[:-2]])],
                                "kafka_value BINARY, topic STRING, kafka_partition INT, kafka_offset BIGINT")
    raw = raw.withColumns({"kafka_key": F.lit(None).cast("binary"), "kafka_timestamp": F.lit("2024-03-04").cast("timestamp_ntz"), "timestamp_type": F.lit(0)})
    raw.write.parquet(f"{folder}/mysql_topic.parquet")
    raw.limit(0).write.parquet(f"{folder}/sqlserver_topic.parquet")
    assert [(r.after_fields, r.records) for r in reports.embedded_schema_versions(spark, folder).collect()] == [(["id"], 1)]
