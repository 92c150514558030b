"""Archives and counts derived from the member feeds, against a replay in plain Python."""

import json
import os
from collections import Counter

import pytest

from changeloom.plans import erasure, feeds, replication
from tests import bruteforce as bf
from tests.helpers import rows

COLUMNS = {"id": "INT", "uid": "INT", "name": "STRING", "age": "INT"}


def key_id(record):
    try:
        found = json.loads(bytes(record["kafka_key"]).decode())["payload"]["id"]
    except (TypeError, ValueError, KeyError):
        return None
    return found if type(found) is int else None


def test_no_record_of_a_deleted_member_is_left(spark, tables):
    raw = bf.distinct(bf.load(os.path.join(tables, "mysql_topic.parquet")))
    images, last = {}, {}
    for r, (op, before, after, *_) in bf.decoded(raw, COLUMNS):
        at = (r["kafka_partition"], r["kafka_offset"])
        images[at] = {image["id"] for image in (before, after) if image}
        for seq, image in enumerate((before, after)):
            if image:
                fate = "alive" if seq else "deleted" if op == "d" else after["id"]
                order = (r["kafka_offset"], seq, r["kafka_partition"])
                last[image["id"]] = max(last.get(image["id"], ((-1,), None)), (order, fate), key=lambda x: x[0])

    def deleted(i):
        fate = last[i][1] if i in last else "alive"
        return deleted(fate) if isinstance(fate, int) else fate == "deleted"

    expected = set()
    for r in raw:
        at = (r["kafka_partition"], r["kafka_offset"])
        concerned = images.get(at) or {key_id(r)}
        if None not in concerned and not any(map(deleted, concerned)):
            expected.add(at)
    found = erasure.erase_deleted_members(spark, tables)
    assert Counter((r.kafka_partition, r.kafka_offset) for r in found.collect()) == Counter(expected)


def test_erasure_keeps_the_current_rows(spark, tables, tmp_path):
    erasure.erase_deleted(feeds.raw_topic(spark, tables, feeds.MYSQL_ARCHIVE), str(tmp_path / "out"))
    (tmp_path / "again").mkdir()
    (tmp_path / "out" / "archive").rename(tmp_path / "again" / "mysql_topic.parquet")
    assert rows(replication.mirror_latest_by_key(spark, str(tmp_path / "again"))) == rows(replication.mirror_latest_by_key(spark, tables))


def test_moved_members_share_the_fate_of_their_last_id(spark):
    # Made-up changes: 1 -> 2 -> 3 -> 4 and deleted, 5 -> 6 and alive.
    moves = [(1, 2), (2, 3), (3, 4), (5, 6)]
    records = [(i, 0, True, "u", a, b) for i, (a, b) in enumerate(moves)] + [(9, 0, True, "d", 4, None)]
    df = spark.createDataFrame(records, "kafka_offset long, kafka_partition int, valid boolean, op string, before_id long, after_id long")
    assert {r.id for r in erasure._deleted_ids(df).collect()} == {1, 2, 3, 4}
