"""Keyed reductions and point-in-time tables against a replay of the changelog."""

import datetime as dt
from collections import Counter

from changeloom.plans import compare, feeds, history, replication
from tests import bruteforce as bf
from tests.helpers import rows

MIRROR = {"id": "INT", "uid": "INT", "name": "STRING", "age": "INT"}


def _log(tables, archive="mysql_topic"):
    return bf.changelog(bf.load(feeds.table_path(tables, archive)), MIRROR)


def test_mirror_latest_by_key(spark, tables):
    expected = bf.latest(_log(tables), lambda r: r["id"], ["uid", "name", "age"])
    got = rows(replication.mirror_latest_by_key(spark, tables), ["id", "uid", "name", "age"])
    assert got == Counter((k, *v) for k, v in expected.items())


def test_history_by_source_time(spark, tables):
    expected = bf.latest(_log(tables, "sqlserver_topic"), lambda r: (r["source_time"], r["id"]), ["name", "age"])
    got = rows(replication.history_by_source_time(spark, tables), ["topic_timestamp", "id", "name", "age"])
    assert got == Counter((*k, *v) for k, v in expected.items())


def test_snapshot_as_of_time(spark, tables):
    at = dt.datetime(2024, 3, 7, 12)
    log = [r for r in _log(tables) if r["source_time"] <= at]
    expected = bf.latest(log, lambda r: r["id"], ["uid", "name", "age"])
    got = rows(history.snapshot_as_of_time(spark, tables, at), ["id", "uid", "name", "age"])
    assert got == Counter((k, *v) for k, v in expected.items())


def test_mirror_by_source_position_equals_offset_order(spark, sf001):
    a = rows(history.mirror_by_source_position(spark, sf001))
    b = rows(replication.mirror_latest_by_key(spark, sf001))
    assert a == b


def test_live_row_count_timeline_matches_replay(spark, sf001):
    got = {(r["topic"], r["hour_start"]): r["live_rows"] for r in history.live_row_count_timeline(spark, sf001).collect()}
    log = _log(sf001)
    topic = log[0]["topic"]
    hours = sorted(h for t, h in got if t == topic)
    for h in hours[:: max(1, len(hours) // 12)]:
        cut = h + dt.timedelta(hours=1) - dt.timedelta(milliseconds=1)
        live = bf.latest([r for r in log if r["source_time"] <= cut], lambda r: r["id"], [])
        assert got[(topic, h)] == len(live), h


def test_daily_snapshots_match_replay(spark, sf001):
    got = rows(history.daily_snapshots(spark, sf001), ["day", "id", "uid", "name", "age"])
    log = _log(sf001)
    days = {r["source_time"].date() for r in log}
    expected = Counter()
    d = min(days)
    while d <= max(days):
        cut = dt.datetime.combine(d, dt.time(23, 59, 59, 999000))
        for k, v in bf.latest([r for r in log if r["source_time"] <= cut], lambda r: r["id"],
                              ["uid", "name", "age"]).items():
            expected[(d, k, *v)] += 1
        d += dt.timedelta(days=1)
    assert got == expected


def test_validity_ranges(spark, sf001):
    log = sorted(bf.changelog(bf.load(feeds.table_path(sf001, "mysql_topic")), MIRROR), key=bf.order)
    by_id = {}
    for r in log:
        by_id.setdefault(r["id"], []).append(r)
    expected = Counter()
    for rs in by_id.values():
        for i, r in enumerate(rs):
            if r["kind"] in ("+I", "+U"):
                nxt = rs[i + 1] if i + 1 < len(rs) else None
                expected[(r["id"], r["kafka_offset"], r["uid"], r["name"], r["age"], r["source_time"],
                          nxt["source_time"] if nxt else None, nxt is None)] += 1
    assert rows(history.validity_ranges(spark, sf001)) == expected


def test_small_chunks_give_the_same_scan(spark, sf001):
    a = rows(history.validity_ranges(spark, sf001))
    b = rows(history.validity_ranges(spark, sf001, offset_span=7))
    assert a == b


def test_mirror_onto_target_keeps_untouched_rows(spark, sf001):
    state = compare.mysql_mirror_state(spark, sf001)
    target = spark.read.parquet(feeds.table_path(sf001, "target_rows"))
    addressed = {r["id"] for r in _log(sf001)}
    untouched = target.where(~target["id"].isin(list(addressed)))
    assert untouched.exceptAll(state).count() == 0
    assert state.count() == state.select("id").distinct().count()
