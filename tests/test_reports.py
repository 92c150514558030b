"""Reports without a SQL statement, against direct computations over the records."""

import json
import math
from collections import Counter, defaultdict

from changeloom.plans import feeds, history, reports
from tests import bruteforce as bf
from tests.helpers import rows

MIRROR = {"id": "INT", "uid": "INT", "name": "STRING", "age": "INT"}
DECLARED = {"mysql_topic": ["id", "uid", "name", "delete_flag", "update_flag", "insert_flag", "age"],
            "sqlserver_topic": ["id", "uid", "name", "age"]}


def _records(tables, archive):
    return bf.distinct(bf.load(feeds.table_path(tables, archive)))


def test_tombstone_audit(spark, tables):
    expected = Counter()
    for archive in DECLARED:
        groups = defaultdict(list)
        for r in _records(tables, archive):
            groups[(r["topic"], r["kafka_partition"], r["kafka_key"])].append(r)
        for rs in groups.values():
            rs.sort(key=lambda r: r["kafka_offset"])
            cls = []
            for r in rs:
                if r["kafka_value"] is None:
                    cls.append("tombstone")
                else:
                    res, _ = bf.validate(r["kafka_value"], MIRROR)
                    cls.append("delete" if res is not None and res[0] == "d" else "other")
            for i, r in enumerate(rs):
                prev = cls[i - 1] if i else None
                nxt = cls[i + 1] if i + 1 < len(rs) else None
                if cls[i] == "tombstone" and prev != "delete":
                    expected[(r["topic"], r["kafka_partition"], r["kafka_offset"], "orphan_tombstone")] += 1
                if cls[i] == "delete" and nxt != "tombstone":
                    expected[(r["topic"], r["kafka_partition"], r["kafka_offset"], "delete_without_tombstone")] += 1
    assert rows(reports.tombstone_audit(spark, tables)) == expected
    assert rows(reports.tombstone_audit(spark, tables, offset_span=3)) == expected


def _valid(tables, archive):
    return bf.decoded(_records(tables, archive), MIRROR)


def _counts(tables):
    per = {}
    for archive in DECLARED:
        c = Counter()
        for r, (op, before, after, *_rest) in _valid(tables, archive):
            c[(after or before)["id"]] += 1
        per[_records(tables, archive)[0]["topic"]] = c
    return per


def test_top_and_heavy_ids(spark, tables):
    per = _counts(tables)
    top = {(r["topic"], r["rank"]): (r["id"], r["changes"]) for r in reports.top_changed_ids(spark, tables).collect()}
    heavy = {(r["topic"], r["id"]): r["share_estimate"] for r in reports.heavy_hitter_ids(spark, tables).collect()}
    for topic, c in per.items():
        total = sum(c.values())
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [top[(topic, i + 1)] for i in range(len(ranked))] == ranked
        for i, n in c.items():
            share = n / total
            if share >= 0.01:
                assert abs(heavy[(topic, i)] - share) <= 0.05 * share
            if share < 0.005:
                assert (topic, i) not in heavy


def test_schema_drift(spark, tables):
    expected = Counter()
    for archive, declared in DECLARED.items():
        for r, (*_x, payload) in _valid(tables, archive):
            for image in ("before", "after"):
                img = payload.get(image)
                if isinstance(img, dict):
                    for f in img:
                        if f not in declared:
                            expected[(r["topic"], f, "undeclared")] += 1
                    for f in declared:
                        if f not in img:
                            expected[(r["topic"], f, "missing")] += 1
    assert rows(reports.schema_drift_report(spark, tables), ["topic", "field_name", "drift", "images"]) == \
        Counter({(*k, v): 1 for k, v in expected.items()})


def test_key_change_chains(spark, tables):
    edges = {}
    for r, (op, before, after, *_x) in sorted(_valid(tables, "mysql_topic"), key=lambda x: x[0]["kafka_offset"]):
        if op == "u" and before["id"] != after["id"]:
            edges[before["id"]] = after["id"]
    log = bf.changelog(_records(tables, "mysql_topic"), MIRROR)
    live = bf.latest(log, lambda r: r["id"], [])
    expected = Counter()
    for start in set(edges) - set(edges.values()):
        cur, seen, hops = start, {start}, 0
        while cur in edges and edges[cur] not in seen:
            cur = edges[cur]
            seen.add(cur)
            hops += 1
        expected[(start, cur, hops, cur in live)] += 1
    assert rows(history.key_change_chains(spark, tables), ["start_id", "final_id", "hops", "final_live"]) == expected


def test_lag_quantiles_and_distinct_estimates(spark, sf001):
    lags = defaultdict(list)
    ids = defaultdict(set)
    for archive in DECLARED:
        for r, (op, before, after, ts, *_x) in _valid(sf001, archive):
            t = bf.to_time(ts)
            lag = (r["kafka_timestamp"] - t) // bf.dt.timedelta(milliseconds=1)
            lags[(r["topic"], t.replace(minute=0, second=0, microsecond=0))].append(lag)
        for row in bf.changelog(_records(sf001, archive), MIRROR):
            ids[(row["topic"], row["source_time"].date())].add(row["id"])
    got = {(r["topic"], r["hour_start"]): r for r in reports.replication_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for k, values in lags.items():
        values.sort()
        r = got[k]
        assert r["records"] == len(values) and r["max_lag_ms"] == values[-1]
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(x - exact) for x in ranks) <= max(1, 0.01 * len(values)) + 1e-9
    est = {(r["topic"], r["day"]): r["ids_estimate"] for r in reports.approx_distinct_changed_ids(spark, sf001).collect()}
    assert set(est) == set(ids)
    for k, s in ids.items():
        assert abs(est[k] - len(s)) <= 0.02 * len(s)


def test_embedded_schema_versions(spark, tables):
    expected = {}
    for archive in DECLARED:
        for r in _records(tables, archive):
            if r["kafka_value"] is None:
                continue
            try:
                env = json.loads(bytes(r["kafka_value"]).decode())
            except Exception:
                continue
            if not isinstance(env, dict) or not isinstance(env.get("schema"), dict):
                continue
            after = [f for f in env["schema"].get("fields", []) if f.get("field") == "after"]
            fields = tuple(x["field"] for x in after[0].get("fields", [])) if after else ()
            k = (r["topic"], fields)
            n, lo, hi = expected.get(k, (0, r["kafka_timestamp"], r["kafka_timestamp"]))
            expected[k] = (n + 1, min(lo, r["kafka_timestamp"]), max(hi, r["kafka_timestamp"]))
    got = {(r["topic"], tuple(r["after_fields"])): (r["records"], r["first_seen"], r["last_seen"])
           for r in reports.embedded_schema_versions(spark, tables).collect()}
    assert got == expected
