"""A plain-Python statement of the decoding and reduction rules, record by
record, used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
EPOCH = dt.datetime(1970, 1, 1)


def load(path):
    return pq.read_table(path).to_pylist()


def distinct(rows):
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX


def validate(value: bytes | None, columns: dict[str, str], key: str = "id"):
    """(op, before, after, source_ts_ms, envelope_ts_ms, payload) or (None, reason)."""
    try:
        env = json.loads(bytes(value).decode("utf-8"))
    except Exception:
        return None, "malformed"
    if not isinstance(env, dict) or "schema" not in env or "payload" not in env:
        return None, "wrapper"
    p = env["payload"]
    if not isinstance(p, dict):
        return None, "payload"
    op = p.get("op")
    if op not in ("c", "r", "u", "d"):
        return None, "op"
    images = {}
    for name, needed in (("before", op in ("u", "d")), ("after", op in ("c", "r", "u"))):
        if not needed:
            images[name] = None
            continue
        img = p.get(name)
        if not isinstance(img, dict):
            return None, f"missing {name}"
        if not _is_int(img.get(key)):
            return None, f"{name} key"
        for col, typ in columns.items():
            v = img.get(col)
            if v is None:
                continue
            if typ == "INT" and not _is_int(v):
                return None, f"{name}.{col}"
            if typ == "STRING" and not isinstance(v, str):
                return None, f"{name}.{col}"
        images[name] = {c: img.get(c) for c in columns}
    src = p.get("source")
    ts = src.get("ts_ms") if isinstance(src, dict) else None
    if not (isinstance(ts, int) and not isinstance(ts, bool)):
        return None, "ts"
    outer = p.get("ts_ms") if isinstance(p.get("ts_ms"), int) else None
    return (op, images["before"], images["after"], ts, outer, p), None


def to_time(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def decoded(rows, columns):
    out = []
    for r in distinct(rows):
        if r["kafka_value"] is None:
            continue
        res, _ = validate(r["kafka_value"], columns)
        if res is not None:
            out.append((r, res))
    return out


def changelog(rows, columns):
    log = []
    for r, (op, before, after, ts, _, _) in decoded(rows, columns):
        base = {"source_time": to_time(ts), "kafka_partition": r["kafka_partition"], "kafka_offset": r["kafka_offset"],
                "topic": r["topic"], "kafka_timestamp": r["kafka_timestamp"]}
        if op in ("u", "d"):
            log.append({"kind": "-U" if op == "u" else "-D", **before, **base, "image_seq": 0,
                        "same_key_update": op == "u" and after["id"] == before["id"]})
        if op in ("c", "r", "u"):
            log.append({"kind": "+I" if op in ("c", "r") else "+U", **after, **base, "image_seq": 1,
                        "same_key_update": False})
    return log


def order(row):
    return (row["kafka_offset"], row["image_seq"], row["kafka_partition"])


def latest(log, keyf, values):
    last = {}
    for row in sorted(log, key=order):
        last[keyf(row)] = row
    return {k: tuple(r[v] for v in values) for k, r in last.items() if r["kind"] in ("+I", "+U")}


def join_walk(left_log, right_log, clock="source_time"):
    """Per id, the merged walk in the order of ``clock``; returns list of (op, joined tuple)."""
    def with_run(log):
        by_id = {}
        for row in sorted(log, key=order):
            by_id.setdefault(row["id"], []).append(row)
        out = []
        for rows in by_id.values():
            run = None
            for row in rows:
                ms = (row[clock] - EPOCH) // dt.timedelta(milliseconds=1)
                run = ms if run is None else max(run, ms)
                out.append({**row, "_run": run})
        return out
    events = [{**r, "_side": 0} for r in with_run(left_log)] + [{**r, "_side": 1} for r in with_run(right_log)]
    by_id = {}
    for e in events:
        by_id.setdefault(e["id"], []).append(e)
    result, upserts = [], []
    for key, evs in by_id.items():
        evs.sort(key=lambda e: (e["_run"], e["_side"], e["kafka_offset"], e["image_seq"], e["kafka_partition"]))
        left = right = None
        for e in evs:
            live = e["kind"] in ("+I", "+U")
            before = (left, right)
            if e["_side"] == 0:
                if left is not None and right is not None:
                    result.append(("-", _j(left, right)))
                left = e if live else None
                if left is not None and right is not None:
                    result.append(("+", _j(left, right)))
            else:
                if right is not None and left is not None:
                    result.append(("-", _j(left, right)))
                right = e if live else None
                if right is not None and left is not None:
                    result.append(("+", _j(left, right)))
            had = before[0] is not None and before[1] is not None
            has = left is not None and right is not None
            if live and has:
                upserts.append((key, 0, _j(left, right)))
            elif had and not has and not e["same_key_update"]:
                upserts.append((key, 1, _j(*before)))
    return result, upserts


def _j(left, right):
    name = None if left["name"] is None or right["name"] is None else f"{left['name']}&{right['name']}"
    return (left["id"], left["uid"], name, left.get("delete_flag"), left.get("update_flag"),
            left.get("insert_flag"), left["age"], left["source_time"])
