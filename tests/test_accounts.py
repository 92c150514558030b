"""Account and contact jobs against a replay of all records in plain Python."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeloom.plans import accounts
from changeloom.plans.feeds import table_path
from changeloom.session import new_work_dir
from changeloom.sources.topics import stream_archive
from changeloom.streaming.balances import OwnerBalances, owner_balance_stream, start_owner_balances
from changeloom.streaming.replication import Trigger
from tests.bruteforce import distinct, load, to_time
from tests.helpers import rows


def whole(x):
    return isinstance(x, int) and not isinstance(x, bool) and -2 ** 63 <= x < 2 ** 63


def events(path, fields):
    """(place, op, before, after, time, value) of every valid record, in source order."""
    found = []
    for r in distinct(load(path)):
        try:
            value = json.loads(r["kafka_value"])
            payload, source = value["payload"], value["payload"]["source"]
            assert "schema" in value and payload["op"] in ("c", "r", "u", "d") and whole(source["ts_ms"])
            images = [payload[x] if payload["op"] in ops else None for x, ops in (("before", "ud"), ("after", "cru"))]
            for image in (x for x, ops in zip(images, ("ud", "cru")) if payload["op"] in ops):
                assert whole(image["id"]) and all(image.get(f) is None or whole(image[f]) for f in fields if f != "name")
                assert image.get("name") is None or isinstance(image["name"], str)
            assert isinstance(source["file"], str) and whole(source["pos"]) and whole(source["row"])
        except (AssertionError, KeyError, TypeError, ValueError):
            continue
        place = (source["file"], source["pos"], source["row"], payload["op"] != "d", r["kafka_partition"], r["kafka_offset"])
        found.append((place, payload["op"], *images, to_time(source["ts_ms"]), bytes(r["kafka_value"])))
    return sorted(found, key=lambda x: x[0])


def test_topic_keyed_by_account(spark, tables):
    wanted, count = {}, Counter()
    for _, op, before, after, _, value in events(table_path(tables, "accounts_topic"), ["uid", "name", "balance"]):
        key = (after or before)["id"]
        for row in [(op, value)] + [(None, None)] * (op == "d"):
            count[key] += 1
            wanted[key, count[key]] = row
    found = accounts.rekey_topic_by_row(spark, tables).collect()
    assert {(r.id, r.event_no): (r.op, r.kafka_value and bytes(r.kafka_value)) for r in found} == wanted
    assert len(found) == len(wanted) > 50


def test_archive_by_account_is_in_source_order(spark, sf001):
    records = accounts.decoded_records(accounts.feeds.raw_topic(spark, sf001, "accounts_topic"), accounts.ACCOUNTS, f"{new_work_dir(spark, 'q')}/q")
    found = accounts.rekeyed(records, "t").toPandas()
    assert not found.duplicated(["kafka_partition", "kafka_offset"]).any()
    assert (found.groupby("id").kafka_partition.nunique() == 1).all()
    assert found.sort_values("kafka_offset").groupby("id").event_no.apply(lambda x: x.is_monotonic_increasing).all()


@pytest.mark.parametrize("group", [accounts.GROUP, 5])
def test_many_to_many_join_changes(spark, tables, group, monkeypatch):
    monkeypatch.setattr(accounts.many_to_many_changes, "__defaults__", (group,))
    both = [(e[0][:4] + (side,) + e[0][4:], side, *e[1:5]) for side, (name, fields) in enumerate(
        (("accounts_topic", ["uid", "name", "balance"]), ("contacts_topic", ["uid", "name"])))
        for e in events(table_path(tables, name), fields)]
    live, wanted = ({}, {}), Counter()

    def emit(op, side, row):
        for other in live[1 - side].values():
            if row[0]["uid"] is not None and row[0].get("uid") == other[0].get("uid"):
                (a, time), (c, _) = (row, other) if side == 0 else (other, row)
                name = None if a.get("name") is None or c.get("name") is None else f"{a['name']}&{c['name']}"
                wanted[op, a["uid"], a["id"], c["id"], name, a.get("balance"), time] += 1

    for _, side, op, before, after, time in sorted(both, key=lambda x: x[0]):
        for image, writes in ((before, False), (after, True)):
            if image is not None:
                image.setdefault("uid", None)
                if image["id"] in live[side]:
                    emit("-", side, live[side].pop(image["id"]))
                if writes:
                    emit("+", side, (image, time))
                    live[side][image["id"]] = (image, time)
    assert rows(accounts.join_changelog_many_to_many(spark, tables)) == wanted


def balances(path):
    live = {}
    for _, _, before, after, _, _ in events(path, ["uid", "name", "balance"]):
        for image, kept in ((before, False), (after, True)):
            if image is not None:
                live.pop(image["id"], None)
                if kept:
                    live[image["id"]] = image
    owners = {}
    for image in live.values():
        owners.setdefault(image.get("uid"), []).append(image.get("balance"))
    known = {uid: [b for b in found if b is not None] for uid, found in owners.items()}
    return {(uid, len(found), sum(known[uid]) if known[uid] else None): 1 for uid, found in owners.items()}


def test_balances_of_owners(spark, tables):
    assert rows(owner_balance_stream(spark, tables)) == balances(table_path(tables, "accounts_topic"))


def test_balances_do_not_depend_on_the_order_of_files(spark, odd):
    work, path = new_work_dir(spark, "balances"), table_path(odd, "accounts_topic")
    raw = spark.read.parquet(path)
    for part in (2, 0, 1):
        raw.where(F.col("kafka_offset") % 3 == part).coalesce(1).write.mode("append").parquet(f"{work}/topic")
        totals = OwnerBalances(spark, work)
        start_owner_balances(stream_archive(spark, f"{work}/topic"), totals, trigger=Trigger(available_now=True)).awaitTermination()
    assert rows(totals.read()) == balances(path)
