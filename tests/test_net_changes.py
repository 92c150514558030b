"""Net changes per day and per id, and counts of rejected records, against the tables they sum up."""

import datetime as dt

from changeloom.plans import changes, history


def test_deltas_applied_day_by_day_give_the_snapshots(spark, tables):
    snapshots = {}
    for r in history.daily_snapshots(spark, tables).collect():
        snapshots.setdefault(r.day, {})[r.id] = (r.uid, r.name, r.age)
    deltas = {}
    for r in history.daily_delta_export(spark, tables).collect():
        deltas.setdefault(r.day, []).append(r)
    state = {}
    day, last = min(deltas), max(snapshots)
    while day <= last:
        for r in deltas.get(day, []):
            assert (r.id in state) == (r.change != "insert")
            if r.change == "delete":
                del state[r.id]
            else:
                assert state.get(r.id) != (r.uid, r.name, r.age)
                state[r.id] = (r.uid, r.name, r.age)
        assert state == snapshots.get(day, {})
        day += dt.timedelta(days=1)


def test_reason_counts_cover_the_quarantine(spark, tables):
    counts = changes.quarantine_reason_counts(spark, tables).collect()
    assert sum(r.records for r in counts) == changes.cdc_quarantine(spark, tables).count() > 0
    assert {r.reason for r in counts} <= {"not_json", "no_wrapper", "bad_op", "missing_image", "bad_id", "bad_field",
                                          "bad_source_time"}
