"""Hourly live counts with changes that come too late."""

import datetime as dt
import json

from changeloom.plans import feeds
from changeloom.session import new_work_dir
from changeloom.sources.topics import RAW_SCHEMA
from changeloom.streaming.live_counts import count_batch, prepare, read_live_counts

HOUR = 3_600_000


def record(offset, op, key, hour):
    """A made-up change record."""
    image = {"id": key}
    value = {"schema": {}, "payload": {"op": op, "before": image, "after": image, "source": {"ts_ms": hour * HOUR}}}
    return (None, json.dumps(value).encode(), "t", 0, offset, dt.datetime(2024, 3, 4), 0)


def test_closed_hours_stay_and_too_late_changes_count_from_the_first_open_one(spark):
    batches = [[record(1, "c", 1, 0), record(2, "c", 2, 1)], [record(3, "c", 3, 10)], [record(4, "d", 1, 9), record(5, "d", 2, 2)],
               [record(5, "d", 2, 2), record(1, "c", 1, 0)], [record(6, "u", 3, 11)]]
    for every in (1, 2, 100):
        work = new_work_dir(spark, "late-counts")
        prepare(spark, work)
        apply = count_batch(feeds.mirror_spec(feeds.MYSQL_MEMBERS), work, dt.timedelta(hours=4), every)
        for number, records in enumerate(batches):
            for _ in range(2 if number == 2 else 1):  # a replayed batch changes nothing
                apply(spark.createDataFrame(records, RAW_SCHEMA), number)
        # Id 2 is deleted at hour 2, which is closed since the change of hour 10: it counts from hour 6 on.
        assert [r.live_rows for r in read_live_counts(spark, work).orderBy("hour_start").collect()] == [1, 2, 2, 2, 2, 2, 1, 1, 1, 0, 1, 1]
        late = spark.read.parquet(f"{work}/late").where("batch = 2").collect()
        assert [(r.id, r.source_time.hour) for r in late] == [(2, 2)]
