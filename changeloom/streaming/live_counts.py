"""The hourly count of live rows, kept up to date while changes arrive.

Every micro-batch looks only at the rows it changes: it compares when they
were live by all earlier changes with when they are live now, and writes the
difference for each hour. A late change thus corrects every hour it affects.
The counts are the sums of what all batches wrote; a replayed batch replaces
its own part.

Hours that lie further back than the lateness are closed. A change that is later
still is reported, and counts from the first open instant on. Changes that
decided closed hours alone are thus no longer needed, and from time to time the
others are written to a new folder, from which later batches start.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeloom.functions.changelog import to_changelog
from changeloom.functions.envelope import decode, ntz_millis, utc_millis_to_ntz, valid
from changeloom.operators.timeline import deciding_spans, hour_steps, live_per_hour
from changeloom.sinks.runs import mark, marks
from changeloom.sources.topics import RECORD_ID
from changeloom.spec import FeedSpec
from changeloom.streaming.replication import Trigger

CHANGE = [*RECORD_ID, "image_seq"]
CHANGES_SCHEMA = "topic STRING, kafka_partition INT, kafka_offset BIGINT, image_seq INT, id INT, kind STRING, source_time TIMESTAMP_NTZ"
COLUMNS = [column.split()[0] for column in CHANGES_SCHEMA.split(", ")]
STEPS_SCHEMA = "topic STRING, hour BIGINT, step BIGINT"
#: How far behind the newest change another one may be and still correct the hours it affects.
LATENESS = dt.timedelta(days=7)
#: Batches after which the changes still needed are written together.
GATHER_EVERY = 100


def _open_from(spark: SparkSession, work: str, batch_id: int, lateness: dt.timedelta) -> int | None:
    """The first instant that changes may still correct, in epoch milliseconds; None before the first change."""
    seen = (name.split("-") for name in marks(spark, f"{work}/newest"))
    newest = max((int(time) for batch, time in seen if int(batch) < batch_id), default=None)
    return None if newest is None else newest - lateness // dt.timedelta(milliseconds=1)


def _earlier(spark: SparkSession, work: str, gathered: int, batch_id: int) -> DataFrame:
    """The changes before a batch that still matter: those gathered before batch ``gathered``, and all after them."""
    later = spark.read.schema(f"{CHANGES_SCHEMA}, batch BIGINT").parquet(f"{work}/changes").where(
        F.col("batch").between(gathered, batch_id - 1)).drop("batch")
    return spark.read.schema(CHANGES_SCHEMA).parquet(f"{work}/gathered/before={gathered}").unionByName(later)


def _spans(log: DataFrame) -> DataFrame:
    return deciding_spans(log.dropDuplicates(CHANGE), ["topic", "id"])


def prepare(spark: SparkSession, work: str) -> None:
    """Create the tables that batches add to; they may be there already."""
    for path, schema in (("changes/batch=-1", CHANGES_SCHEMA), ("steps/batch=-1", STEPS_SCHEMA), ("gathered/before=0", CHANGES_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{work}/{path}")


def count_batch(spec: FeedSpec, work: str, lateness: dt.timedelta = LATENESS,
                gather_every: int = GATHER_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for raw records; ``work`` keeps the changes, the steps and the late changes.

    Changes beyond ``lateness`` are listed in ``work``/late, with their own time.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"batch={batch_id}"
        open_from = _open_from(spark, work, batch_id, lateness)
        gathered = batch_id // gather_every * gather_every
        if gathered == batch_id > 0:
            spans = _spans(_earlier(spark, work, gathered - gather_every, batch_id))
            until, opened = ntz_millis(F.col("decides_until")), F.lit(open_from).cast("long")
            needed = until.isNull() | (until > F.greatest(ntz_millis(F.col("decides_from")), opened))
            spans.where(needed).select(COLUMNS).write.mode("overwrite").parquet(f"{work}/gathered/before={gathered}")
        earlier = _earlier(spark, work, gathered, batch_id)

        given = to_changelog(valid(decode(batch, spec)), spec, ("topic",)).select(COLUMNS).withColumn("given_time", F.col("source_time"))
        if open_from is not None:
            given = given.withColumn("source_time", F.greatest("source_time", utc_millis_to_ntz(F.lit(open_from))))
        given.write.mode("overwrite").parquet(f"{work}/changes/{own}")
        new = spark.read.schema(f"{CHANGES_SCHEMA}, given_time TIMESTAMP_NTZ").parquet(f"{work}/changes/{own}")
        newest = new.agg(F.max(ntz_millis(F.col("source_time")))).first()[0]
        if newest is not None:
            mark(spark, f"{work}/newest", f"{batch_id}-{newest}")
        late = new.where("given_time < source_time").withColumn("source_time", F.col("given_time"))
        late.select(COLUMNS).write.mode("overwrite").parquet(f"{work}/late/{own}")

        new = new.select(COLUMNS)
        before = earlier.join(new.select("topic", "id").distinct(), ["topic", "id"], "left_semi").select(COLUMNS)
        was, now = (hour_steps(_spans(log)) for log in (before, before.union(new)))
        (now.union(was.withColumn("step", -F.col("step"))).groupBy("topic", "hour").agg(F.sum("step").alias("step"))
         .write.mode("overwrite").parquet(f"{work}/steps/{own}"))
    return apply


def start_live_counts(raw: DataFrame, spec: FeedSpec, work: str, query_name: str = "live_row_count",
                      trigger: Trigger = Trigger(), **options) -> StreamingQuery:
    """Count the live rows of all topics in the stream ``raw``, whose images ``spec`` describes.

    ``options`` are those of :func:`count_batch`.
    """
    prepare(raw.sparkSession, work)
    writer = (raw.writeStream.queryName(query_name).option("checkpointLocation", f"{work}/checkpoint")
              .foreachBatch(count_batch(spec, work, **options)))
    return trigger.apply(writer).start()


def read_live_counts(spark: SparkSession, work: str) -> DataFrame:
    """The counts as of the last finished batch."""
    return live_per_hour(spark.read.schema(STEPS_SCHEMA).parquet(f"{work}/steps"))
