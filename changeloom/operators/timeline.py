"""Point-in-time state from a changelog whose source clock may step back.

The table "as of time T" keeps the changelog rows with source time at or
before T and lets the last of them in log order decide each key. Because a
later row can carry an earlier time, that is not a prefix of the log. Row
``r`` decides its key at T exactly when ``time(r) <= T`` and every later row
of the key has time after T, that is for T in ``[time(r), m)`` where ``m`` is
the least time among the key's later rows. One reverse running minimum per
key (a balanced :func:`~changeloom.operators.ordered.carry`) therefore turns a
changelog into *deciding spans*, from which any number of points in time can
be answered with a range condition instead of a replay per point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeloom.functions.changelog import WRITE_KINDS
from changeloom.functions.envelope import HOUR_MS, ntz_millis, utc_millis_to_ntz
from changeloom.operators.ordered import Carry, carry, offset_chunk


def deciding_spans(log: DataFrame, keys: list[str], time_col: str = "source_time",
                   order: list[str] = ("kafka_offset", "image_seq", "kafka_partition"),
                   offset_span: int | None = None) -> DataFrame:
    """Add ``decides_from`` and ``decides_until`` (exclusive; NULL when open).

    ``decides_until <= decides_from`` means the row never decides. ``is_live``
    tells whether the row leaves its key present.
    """
    chunk = offset_chunk(span=offset_span) if offset_span else offset_chunk()
    scanned = carry(log.withColumn("_chunk", chunk), keys, "_chunk", [F.col(c) for c in order],
                    [Carry(F.col(time_col), "_later_min", mode="min", reverse=True)])
    return scanned.drop("_chunk").select(
        "*", F.col(time_col).alias("decides_from"), F.col("_later_min").alias("decides_until"),
        F.col("kind").isin(*WRITE_KINDS).alias("is_live")).drop("_later_min")


def live_at(spans: DataFrame, at_col: F.Column) -> F.Column:
    """Condition: the row decides its key at instant ``at_col`` and leaves it present."""
    return (F.col("is_live") & (F.col("decides_from") <= at_col)
            & (F.col("decides_until").isNull() | (at_col < F.col("decides_until"))))


def hour_steps(spans: DataFrame) -> DataFrame:
    """``topic``, ``hour`` (since the epoch) and ``step``: how many more rows are live at its end than an hour before.

    Every hour with a change has a row. Steps of different keys add up.
    """
    hour = F.lit(HOUR_MS)
    first = F.floor(ntz_millis(F.col("decides_from")) / hour)
    # Hour H counts the row while its last instant is before ``until``, that is up to the hour before it.
    past = F.floor(ntz_millis(F.col("decides_until")) / hour)
    counts = F.col("is_live") & (past.isNull() | (first < past))
    steps = F.array(F.struct(first.alias("hour"), F.when(counts, 1).otherwise(0).alias("step")),
                    F.when(counts & past.isNotNull(), F.struct(past.alias("hour"), F.lit(-1).alias("step"))))
    return spans.select("topic", F.inline(F.array_compact(steps))).groupBy("topic", "hour").agg(F.sum("step").alias("step"))


def live_per_hour(steps: DataFrame) -> DataFrame:
    """``topic``, ``hour_start`` and ``live_rows`` for every hour from a topic's first step to its last.

    The running sum is over hours, of which even a long feed has few.
    """
    per_hour = steps.groupBy("topic", "hour").agg(F.sum("step").alias("step"))
    hours = per_hour.groupBy("topic").agg(F.explode(F.sequence(F.min("hour"), F.max("hour"))).alias("hour"))
    so_far = Window.partitionBy("topic").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(per_hour, ["topic", "hour"], "left").select(
        "topic", utc_millis_to_ntz(F.col("hour") * F.lit(HOUR_MS)).alias("hour_start"),
        F.sum(F.coalesce("step", F.lit(0))).over(so_far).alias("live_rows"))
