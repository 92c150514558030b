"""Keyed reductions of a changelog: current rows, versions, point-in-time views.

All of them are one ``groupBy`` with ``max_by``: Spark combines map-side
before the shuffle, so a hot key costs one partial row per input partition
rather than all of its changes in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.changelog import WRITE_KINDS
from changeloom.functions.envelope import ntz_literal

LOG_ORDER = ("kafka_offset", "image_seq", "kafka_partition")


def log_order(*names: str) -> Column:
    return F.struct(*[F.col(n) for n in (names or LOG_ORDER)])


def latest_by_key(log: DataFrame, keys: list[str], values: list[str],
                  order: Column | None = None, kind_col: str = "kind",
                  carry: list[str] = ()) -> DataFrame:
    """One row per key whose last addressing changelog row is a write.

    The last row in ``order`` (log order by default) decides: ``+I``/``+U``
    leaves that image's ``values``, ``-U``/``-D`` leaves nothing. Source times
    play no part. ``carry`` names further columns taken from the deciding row.
    """
    order = order if order is not None else log_order()
    packed = F.struct(F.col(kind_col).alias("_kind"), *[F.col(v) for v in [*values, *carry]])
    reduced = log.groupBy(*keys).agg(F.max_by(packed, order).alias("_last"))
    return (reduced.where(F.col("_last._kind").isin(*WRITE_KINDS))
            .select(*keys, *[F.col(f"_last.{v}").alias(v) for v in [*values, *carry]]))


def versions_by_time(log: DataFrame, time_col: str, key: str, values: list[str],
                     time_alias: str = "topic_timestamp") -> DataFrame:
    """Keyed on ``(time, key)``: one row per version key that ends written.

    Each changelog row addresses ``(its event's source time, its image key)``;
    a retraction only removes the version with exactly its own time.
    """
    log = log.withColumnRenamed(time_col, time_alias) if time_col != time_alias else log
    return latest_by_key(log, [time_alias, key], values)


def as_of(log: DataFrame, time_col: str, at) -> DataFrame:
    """Changelog rows whose source time is at or before ``at`` (TIMESTAMP_NTZ literal)."""
    return log.where(F.col(time_col) <= ntz_literal(at))
