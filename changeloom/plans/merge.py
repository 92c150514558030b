"""One member table of both databases, each column from the one that set it last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.changelog import WRITE_KINDS, to_changelog
from changeloom.functions.envelope import decode, invalid, valid
from changeloom.operators.materialize import log_order
from changeloom.operators.ordered import Carry, carry, offset_chunk
from changeloom.plans import feeds
from changeloom.session import new_work_dir
from changeloom.sources.topics import RECORD_ID

MERGED = ("uid", "name", "age")


def current_since(log: DataFrame, key: str, values: tuple[str, ...]) -> DataFrame:
    """Current rows, with ``<value>_since``: the source time of the change that gave each value as it is.

    A value is set by a write that differs from the write before it, or that
    follows a deletion; writes that repeat it do not count.
    """
    image = F.struct("kind", *values)
    order = [F.col(c) for c in ("kafka_offset", "image_seq", "kafka_partition")]
    # A retraction by an update says nothing about values: they may stay.
    told = carry(log.withColumn("_chunk", offset_chunk()), [key], "_chunk", order, [Carry(F.when(F.col("kind") != "-U", image), "_before")])
    write, place = F.col("kind").isin(*WRITE_KINDS), log_order()

    def set_at(c: str):
        new = F.col("_before").isNull() | (F.col("_before.kind") == "-D") | ~F.col(f"_before.{c}").eqNullSafe(F.col(c))
        return F.max_by("source_time", F.when(write & new, place)).alias(f"{c}_since")

    found = told.groupBy(key).agg(F.max_by(image, place).alias("_last"), *(set_at(c) for c in values))
    return found.where(F.col("_last.kind").isin(*WRITE_KINDS)).select(
        key, *(F.col(f"_last.{c}").alias(c) for c in values), *(f"{c}_since" for c in values))


def merge_sources(left: DataFrame, right: DataFrame, key: str, values: tuple[str, ...], names: tuple[str, str]) -> DataFrame:
    """All keys of two tables of :func:`current_since`; of a row in both, each value that was set later.

    The left table wins ties. ``<value>_from`` names the table a value is from.
    """
    l, r = (side.select(key, F.struct("*").alias(name)) for side, name in ((left, "l"), (right, "r")))
    both = l.join(r, key, "full")
    from_left = {c: F.col("r").isNull() | (F.col("l").isNotNull() & (F.col(f"l.{c}_since") >= F.col(f"r.{c}_since"))) for c in values}
    return both.select(key, *(F.when(from_left[c], F.col(f"l.{c}")).otherwise(F.col(f"r.{c}")).alias(c) for c in values),
                       *(F.when(from_left[c], names[0]).otherwise(names[1]).alias(f"{c}_from") for c in values))


def merge_member_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the MySQL and SQL Server members into one master table and read it back."""
    work, sides = new_work_dir(spark, "merge_member_sources"), []
    for archive, spec in feeds.topic_feeds():
        found = decode(feeds.raw_topic(spark, tables, archive), spec)
        invalid(found).select(*RECORD_ID, "kafka_value", "reason").dropDuplicates(RECORD_ID).write.parquet(f"{work}/quarantine/{archive}")
        log = to_changelog(valid(found), spec, ("topic",)).dropDuplicates([*RECORD_ID, "image_seq"])
        sides.append(current_since(log, "id", MERGED))
    merged = merge_sources(*sides, "id", MERGED, ("mysql", "sqlserver"))
    merged.write.parquet(f"{work}/members")
    return spark.read.schema(merged.schema).parquet(f"{work}/members")
