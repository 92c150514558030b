"""Erasure of members that were deleted at the source from an archived topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.envelope import decode
from changeloom.plans import feeds
from changeloom.session import checkpoint_root, new_work_dir
from changeloom.sources.topics import RECORD_ID


def key_id(kafka_key: Column) -> Column:
    """``payload.id`` of a record's JSON key; NULL if it is no integer."""
    # Read as the only element of an array, a key followed by other text does not parse.
    parsed = F.try_parse_json(F.concat(F.lit("["), kafka_key.cast("string"), F.lit("]")))
    found = F.try_variant_get(parsed, "$[0].payload.id", "variant")
    only = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(only & (F.schema_of_variant(found) == "BIGINT"), F.try_variant_get(parsed, "$[0].payload.id", "bigint"))


def _deleted_ids(records: DataFrame) -> DataFrame:
    """Ids whose last change deletes them, or moves them to an id that is deleted in the end."""
    before, after, op = F.col("before_id"), F.col("after_id"), F.col("op")

    def change(of: Column, seq: int, deleted: Column, moved_to: Column) -> Column:
        return F.struct(of.alias("id"), F.lit(seq).alias("seq"), deleted.alias("deleted"), moved_to.alias("moved_to"))

    changes = records.where("valid").select("kafka_offset", "kafka_partition", F.inline(F.array_compact(F.array(
        F.when(before.isNotNull(), change(before, 0, op == "d", F.when(op == "u", after))),
        F.when(after.isNotNull(), change(after, 1, F.lit(False), F.lit(None).cast("long")))))))
    last = changes.groupBy("id").agg(F.max_by(
        F.struct("deleted", "moved_to"), F.struct("kafka_offset", "seq", "kafka_partition")).alias("last"))
    fates = last.select("id", "last.*").where("deleted OR moved_to IS NOT NULL").checkpoint()
    # Each round doubles how far every moved id looks ahead. An id without a fate here is alive.
    while not fates.where("moved_to IS NOT NULL").isEmpty():
        ahead = fates.select(F.col("id").alias("moved_to"), F.col("deleted").alias("gone"), F.col("moved_to").alias("next"))
        moved = fates.where("moved_to IS NOT NULL").join(ahead, "moved_to").select("id", F.col("gone").alias("deleted"), F.col("next").alias("moved_to"))
        fates = fates.where("moved_to IS NULL").union(moved).checkpoint()
    return fates.where("deleted").select("id")


def _matching(raw: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Whole records by their ids. Only the ids are held in memory; records, which are large, pass by unsorted."""
    return raw.join(ids.hint("shuffle_hash"), RECORD_ID, how).select(raw.columns)


def erase_deleted(raw: DataFrame, out: str) -> None:
    """Write ``raw`` without any record of deleted members to ``out``/archive.

    A valid change concerns the ids of its images, any other record the id in
    its key. Records without either go to ``out``/set_aside, since nobody can
    tell whose data they hold.
    """
    checkpoint_root(raw.sparkSession)
    found = decode(raw, feeds.mirror_spec(feeds.MYSQL_MEMBERS))
    records = found.select(*RECORD_ID, "valid", "op", F.col("before.id").cast("long").alias("before_id"),
                           F.col("after.id").cast("long").alias("after_id"), key_id(F.col("kafka_key")).alias("key_id")).checkpoint()
    concerned = F.when(F.col("valid"), F.array("before_id", "after_id")).otherwise(F.array("key_id"))
    of_deleted = records.select(*RECORD_ID, F.explode(F.array_distinct(F.array_compact(concerned))).alias("id")).join(
        _deleted_ids(records), "id", "left_semi").select(RECORD_ID)
    nobodys = records.where("NOT valid AND key_id IS NULL").select(RECORD_ID)
    gone = of_deleted.union(nobodys)
    copied = records.groupBy(RECORD_ID).count().where("count > 1").select(RECORD_ID)
    single = _matching(raw, gone.union(copied), "left_anti")
    one_of_each = _matching(raw, copied.join(gone, RECORD_ID, "left_anti"), "left_semi").dropDuplicates(RECORD_ID)
    single.union(one_of_each).write.parquet(f"{out}/archive")
    _matching(raw, nobodys, "left_semi").dropDuplicates(RECORD_ID).write.parquet(f"{out}/set_aside")


def erase_deleted_members(spark: SparkSession, tables: str) -> DataFrame:
    """The MySQL member topic as a new archive without any record of members deleted at the source."""
    out = new_work_dir(spark, "erase_deleted_members")
    erase_deleted(feeds.raw_topic(spark, tables, feeds.MYSQL_ARCHIVE), out)
    return spark.read.parquet(f"{out}/archive").select(*RECORD_ID, "kafka_key", "kafka_value", "kafka_timestamp")
