"""Accounts and contacts of owners: feeds whose topics are keyed by owner.

A row that changes owner also changes partition, so offsets do not order its
changes. Positions in the source database's log do, over both feeds alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.changelog import WRITE_KINDS, to_changelog
from changeloom.functions.envelope import decode, invalid, valid
from changeloom.operators.joins import concat_names
from changeloom.operators.ordered import Carry, carry, rank_in_key
from changeloom.plans import feeds
from changeloom.session import new_work_dir
from changeloom.sources.topics import RAW_COLUMNS, RECORD_ID
from changeloom.spec import FeedSpec, cols

ACCOUNTS = FeedSpec(name="accounts", topic="cap3.crm.accounts", positioned=True,
                    columns=cols(("id", "BIGINT"), ("uid", "BIGINT"), ("name", "STRING"), ("balance", "BIGINT")))
CONTACTS = FeedSpec(name="contacts", topic="cap3.crm.contacts", positioned=True,
                    columns=cols(("id", "BIGINT"), ("uid", "BIGINT"), ("name", "STRING")))
ACCOUNTS_ARCHIVE, CONTACTS_ARCHIVE = "accounts_topic", "contacts_topic"

#: Bytes of a source log file whose changes of one row are gone through together.
LOG_STRETCH = 1 << 26
#: An owner's rows of one feed are joined in groups of about this many.
GROUP = 10_000


def source_place(op: Column) -> Column:
    """What orders changes as the source database made them; a row leaves one owner before it joins another."""
    return F.struct("source_file", "source_pos", "source_row", (op != "d").alias("not_delete"), "kafka_partition", "kafka_offset")


def log_stretch(place: str) -> Column:
    """A part of the source's log, for scans in its order."""
    return F.struct(F.col(f"{place}.source_file"), F.floor(F.col(f"{place}.source_pos") / LOG_STRETCH).alias("part"))


def decoded_records(raw: DataFrame, spec: FeedSpec, quarantine: str) -> DataFrame:
    """Valid records once each, with their ``place``; invalid ones go to ``quarantine``."""
    found = decode(raw.where(F.col("topic") == spec.topic), spec)
    invalid(found).select(*RECORD_ID, "kafka_value", "reason").dropDuplicates(RECORD_ID).write.parquet(quarantine)
    return valid(found).withColumn("place", source_place(F.col("op")))


def rekeyed(records: DataFrame, topic: str, partitions: int = 5) -> DataFrame:
    """A topic's valid records keyed by row id: all records of a row in one partition, in the order of the source.

    Every delete is followed by a tombstone. ``id``, ``op`` and ``event_no``,
    the number of a record among those of its row, come before the columns of
    the archive.
    """
    key = F.to_json(F.struct(F.struct(F.lit("struct").alias("type")).alias("schema"), F.struct("id").alias("payload")))
    once = records.select(*RECORD_ID, "place", F.coalesce("after.id", "before.id").alias("id"), "op", "kafka_value",
                          "kafka_timestamp").dropDuplicates(RECORD_ID).drop(*RECORD_ID)
    parts = F.when(F.col("op") == "d", F.array(F.struct("op", "kafka_value"), F.struct(
        F.lit(None).cast("string").alias("op"), F.lit(None).cast("binary").alias("kafka_value")))).otherwise(
            F.array(F.struct("op", "kafka_value")))
    rows = once.select("id", "place", "kafka_timestamp", F.posexplode(parts).alias("part", "record")).select(
        "id", "place", "part", "record.*", "kafka_timestamp", key.cast("binary").alias("kafka_key"),
        F.lit(topic).alias("topic"), F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int").alias("kafka_partition"),
        F.lit(0).alias("timestamp_type"), log_stretch("place").alias("stretch"))
    order = [F.col("place"), F.col("part")]
    numbered = rank_in_key(rank_in_key(rows, ["kafka_partition"], "stretch", order, "kafka_offset"), ["id"], "stretch", order, "event_no")
    return numbered.select("id", "op", "event_no", *RAW_COLUMNS)


def rekey_topic_by_row(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the accounts archive, keyed by owner, as one keyed by account, and list its records."""
    work = new_work_dir(spark, "rekey_topic_by_row")
    records = decoded_records(feeds.raw_topic(spark, tables, ACCOUNTS_ARCHIVE), ACCOUNTS, f"{work}/quarantine")
    found = rekeyed(records, ACCOUNTS.topic)
    found.write.parquet(f"{work}/archive")
    return spark.read.schema(found.schema).parquet(f"{work}/archive").select("id", "event_no", "op", "kafka_value")


def live_spans(log: DataFrame) -> DataFrame:
    """Every row image written, with where it begins (``since``) and where the row's next change ends it (``until``).

    ``log`` has ``place``, which orders all changes; an image that still
    stands has no ``until``.
    """
    staged = log.withColumn("since", F.struct("place", "image_seq")).withColumn("stretch", log_stretch("place"))
    spans = carry(staged, ["id"], "stretch", [F.col("since")], [Carry(F.col("since"), "until", reverse=True)])
    return spans.where(F.col("kind").isin(*WRITE_KINDS)).drop("stretch", "place")


def many_to_many_changes(left: DataFrame, right: DataFrame, on: str, group: int = GROUP) -> DataFrame:
    """Additions (``+``) to and retractions (``-``) from the join of two changing tables on a column that is no key.

    Both sides are spans of :func:`live_spans`. Two images are joined while
    both stand: the later one adds the pair, the first to end retracts it.
    Columns: ``op``, and the images ``l`` and ``r``. The left rows of a
    frequent value are dealt into groups, and the right ones sent to each, so
    that no value has to fit in one task. NULL matches nothing.
    """
    sizes = left.groupBy(on).agg(F.ceil(F.count("*") / group).cast("int").alias("groups")).where("groups > 1")
    named = lambda side, name: side.where(F.col(on).isNotNull()).select(on, F.struct("*").alias(name))
    l = named(left, "l").join(sizes, on, "left").withColumn(
        "part", F.when(F.col("groups").isNull(), 0).otherwise(F.pmod(F.xxhash64("l.id", "l.since"), F.col("groups"))).cast("int"))
    r = named(right, "r").join(sizes, on, "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.coalesce("groups", F.lit(1)) - 1)))
    before = lambda a, b: F.col(b).isNull() | (F.col(a) < F.col(b))
    pairs = l.drop("groups").join(r.drop("groups"), [on, "part"]).where(before("l.since", "r.until") & before("r.since", "l.until"))
    ended = F.col("l.until").isNotNull() | F.col("r.until").isNotNull()
    return pairs.select(F.explode(F.when(ended, F.array(F.lit("+"), F.lit("-"))).otherwise(F.array(F.lit("+")))).alias("op"), "l", "r")


def join_changelog_many_to_many(spark: SparkSession, tables: str) -> DataFrame:
    """Every addition to and retraction from the join of accounts and contacts on their owner."""
    work = new_work_dir(spark, "join_changelog_many_to_many")
    sides = []
    for side, (archive, spec) in enumerate(((ACCOUNTS_ARCHIVE, ACCOUNTS), (CONTACTS_ARCHIVE, CONTACTS))):
        records = decoded_records(feeds.raw_topic(spark, tables, archive), spec, f"{work}/quarantine/{spec.name}")
        log = to_changelog(records, spec, ("topic", "place")).dropDuplicates([*RECORD_ID, "image_seq"])
        # Positions of both feeds compare; accounts come first where they tie.
        place = F.struct("place.source_file", "place.source_pos", "place.source_row", "place.not_delete", F.lit(side).alias("side"),
                         "place.kafka_partition", "place.kafka_offset")
        sides.append(live_spans(log.withColumn("place", place)).select(*spec.column_names, "source_time", "since", "until"))
    return many_to_many_changes(*sides, "uid").select(
        "op", "l.uid", F.col("l.id").alias("account_id"), F.col("r.id").alias("contact_id"),
        concat_names(F.col("l.name"), F.col("r.name")).alias("name"), "l.balance", "l.source_time")
