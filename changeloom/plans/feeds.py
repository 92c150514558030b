"""The member feeds and how to load them from a folder of archived topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.functions.changelog import to_changelog
from changeloom.functions.envelope import decode, valid
from changeloom.sources.topics import RECORD_ID as RECORD_KEY
from changeloom.sources.topics import read_archive
from changeloom.spec import FeedSpec, cols

# Row images of the captured MySQL members table.
MYSQL_MEMBERS = FeedSpec(
    name="mysql_members", topic="cap1.crm.members",
    columns=cols(("id", "INT"), ("uid", "INT"), ("name", "STRING"), ("delete_flag", "INT"),
                 ("update_flag", "INT"), ("insert_flag", "INT"), ("age", "INT")))

# Row images of the captured SQL Server members table.
SQLSERVER_MEMBERS = FeedSpec(
    name="sqlserver_members", topic="cap2.crm.dbo.members",
    columns=cols(("id", "INT"), ("uid", "INT"), ("name", "STRING"), ("age", "INT")))

# Columns the mirror jobs declare for both feeds.
MIRROR_COLUMNS = ("id", "uid", "name", "age")

MYSQL_ARCHIVE = "mysql_topic"
SQLSERVER_ARCHIVE = "sqlserver_topic"
TARGET_ROWS = "target_rows"
FEED_CATALOG = "feed_catalog"


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def raw_topic(spark: SparkSession, tables: str, archive: str) -> DataFrame:
    return read_archive(spark, table_path(tables, archive))


def mirror_spec(feed: FeedSpec) -> FeedSpec:
    return feed.only(*MIRROR_COLUMNS)


def decoded(spark: SparkSession, tables: str, archive: str, spec: FeedSpec,
            keep_payload: bool = False) -> DataFrame:
    """Every record of an archive, decoded (copies still present)."""
    return decode(raw_topic(spark, tables, archive), spec, keep_payload)


def distinct_decoded(spark: SparkSession, tables: str, archive: str, spec: FeedSpec,
                     columns: list | None = None, keep_payload: bool = False) -> DataFrame:
    """One decoded row per record identity, narrowed to ``columns`` first so
    that collapsing copies shuffles small rows, not raw envelopes."""
    dec = decoded(spark, tables, archive, spec, keep_payload)
    if columns is not None:
        dec = dec.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return dec.dropDuplicates(RECORD_KEY)


def topic_feeds():
    """(archive, mirror spec) for both member topics."""
    return [(MYSQL_ARCHIVE, mirror_spec(MYSQL_MEMBERS)), (SQLSERVER_ARCHIVE, mirror_spec(SQLSERVER_MEMBERS))]


def changelog(spark: SparkSession, tables: str, archive: str, spec: FeedSpec,
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Changelog of an archive's valid records.

    Copies of a record expand to identical changelog rows; consumers that
    reduce per key absorb them, and counting consumers drop them on the
    narrow changelog rather than shuffling raw envelopes.
    """
    return to_changelog(valid(decoded(spark, tables, archive, spec)), spec, extra)


def distinct_changelog(spark: SparkSession, tables: str, archive: str, spec: FeedSpec,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """The changelog with each record's rows once, collapsed on the record
    identity plus ``image_seq``."""
    with_topic = tuple(extra) if "topic" in extra else ("topic", *extra)
    log = changelog(spark, tables, archive, spec, with_topic)
    out = log.dropDuplicates([*RECORD_KEY, "image_seq"])
    return out if "topic" in extra else out.drop("topic")
