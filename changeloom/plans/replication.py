"""Keyed replication results computed as bounded jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators.materialize import latest_by_key, versions_by_time
from changeloom.plans import feeds


def mysql_current(spark: SparkSession, tables: str) -> DataFrame:
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    log = feeds.changelog(spark, tables, feeds.MYSQL_ARCHIVE, spec)
    return latest_by_key(log, ["id"], ["uid", "name", "age"])


def sqlserver_current(spark: SparkSession, tables: str) -> DataFrame:
    spec = feeds.mirror_spec(feeds.SQLSERVER_MEMBERS)
    log = feeds.changelog(spark, tables, feeds.SQLSERVER_ARCHIVE, spec)
    return latest_by_key(log, ["id"], ["uid", "name", "age"])


def mirror_latest_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Current MySQL member rows by id, as a snapshot with no prior target."""
    return mysql_current(spark, tables)


def history_by_source_time(spark: SparkSession, tables: str) -> DataFrame:
    """SQL Server member versions keyed on (source time, id)."""
    spec = feeds.mirror_spec(feeds.SQLSERVER_MEMBERS)
    log = feeds.changelog(spark, tables, feeds.SQLSERVER_ARCHIVE, spec)
    return versions_by_time(log, "source_time", "id", ["name", "age"])


def mysql_history(spark: SparkSession, tables: str) -> DataFrame:
    """MySQL member versions keyed on (source time, id)."""
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    log = feeds.changelog(spark, tables, feeds.MYSQL_ARCHIVE, spec)
    return versions_by_time(log, "source_time", "id", ["name", "age"])
