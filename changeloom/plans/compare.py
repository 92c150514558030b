"""Reconciliation of member tables: feed state against targets and other feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.changelog import WRITE_KINDS
from changeloom.operators.materialize import latest_by_key
from changeloom.plans import feeds
from changeloom.plans.replication import mysql_current, sqlserver_current

COMPARED = ("uid", "name", "age")


def diff_by_key(left: DataFrame, right: DataFrame, key: str, only_left: str, only_right: str,
                columns=COMPARED) -> DataFrame:
    """Rows whose key is on one side only or whose ``columns`` differ (NULL-safe)."""
    l = left.select(key, F.lit(True).alias("_l"), *[F.col(c).alias(f"l_{c}") for c in columns])
    r = right.select(key, F.lit(True).alias("_r"), *[F.col(c).alias(f"r_{c}") for c in columns])
    j = l.join(r, key, "full_outer")
    differing = F.filter(F.array(*[F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c))
                                   for c in columns]), lambda x: x.isNotNull())
    status = (F.when(F.col("_r").isNull(), only_left).when(F.col("_l").isNull(), only_right)
              .when(F.size(differing) > 0, "differs"))
    out = j.select(key, status.alias("status"),
                   F.when(status == "differs", differing).otherwise(F.array().cast("array<string>"))
                   .alias("differing_columns"))
    return out.where(F.col("status").isNotNull())


def cross_source_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Ids on one side only, or disagreeing, between the current MySQL and SQL Server rows."""
    return diff_by_key(mysql_current(spark, tables), sqlserver_current(spark, tables), "id",
                       "left_only", "right_only")


def mirror_target_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """The existing target table against the state the MySQL feed implies."""
    target = spark.read.parquet(feeds.table_path(tables, feeds.TARGET_ROWS))
    state = mysql_current(spark, tables).withColumn("id", F.col("id").cast("long"))
    return diff_by_key(state, target, "id", "missing_in_target", "extra_in_target")


def mirror_onto_target(target: DataFrame, log: DataFrame, declared=COMPARED,
                       undeclared=("note", "row_updated")) -> DataFrame:
    """A keyed target after applying a changelog (bounded form of the mirror job).

    Keys the log addresses take the last addressing row's decision: a write
    sets the declared columns, a removal drops the row. The undeclared columns
    of a row already there last until it is first removed. Keys the log never
    addresses are unchanged.
    """
    written = latest_by_key(log, ["id"], [*declared]).withColumn("id", F.col("id").cast("long"))
    removal = ~F.col("kind").isin(*WRITE_KINDS) & ~F.col("same_key_update")
    addressed = log.groupBy(F.col("id").cast("long").alias("id")).agg(F.bool_or(removal).alias("removed"))
    kept = target.join(addressed, "id", "left_anti")
    lasting = target.join(addressed.where("NOT removed"), "id", "left_semi")
    updated = written.join(lasting.select("id", *undeclared), "id", "left")
    return kept.unionByName(updated.select(*kept.columns))


def mysql_mirror_state(spark: SparkSession, tables: str) -> DataFrame:
    """target_rows after the whole MySQL member feed, computed in one bounded pass."""
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    log = feeds.changelog(spark, tables, feeds.MYSQL_ARCHIVE, spec)
    target = spark.read.parquet(feeds.table_path(tables, feeds.TARGET_ROWS))
    return mirror_onto_target(target, log)


def two_hop_state(mysql_target: DataFrame, sqlserver_target: DataFrame) -> DataFrame:
    """Inner join of the two mirror targets on id, names joined with ``&``."""
    l = mysql_target.select(F.col("id").cast("long").alias("id"), "uid", F.col("name").alias("l_name"), "age")
    r = sqlserver_target.select(F.col("id").cast("long").alias("id"), F.col("name").alias("r_name"))
    return l.join(r, "id").select("id", "uid", F.concat("l_name", F.lit("&"), "r_name").alias("name"), "age")
