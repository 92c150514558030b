"""Member history jobs: point-in-time tables, versions, lifetimes, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeloom.functions.changelog import WRITE_KINDS
from changeloom.functions.envelope import HOUR_MS, ntz_millis, utc_millis_to_ntz
from changeloom.operators.materialize import as_of, latest_by_key, log_order
from changeloom.operators.ordered import Carry, carry, offset_chunk
from changeloom.operators.timeline import deciding_spans, hour_steps, live_per_hour
from changeloom.plans import feeds
from changeloom.session import checkpoint_root, new_work_dir

# The instant the point-in-time reports rebuild tables at, UTC wall time.
AS_OF_DEFAULT = dt.datetime(2024, 3, 7, 12, 0, 0)

# Files that the rows of one day are spread over at most.
FILES_PER_DAY = 64


def _mysql_log(spark: SparkSession, tables: str, distinct: bool = False) -> DataFrame:
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    fn = feeds.distinct_changelog if distinct else feeds.changelog
    return fn(spark, tables, feeds.MYSQL_ARCHIVE, spec)


def snapshot_as_of_time(spark: SparkSession, tables: str, at: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The MySQL member table as it stood at source time ``at``."""
    log = as_of(_mysql_log(spark, tables), "source_time", at)
    return latest_by_key(log, ["id"], ["uid", "name", "age"])


def mirror_by_source_position(spark: SparkSession, tables: str) -> DataFrame:
    """Current MySQL member rows, ordering each row's changes by binlog position."""
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    log = feeds.changelog(spark, tables, feeds.MYSQL_ARCHIVE, spec,
                          extra=("source_file", "source_pos", "source_row"))
    order = F.struct("source_file", "source_pos", "source_row", "image_seq", "kafka_partition", "kafka_offset")
    return latest_by_key(log, ["id"], ["uid", "name", "age"], order=order)


def validity_ranges(spark: SparkSession, tables: str, offset_span: int | None = None) -> DataFrame:
    """One version per written image, valid from its source time to the next change's."""
    log = _mysql_log(spark, tables, distinct=True)
    chunk = offset_chunk(span=offset_span) if offset_span else offset_chunk()
    scanned = carry(log.withColumn("_chunk", chunk), ["id"], "_chunk",
                    [F.col("kafka_offset"), F.col("image_seq"), F.col("kafka_partition")],
                    [Carry(F.struct("source_time"), "_next", reverse=True)])
    return scanned.where(F.col("kind").isin(*WRITE_KINDS)).select(
        "id", "kafka_offset", "uid", "name", "age", F.col("source_time").alias("valid_from"),
        F.col("_next.source_time").alias("valid_to"), F.col("_next").isNull().alias("is_current"))


def deleted_rows_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid delete record with the deleted row's last image and time."""
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    dec = feeds.distinct_decoded(spark, tables, feeds.MYSQL_ARCHIVE, spec,
                                 ["valid", "op", "before", "source_time"])
    return dec.where("valid AND op = 'd'").select(
        "kafka_partition", "kafka_offset", "before.id", "before.uid", "before.name", "before.age",
        F.col("source_time").alias("deleted_at"))


def row_lifetimes(spark: SparkSession, tables: str) -> DataFrame:
    """Per id: inserts, updates, retractions and deletes, first and last change, liveness."""
    log = _mysql_log(spark, tables, distinct=True)
    order = log_order()
    return log.groupBy("id").agg(
        F.count(F.when(F.col("kind") == "+I", 1)).cast("long").alias("inserts"),
        F.count(F.when(F.col("kind") == "+U", 1)).cast("long").alias("updates"),
        F.count(F.when(F.col("kind") == "-U", 1)).cast("long").alias("update_retractions"),
        F.count(F.when(F.col("kind") == "-D", 1)).cast("long").alias("deletes"),
        F.min_by("source_time", order).alias("first_change"),
        F.max_by("source_time", order).alias("last_change"),
        F.max_by(F.col("kind").isin(*WRITE_KINDS), order).alias("is_live"))


def update_column_diff(spark: SparkSession, tables: str) -> DataFrame:
    """For every update, each declared column whose value changed, old and new as text."""
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    dec = feeds.distinct_decoded(spark, tables, feeds.MYSQL_ARCHIVE, spec, ["valid", "op", "before", "after"])
    diffs = F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").cast("string").alias("old_value"),
                        F.col(f"after.{c}").cast("string").alias("new_value")))
        for c in spec.column_names])
    return dec.where("valid AND op = 'u'").select(
        "kafka_partition", "kafka_offset", F.col("after.id").alias("id"),
        F.inline(F.filter(diffs, lambda d: d.isNotNull())))


def snapshot_spans(spark: SparkSession, tables: str, archive: str, offset_span: int | None = None) -> DataFrame:
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS if archive == feeds.MYSQL_ARCHIVE
                             else feeds.SQLSERVER_MEMBERS)
    log = feeds.distinct_changelog(spark, tables, archive, spec, extra=("topic",))
    return deciding_spans(log, ["id"], offset_span=offset_span)


def _daily_spans(spark: SparkSession, tables: str, offset_span: int | None = None) -> DataFrame:
    """Member rows with the first and last day (``start``, ``end``) at whose end they were live.

    ``last_day`` is the last day of the feed. Spans of one id share no day.
    """
    spans = snapshot_spans(spark, tables, feeds.MYSQL_ARCHIVE, offset_span)
    # The feed's last day: one aggregated row.
    last_day = F.lit(spans.agg(F.to_date(F.max("source_time"))).first()[0]).cast("date")
    # Day D's end instant D 23:59:59.999 is before ``until`` exactly when D <= date(until - 1 day).
    end = F.coalesce(F.to_date(utc_millis_to_ntz(ntz_millis(F.col("decides_until")) - F.lit(86_400_000))), last_day)
    return spans.where("is_live").select(
        "id", "uid", "name", "age", F.to_date("decides_from").alias("start"), F.least(end, last_day).alias("end"),
        last_day.alias("last_day")).where("start <= end")


def daily_snapshot_rows(spark: SparkSession, tables: str, offset_span: int | None = None) -> DataFrame:
    """The MySQL member table at the end of every UTC day of the feed's source time."""
    return _each_day(_daily_spans(spark, tables, offset_span))


def _each_day(spans: DataFrame) -> DataFrame:
    return spans.select(F.explode(F.sequence("start", "end")).alias("day"), "id", "uid", "name", "age")


def _by_day(rows: DataFrame, days: DataFrame, out: str) -> DataFrame:
    """Write one folder for each of the feed's ``days``, replacing those that are there, and read all back.

    A day without rows gets a folder too, so that rows of
    an earlier run do not stay. Ids are never NULL.
    """
    # A day is spread over several tasks, by id.
    part = F.pmod(F.xxhash64("id"), F.lit(FILES_PER_DAY))
    # One row without an id keeps the folder of a day; it is not read back.
    kept = rows.unionByName(days.select("day"), allowMissingColumns=True)
    (kept.repartition("day", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(out))
    return rows.sparkSession.read.schema(rows.schema).parquet(out).select(rows.columns).where("id IS NOT NULL")


def _days(spans: DataFrame) -> DataFrame:
    """All days from the first on which a row is live to the feed's last."""
    return spans.groupBy("last_day").agg(F.min("start").alias("first")).select(
        F.explode(F.sequence("first", "last_day")).alias("day"))


def daily_snapshots(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write one folder per day (replacing that day's folder on rerun) and read them back."""
    spans = _daily_spans(spark, tables)
    return _by_day(_each_day(spans), _days(spans), out or new_work_dir(spark, "daily_snapshots"))


def daily_delta_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Each day's net inserts, updates and deletes of the MySQL member table, one folder per day.

    Only days on which a span starts, or the day after one ends, can differ
    from the day before.
    """
    row, nothing = F.struct("uid", "name", "age"), F.lit(None).cast("struct<uid: int, name: string, age: int>")
    spans = _daily_spans(spark, tables)
    starts = spans.select(F.col("start").alias("day"), "id", row.alias("new"), nothing.alias("old"))
    ends = spans.where("end < last_day").select(F.date_add("end", 1).alias("day"), "id", nothing.alias("new"), row.alias("old"))
    days = starts.unionByName(ends).groupBy("day", "id").agg(
        F.any_value("new", F.lit(True)).alias("new"), F.any_value("old", F.lit(True)).alias("old"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    deltas = days.where(~F.col("new").eqNullSafe(F.col("old"))).select("day", "id", change.alias("change"), "new.*")
    return _by_day(deltas, _days(spans), out or new_work_dir(spark, "daily_delta_export"))


def live_row_count_timeline(spark: SparkSession, tables: str, offset_span: int | None = None) -> DataFrame:
    """Live member rows at the end of every hour of source time, per topic."""
    steps = [hour_steps(snapshot_spans(spark, tables, archive, offset_span))
             for archive in (feeds.MYSQL_ARCHIVE, feeds.SQLSERVER_ARCHIVE)]
    return live_per_hour(steps[0].unionByName(steps[1]))


def chain_ends(edges: DataFrame) -> DataFrame:
    """``start_id``, ``cur`` (the last id) and ``hops`` for every id of ``src`` that is no ``dst``.

    ``src`` is unique. Each round doubles how far every id looks ahead, so a
    chain takes as many rounds as its length has binary digits. What is then left
    leads into a circle and stops before the first id that would come again.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL").checkpoint()
    goes_on = edges.select(F.col("src").alias("dst"), F.lit(True).alias("moving"))
    heads = edges.join(goes_on, "dst", "left").select(
        "src", F.col("dst").alias("cur"), F.lit(1).alias("hops"), F.coalesce("moving", F.lit(False)).alias("moving")).checkpoint()
    waiting = -1
    while (left := heads.where("moving").count()) not in (0, waiting):
        waiting = left
        ahead = heads.select(F.col("src").alias("cur"), F.col("cur").alias("next"), F.col("hops").alias("more"), F.col("moving").alias("on"))
        heads = heads.where("NOT moving").union(heads.where("moving").join(ahead, "cur").select(
            "src", F.col("next").alias("cur"), (F.col("hops") + F.col("more")).alias("hops"), F.col("on").alias("moving"))).checkpoint()
    starts = heads.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_anti").withColumnRenamed("src", "start_id")
    ended = starts.where("NOT moving").select("start_id", "cur", "hops")
    circling = starts.where("moving").select("start_id")
    return ended if circling.isEmpty() else ended.union(_before_circles_close(edges, circling))


def _before_circles_close(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Where the walk from each start would come to an id again, found one edge at a time."""
    walkers = starts.select("start_id", F.col("start_id").alias("cur"), F.array("start_id").alias("seen"), F.lit(True).alias("moving"))
    while not walkers.where("moving").isEmpty():
        moves = ~F.array_contains("seen", F.col("dst"))
        walkers = walkers.where("NOT moving").union(walkers.where("moving").join(edges, F.col("cur") == F.col("src")).select(
            "start_id", F.when(moves, F.col("dst")).otherwise(F.col("cur")).alias("cur"),
            F.when(moves, F.array_append("seen", F.col("dst"))).otherwise(F.col("seen")).alias("seen"), moves.alias("moving"))).checkpoint()
    return walkers.select("start_id", "cur", (F.size("seen") - 1).alias("hops"))


def key_change_chains(spark: SparkSession, tables: str) -> DataFrame:
    """For each id that started a chain of key changes, the id its row finally carries."""
    spec = feeds.mirror_spec(feeds.MYSQL_MEMBERS)
    dec = feeds.distinct_decoded(spark, tables, feeds.MYSQL_ARCHIVE, spec, ["valid", "op", "before", "after"])
    moves = dec.where("valid AND op = 'u' AND before.id <> after.id")
    edges = moves.groupBy(F.col("before.id").alias("src")).agg(
        F.max_by(F.col("after.id"), F.struct("kafka_offset", "kafka_partition")).alias("dst"))
    current = latest_by_key(feeds.changelog(spark, tables, feeds.MYSQL_ARCHIVE, spec), ["id"], [])
    return (chain_ends(edges).join(current.select(F.col("id").alias("cur"), F.lit(True).alias("_live")), "cur", "left")
            .select("start_id", F.col("cur").alias("final_id"), F.col("hops").cast("int"),
                    F.coalesce("_live", F.lit(False)).alias("final_live")))
