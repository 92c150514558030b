"""Monitoring and audit reports over the archived member topics.

Every report reads whole archives. Counts are over distinct records: copies
of a record are collapsed on narrow decoded rows, after decoding, so the
shuffle moves a few columns per record instead of the raw envelope.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.changelog import KINDS
from changeloom.functions.envelope import HOUR_MS, MINUTE_MS, ntz_millis, truncate_ntz, utc_millis_to_ntz
from changeloom.operators.ordered import Carry, carry, offset_chunk
from changeloom.plans import feeds
from changeloom.session import checkpoint_root
from changeloom.sources.topics import RECORD_ID


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_id() -> F.Column:
    """The row a record is about: the after image's key, else the before image's."""
    return F.coalesce(F.col("after.id"), F.col("before.id"))


def snapshot_initial_load(spark: SparkSession, tables: str) -> DataFrame:
    """Each topic's table as its initial snapshot (op ``r`` records) delivered it."""
    parts = []
    for archive, spec in feeds.topic_feeds():
        dec = feeds.decoded(spark, tables, archive, spec).where("valid AND op = 'r'")
        parts.append(dec.groupBy("topic", F.col("after.id").alias("id")).agg(
            F.max_by(F.struct("after.uid", "after.name", "after.age", "source_time"),
                     F.struct("kafka_offset", "kafka_partition")).alias("_last")))
    return _union(parts).select("topic", "id", "_last.uid", "_last.name", "_last.age",
                                F.col("_last.source_time").alias("snapshot_time"))


def snapshot_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: snapshot records and ids, whether the snapshot was marked finished."""
    parts = []
    for archive, spec in feeds.topic_feeds():
        dec = feeds.distinct_decoded(spark, tables, archive, spec,
                                     ["valid", "op", "after", "snapshot", "source_time"]).where("valid")
        parts.append(dec.groupBy("topic").agg(
            F.count(F.when(F.col("op") == "r", 1)).alias("snapshot_records"),
            F.count_distinct(F.when(F.col("op") == "r", F.col("after.id"))).alias("snapshot_ids"),
            F.max(F.col("snapshot") == "last").alias("finished"),
            F.max(F.when(F.col("snapshot") == "last", F.col("source_time"))).alias("snapshot_time"),
            F.count(F.when(F.col("op").isin("c", "u", "d"), 1)).alias("live_records")))
    out = _union(parts)
    return out.select("topic", F.col("snapshot_records").cast("long"), F.col("snapshot_ids").cast("long"),
                      F.coalesce("finished", F.lit(False)).alias("finished"), "snapshot_time",
                      F.col("live_records").cast("long"))


def tombstone_audit(spark: SparkSession, tables: str, offset_span: int | None = None) -> DataFrame:
    """Deletes without a following tombstone, and tombstones not preceded by a delete."""
    parts = []
    chunk = offset_chunk(span=offset_span) if offset_span else offset_chunk()
    for archive, spec in feeds.topic_feeds():
        dec = feeds.distinct_decoded(spark, tables, archive, spec, ["kafka_key", "is_tombstone", "valid", "op"])
        cls = (F.when(F.col("is_tombstone"), "tombstone")
               .when(F.col("valid") & (F.col("op") == "d"), "delete").otherwise("other"))
        keyed = dec.select("topic", "kafka_partition", "kafka_offset", "kafka_key", cls.alias("cls"),
                           chunk.alias("_chunk"))
        scanned = carry(keyed, ["topic", "kafka_partition", "kafka_key"], "_chunk", [F.col("kafka_offset")], [
            Carry(F.col("cls"), "prev_cls"),
            Carry(F.col("cls"), "next_cls", reverse=True),
        ])
        issue = (F.when((F.col("cls") == "tombstone") & F.coalesce(F.col("prev_cls") != "delete", F.lit(True)),
                        "orphan_tombstone")
                 .when((F.col("cls") == "delete") & F.coalesce(F.col("next_cls") != "tombstone", F.lit(True)),
                       "delete_without_tombstone"))
        parts.append(scanned.select("topic", "kafka_partition", "kafka_offset", issue.alias("issue"))
                     .where(F.col("issue").isNotNull()))
    return _union(parts)


def embedded_schema_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct after-image field lists declared in envelope schemas, per topic."""
    schema = "ARRAY<STRUCT<schema: STRUCT<fields: ARRAY<STRUCT<field: STRING, fields: ARRAY<STRUCT<field: STRING>>>>>>>"
    parts = []
    for archive, _ in feeds.topic_feeds():
        raw = feeds.raw_topic(spark, tables, archive)
        # As the only element of an array, an object followed by other text does not parse; nor do single quotes.
        text = F.concat(F.lit("["), F.col("kafka_value").cast("string"), F.lit("]"))
        one = F.from_json(text, schema, {"allowSingleQuotes": "false"})
        parsed = raw.select(*RECORD_ID, "kafka_timestamp", F.inline(F.array(F.struct(one.alias("one"))))).where(
            "size(one) = 1").select(*RECORD_ID, "kafka_timestamp", F.get("one", F.lit(0)).alias("e")).where("e.schema IS NOT NULL")
        after = F.filter(F.col("e.schema.fields"), lambda f: f["field"] == "after")
        fields = F.transform(F.coalesce(F.get(after, 0)["fields"], F.array()), lambda f: f["field"])
        # Copies collapse after parsing, on narrow rows.
        narrow = parsed.select(*RECORD_ID, "kafka_timestamp", fields.alias("after_fields")).dropDuplicates(RECORD_ID)
        parts.append(narrow.groupBy("topic", "after_fields").agg(
            F.count(F.lit(1)).alias("records"), F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen")))
    return _union(parts)


def change_rate_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Valid changes per topic, op and one-minute window of source time (bounded form)."""
    parts = []
    for archive, spec in feeds.topic_feeds():
        dec = feeds.distinct_decoded(spark, tables, archive, spec, ["valid", "op", "source_time"]).where("valid")
        parts.append(dec.groupBy("topic", truncate_ntz(F.col("source_time"), MINUTE_MS).alias("window_start"), "op")
                     .agg(F.count(F.lit(1)).alias("changes")))
    return _union(parts).select("topic", F.col("window_start").cast("timestamp_ntz"), "op", "changes")


def replication_lag_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Capture-to-broker lag per topic and hour of source time, with approximate quantiles."""
    parts = []
    for archive, spec in feeds.topic_feeds():
        dec = feeds.distinct_decoded(spark, tables, archive, spec,
                                     ["valid", "kafka_timestamp", "source_time", "source_ts_ms"]).where("valid")
        lag = ntz_millis(F.col("kafka_timestamp")) - F.col("source_ts_ms")
        q = F.percentile_approx(F.col("lag_ms"), [0.5, 0.95, 0.99], accuracy)
        parts.append(dec.select("topic", truncate_ntz(F.col("source_time"), HOUR_MS).alias("hour_start"),
                                lag.cast("long").alias("lag_ms"))
                     .groupBy("topic", "hour_start")
                     .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max("lag_ms").alias("max_lag_ms")))
    out = _union(parts)
    return out.select("topic", F.col("hour_start").cast("timestamp_ntz"), "records",
                      F.col("_q")[0].cast("long").alias("p50_ms"), F.col("_q")[1].cast("long").alias("p95_ms"),
                      F.col("_q")[2].cast("long").alias("p99_ms"), "max_lag_ms")


def approx_distinct_changed_ids(spark: SparkSession, tables: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct changed ids per topic and UTC day (HyperLogLog++)."""
    parts = []
    for archive, spec in feeds.topic_feeds():
        log = feeds.distinct_changelog(spark, tables, archive, spec, extra=("topic",))
        parts.append(log.groupBy("topic", F.to_date("source_time").alias("day")).agg(
            F.approx_count_distinct("id", rsd).cast("double").alias("ids_estimate"),
            F.count(F.lit(1)).alias("changelog_rows")))
    return _union(parts)


def _changes_per_id(spark: SparkSession, tables: str) -> DataFrame:
    parts = []
    for archive, spec in feeds.topic_feeds():
        dec = feeds.distinct_decoded(spark, tables, archive, spec, ["valid", "before", "after"]).where("valid")
        parts.append(dec.groupBy("topic", _row_id().alias("id")).agg(F.count(F.lit(1)).alias("changes")))
    # One row per id, read twice below: materialise it once.
    checkpoint_root(spark)
    per_id = _union(parts).checkpoint()
    # One row per topic: safe to broadcast.
    totals = per_id.groupBy("topic").agg(F.sum("changes").alias("_total"))
    return per_id.join(F.broadcast(totals), "topic").withColumn("share", F.col("changes") / F.col("_total"))


def top_changed_ids(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most valid change records in each topic."""
    from pyspark.sql import Window
    w = Window.partitionBy("topic").orderBy(F.col("changes").desc(), F.col("id").asc())
    ranked = _changes_per_id(spark, tables).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("topic", F.col("rank").cast("int"), "id", "changes", "share")


def heavy_hitter_ids(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Ids taking at least ``min_share`` of a topic's valid change records."""
    per_id = _changes_per_id(spark, tables)
    return per_id.where(F.col("share") >= min_share).select("topic", "id", F.col("share").alias("share_estimate"))


def offset_gap_report(spark: SparkSession, tables: str, offset_span: int | None = None) -> DataFrame:
    """Missing offset ranges between consecutive present offsets of each partition."""
    chunk = offset_chunk(span=offset_span) if offset_span else offset_chunk()
    parts = []
    for archive, _ in feeds.topic_feeds():
        offsets = feeds.raw_topic(spark, tables, archive).select(*RECORD_ID).distinct()
        scanned = carry(offsets.withColumn("_chunk", chunk), ["topic", "kafka_partition"], "_chunk",
                        [F.col("kafka_offset")], [Carry(F.col("kafka_offset"), "prev_offset")])
        parts.append(scanned.where(F.col("kafka_offset") > F.col("prev_offset") + 1).select(
            "topic", "kafka_partition", (F.col("prev_offset") + 1).alias("first_missing"),
            (F.col("kafka_offset") - 1).alias("last_missing"),
            (F.col("kafka_offset") - F.col("prev_offset") - 1).alias("missing")))
    return _union(parts)


def duplicate_record_report(spark: SparkSession, tables: str) -> DataFrame:
    """Records stored more than once, with their number of copies."""
    parts = []
    for archive, _ in feeds.topic_feeds():
        raw = feeds.raw_topic(spark, tables, archive)
        n = F.count(F.lit(1))

        def same(name):
            # Equal across the group, NULL equal to NULL; digests keep the shuffled rows small.
            c = F.sha2(F.col(name).cast("binary"), 256) if name != "kafka_timestamp" else F.col(name)
            return (F.count(c) == 0) | ((F.count(c) == n) & (F.min(c) == F.max(c)))

        parts.append(raw.groupBy(*RECORD_ID).agg(
            n.alias("copies"),
            (same("kafka_key") & same("kafka_value") & same("kafka_timestamp")).alias("all_equal"))
            .where(F.col("copies") > 1))
    return _union(parts)


def late_change_report(spark: SparkSession, tables: str, offset_span: int | None = None) -> DataFrame:
    """Changes whose source time is earlier than one already logged for the same row."""
    chunk = offset_chunk(span=offset_span) if offset_span else offset_chunk()
    parts = []
    for archive, spec in feeds.topic_feeds():
        dec = feeds.distinct_decoded(spark, tables, archive, spec,
                                     ["valid", "before", "after", "source_ts_ms", "source_time"]).where("valid")
        rows = dec.select("topic", "kafka_partition", "kafka_offset", _row_id().alias("id"),
                          "source_ts_ms", "source_time", chunk.alias("_chunk"))
        scanned = carry(rows, ["topic", "id"], "_chunk", [F.col("kafka_offset"), F.col("kafka_partition")],
                        [Carry(F.col("source_ts_ms"), "prior_max_ms", mode="max")])
        parts.append(scanned.where(F.col("source_ts_ms") < F.col("prior_max_ms")).select(
            "topic", "kafka_partition", "kafka_offset", "id", "source_time",
            utc_millis_to_ntz(F.col("prior_max_ms")).alias("prior_max_time"),
            (F.col("prior_max_ms") - F.col("source_ts_ms")).alias("behind_ms")))
    return _union(parts)


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Images carrying undeclared fields or lacking declared ones, per topic and field."""
    declared_by_archive = {feeds.MYSQL_ARCHIVE: feeds.MYSQL_MEMBERS.column_names,
                           feeds.SQLSERVER_ARCHIVE: feeds.SQLSERVER_MEMBERS.column_names}
    parts = []
    for archive, spec in feeds.topic_feeds():
        declared = declared_by_archive[archive]
        # Field names first: removing copies then shuffles those, not whole payloads.
        names = feeds.decoded(spark, tables, archive, spec, keep_payload=True).where("valid").select(*RECORD_ID, F.array(
            F.expr("map_keys(try_variant_get(payload, '$.before', 'map<string, variant>'))"),
            F.expr("map_keys(try_variant_get(payload, '$.after', 'map<string, variant>'))")).alias("names"))
        images = names.dropDuplicates(RECORD_ID).select("topic", F.explode("names").alias("keys")).where("keys IS NOT NULL")
        decl = F.array(*[F.lit(n) for n in declared])
        drift = F.concat(
            F.transform(F.array_except("keys", decl), lambda f: F.struct(f.alias("field_name"),
                                                                          F.lit("undeclared").alias("drift"))),
            F.transform(F.array_except(decl, "keys"), lambda f: F.struct(f.alias("field_name"),
                                                                          F.lit("missing").alias("drift"))))
        parts.append(images.select("topic", F.inline(drift)).groupBy("topic", "field_name", "drift")
                     .agg(F.count(F.lit(1)).alias("images")))
    return _union(parts)


def topic_partition_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per archived partition: records, tombstones, invalid records, offsets and broker times."""
    parts = []
    for archive, spec in feeds.topic_feeds():
        dec = feeds.distinct_decoded(spark, tables, archive, spec, ["kafka_timestamp", "is_tombstone", "valid"])
        parts.append(dec.groupBy("topic", "kafka_partition").agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("is_tombstone"), 1)).alias("tombstones"),
            F.count(F.when(~F.col("is_tombstone") & ~F.col("valid"), 1)).alias("invalid"),
            F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
            F.min("kafka_timestamp").alias("first_time"), F.max("kafka_timestamp").alias("last_time")))
    return _union(parts).select("topic", "kafka_partition", *[F.col(c).cast("long") for c in
                                                             ("records", "tombstones", "invalid")],
                                "min_offset", "max_offset", "first_time", "last_time")


def changelog_kind_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Changelog rows per topic and kind, with tombstones and invalid records."""
    parts = []
    for archive, spec in feeds.topic_feeds():
        dec = feeds.distinct_decoded(spark, tables, archive, spec, ["is_tombstone", "valid", "op"])
        kinds = (F.when(F.col("is_tombstone"), F.array(F.lit("tombstone")))
                 .when(~F.col("valid"), F.array(F.lit("invalid")))
                 .when(F.col("op").isin("c", "r"), F.array(F.lit("+I")))
                 .when(F.col("op") == "u", F.array(F.lit("-U"), F.lit("+U")))
                 .otherwise(F.array(F.lit("-D"))))
        parts.append(dec.select("topic", F.explode(kinds).alias("kind")).groupBy("topic", "kind")
                     .agg(F.count(F.lit(1)).alias("changes")))
    return _union(parts)


ALL_KINDS = (*KINDS, "tombstone", "invalid")
