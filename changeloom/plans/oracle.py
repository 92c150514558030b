"""DuckDB SQL stating what jobs return, over the archived tables registered as
views under their names (``mysql_topic``, ``sqlserver_topic``, ``target_rows``).

It is a second, relational statement of the same rules — record validity
through DuckDB's JSON types, keyed reductions through ``row_number`` — used to
test the Spark jobs. It is written for clarity, not for scale.
"""

from __future__ import annotations

MIRROR_COLUMNS = [("id", "INT"), ("uid", "INT"), ("name", "STRING"), ("age", "INT")]
LEFT_COLUMNS = [("id", "INT"), ("uid", "INT"), ("name", "STRING"), ("delete_flag", "INT"),
                ("update_flag", "INT"), ("insert_flag", "INT"), ("age", "INT")]

_INT_RANGE = "BETWEEN -2147483648 AND 2147483647"


def _int_ok(path: str) -> str:
    return (f"(json_type(js, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"AND coalesce(TRY_CAST(js ->> '{path}' AS BIGINT) {_INT_RANGE}, false))")


def _optional(path: str, typ: str) -> str:
    present = f"coalesce(json_type(js, '{path}'), 'NULL') <> 'NULL'"
    ok = _int_ok(path) if typ == "INT" else f"json_type(js, '{path}') = 'VARCHAR'"
    return f"(NOT {present} OR {ok})"


def _image_ok(image: str, columns) -> str:
    base = f"$.payload.{image}"
    checks = [f"json_type(js, '{base}') = 'OBJECT'", _int_ok(f"{base}.id")]
    checks += [_optional(f"{base}.{n}", t) for n, t in columns if n != "id"]
    return "(" + " AND ".join(checks) + ")"


def decoded_cte(table: str, columns, name: str) -> str:
    """CTEs ``<name>`` (one row per distinct record, with ``valid``) and ``<name>_log`` (changelog)."""
    op = "(js ->> '$.payload.op')"
    valid = " AND ".join([
        "kafka_value IS NOT NULL", "js IS NOT NULL",
        "json_type(js, '$.schema') IS NOT NULL",
        "json_type(js, '$.payload') = 'OBJECT'",
        "json_type(js, '$.payload.op') = 'VARCHAR'",
        f"{op} IN ('c', 'r', 'u', 'd')",
        f"({op} NOT IN ('u', 'd') OR {_image_ok('before', columns)})",
        f"({op} NOT IN ('c', 'r', 'u') OR {_image_ok('after', columns)})",
        "json_type(js, '$.payload.source.ts_ms') IN ('BIGINT', 'UBIGINT')",
    ])

    def typed(image, n, t):
        cast = "INTEGER" if t == "INT" else "VARCHAR"
        need = "('u', 'd')" if image == "before" else "('c', 'r', 'u')"
        return f"CASE WHEN {op} IN {need} THEN TRY_CAST(js ->> '$.payload.{image}.{n}' AS {cast}) END AS {image}_{n}"

    images = ",\n    ".join(typed(i, n, t) for i in ("before", "after") for n, t in columns)
    names = [n for n, _ in columns]
    before = ", ".join(f"before_{n} AS {n}" for n in names)
    after = ", ".join(f"after_{n} AS {n}" for n in names)
    return f"""
{name}_raw AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *
  FROM {table}),
{name}_js AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS js
  FROM (SELECT *, try(decode(kafka_value)) AS s FROM {name}_raw) x),
{name} AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_key, kafka_value, kafka_timestamp,
    kafka_value IS NULL AS is_tombstone,
    coalesce({valid}, false) AS valid,
    {op} AS op,
    js ->> '$.payload.source.snapshot' AS snapshot,
    CAST(js ->> '$.payload.source.ts_ms' AS BIGINT) AS source_ts_ms,
    TRY_CAST(js ->> '$.payload.ts_ms' AS BIGINT) AS envelope_ts_ms,
    make_timestamp(CAST(js ->> '$.payload.source.ts_ms' AS BIGINT) * 1000) AS source_time,
    {images}
  FROM {name}_js),
{name}_log AS (
  SELECT CASE WHEN op = 'u' THEN '-U' ELSE '-D' END AS kind, {before}, source_time, source_ts_ms,
         kafka_partition, kafka_offset, 0 AS image_seq, topic,
         (op = 'u' AND after_id = before_id) AS same_key_update
  FROM {name} WHERE valid AND op IN ('u', 'd')
  UNION ALL
  SELECT CASE WHEN op = 'u' THEN '+U' ELSE '+I' END AS kind, {after}, source_time, source_ts_ms,
         kafka_partition, kafka_offset, 1 AS image_seq, topic, false AS same_key_update
  FROM {name} WHERE valid AND op IN ('c', 'r', 'u'))"""


def _latest(log: str, keys: str, cols: str) -> str:
    return f"""SELECT {keys}, {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys}
                               ORDER BY kafka_offset DESC, image_seq DESC, kafka_partition DESC) AS rn
  FROM {log}) z
WHERE rn = 1 AND kind IN ('+I', '+U')"""


_M = decoded_cte("mysql_topic", MIRROR_COLUMNS, "m")
_S = decoded_cte("sqlserver_topic", MIRROR_COLUMNS, "s")

CDC_DECODE_ENVELOPE_SQL = f"""WITH {_M}
SELECT kafka_partition, kafka_offset, op, before_id, before_uid, before_name, before_age,
       after_id, after_uid, after_name, after_age, source_ts_ms, envelope_ts_ms
FROM m WHERE valid"""

CDC_TO_CHANGELOG_SQL = f"""WITH {_M}
SELECT kind, id, uid, name, age, source_time, kafka_partition, kafka_offset, image_seq FROM m_log"""

MIRROR_LATEST_BY_KEY_SQL = f"""WITH {_M}
{_latest("m_log", "id", "uid, name, age")}"""

SQLSERVER_MIRROR_SQL = f"""WITH {_S}
{_latest("s_log", "id", "uid, name, age")}"""

HISTORY_BY_SOURCE_TIME_SQL = f"""WITH {_S}
SELECT source_time AS topic_timestamp, id, name, age FROM ({_latest("s_log", "source_time, id", "name, age")}) v"""

HISTORY_VERSIONS_SQL = f"""WITH {_M}
SELECT source_time AS topic_timestamp, id, name, age FROM ({_latest("m_log", "source_time, id", "name, age")}) v"""

SNAPSHOT_AS_OF_TIME_SQL = f"""WITH {_M},
cut AS (SELECT * FROM m_log WHERE source_time <= TIMESTAMP '2024-03-07 12:00:00')
{_latest("cut", "id", "uid, name, age")}"""

DELETED_ROWS_AUDIT_SQL = f"""WITH {_M}
SELECT kafka_partition, kafka_offset, before_id AS id, before_uid AS uid, before_name AS name, before_age AS age,
       source_time AS deleted_at
FROM m WHERE valid AND op = 'd'"""

UPDATE_COLUMN_DIFF_SQL = f"""WITH {_M},
u AS (SELECT * FROM m WHERE valid AND op = 'u')
SELECT kafka_partition, kafka_offset, after_id AS id, 'id' AS column_name, CAST(before_id AS VARCHAR) AS old_value,
       CAST(after_id AS VARCHAR) AS new_value FROM u WHERE before_id IS DISTINCT FROM after_id
UNION ALL SELECT kafka_partition, kafka_offset, after_id, 'uid', CAST(before_uid AS VARCHAR), CAST(after_uid AS VARCHAR)
FROM u WHERE before_uid IS DISTINCT FROM after_uid
UNION ALL SELECT kafka_partition, kafka_offset, after_id, 'name', before_name, after_name
FROM u WHERE before_name IS DISTINCT FROM after_name
UNION ALL SELECT kafka_partition, kafka_offset, after_id, 'age', CAST(before_age AS VARCHAR), CAST(after_age AS VARCHAR)
FROM u WHERE before_age IS DISTINCT FROM after_age"""

ROW_LIFETIMES_SQL = f"""WITH {_M},
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset, image_seq, kafka_partition) AS fwd,
             row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC, image_seq DESC,
                                kafka_partition DESC) AS bwd FROM m_log)
SELECT id, count(*) FILTER (WHERE kind = '+I') AS inserts, count(*) FILTER (WHERE kind = '+U') AS updates,
       count(*) FILTER (WHERE kind = '-U') AS update_retractions, count(*) FILTER (WHERE kind = '-D') AS deletes,
       max(source_time) FILTER (WHERE fwd = 1) AS first_change, max(source_time) FILTER (WHERE bwd = 1) AS last_change,
       bool_or(bwd = 1 AND kind IN ('+I', '+U')) AS is_live
FROM o GROUP BY id"""

VALIDITY_RANGES_SQL = f"""WITH {_M},
o AS (SELECT *, lead(source_time) OVER w AS nxt, lead(kind) OVER w AS nxt_kind
      FROM m_log WINDOW w AS (PARTITION BY id ORDER BY kafka_offset, image_seq, kafka_partition))
SELECT id, kafka_offset, uid, name, age, source_time AS valid_from, nxt AS valid_to, nxt_kind IS NULL AS is_current
FROM o WHERE kind IN ('+I', '+U')"""

CHANGELOG_KIND_COUNTS_SQL = f"""WITH {_M}, {_S}
SELECT topic, kind, count(*) AS changes FROM (
  SELECT topic, kind FROM m_log UNION ALL SELECT topic, kind FROM s_log
  UNION ALL SELECT topic, CASE WHEN is_tombstone THEN 'tombstone' ELSE 'invalid' END FROM m WHERE NOT valid
  UNION ALL SELECT topic, CASE WHEN is_tombstone THEN 'tombstone' ELSE 'invalid' END FROM s WHERE NOT valid) k
GROUP BY topic, kind"""

TOPIC_PARTITION_STATS_SQL = f"""WITH {_M}, {_S}
SELECT topic, kafka_partition, count(*) AS records, count(*) FILTER (WHERE is_tombstone) AS tombstones,
       count(*) FILTER (WHERE NOT is_tombstone AND NOT valid) AS invalid, min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset, min(kafka_timestamp) AS first_time, max(kafka_timestamp) AS last_time
FROM (SELECT * FROM m UNION ALL SELECT * FROM s) a GROUP BY topic, kafka_partition"""

DUPLICATE_RECORD_REPORT_SQL = """SELECT topic, kafka_partition, kafka_offset, count(*) AS copies,
       count(DISTINCT (coalesce(hex(kafka_key), '~'), coalesce(hex(kafka_value), '~'),
                       coalesce(CAST(kafka_timestamp AS VARCHAR), '~'))) = 1 AS all_equal
FROM (SELECT * FROM mysql_topic UNION ALL SELECT * FROM sqlserver_topic) a
GROUP BY topic, kafka_partition, kafka_offset HAVING count(*) > 1"""

OFFSET_GAP_REPORT_SQL = """SELECT topic, kafka_partition, prev + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - prev - 1 AS missing
FROM (SELECT *, lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS prev
      FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM mysql_topic
            UNION SELECT DISTINCT topic, kafka_partition, kafka_offset FROM sqlserver_topic) d) g
WHERE kafka_offset > prev + 1"""

COMPACT_TOPIC_SQL = """SELECT topic, kafka_partition, kafka_offset, kafka_key, kafka_value, kafka_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, kafka_key ORDER BY kafka_offset DESC) AS rn
  FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM mysql_topic) d
  WHERE kafka_key IS NOT NULL) z
WHERE rn = 1 AND kafka_value IS NOT NULL"""

SNAPSHOT_INITIAL_LOAD_SQL = f"""WITH {_M}, {_S}
SELECT topic, after_id AS id, after_uid AS uid, after_name AS name, after_age AS age, source_time AS snapshot_time
FROM (SELECT *, row_number() OVER (PARTITION BY topic, after_id ORDER BY kafka_offset DESC, kafka_partition DESC) AS rn
      FROM (SELECT * FROM m UNION ALL SELECT * FROM s) a WHERE valid AND op = 'r') z
WHERE rn = 1"""

SNAPSHOT_COMPLETENESS_SQL = f"""WITH {_M}, {_S}
SELECT topic, count(*) FILTER (WHERE op = 'r') AS snapshot_records,
       count(DISTINCT after_id) FILTER (WHERE op = 'r') AS snapshot_ids,
       coalesce(bool_or(snapshot = 'last'), false) AS finished,
       max(source_time) FILTER (WHERE snapshot = 'last') AS snapshot_time,
       count(*) FILTER (WHERE op IN ('c', 'u', 'd')) AS live_records
FROM (SELECT * FROM m UNION ALL SELECT * FROM s) a WHERE valid GROUP BY topic"""

LATE_CHANGE_REPORT_SQL = f"""WITH {_M}, {_S},
r AS (SELECT topic, kafka_partition, kafka_offset, coalesce(after_id, before_id) AS id, source_ts_ms, source_time
      FROM (SELECT * FROM m UNION ALL SELECT * FROM s) a WHERE valid),
p AS (SELECT *, max(source_ts_ms) OVER (PARTITION BY topic, id ORDER BY kafka_offset, kafka_partition
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ms FROM r)
SELECT topic, kafka_partition, kafka_offset, id, source_time, make_timestamp(prior_ms * 1000) AS prior_max_time,
       prior_ms - source_ts_ms AS behind_ms
FROM p WHERE source_ts_ms < prior_ms"""

DEFAULT_DIFF = """
SELECT coalesce(l.id, r.id) AS id,
  CASE WHEN r.id IS NULL THEN '{only_left}' WHEN l.id IS NULL THEN '{only_right}' ELSE 'differs' END AS status,
  CASE WHEN l.id IS NULL OR r.id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(
    [CASE WHEN l.uid IS DISTINCT FROM r.uid THEN 'uid' END, CASE WHEN l.name IS DISTINCT FROM r.name THEN 'name' END,
     CASE WHEN l.age IS DISTINCT FROM r.age THEN 'age' END], lambda x: x IS NOT NULL) END AS differing_columns
FROM ({left}) l FULL OUTER JOIN ({right}) r ON l.id = r.id
WHERE l.id IS NULL OR r.id IS NULL OR l.uid IS DISTINCT FROM r.uid OR l.name IS DISTINCT FROM r.name
   OR l.age IS DISTINCT FROM r.age"""

CROSS_SOURCE_CONSISTENCY_SQL = f"""WITH {_M}, {_S}
""" + DEFAULT_DIFF.format(only_left="left_only", only_right="right_only",
                          left=_latest("m_log", "id", "uid, name, age"), right=_latest("s_log", "id", "uid, name, age"))

MIRROR_TARGET_RECONCILE_SQL = f"""WITH {_M}
""" + DEFAULT_DIFF.format(only_left="missing_in_target", only_right="extra_in_target",
                          left="SELECT CAST(id AS BIGINT) AS id, uid, name, age FROM ("
                               + _latest("m_log", "id", "uid, name, age") + ") q",
                          right="SELECT id, uid, name, age FROM target_rows")

_L = decoded_cte("mysql_topic", LEFT_COLUMNS, "lf")

JOIN_CURRENT_STATE_SQL = f"""WITH {_L}, {_S},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC, image_seq DESC,
                                                   kafka_partition DESC) AS rn FROM lf_log) z
      WHERE rn = 1 AND kind IN ('+I', '+U')),
r AS ({_latest("s_log", "id", "name")})
SELECT l.id, l.uid, l.name || '&' || r.name AS name, l.delete_flag, l.update_flag, l.insert_flag, l.age, l.source_time
FROM l JOIN r ON l.id = r.id"""

_WALK = f"""WITH {_L}, {_S},
sides AS (
  SELECT 0 AS side, id, kind, uid, name, delete_flag, update_flag, insert_flag, age, source_time, source_ts_ms,
         kafka_partition, kafka_offset, image_seq FROM lf_log
  UNION ALL
  SELECT 1, id, kind, NULL, name, NULL, NULL, NULL, NULL, source_time, source_ts_ms,
         kafka_partition, kafka_offset, image_seq FROM s_log),
runs AS (
  SELECT *, max(source_ts_ms) OVER (PARTITION BY side, id ORDER BY kafka_offset, image_seq, kafka_partition
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_ms FROM sides),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_ms, side, kafka_offset, image_seq, kafka_partition) AS p
  FROM runs),
v AS (
  SELECT *, lead(p, 1, 9223372036854775807) OVER (PARTITION BY id, side ORDER BY p) AS p_end FROM pos),
pairs AS (
  SELECT l.id, l.uid, l.name || '&' || r.name AS name, l.delete_flag, l.update_flag, l.insert_flag, l.age,
         l.source_time, least(l.p_end, r.p_end) AS ends
  FROM v l JOIN v r ON l.id = r.id AND l.p < r.p_end AND r.p < l.p_end
  WHERE l.side = 0 AND r.side = 1 AND l.kind IN ('+I', '+U') AND r.kind IN ('+I', '+U'))"""

JOIN_TO_OLAP_SQL = _WALK + """
SELECT id, uid, name, delete_flag, update_flag, insert_flag, age, source_time FROM pairs"""

JOIN_CHANGELOG_SQL = _WALK + """
SELECT '+' AS op, id, uid, name, delete_flag, update_flag, insert_flag, age, source_time FROM pairs
UNION ALL
SELECT '-', id, uid, name, delete_flag, update_flag, insert_flag, age, source_time FROM pairs
WHERE ends < 9223372036854775807"""

_MIRROR_TARGET = f"""t AS (SELECT id, uid, name, age FROM target_rows),
addressed AS (SELECT DISTINCT CAST(id AS BIGINT) AS id FROM m_log),
fed AS (SELECT CAST(id AS BIGINT) AS id, uid, name, age FROM ({_latest("m_log", "id", "uid, name, age")}) q),
mirror AS (SELECT * FROM t WHERE id NOT IN (SELECT id FROM addressed) UNION ALL SELECT * FROM fed)"""

TWO_HOP_JOIN_SQL = f"""WITH {_M}, {_S}, {_MIRROR_TARGET},
right_side AS ({_latest("s_log", "id", "uid, name, age")})
SELECT m.id, m.uid, m.name || '&' || r.name AS name, m.age FROM mirror m JOIN right_side r ON m.id = r.id"""

ORACLES: dict[str, str] = {
    "cdc_decode_envelope": CDC_DECODE_ENVELOPE_SQL,
    "cdc_to_changelog": CDC_TO_CHANGELOG_SQL,
    "mirror_latest_by_key": MIRROR_LATEST_BY_KEY_SQL,
    "history_by_source_time": HISTORY_BY_SOURCE_TIME_SQL,
    "snapshot_as_of_time": SNAPSHOT_AS_OF_TIME_SQL,
    "mirror_by_source_position": MIRROR_LATEST_BY_KEY_SQL,
    "deleted_rows_audit": DELETED_ROWS_AUDIT_SQL,
    "update_column_diff": UPDATE_COLUMN_DIFF_SQL,
    "row_lifetimes": ROW_LIFETIMES_SQL,
    "validity_ranges": VALIDITY_RANGES_SQL,
    "changelog_kind_counts": CHANGELOG_KIND_COUNTS_SQL,
    "topic_partition_stats": TOPIC_PARTITION_STATS_SQL,
    "duplicate_record_report": DUPLICATE_RECORD_REPORT_SQL,
    "offset_gap_report": OFFSET_GAP_REPORT_SQL,
    "compact_topic": COMPACT_TOPIC_SQL,
    "snapshot_initial_load": SNAPSHOT_INITIAL_LOAD_SQL,
    "snapshot_completeness": SNAPSHOT_COMPLETENESS_SQL,
    "late_change_report": LATE_CHANGE_REPORT_SQL,
    "cross_source_consistency": CROSS_SOURCE_CONSISTENCY_SQL,
    "mirror_target_reconcile": MIRROR_TARGET_RECONCILE_SQL,
}
