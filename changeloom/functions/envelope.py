"""Decoding of Debezium JSON change envelopes.

An envelope with the schema wrapper looks like
``{"schema": {...}, "payload": {"before", "after", "source", "op", "ts_ms"}}``.
It is parsed once per record with ``from_json`` into a small struct whose
``payload`` is a VARIANT. The VARIANT keeps each JSON value's type, which is
what the validity rules need (a quoted ``"5"`` is not an integer), while the
large ``schema`` block is skipped rather than materialised.

A record is valid when:

* its value is a JSON object with keys ``schema`` and ``payload`` (without the
  wrapper, ``payload`` is the object itself),
* ``payload.op`` is ``c``, ``r``, ``u`` or ``d``,
* ``after`` is an object for ``c``, ``r`` and ``u``; ``before`` for ``u`` and ``d``,
* each required image has a key that is a JSON integer within the range of its
  type, every other declared integer field is absent, null or such an integer,
  and every declared STRING field is absent, null or a string,
* ``source.ts_ms`` is an integer,
* for feeds ordered by source position, ``source.file`` is a string and
  ``source.pos`` and ``source.row`` are integers.

Invalid records are never dropped silently: :func:`decode` keeps them with a
``reason`` so they can be quarantined, and :func:`valid` selects the rest.
Everything here is a column expression, so decoding runs inside whole-stage
code generation and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.spec import SPARK_TYPES, FeedSpec

OPS = ("c", "r", "u", "d")

_WRAPPED = "schema STRUCT<type: STRING>, payload VARIANT"
_UNWRAPPED = "payload VARIANT"

#: Short names of the rules, by how the reason for a rejection reads.
REASON_CODES = {
    "malformed JSON": "not_json", "no %": "no_wrapper", "unknown op": "bad_op", "missing % image": "missing_image",
    "%.id is not an INT": "bad_id", "%.id is not a BIGINT": "bad_id", "source.ts_ms %": "bad_source_time",
    "source position %": "bad_source_position", "%": "bad_field"}


#: Fields of the envelope's ``source`` block that are read.
_SOURCE_FIELDS = ("ts_ms", "snapshot", "file", "pos", "row")


def _fields(variant: str, block: str, names: list[str] | tuple[str, ...]) -> SparkColumn:
    """An object inside the payload as a struct of its fields' JSON values; NULL if it is no object.

    All fields are found in one pass over the object.
    """
    declared = ", ".join(f"`{name.replace('`', '``')}`: variant" for name in names)
    return F.try_variant_get(F.col(variant), f"$.{block}", f"struct<{declared}>")


def _typed(value: SparkColumn, spark_type: str) -> SparkColumn:
    return F.try_variant_get(value, "$", spark_type)


def _absent_or_null(value: SparkColumn) -> SparkColumn:
    return value.isNull() | F.is_variant_null(value)


def _int_ok(value: SparkColumn, kind: str = "INT") -> SparkColumn:
    """A JSON integer (not a string, float or boolean) that fits in its type."""
    return F.coalesce((F.schema_of_variant(value) == "BIGINT") & _typed(value, SPARK_TYPES[kind]).isNotNull(), F.lit(False))


def _field_ok(value: SparkColumn, kind: str) -> SparkColumn:
    return _absent_or_null(value) | (F.schema_of_variant(value) == "STRING" if kind == "STRING" else _int_ok(value, kind))


def _image_reasons(needed: dict[str, SparkColumn], spec: FeedSpec) -> SparkColumn:
    """The first rule that a required image breaks, or NULL; each rule is applied to both images before the next."""
    def broken(rule, reason: str) -> list[SparkColumn]:
        return [F.when(needs & rule(F.col(f"_{image}")), F.lit(reason.format(image))) for image, needs in needed.items()]

    called = {"INT": "an INT", "BIGINT": "a BIGINT", "STRING": "a string"}
    kind = next(c.type for c in spec.columns if c.name == spec.key)
    checks = broken(lambda image: image.isNull(), "missing {} image")
    checks += broken(lambda image: ~_int_ok(image[spec.key], kind), f"{{}}.{spec.key} is not {called[kind]}")
    for col in spec.columns:
        if col.name != spec.key:
            checks += broken(lambda image, col=col: ~_field_ok(image[col.name], col.type),
                             f"{{}}.{col.name} is not {called[col.type]}")
    return F.coalesce(*checks)


def _image(image: str, spec: FeedSpec) -> SparkColumn:
    return F.struct(*[_typed(F.col(f"_{image}")[c.name], SPARK_TYPES[c.type]).alias(c.name) for c in spec.columns])


def decode(raw: DataFrame, spec: FeedSpec, keep_payload: bool = False, feeds: Sequence[FeedSpec] = (),
           keep: Sequence[str] = ()) -> DataFrame:
    """Decode raw records; invalid ones stay, with a ``reason``.

    Output columns: the raw identity columns and ``kafka_key``,
    ``kafka_value``, ``kafka_timestamp``; ``is_tombstone``; ``op``; ``before``
    and ``after`` structs of the declared columns (NULL when the op does not
    need that image); ``source_ts_ms``, ``envelope_ts_ms`` and ``source_time``
    (UTC wall time, TIMESTAMP_NTZ); source position fields ``snapshot``,
    ``source_file``, ``source_pos``, ``source_row``; ``reason`` (NULL when valid)
    and ``valid``.

    Several ``feeds`` can share one pass over their records if ``spec`` is what
    they declare :func:`~changeloom.spec.together`. ``reasons`` then holds the
    reason of each feed, or is NULL if all take the record; :func:`as_feed`
    gives the records of one. ``keep`` names further columns of ``raw`` to pass on.
    """
    # Read as the only element of an array, a value followed by other text does not parse.
    one = F.from_json(F.concat(F.lit("["), F.col("kafka_value").cast("string"), F.lit("]")),
                      f"ARRAY<STRUCT<{_WRAPPED if spec.schema_include else _UNWRAPPED}>>", {"allowSingleQuotes": "false"})
    # Parse through a one-row generator: filters on columns derived from the
    # parse are then evaluated above it instead of being pushed down with the
    # parse inlined into every use, so each record is parsed once.
    df = raw.select("*", F.inline(F.array(F.struct(one.alias("_one")))))
    df = df.withColumn("_env", F.when(F.size("_one") == 1, F.get("_one", F.lit(0))))
    # The same keeps each block of the payload from being searched for every field.
    p, payload = "_env.payload", F.col("_env.payload")
    df = df.select("*", F.inline(F.array(F.struct(
        F.try_variant_get(payload, "$.op", "string").alias("_op"), _fields(p, "source", _SOURCE_FIELDS).alias("_source"),
        *(_fields(p, image, spec.column_names).alias(f"_{image}") for image in ("before", "after"))))))
    op, source = F.col("_op"), F.col("_source")
    needs_after = op.isin("c", "r", "u")
    needs_before = op.isin("u", "d")
    parsed = F.col("_env").isNotNull()
    placed = F.coalesce(F.schema_of_variant(source["file"]) == "STRING", F.lit(False)) & _int_ok(source["pos"], "BIGINT") & _int_ok(
        source["row"], "BIGINT")

    def broken_rule(feed: FeedSpec) -> SparkColumn:
        # The key counts, whatever its value; only a NULL leaves open whether it is there.
        has_wrapper = F.col("_env.schema").isNotNull() | F.array_contains(
            F.json_object_keys(F.col("kafka_value").cast("string")), "schema") if feed.schema_include else F.lit(True)
        return (
            F.when(F.col("kafka_value").isNull(), F.lit(None))
            .when(~parsed, F.lit("malformed JSON"))
            .when(~F.coalesce(has_wrapper, F.lit(False)), F.lit("no schema wrapper"))
            .when(_absent_or_null(payload) | (op.isNull() & ~F.schema_of_variant(payload).startswith("OBJECT")), F.lit("no payload object"))
            .when(op.isNull() | ~op.isin(*OPS), F.lit("unknown op"))
            .otherwise(F.coalesce(
                _image_reasons({"before": needs_before, "after": needs_after}, feed),
                F.when(~F.coalesce(F.schema_of_variant(source["ts_ms"]) == "BIGINT", F.lit(False)),
                       F.lit("source.ts_ms is not an integer")),
                *([F.when(~placed, F.lit("source position is incomplete"))] if feed.positioned else []),
            ))
        )

    df, reason = df.withColumn("_reason", broken_rule(spec)), F.col("_reason")
    source_ts = _typed(source["ts_ms"], "bigint")
    out = df.select(
        "topic", "kafka_partition", "kafka_offset", "kafka_key", "kafka_value", "kafka_timestamp",
        F.col("kafka_value").isNull().alias("is_tombstone"),
        op.alias("op"),
        F.when(needs_before, _image("before", spec)).alias("before"),
        F.when(needs_after, _image("after", spec)).alias("after"),
        source_ts.alias("source_ts_ms"),
        F.try_variant_get(payload, "$.ts_ms", "bigint").alias("envelope_ts_ms"),
        utc_millis_to_ntz(source_ts).alias("source_time"),
        _typed(source["snapshot"], "string").alias("snapshot"),
        _typed(source["file"], "string").alias("source_file"),
        _typed(source["pos"], "bigint").alias("source_pos"),
        _typed(source["row"], "bigint").alias("source_row"),
        reason.alias("reason"),
        *([F.col("_env.payload").alias("payload")] if keep_payload else []),
        # What all feeds take breaks no rule of theirs together.
        *([F.when(reason.isNotNull(), F.array(*map(broken_rule, feeds))).alias("reasons")] if feeds else []),
        *keep,
    )
    return out.withColumn("valid", F.col("kafka_value").isNotNull() & F.col("reason").isNull())


def as_feed(decoded: DataFrame, place: SparkColumn) -> DataFrame:
    """Records decoded for several feeds as the one at ``place`` among them takes or rejects them."""
    reason = F.get("reasons", place)
    return decoded.withColumns({"reason": reason, "valid": ~F.col("is_tombstone") & reason.isNull()})


def valid(decoded: DataFrame) -> DataFrame:
    """Valid change records only."""
    return decoded.where("valid")


def invalid(decoded: DataFrame) -> DataFrame:
    """Records that carry a value but fail the validity rules."""
    return decoded.where(F.col("kafka_value").isNotNull() & F.col("reason").isNotNull())


def to_persist(decoded: DataFrame, *more: str) -> DataFrame:
    """Decoded records in a form to persist, with ``more`` of their columns: only rejected ones keep their raw value.

    Values repeat the schema of their table. Archives compress that away, memory does not.
    """
    value = F.when(F.col("reason").isNotNull(), F.col("kafka_value")).alias("kafka_value")
    return decoded.select("topic", "kafka_partition", "kafka_offset", value, "reason", "valid", "op", "before", "after", "source_time", *more)


def reason_code(reason: SparkColumn) -> SparkColumn:
    """The short name of the rule behind a ``reason``."""
    return F.coalesce(*(F.when(reason.like(text), F.lit(code)) for text, code in REASON_CODES.items()))


def utc_millis_to_ntz(ms: SparkColumn) -> SparkColumn:
    """Epoch milliseconds as UTC wall time, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ntz_millis(ts: SparkColumn) -> SparkColumn:
    """UTC wall time (TIMESTAMP_NTZ) as epoch milliseconds.

    Built from the value's own fields (days since epoch, then time of day):
    ``timestampdiff`` on TIMESTAMP_NTZ passes through the session zone and is
    an hour off inside a daylight-saving gap.
    """
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000)
            + F.hour(ts).cast("long") * F.lit(3_600_000) + F.minute(ts).cast("long") * F.lit(60_000)
            + F.floor(F.date_part(F.lit("SECOND"), ts) * 1000).cast("long"))


def truncate_ntz(ts: SparkColumn, unit_ms: int) -> SparkColumn:
    """Truncate UTC wall time to a whole ``unit_ms`` (minute, hour, ...), by
    arithmetic on epoch milliseconds: no session zone, no daylight-saving gaps."""
    ms = ntz_millis(ts)
    return utc_millis_to_ntz(ms - F.pmod(ms, F.lit(unit_ms)))


def ntz_literal(value) -> SparkColumn:
    """A TIMESTAMP_NTZ literal from a naive ``datetime`` or text, zone-free."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


MINUTE_MS = 60_000
HOUR_MS = 3_600_000
