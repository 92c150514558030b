"""Chat records with linked tool calls, as canonical JSON.

Calls and results are joined by conversation and call id. A call may use the
result of another call and then stands after it: its ``step`` is the length
of the chain of calls before it. Arguments are checked against the schema of
the tool. Messages, calls and results become one JSON object each, with
sorted keys and no spaces, so that equal records are equal strings and no
conversation has to fit into one row.

Defined results for odd input: each call gets a ``status`` that names the
first thing wrong with it. Of calls that share an id in one conversation, and
of results for one call, the first counts and the others are reported as
``repeated``. Results of unknown calls are ``orphan``. Calls that wait for
each other in a circle, or for a call that does not exist, are ``unordered``.
NULL conversation ids form one conversation; NULL texts are left out.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.common import let, stored

#: What ``schema_of_variant`` says of the values that a JSON schema type allows.
JSON_TYPES = {"string": ("STRING",), "integer": ("BIGINT", "DECIMAL", "DOUBLE"), "number": ("BIGINT", "DOUBLE", "DECIMAL"), "boolean": ("BOOLEAN",),
              "array": ("ARRAY",), "object": ("OBJECT",), "null": ("VOID",)}
#: Schema keywords that are checked, and those that only describe.
CHECKED = {"type", "enum", "properties", "required", "items", "additionalProperties"}
DESCRIBING = {"title", "description", "default", "examples", "$comment"}


def _check_schema(schema: Mapping) -> None:
    """Raise for a schema with parts that would not be checked."""
    unknown = set(schema) - CHECKED - DESCRIBING
    if unknown or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"unsupported in a tool schema: {', '.join(sorted(unknown)) or 'additionalProperties with a schema'}")
    for part in (*schema.get("properties", {}).values(), *([schema["items"]] if "items" in schema else [])):
        if not isinstance(part, Mapping):
            raise ValueError(f"unsupported in a tool schema: {part!r} in place of a schema")
        _check_schema(part)


def _has_type(value: Column, schema: Mapping) -> Column:
    types = schema.get("type", list(JSON_TYPES))
    fits = F.lit(False)
    for name in [types] if isinstance(types, str) else types:
        for allowed in JSON_TYPES[name]:
            found = F.schema_of_variant(value).startswith(allowed)
            # 5.0 and 1e3 are whole numbers too.
            fits = fits | (found & _is_whole(value, allowed) if name == "integer" and allowed != "BIGINT" else found)
    return fits


def _is_whole(value: Column, kind: str) -> Column:
    if kind == "DECIMAL":
        return F.schema_of_variant(value).endswith(",0)")
    return F.coalesce(F.try_variant_get(value, "$", "double") % 1 == 0, F.lit(False))


def _members(value: Column) -> Column:
    """The members of a JSON object by name; NULL for other values."""
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), F.try_variant_get(value, "$", "map<string,variant>"))


def _fits(value: Column, schema: Mapping) -> Column:
    """Whether a JSON value meets a schema, with all that is inside it."""
    fits = _has_type(value, schema)
    if "enum" in schema:
        # Written by the same function, equal values are equal strings.
        fits = fits & F.to_json(value).isin(*(F.to_json(F.parse_json(F.lit(json.dumps(x)))) for x in schema["enum"]))
    if "items" in schema:
        elements = F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
        fits = fits & F.coalesce(F.forall(elements, lambda x: _fits(x, schema["items"])), F.lit(True))
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        def complete(members: Column) -> Column:
            good = F.lit(True)
            for key in schema.get("required", ()):
                good = good & members[key].isNotNull()
            for key, part in schema.get("properties", {}).items():
                good = good & (members[key].isNull() | _fits(members[key], part))
            if not schema.get("additionalProperties", True):
                good = good & (F.size(F.array_except(F.map_keys(members), _names(schema))) == 0)
            return members.isNull() | good
        fits = fits & let(_members(value), complete)
    return fits


def _names(schema: Mapping) -> Column:
    return F.array(*(F.lit(x) for x in schema.get("properties", {}))).cast("array<string>")


def argument_fault(name: Column, arguments: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call's JSON arguments, or NULL.

    ``schemas`` maps tool names to JSON schemas of type object, made of the
    keywords in ``CHECKED`` and ``DESCRIBING``; others raise an error.
    Arguments that are not declared are a fault unless the schema itself
    sets ``additionalProperties``. ``type`` names an argument of another
    type, ``value`` one that breaks its schema in another way.
    """
    for schema in schemas.values():
        _check_schema(schema)
        if schema.get("type", "object") != "object" or "enum" in schema:
            raise ValueError("a tool schema must be of type object, without enum")

    def fault_of(members: Column) -> Column:
        fault = F.lit("unknown_tool")
        for tool, schema in schemas.items():
            found = F.when(members.isNull(), "invalid_json")
            for key in schema.get("required", ()):
                found = found.when(members[key].isNull(), f"missing:{key}")
            for key, part in schema.get("properties", {}).items():
                given = members[key].isNotNull()
                found = found.when(given & ~_has_type(members[key], part), f"type:{key}")
                if part.keys() - DESCRIBING - {"type"}:
                    found = found.when(given & ~_fits(members[key], part), f"value:{key}")
            if not schema.get("additionalProperties", False):
                found = found.when(F.size(F.array_except(F.map_keys(members), _names(schema))) > 0, "undeclared")
            fault = F.when(name == tool, found).otherwise(fault)
        return fault

    return let(let(F.try_parse_json(arguments), _members), fault_of)


def _steps(calls: DataFrame) -> DataFrame:
    """``calls`` with ``step``, the number of calls each one waits for, one behind the other; NULL if that never ends.

    ``turn`` becomes the latest turn among them, so that no call stands
    before one that it uses. Each round doubles how far back every call looks.
    """
    heads = calls.select("conv", "id", "turn", F.col("after").alias("up"), F.when(F.col("after").isNull(), 0).otherwise(1).alias("step"))
    heads, waiting = stored(heads, "call-steps"), -1
    while True:
        left = heads.where("up IS NOT NULL").count()
        # Circles and missing calls stay unresolved; all others at least lose their last link each round.
        if left in (0, waiting):
            break
        waiting = left
        above = heads.select("conv", F.col("id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"),
                             F.col("turn").alias("above_turn"))
        heads = stored(heads.join(above, ["conv", "up"], "left").select(
            "conv", "id", F.when(F.col("more").isNull(), F.col("up")).otherwise(F.col("next")).alias("up"),
            (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"),
            F.greatest("turn", "above_turn").alias("turn")), "call-steps")
    return calls.drop("turn").join(heads.select("conv", "id", "turn", F.when(F.col("up").isNull(), F.col("step")).alias("step")), ["conv", "id"])


def _first(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``again``: whether an earlier row has the same conversation and id."""
    # Rows that are equal in every column differ in the number they are written with.
    tie = F.xxhash64(F.struct("*")).alias("tie"), F.monotonically_increasing_id().alias("copy")
    rows = stored(rows.withColumn("at", F.struct(*order, *tie)), "numbered-calls")
    first = rows.groupBy("conv", "id").agg(F.min("at").alias("first"))
    return rows.join(first, ["conv", "id"]).withColumn("again", ~F.col("at").eqNullSafe(F.col("first"))).drop("at", "first")


def link_tool_calls(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """All messages, calls and results in order: ``conv_id``, ``turn``, ``step``, ``part``, ``status`` and ``json``.

    ``messages`` has conv_id, turn, role and text; ``calls`` has conv_id,
    turn, call_id, name, arguments (JSON) and after (a call id or NULL);
    ``results`` has conv_id, turn, call_id and text. Sorted by the first four
    columns, a conversation is in an order in which every result follows its
    call and every call those it uses.
    """
    conv = F.struct("conv_id").alias("conv")
    calls = _first(calls.select(conv, F.coalesce("call_id", F.lit("")).alias("id"), "turn", "name", "arguments", "after"), ["turn"])
    results = _first(results.select(conv, F.coalesce("call_id", F.lit("")).alias("id"), F.col("turn").alias("result_turn"),
                                    F.col("text").alias("result")), ["result_turn"])
    ordered = stored(_steps(stored(calls.where("NOT again"), "calls")).withColumn("called", F.lit(True)), "ordered-calls")
    answers = results.where("NOT again").withColumn("answered", F.lit(True))
    linked = ordered.join(answers.hint("shuffle_hash"), ["conv", "id"], "full")
    fault = argument_fault(F.col("name"), F.col("arguments"), schemas)
    status = (F.when(F.col("called").isNull(), "orphan").when(F.col("step").isNull(), "unordered")
              .otherwise(F.coalesce(fault, F.when(F.col("answered").isNull(), "no_result"), F.lit("ok"))))
    # Parsing and writing again sorts the keys of the arguments.
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("invalid"))))

    def written(**fields: Column) -> Column:
        return F.to_json(F.struct(*(fields[k].alias(k) for k in sorted(fields))))

    call = F.struct(F.lit("call").alias("part"), written(
        arguments=arguments, id=F.col("id"), name=F.col("name"), role=F.lit("assistant")).alias("json"))
    result = F.struct(F.lit("result").alias("part"), written(
        content=F.col("result"), id=F.col("id"), role=F.lit("tool")).alias("json"))
    both = linked.select("conv.conv_id", F.coalesce("turn", "result_turn").alias("turn"), F.coalesce("step", F.lit(0)).alias("step"),
                         status.alias("status"), F.explode(F.array_compact(F.array(F.when(F.col("called"), call), F.when(F.col("answered"), result)))).alias("x"))
    again = calls.where("again").select("conv.conv_id", "turn", F.lit(0).alias("step"), F.lit("repeated").alias("status"), call.alias("x"))
    late = results.where("again").select("conv.conv_id", F.col("result_turn").alias("turn"), F.lit(0).alias("step"),
                                         F.lit("repeated").alias("status"), result.alias("x"))
    said = messages.select("conv_id", "turn", F.lit(-1).alias("step"), F.lit("ok").alias("status"), F.struct(
        F.lit("message").alias("part"), written(content=F.col("text"), role=F.col("role")).alias("json")).alias("x"))
    return said.union(both).union(again).union(late).select("conv_id", "turn", "step", "x.part", "status", "x.json")
