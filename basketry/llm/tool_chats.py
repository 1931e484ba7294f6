"""Chats with tool calls as canonical JSON lines, each call linked to its result.

Calls and results are joined by conversation and call id. A call whose arguments
cite the result of another, as ``{"$result": "<call id>"}``, comes after it; the
order is found for all conversations at once, one join for each step of the
longest chain. Arguments are checked against the tool's JSON schema. Messages,
calls and results become one row each, so no conversation, however long, is ever
gathered in one place.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import cut_lineage

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float),
}


def canonical_json(value: object) -> str:
    """Keys sorted, no spaces, text unescaped, whole numbers without a fraction."""

    def plain(v: object) -> object:
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() and abs(v) < 2**53 else v

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def cited_results(value: object) -> list[str]:
    """Ids of the calls whose results the arguments cite, in order, without repeats."""
    found: dict[str, None] = {}
    waiting = [value]
    while waiting:
        v = waiting.pop()
        if isinstance(v, dict):
            if isinstance(v.get("$result"), str):
                found[v["$result"]] = None
            waiting += v.values()
        elif isinstance(v, list):
            waiting += v
    return sorted(found)


def schema_error(value: object, schema: dict, at: str = "$") -> str | None:
    """The first way in which ``value`` breaks ``schema``, or None; cited results fit any schema.

    Of JSON Schema: type, enum, required, properties, additionalProperties, items,
    minimum, maximum, minLength, maxLength and pattern.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    names = schema.get("type")
    if names is not None:
        names = names if isinstance(names, list) else [names]
        whole = isinstance(value, float) and value.is_integer()
        fits = any(
            isinstance(value, _TYPES.get(n, ())) and (not isinstance(value, bool) or n == "boolean") or n == "integer" and whole
            for n in names
        )
        if not fits:
            return f"{at}: not of type {' or '.join(map(str, names))}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            return f"{at}: out of range"
    if isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
            return f"{at}: wrong length"
        if "pattern" in schema and not re.search(schema["pattern"], value):
            return f"{at}: doesn't match the pattern"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}: {name} is missing"
        for name, part in sorted(value.items()):
            rule = known.get(name, schema.get("additionalProperties", True))
            if rule is False:
                return f"{at}: {name} is not a parameter"
            if isinstance(rule, dict) and (error := schema_error(part, rule, f"{at}.{name}")):
                return error
    if isinstance(value, list) and isinstance(schema.get("items"), dict):
        for k, part in enumerate(value):
            if error := schema_error(part, schema["items"], f"{at}[{k}]"):
                return error
    return None


def _tool_error(value: object, schema: str | None) -> str | None:
    """``schema_error`` for a schema as text; one that can't be applied is an error of its own."""
    try:
        rules = json.loads(schema) if schema else True
        if isinstance(rules, bool):
            return None if rules else "$: no arguments are allowed"
        return schema_error(value, rules)
    except (ValueError, TypeError, AttributeError, re.error, RecursionError):
        return "schema: not valid"


def _read_arguments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds canonical arguments, what is wrong with them, and the calls that they cite."""
    for batch in batches:
        texts, errors, cited = [], [], []
        for arguments, schema, known in zip(*(batch.column(c).to_pylist() for c in ("arguments", "schema", "known"))):
            value, text, error = None, None, None
            try:
                value = json.loads(arguments or "{}")
                text = canonical_json(value)
                text.encode()  # half of a surrogate pair, such as a cut emoji, is no text
            except (ValueError, RecursionError):
                value, text, error = None, None, "$: not JSON"
            if not error:
                error = _tool_error(value, schema) if known or schema else "unknown tool"
            texts.append(text)
            errors.append(error)
            cited.append(cited_results(value))
        for name, values, kind in (
            ("arguments_json", texts, pa.string()), ("error", errors, pa.string()), ("cites", cited, pa.list_(pa.string()))
        ):
            batch = batch.append_column(name, pa.array(values, kind))
        yield batch.drop_columns(["arguments", "schema", "known"])


def _in_order(calls: DataFrame) -> DataFrame:
    """``calls`` with ``turn, step`` moved behind the calls that they cite, and ``in_cycle``.

    Citations of unknown calls are ignored. Calls that cite each other in a circle,
    or a call in one, keep their turn and have ``in_cycle`` set.
    """
    key = ["conv_id", "call_id"]
    needs = calls.select(*key, F.explode("cites").alias("needed"))
    known = calls.select("conv_id", F.col("call_id").alias("needed"))
    needs = cut_lineage(needs.join(known, ["conv_id", "needed"]).distinct())
    first = F.struct(F.col("turn"), F.lit(0).alias("step"))
    waiting = needs.select(*key).distinct()
    done = cut_lineage(calls.join(waiting, key, "left_anti").select(*key, first.alias("at")))
    own = calls.select(*key, first.alias("own"))
    new = done
    while not new.isEmpty() and not needs.isEmpty():
        ready = needs.join(done.toDF("conv_id", "needed", "at"), ["conv_id", "needed"], "left").groupBy(*key).agg(
            F.max(F.struct(F.col("at.turn"), (F.col("at.step") + 1).alias("step"))).alias("after"), F.bool_and(F.col("at").isNotNull()).alias("ready")
        )
        new = cut_lineage(ready.where("ready").join(own, key).select(*key, F.greatest("own", "after").alias("at")))
        needs = cut_lineage(needs.join(new.select(*key), key, "left_anti"))
        done = cut_lineage(done.union(new))
    placed = calls.join(done, key, "left")
    return placed.select(
        *[F.col(c) for c in calls.columns if c != "turn"], F.coalesce("at.turn", "turn").alias("turn"),
        F.coalesce("at.step", F.lit(0)).alias("step"), F.col("at").isNull().alias("in_cycle"),
    )


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "role", "text", "call_id", "name", "arguments_json")
    for batch in batches:
        lines = []
        for kind, role, text, call, name, arguments in zip(*(batch.column(c).to_pylist() for c in names)):
            if kind == "call":
                value = {"role": "assistant", "tool_call": {"id": call, "name": name, "arguments": json.loads(arguments or "null")}}
            elif kind == "result":
                value = {"role": "tool", "tool_call_id": call, "content": text}
            else:
                value = {"role": role, "content": text}
            lines.append(canonical_json(value))
        yield batch.drop_columns(["role", "text", "name", "arguments_json"]).append_column("line", pa.array(lines, pa.string()))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON line per message, tool call and tool result, with its place in the chat.

    ``messages``: ``conv_id, turn, role, text``; ``calls``: ``conv_id, turn, call_id, name,
    arguments`` (JSON text); ``results``: ``conv_id, call_id, content``; ``tools``:
    ``name, schema`` (JSON Schema text). Other columns are ignored.

    Returns ``conv_id, turn, step, call_id, kind`` (message, call, result), ``status``
    and ``line``. Sorting by the first five gives the chat: within a turn the message,
    then its calls, each followed by its result. ``status`` is ``ok``, or: for calls
    ``no result``, ``in a cycle`` or what is wrong with the arguments; for results
    ``no call``. Exact repeats of a call or result count once; of different ones
    with the same id the least is used and the others have status ``repeated id``.
    Null ids never match. Null texts are JSON nulls.
    """
    key = ["conv_id", "call_id"]
    calls = calls.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *[F.col(c).cast("string") for c in ("call_id", "name", "arguments")]
    ).distinct()
    results = results.select(F.col("conv_id").cast("bigint"), F.col("call_id").cast("string"), F.col("content").cast("string").alias("text"))
    tools = tools.groupBy(F.col("name").cast("string")).agg(F.min(F.col("schema").cast("string")).alias("schema"), F.lit(True).alias("known"))
    read = calls.join(tools, "name", "left").select("conv_id", "turn", "call_id", "name", "arguments", "schema", "known")
    read = cut_lineage(
        read.mapInArrow(
            _read_arguments,
            "conv_id bigint, turn bigint, call_id string, name string, arguments_json string, error string, cites array<string>",
        )
    )
    body = F.struct("turn", "name", "arguments_json", "error", "cites")
    usable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    used = read.where(usable).groupBy(*key).agg(F.min(body).alias("c")).select(*key, "c.*")
    extra = read.where(usable).join(
        used.select(*key, F.struct("turn", "name", "arguments_json", "error", "cites").alias("c")), key
    ).where(~body.eqNullSafe(F.col("c"))).drop("c")
    used = cut_lineage(_in_order(cut_lineage(used)))
    answered = results.where(usable).groupBy(*key).agg(F.min("text").alias("text"), F.lit(True).alias("answered"))
    linked = cut_lineage(
        used.withColumn("called", F.lit(True)).hint("shuffle_hash").join(answered, key, "full_outer")
    )
    call_status = (
        F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("in_cycle"), "in a cycle")
        .when(F.col("answered").isNull(), "no result").otherwise("ok")
    )
    other_results = results.distinct().join(answered.withColumnRenamed("text", "least"), key, "left").where(
        ~F.col("text").eqNullSafe(F.col("least")) | F.col("answered").isNull()
    )

    def rows(frame: DataFrame, kind: str, status: Column, **given: Column) -> DataFrame:
        """``frame`` in the common columns: as given, else its own, else null."""

        def get(name: str, type_name: str) -> Column:
            own = F.col(name) if name in frame.columns else F.lit(None)
            return given.get(name, own).cast(type_name).alias(name)

        return frame.select(
            get("conv_id", "bigint"), get("turn", "bigint"), get("step", "int"), get("call_id", "string"),
            F.lit(kind).alias("kind"), status.alias("status"),
            *[get(c, "string") for c in ("role", "text", "name", "arguments_json")],
        )

    repeated = F.lit("repeated id")
    nameless = read.where(~usable)
    everything = [
        rows(messages.select("conv_id", "turn", "role", "text"), "message", F.lit("ok"), step=F.lit(-1)),
        rows(linked.where("called"), "call", call_status, text=F.lit(None)),
        rows(linked.where("answered"), "result", F.when(F.col("called"), "ok").otherwise("no call"), step=F.coalesce("step", F.lit(0))),
        rows(extra, "call", repeated, step=F.lit(0)),
        rows(nameless, "call", F.coalesce("error", F.lit("no result")), step=F.lit(0)),
        rows(other_results, "result", F.when(F.col("answered"), repeated).otherwise("no call"), step=F.lit(0)),
    ]
    out = everything[0]
    for part in everything[1:]:
        out = out.union(part)
    return out.mapInArrow(_lines, "conv_id bigint, turn bigint, step int, call_id string, kind string, status string, line string")
