"""Chat formatting: link tool calls with their results, order and check them, and write canonical JSON.

An assistant's message may call tools, as a JSON array of calls with an id, a
name and arguments. A message of role ``tool`` answers the call that it names.
An argument ``{"$result": id}`` stands for the result of another call, which
therefore comes first.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALLS = "array<struct<id:string,name:string,arguments:string,needs:array<string>,problems:array<string>>>"
CALLS_ARROW = pa.list_(pa.struct([("id", pa.string()), ("name", pa.string()), ("arguments", pa.string()), ("needs", pa.list_(pa.string())), ("problems", pa.list_(pa.string()))]))
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}
#: Keywords of JSON schemas that arguments are checked for, and those that only describe.
CHECKED = frozenset(
    """type enum const minimum maximum exclusiveMinimum exclusiveMaximum multipleOf minLength maxLength pattern minItems maxItems uniqueItems
    minProperties maxProperties properties required additionalProperties items allOf anyOf oneOf not""".split()
)
DESCRIBING = frozenset("$schema $id $comment title description default examples format deprecated readOnly writeOnly".split())


def canonical(value: Any) -> str:
    """JSON with sorted keys and no white space: equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def needed(value: Any) -> set[str]:
    """Ids of the calls whose results the arguments use."""
    if isinstance(value, dict):
        return {str(value["$result"])} if set(value) == {"$result"} else set().union(*map(needed, value.values()))
    return set().union(*map(needed, value)) if isinstance(value, list) else set()


def fits(value: Any, kind: str) -> bool:
    """Whether a value is of a JSON type; a whole number may be written with a point."""
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES.get(kind, ())) or kind == "integer" and isinstance(value, float) and value.is_integer()


def limits(value: Any, schema: dict) -> list[str]:
    """What is wrong with a value by itself, apart from its type and its parts."""
    found = []
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]) or "const" in schema and canonical(value) != canonical(schema["const"]):
        found.append("has another value")
    if fits(value, "number"):
        low, high, above, below, step = (schema.get(k) for k in ("minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf"))
        if low is not None and value < low or above is not None and value <= above:
            found.append("is too small")
        if high is not None and value > high or below is not None and value >= below:
            found.append("is too large")
        if step and Decimal(str(value)) % Decimal(str(step)):
            found.append(f"is no multiple of {step}")
    for kind, least, most in ((str, "minLength", "maxLength"), (list, "minItems", "maxItems"), (dict, "minProperties", "maxProperties")):
        if isinstance(value, kind):
            found += ["is too short"] * (len(value) < schema.get(least, 0)) + ["is too long"] * (len(value) > schema.get(most, len(value)))
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        found.append("doesn't match the pattern")
    if isinstance(value, list) and schema.get("uniqueItems") and len(set(map(canonical, value))) < len(value):
        found.append("repeats an item")
    return found


def violations(value: Any, schema: dict | bool, where: str = "arguments") -> list[str]:
    """Where a value breaks a JSON schema.

    A reference to a result fits any schema, as its value isn't known yet. A
    keyword that isn't checked here is reported, unless it only describes.
    """
    if schema is True or isinstance(value, dict) and set(value) == {"$result"}:
        return []
    if schema is False:
        return [f"{where} is unknown"]
    found = [f"{where} has the unsupported keyword {k}" for k in sorted(set(schema) - CHECKED - DESCRIBING)]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(fits(value, kind) for kind in kinds):
        return [*found, f"{where} is no {' or '.join(kinds)}"]
    found += [f"{where} {problem}" for problem in limits(value, schema)]
    for part in schema.get("allOf", []):
        found += violations(value, part, where)
    for keyword, most in (("anyOf", None), ("oneOf", 1)):
        fitting = sum(not violations(value, part, where) for part in schema.get(keyword, []))
        if keyword in schema and (not fitting or most and fitting > most):
            found.append(f"{where} fits {'none' if not fitting else 'several'} of the choices")
    if "not" in schema and not violations(value, schema["not"], where):
        found.append(f"{where} has another value")
    if isinstance(value, dict):
        own, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        found += [f"{where}.{name} is missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value, key=lambda name: (name in own, name)):
            found += violations(value[name], own.get(name, others), f"{where}.{name}")
    if isinstance(value, list):
        for i, item in enumerate(value):
            found += violations(item, schema.get("items", True), f"{where}[{i}]")
    return found


def ordered_calls(text: str | None, schemas: dict[str, dict]) -> list[dict]:
    """The calls of one message, each after those whose results it uses, with all that is wrong with them."""
    if text is None:
        return []
    try:
        calls = [(str(c["id"]), str(c["name"]), json.loads(c["arguments"]) if isinstance(c["arguments"], str) else c["arguments"]) for c in json.loads(text)]
        calls = [(i, name, arguments, needed(arguments)) for i, name, arguments in calls]
    except (ValueError, TypeError, KeyError, RecursionError):
        return [{"id": None, "name": None, "arguments": None, "needs": [], "problems": ["unreadable"]}]
    first = {i: at for at, (i, *_) in reversed(list(enumerate(calls)))}
    graph = {at: sorted(first[n] for n in needs if n in first) for at, (*_, needs) in enumerate(calls)}
    try:
        order, broken = list(TopologicalSorter(graph).static_order()), []
    except CycleError:
        order, broken = list(range(len(calls))), ["circular"]
    rows = []
    for at in order:
        i, name, arguments, needs = calls[at]
        problems = violations(arguments, schemas[name]) if name in schemas else ["unknown tool"]
        rows.append({"id": i, "name": name, "arguments": canonical(arguments), "needs": sorted(needs - set(first)), "problems": broken + ["repeated id"] * (first[i] != at) + problems})
    return rows


def format_conversations(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each message, call and result, in the order in which a model should read them.

    ``schemas`` has the JSON schema of each tool's arguments. What it can't
    check is a problem of the call, and so is every argument that breaks it.
    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (JSON or null) and ``tool_call_id`` (of messages of role ``tool``); other
    columns are ignored. The result has ``conv_id``, ``turn``, ``step`` (rows of
    a conversation are sorted by these two, then by ``sent``, the message's own
    turn), ``json`` and ``problems``. A result follows its call. A result
    without a call stays in its own turn as ``no call``. Calls without a later
    result are ``unanswered``, and those that use a result from no earlier turn
    ``not known yet``. Nothing is dropped: repeated rows give repeated results,
    and rows with a null conversation are never linked.

    Calls and results are joined by conversation and id. Each side is first
    reduced to one row for an id, so a repeated id can't multiply rows.
    """

    @F.arrow_udf(CALLS)
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([ordered_calls(t, schemas) for t in texts.to_pylist()], CALLS_ARROW)

    dump = lambda **parts: F.to_json(F.struct(*[value.alias(name) for name, value in sorted(parts.items())]))
    none = F.array().cast("array<string>")
    base = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "text", "tool_calls", "tool_call_id")
    calls = base.where("tool_calls is not null").select("conv_id", "turn", F.posexplode(parse("tool_calls")).alias("pos", "call")).select("conv_id", "turn", "pos", "call.*")
    results = base.where("role = 'tool'").withColumnRenamed("tool_call_id", "id")

    answered = results.groupBy("conv_id", "id").agg(F.max("turn").alias("answered"))
    made = calls.groupBy("conv_id", "id").agg(F.min(F.struct("turn", "pos")).alias("made"))
    uses = calls.where(F.array_size("needs") > 0).select("conv_id", "turn", "pos", F.explode("needs").alias("id")).distinct()
    early = uses.join(made, ["conv_id", "id"], "left").where(F.coalesce(F.col("made.turn") >= F.col("turn"), F.lit(True)))
    early = early.groupBy("conv_id", "turn", "pos").agg(F.lit(True).alias("early"))

    linked = calls.join(answered, ["conv_id", "id"], "left").join(early, ["conv_id", "turn", "pos"], "left")
    problems = F.concat("problems", F.when(F.coalesce(F.col("answered") > F.col("turn"), F.lit(False)), none).otherwise(F.array(F.lit("unanswered"))), F.when(F.col("early"), F.array(F.lit("not known yet"))).otherwise(none))
    call_rows = linked.select("conv_id", "turn", (2 * F.col("pos") + 1).alias("step"), F.col("turn").alias("sent"), dump(role=F.lit("call"), id=F.col("id"), name=F.col("name"), arguments=F.col("arguments")).alias("json"), problems.alias("problems"))

    placed = results.join(made, ["conv_id", "id"], "left").withColumn("known", F.coalesce(F.col("made.turn") < F.col("turn"), F.lit(False)))
    result_rows = placed.select(
        "conv_id",
        F.when(F.col("known"), F.col("made.turn")).otherwise(F.col("turn")).alias("turn"),
        F.when(F.col("known"), 2 * F.col("made.pos") + 2).otherwise(0).alias("step"),
        F.col("turn").alias("sent"),
        dump(role=F.col("role"), id=F.col("id"), text=F.col("text")).alias("json"),
        F.when(F.col("known"), none).otherwise(F.array(F.lit("no call"))).alias("problems"),
    )
    message_rows = base.where("role <> 'tool'").select("conv_id", "turn", F.lit(0).alias("step"), F.col("turn").alias("sent"), dump(role=F.col("role"), text=F.col("text")).alias("json"), none.alias("problems"))
    return message_rows.unionByName(call_rows).unionByName(result_rows)
