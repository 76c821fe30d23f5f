"""Tool calls in chats: link calls with their results, order them, check and serialise them.

`calls` has one row per call (`conv_id`, `call_id`, `turn`, `name`, `arguments` as JSON text, and
`parent_id`, the call whose result it uses, or null), `results` one per result (`conv_id`, `call_id`,
`content`), and `tools` one per tool (`name`, `schema`: a JSON schema of its arguments). `others` may hold
the turns that are neither (`conv_id`, `turn`, `role`, `content`).

Every call gives one row, so a chat of any length is spread over many tasks. Its place in topological
order is its `depth`: 0 without a parent, else one more than its parent's. Depths are found by pointer
jumping, which doubles the distance covered in each round. A call on a cycle, or below one, has a null
depth; a parent that doesn't exist counts as none. Repeated calls and results of one id count once,
the earliest turn and the smallest content. Calls and results without a conv_id or call_id can't be linked;
each is kept with the error "no id". A result whose call is missing has the error "no call".

Arguments that aren't JSON, or are nested too deeply to check, stay as the text that they are. Half a surrogate
pair, as in an emoji cut in two, is written as its escape. A tool whose schema can't be used gives its calls the
error "schema can't be used".
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from math import isfinite

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import saved

_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "number": (int, float),
    "integer": int,
    "boolean": bool,
    "null": type(None),
}
KEY = ["conv_id", "call_id"]
_SURROGATE = re.compile("[\ud800-\udfff]")


def _usable(schema) -> bool:
    """Whether the parts of a schema have the forms that they should have."""
    if not isinstance(schema, dict):
        return False
    kinds, required = schema.get("type", []), schema.get("required", [])
    return (
        (kinds in _TYPES if isinstance(kinds, str) else isinstance(kinds, list) and all(k in [*_TYPES] for k in kinds))
        and isinstance(required, list)
        and all(isinstance(k, str) for k in required)
        and isinstance(schema.get("enum", []), list)
        and isinstance(schema.get("properties", {}), dict)
    )


def schema_errors(value, schema: dict | bool, path: str = "$") -> list[str]:
    """What in `value` breaks a JSON schema made of type, enum, required, properties,
    additionalProperties and items. The schema `true` allows everything and `false` nothing.

    Raises ValueError if the schema itself is wrong.
    """
    if isinstance(schema, bool):
        return [] if schema else [f"{path}: not allowed"]
    if not _usable(schema):
        raise ValueError(f"{path}: not a schema")
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    is_kind = lambda k: isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool))
    if kinds and not any(map(is_kind, kinds)):
        return [f"{path}: not {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not in enum")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for key, item in sorted(value.items()):
            if key in known:
                errors += schema_errors(item, known[key], f"{path}.{key}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}.{key}: unknown")
            else:
                errors += schema_errors(item, schema.get("additionalProperties", True), f"{path}.{key}")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{i}]")
    return errors


def _escaped(text: str) -> str:
    """The text with lone surrogates, which UTF-8 can't hold, as JSON escapes."""
    return _SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical_json(value) -> str:
    """JSON text with sorted keys and no spaces, the same for equal values."""
    return _escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def _finite(number: str) -> float:
    if not isfinite(float(number)):
        raise ValueError(f"not a JSON number: {number}")
    return float(number)


def parsed_json(text: str):
    """The value of a JSON text. NaN and numbers too large for a double raise ValueError."""
    return json.loads(text, parse_float=_finite, parse_constant=_finite)


def argument_errors(given, schema: str | None) -> list[str]:
    """What is wrong with a call's arguments, given its tool's schema."""
    if schema is None:
        return ["unknown tool"]
    try:
        return [_escaped(error) for error in schema_errors(given, parsed_json(schema))]
    except (ValueError, RecursionError):
        return ["schema can't be used"]


def format_call(
    call_id: str | None, name: str | None, arguments: str | None, result: str | None, schema: str | None
) -> tuple[str, list[str]]:
    """The canonical message of one call, and what is wrong with it."""
    written = lambda given: canonical_json({"id": call_id, "name": name, "arguments": given, "result": result})
    try:
        given = parsed_json(arguments or "")
        message, errors = written(given), argument_errors(given, schema)
    except RecursionError:
        message, errors = written(arguments), ["arguments are nested too deeply"]
    except ValueError:
        message, errors = written(arguments), ["arguments are not JSON"]
    return message, errors if result is not None else [*errors, "no result"]


def _format(*columns: str) -> Column:
    @F.pandas_udf("message string, errors array<string>")
    def formatted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [[v if isinstance(v, str) else None for v in column] for column in batch]
            rows = [format_call(*row) for row in zip(*text, strict=True)]
            yield pd.DataFrame(rows, columns=["message", "errors"])

    return formatted(*columns)


def call_depths(calls: DataFrame) -> DataFrame:
    """(`conv_id`, `call_id`, `depth`) of calls that are unique by their ids."""
    ids = calls.select(*KEY)
    parents = ids.withColumnRenamed("call_id", "up")
    linked = calls.select(*KEY, F.col("parent_id").alias("up")).join(
        parents.withColumn("found", F.lit(True)), ["conv_id", "up"], "left"
    )
    # `up` is the ancestor that lies `depth` calls above; null once the top is reached.
    state = saved(
        linked.select(
            *KEY, F.when(F.col("found"), F.col("up")).alias("up"), F.when(F.col("found"), 1).otherwise(0).alias("depth")
        )
    )
    rounds = max(1, state.count()).bit_length() + 1
    for _ in range(rounds):
        if state.where("up IS NOT NULL").isEmpty():
            break
        above = state.select(
            "conv_id",
            F.col("call_id").alias("up"),
            F.col("up").alias("next"),
            F.col("depth").alias("more"),
        )
        state = saved(
            state.join(above, ["conv_id", "up"], "left").select(
                *KEY, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            )
        )
    return state.select(*KEY, F.when(F.isnull("up"), F.col("depth")).alias("depth"))


def link_tool_calls(
    calls: DataFrame, results: DataFrame, tools: DataFrame, others: DataFrame | None = None
) -> DataFrame:
    """Per call: `conv_id`, `call_id`, `turn`, `depth`, its canonical `message` and its `errors`.

    Results without a call, calls without an id and the turns in `others` have rows of their own. Sort by
    `conv_id`, `depth`, `turn` and `call_id` to read a chat's calls in order.
    """
    has_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    fields = F.struct("turn", "name", "arguments", "parent_id")
    unique = calls.where(has_id).groupBy(*KEY).agg(F.min(fields).alias("call")).select(*KEY, "call.*")
    answers = results.where(has_id).groupBy(*KEY).agg(F.min("content").alias("content"))
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    linked = (
        unique.withColumn("called", F.lit(True))
        .join(answers, KEY, "full")
        .join(call_depths(unique), KEY, "left")
        .unionByName(calls.where(~has_id).drop("parent_id").withColumn("called", F.lit(True)), True)
        .unionByName(results.where(~has_id), True)
    )
    done = (
        linked.join(schemas, "name", "left")
        .withColumn("done", _format("call_id", "name", "arguments", "content", "schema"))
        .select(
            *KEY,
            "turn",
            "depth",
            "done.message",
            F.concat(
                F.when(has_id, F.array().cast("array<string>")).otherwise(F.array(F.lit("no id"))),
                F.when(F.col("called"), F.col("done.errors")).otherwise(F.array(F.lit("no call"))),
            ).alias("errors"),
        )
    )
    if others is None:
        return done
    message = F.to_json(F.struct("content", "role"), {"ignoreNullFields": "false"})
    turns = others.select("conv_id", "turn", message.alias("message"), F.array().cast("array<string>").alias("errors"))
    return done.unionByName(turns, allowMissingColumns=True)
