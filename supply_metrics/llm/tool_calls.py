"""Tool calls of conversations: linked with their results, ordered, checked and serialised.

An assistant's message makes calls with the JSON text
``{"tool_calls": [{"id": ..., "name": ..., "arguments": {...}}]}``; a message of the role
``tool`` answers one with ``{"tool_call_id": ..., "content": ...}``. An argument
``{"$result": ID}`` stands for the result of another call of the conversation, which
therefore comes first. Ids may start anew with each message.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from supply_metrics.llm.storing import stored

#: Needs of a conversation that one task may hold.
MOST_NEEDS = 200_000
CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:string>>>"
RESULT = "struct<tool_call_id:string,content:string>"
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def canonical(value: object) -> str:
    """JSON with sorted keys and no white space, so that equal values have equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def needed_calls(value: object) -> list[str]:
    """The calls whose results an argument value stands for, at any depth."""
    if isinstance(value, dict):
        if list(value) == ["$result"] and isinstance(value["$result"], str):
            return [value["$result"]]
        value = list(value.values())
    return [i for v in value for i in needed_calls(v)] if isinstance(value, list) else []


def check_arguments(arguments: str | None, schema: str | None) -> tuple[str | None, list[str], list[str]]:
    """The arguments as canonical JSON, what is wrong with them, and the calls that they need.

    Numbers beyond double precision, half characters and very deep nesting have no such JSON.
    """
    try:
        found = checked_values(json.loads(arguments or "{}"), schema)
        found[0].encode()
        return found
    except (ValueError, RecursionError):
        return None, ["arguments are not JSON"], []


def checked_values(values: object, schema: str | None) -> tuple[str, list[str], list[str]]:
    if not isinstance(values, dict):
        return canonical(values), ["arguments are not an object"], []
    needs = sorted(set(needed_calls(values)))
    if schema is None:
        return canonical(values), ["unknown tool"], needs
    known = {p["parameter"]: p for p in json.loads(schema)}
    errors = [f"missing {name}" for name, p in known.items() if p.get("required") and name not in values]
    for name, value in values.items():
        if name not in known:
            errors.append(f"unexpected {name}")
        elif not needed_calls([value]):
            kind = known[name].get("type")
            if not isinstance(value, TYPES.get(kind, object)) or isinstance(value, bool) and kind in ("integer", "number"):
                errors.append(f"{name} is not of type {kind}")
    return canonical(values), sorted(errors), needs


def needed_by_calls(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call``, ``id``, ``needs``: for each id whose result a call uses, the call that it means.

    That is the latest call of the id up to the same message (of the call's own id, before
    it), else the first one after it. ``needs`` is NULL if the conversation has no such call.
    """
    @F.arrow_udf("array<string>")
    def used(arguments: pa.Array) -> pa.Array:
        return pa.array([check_arguments(a.as_py(), None)[2] for a in arguments], pa.list_(pa.string()))

    # A JSON text with the key $result has it as it is or with escapes; others need not be read.
    may_use = F.col("arguments").contains("$result") | F.col("arguments").contains("\\u")
    rows = calls.select("conv_id", "call", used(F.when(may_use, F.col("arguments"))).alias("used")).select("conv_id", "call", F.explode(F.concat(
        F.array(F.struct(F.col("call.id").alias("id"), F.lit(1).alias("rank"))),
        F.transform("used", lambda i: F.struct(i.alias("id"), F.when(i == F.col("call.id"), 0).otherwise(2).alias("rank"))))).alias("u")).select(
        "conv_id", "call", "u.*", F.when(F.col("u.rank") == 1, F.col("call")).alias("made"))
    of_id = Window.partitionBy("conv_id", "id")
    before = F.last("made", ignorenulls=True).over(of_id.orderBy("call.turn", "rank", "call").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("needs", F.coalesce(before, F.min("made").over(of_id))).where("rank != 1").select("conv_id", "call", "id", "needs")


def depths_of(needs: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, int]:
    """The depth of each call that needs others, from pairs of a call and one that it needs."""
    waits, needed_by = Counter(), defaultdict(list)
    for call, needed in set(needs):
        waits[call] += 1
        needed_by[needed].append(call)
    depth, ready = {}, [c for c in needed_by if c not in waits]
    for call in ready:  # grows while calls become ready, each after all that it needs
        for waiting in needed_by.get(call, ()):
            depth[waiting] = max(depth.get(waiting, 0), depth.get(call, 0) + 1)
            waits[waiting] -= 1
            if not waits[waiting]:
                ready.append(waiting)
    return {c: d for c, d in depth.items() if not waits[c]}


def call_depths(needs: DataFrame, most_needs: int = MOST_NEEDS) -> DataFrame:
    """``conv_id``, ``call``, ``depth`` of calls that need others: one more than the deepest of them.

    Calls in or behind a circle get no row. Each conversation is ordered in one pass; those
    with over ``most_needs`` needs are ordered by joins, since no task should hold them.
    """
    sizes = needs.groupBy("conv_id").count()
    large = stored(sizes.where(F.col("count") > most_needs).select("conv_id"), "long-conversations")

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in b.to_pylist())
        for conversation, group in groupby(rows, lambda r: r["conv_id"]):
            found = depths_of((tuple(r["call"].values()), tuple(r["needs"].values())) for r in group)
            if found:
                calls = [dict(zip(names, c)) for c in found]
                yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "call": c, "depth": d} for c, d in zip(calls, found.values())], schema)

    call = needs.schema["call"].dataType
    names = call.names
    schema = to_arrow_schema(StructType([needs.schema["conv_id"], needs.schema["call"], StructField("depth", IntegerType())]))
    short = needs.join(large, "conv_id", "left_anti").repartition("conv_id").sortWithinPartitions("conv_id").mapInArrow(
        order, f"conv_id {needs.schema['conv_id'].dataType.simpleString()}, call {call.simpleString()}, depth int")
    return short if large.isEmpty() else short.unionByName(depths_by_joins(needs.join(large, "conv_id", "left_semi")))


def depths_by_joins(needs: DataFrame) -> DataFrame:
    """The same for conversations of any length, in as many rounds as the longest chain has links."""
    key = ["conv_id", "call"]
    open_needs, settled, depth = stored(needs.distinct(), "call-needs"), None, 0
    while not open_needs.isEmpty():
        depth += 1
        waiting = open_needs.select("conv_id", F.col("call").alias("needs")).distinct()
        blocked = open_needs.join(waiting, ["conv_id", "needs"], "left_semi").select(*key).distinct()
        ready = stored(open_needs.select(*key).distinct().join(blocked, key, "left_anti").withColumn("depth", F.lit(depth)), "call-depths")
        if ready.isEmpty():
            break
        settled = ready if settled is None else settled.unionAll(ready)
        open_needs = stored(open_needs.join(ready, key, "left_anti"), "call-needs")
    return settled if settled is not None else needs.select(*key, F.lit(0).alias("depth")).limit(0)


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each tool call, and for each result that isn't the first one of a call.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``; ``schemas`` has ``name``, ``parameter``,
    ``type`` and ``required``, a row for each parameter (NULL for a tool without any).
    Returns ``conv_id``, ``call_id``, ``turn``, ``name``, ``depth`` (order within the conversation:
    by depth, then turn), ``status``, ``errors``, ``result_turn`` and ``message``, the call with its
    result as canonical JSON. ``status`` is ``linked``, ``unanswered``, ``orphan`` (a result without
    an earlier call), ``surplus`` (a further result of a call that has one) or ``circular`` (waits
    for its own result; its depth is NULL). ``turn`` and ``name`` are those of calls.

    A result belongs to the latest earlier call of its id. Messages that aren't such JSON, or
    have NULLs in their place, make no calls.
    """
    event = "array<struct<id:string,place:int,name:string,arguments:string,result:string>>"
    none, answer = F.lit(None).cast("string"), F.from_json("text", RESULT)
    made = F.transform(F.from_json("text", CALLS)["tool_calls"], lambda c, i: F.struct(c["id"], i, c["name"], c["arguments"], none)).cast(event)
    answers = F.array(F.struct(answer["tool_call_id"], F.lit(-1), none, none, answer["content"])).cast(event)
    said = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", F.col("text").cast("string").alias("text"))
    events = (said.where("role in ('assistant', 'tool')")
              .select("conv_id", "turn", F.explode(F.when(F.col("role") == "assistant", made).otherwise(answers)).alias("e")).select("conv_id", "turn", "e.*")
              .where("id is not null and (place < 0 or conv_id is not null)").withColumn("digest", F.xxhash64("name", "arguments", "result")))
    # Equal calls of a repeated message are one here, as they need the same; each still has its row below.
    call = F.struct("turn", "place", "id", F.xxhash64("name", "arguments").alias("digest")).alias("call")
    needs = stored(needed_by_calls(events.where("place >= 0").select("conv_id", call, "arguments")), "call-uses")
    key = ["conv_id", "call"]
    known = needs.where("needs is not null").select(*key, "needs")
    waits = needs.groupBy(*key).agg(F.max(F.col("needs").isNotNull()).alias("needing"), F.sort_array(F.collect_set(
        F.when(F.col("needs").isNull(), F.concat(F.lit("unknown call "), "id")))).alias("lost")).join(call_depths(known), key, "left")
    tools = schemas.groupBy("name").agg(F.to_json(F.sort_array(F.collect_set(
        F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required"))))).alias("schema"))

    # In this order, the first result of a call comes right after it.
    in_order = Window.partitionBy("conv_id", "id").orderBy("turn", "place", "digest")
    is_call = F.col("place") >= 0
    numbered = events.select(
        "*", F.coalesce(F.lag(is_call).over(in_order), F.lit(False)).alias("after_call"),
        F.count_if(is_call).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("nth"))
    answers_of = numbered.where(~is_call & F.col("after_call")).select("conv_id", "id", "nth", F.struct("turn", "result").alias("answer"))
    linked = numbered.where(is_call).join(answers_of.hint("shuffle_hash"), ["conv_id", "id", "nth"], "left").unionByName(
        numbered.where(~is_call & ~F.col("after_call")), allowMissingColumns=True)
    answered = F.col("answer").isNotNull()
    out = linked.select("*", F.when(is_call, call).alias("call")).join(waits, key, "left").join(tools, "name", "left").select(
        "conv_id", F.col("id").alias("call_id"), F.when(is_call, F.col("turn")).alias("turn"), "name",
        F.when(is_call & ~F.coalesce("needing", F.lit(False)), 0).otherwise(F.col("depth")).alias("depth"),
        F.when(~is_call, F.when(F.col("nth") == 0, "orphan").otherwise("surplus")).when(F.col("needing") & F.col("depth").isNull(), "circular")
        .when(answered, "linked").otherwise("unanswered").alias("status"),
        F.when(~is_call, F.col("turn")).when(answered, F.col("answer.turn")).alias("result_turn"),
        "lost", is_call.alias("is_call"), "arguments", F.when(~is_call, F.col("result")).when(answered, F.col("answer.result")).alias("result"), "schema")

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, texts = [], []
            for r in batch.select(["call_id", "name", "lost", "is_call", "arguments", "result", "schema"]).to_pylist():
                arguments, wrong, _ = check_arguments(r["arguments"], r["schema"]) if r["is_call"] else (None, [], [])
                errors.append(wrong + (r["lost"] or []))
                rest = canonical({"id": r["call_id"], "name": r["name"], "result": r["result"]})
                texts.append(f'{{"arguments":{arguments or "null"},{rest[1:]}')
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "call_id", "turn", "name", "depth", "status")), pa.array(errors, pa.list_(pa.string())),
                 batch.column("result_turn"), pa.array(texts, pa.string())],
                ["conv_id", "call_id", "turn", "name", "depth", "status", "errors", "result_turn", "message"])

    return out.mapInArrow(checked, f"conv_id {said.schema['conv_id'].dataType.simpleString()}, call_id string, turn long, name string, depth int, "
                                   "status string, errors array<string>, result_turn long, message string")
