"""Format chats with tool calls as canonical JSON, using only Spark SQL functions.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. For two roles, the text is a JSON object:

- ``tool_call``: ``id``, the tool's ``name``, its ``arguments`` as an object or a JSON string, and
  optionally ``depends_on``, the ids of the calls whose results it depends on.
- ``tool``: the ``id`` of the corresponding call, and the result's ``content``.

Calls, results and dependencies are matched by joins, so no task needs a whole conversation.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.llm.frames import workspace
from natledger.llm.tool_schemas import (
    canonicalize_json,
    conforms_to_schema,
    has_oversized_number,
)
from natledger.operators.ordering import assign_sequential_ids
from natledger.session import Materializer, checkpoint

CALL, RESULT = "tool_call", "tool"
SPEAKERS = ("system", "user", "assistant")

# "conversation" wraps conv_id in a struct to make joins on it null-safe.
_CALL_KEY = ["conversation", "call_id"]
_NEED_KEY = ["conversation", "needs"]
_LAST_TURN = 2**63 - 1
_ENDLESS = 2**31 - 1


def format_chats(
    messages: DataFrame, tools: Mapping[str, Mapping], max_messages: int | None = 10_000
) -> DataFrame:
    """Format conversations as ``conv_id, part, n_messages, n_calls, problems, chat, n_parts`` rows.

    ``tools`` maps each tool name to the JSON Schema of its arguments. ``chat`` is compact
    ``{"messages":[...]}`` JSON with sorted keys. Messages are ordered by turn, except that a call
    is placed after all its dependencies and a result directly after its call. A conversation longer
    than ``max_messages`` is split into multiple rows, numbered by ``part`` from 0; None disables
    splitting. A call is never separated from its result, so a part may exceed the limit by one.

    No message is dropped. ``problems`` lists the validation errors in the row's messages:
    ``unknown_role``, ``malformed``, ``repeated_id``, ``unknown_tool``, ``invalid_arguments``,
    ``no_result``, ``no_call``, ``unknown_dependency``, ``cyclic_dependency`` and ``long_number`` (a
    number that JSON canonicalization may have rounded). A malformed call or result is kept as plain
    text. If several calls or results share an id, only the first is linked.

    Null text is treated as empty and a null role as ``unknown``. Null turns sort last, ties are
    broken by a hash of role and text, and identical rows are deduplicated. Messages with a null
    ``conv_id`` form one conversation. Other columns are ignored. Text is never truncated, and empty
    input produces empty output.
    """
    rows = messages.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("place", F.struct("turn", F.xxhash64("role", "text").alias("tie")))
    is_tool = F.col("role").isin(CALL, RESULT)
    text_messages = _render_messages(
        rows.filter(~is_tool),
        _message_sort_key(F.col("turn"), F.lit(0), F.col("place")),
        _fields_to_json(content=F.col("text"), role=F.col("role")),
        unknown_role=~F.col("role").isin(*SPEAKERS),
    )
    with workspace(messages.sparkSession) as stage:
        linked = _link_calls_and_results(
            stage(_parse_tool_messages(rows.filter(is_tool).distinct(), tools)), stage
        )
        rendered = text_messages.union(checkpoint(_render_tool_messages(linked)))

    message_counts = rows.groupBy("conversation").count()
    is_oversized = F.col("count") > F.lit(max_messages)
    oversized_keys = checkpoint(
        message_counts.filter(is_oversized).select("conversation")
    )
    parts = _split_into_parts(rendered, oversized_keys, max_messages).groupBy(
        "conversation", "part", "n_parts"
    )
    chats = parts.agg(F.sort_array(F.collect_set("message")).alias("messages"))
    return chats.select(
        "conversation.conv_id",
        "part",
        F.size("messages").cast("long").alias("n_messages"),
        F.size(F.array_remove("messages.is_call", False)).cast("long").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten("messages.problems"))).alias(
            "problems"
        ),
        F.format_string('{"messages":[%s]}', F.array_join("messages.json", ",")).alias(
            "chat"
        ),
        "n_parts",
    )


def _parse_tool_messages(rows: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Parse call and result payloads into columns. ``call_id`` is null for malformed messages."""

    def get_field(name: str, data_type: str = "string") -> Column:
        return F.try_variant_get("payload", f"$.{name}", data_type)

    is_call = F.col("role") == CALL
    dependencies = F.array_distinct(
        F.array_compact(get_field("depends_on", "array<string>"))
    )
    is_well_formed = get_field("name").isNotNull() & (
        get_field("depends_on").isNull() | dependencies.isNotNull()
    )
    fields = {
        "call_id": F.when(~is_call | is_well_formed, get_field("id")),
        "name": F.when(is_call, get_field("name")),
        "body": F.when(is_call, F.nvl(get_field("arguments"), F.lit("{}"))).otherwise(
            get_field("content")
        ),
        "depends_on": F.when(
            is_call & (F.size(dependencies) > 0), F.sort_array(dependencies)
        ),
    }
    rows = (
        rows.withColumn("payload", F.try_parse_json("text"))
        .withColumns(fields)
        .drop("payload")
    )
    rows = rows.withColumn(
        "arguments", F.when(is_call, canonicalize_json(F.col("body")))
    )
    schema_checks = (
        F.when(F.col("name") == name, conforms_to_schema(F.col("arguments"), schema))
        for name, schema in tools.items()
    )
    return rows.withColumn(
        "conforms", F.coalesce(*schema_checks, F.lit(None).cast("boolean"))
    )


def _link_calls_and_results(parsed: DataFrame, stage: Materializer) -> DataFrame:
    """Join each message to the first ``call`` and ``result`` for its id, and the call's ordering."""

    def first_per_call_id(role: str, name: str, *columns: str) -> DataFrame:
        role_rows = parsed.filter(
            (F.col("role") == role) & F.col("call_id").isNotNull()
        )
        return role_rows.groupBy(_CALL_KEY).agg(
            F.min(F.struct("place", *columns)).alias(name)
        )

    results = first_per_call_id(RESULT, "result").hint("shuffle_hash")
    links = stage(
        first_per_call_id(CALL, "call", "name", "depends_on").join(
            results, _CALL_KEY, "full"
        )
    )
    calls = links.filter("call IS NOT NULL").select(
        *_CALL_KEY, "call.place.turn", "call.depends_on"
    )
    links = stage(
        links.join(_sort_calls_topologically(calls, stage), _CALL_KEY, "left")
    )
    return parsed.join(links.hint("shuffle_hash"), _CALL_KEY, "left")


def _sort_calls_topologically(calls: DataFrame, stage: Materializer) -> DataFrame:
    """Compute a topological order, as ``slot`` and ``depth``, for calls that have dependencies.

    ``slot`` is the latest turn among the call and its transitive dependencies, and ``depth`` is the
    length of its longest dependency chain within that slot. An out-of-order chain converges in
    O(log n) iterations; for interleaved chains, each iteration still advances by at least one edge.
    Calls that are already in order need no iterations.
    """
    upstream = calls.select(*_CALL_KEY, "turn", F.size("depends_on"))
    upstream = upstream.toDF(*_NEED_KEY, "needed_turn", "further_needs")
    edges = calls.select(*_CALL_KEY, "turn", F.explode("depends_on").alias("needs"))
    edges = stage(edges.join(upstream, _NEED_KEY, "left"))
    slots = initial_slots = stage(
        edges.groupBy(_CALL_KEY).agg(
            F.max(F.greatest("turn", "needed_turn")).alias("value"),
            *_initial_jump_pointer(),
            F.bool_or(F.col("needed_turn") > F.col("turn")).alias("has_moved"),
            F.bool_or(F.col("needed_turn").isNull()).alias("unknown_dependency"),
        )
    )
    while not slots.filter("has_moved").isEmpty():
        slots = stage(_passed_on(slots, edges, gain=0))
    slots = slots.select(*_CALL_KEY, F.col("value").alias("slot"))

    slot_edges = edges.join(slots, _CALL_KEY)
    slot_edges = slot_edges.join(
        slots.toDF(*_NEED_KEY, "needed_slot"), _NEED_KEY, "left"
    )
    same_slot_edges = stage(
        slot_edges.filter("slot = nvl(needed_slot, needed_turn)").select(edges.columns)
    )
    slots = slots.join(
        initial_slots.select(*_CALL_KEY, "unknown_dependency"), _CALL_KEY
    )
    return slots.join(
        _compute_dependency_depths(same_slot_edges, stage), _CALL_KEY, "left"
    )


def _compute_dependency_depths(edges: DataFrame, stage: Materializer) -> DataFrame:
    """Compute the length of each call's longest dependency chain.

    Calls in or downstream of a cycle get the depth ``_ENDLESS``. A conversation has converged when
    no depth changes, which never happens if it has a cycle. However, after ``n`` iterations all
    depths up to ``n`` are final, and if none equals ``n``, no finite chain can be longer.
    """
    depths = edges.groupBy(_CALL_KEY).agg(
        F.lit(1).cast("long").alias("value"), *_initial_jump_pointer()
    )
    for iteration in count(1):
        depths = stage(_passed_on(depths, edges, gain=1))
        progress = depths.groupBy("conversation").agg(
            F.bool_or("has_moved").alias("is_moving"),
            F.bool_or(F.col("value") == iteration).alias("may_end"),
        )
        if progress.filter("is_moving AND may_end").isEmpty():
            break
    is_cyclic = F.col("is_moving") & (F.col("value") > iteration)
    return depths.join(progress, "conversation").select(
        *_CALL_KEY,
        F.when(is_cyclic, _ENDLESS)
        .otherwise(F.col("value"))
        .cast("int")
        .alias("depth"),
        is_cyclic.alias("cyclic_dependency"),
    )


def _initial_jump_pointer() -> list[Column]:
    """Pick the dependency with the most dependencies, as the likeliest to be on a long chain."""
    jump = F.max(F.struct("further_needs", "needs"))["needs"]
    return [jump.alias("jump"), F.lit(1).cast("long").alias("links")]


def _passed_on(calls: DataFrame, edges: DataFrame, gain: int) -> DataFrame:
    """Propagate the maximum ``value`` from dependencies to each call, adding ``gain`` per edge.

    This is one pointer-jumping step. Each call reads its direct dependencies and its ``jump``
    target, a transitive dependency ``links`` edges away. It then adopts that target's jump pointer,
    so the distance doubles with each iteration.
    """
    direct_edges = edges.select(*_CALL_KEY, "needs", F.lit(1), F.lit(False))
    jump_edges = calls.select(*_CALL_KEY, "jump", "links", F.lit(True)).filter(
        F.col("links") < _ENDLESS
    )
    paths = direct_edges.union(jump_edges).toDF(*_CALL_KEY, "needs", "links", "is_jump")
    upstream = calls.select(*_CALL_KEY, F.struct("value", "jump", "links")).toDF(
        *_NEED_KEY, "needed"
    )
    paths_by_call = paths.join(upstream, _NEED_KEY).groupBy(_CALL_KEY)
    candidates = paths_by_call.agg(
        F.expr(f"max(needed.value + {gain} * links) AS offer"),
        F.expr("max(if(is_jump, needed.jump, NULL)) AS jump"),
        F.expr("max(if(is_jump, needed.links + links, NULL)) AS links"),
    )
    joined = calls.select(*_CALL_KEY, "value").join(candidates, _CALL_KEY, "left")
    updates = {
        "value": F.greatest("value", "offer"),
        "has_moved": F.expr("offer > value"),
    }
    return joined.withColumns(updates).drop("offer")


def _render_tool_messages(linked: DataFrame) -> DataFrame:
    place = F.col("place")
    call_id = F.col("call_id")
    is_call = F.col("role") == CALL
    is_first = place == F.when(is_call, F.col("call.place")).otherwise(
        F.col("result.place")
    )
    topological_key = _message_sort_key(
        F.coalesce("slot", "call.place.turn"),
        F.nvl("depth", F.lit(0)),
        F.col("call.place"),
    )
    sort_key = F.when(is_first & F.col("call").isNotNull(), topological_key)
    arguments = F.coalesce(F.try_parse_json("arguments"), F.col("body").cast("variant"))
    call = F.struct(
        arguments.alias("arguments"), "depends_on", call_id.alias("id"), "name"
    )
    result_fields = {"content": F.nvl("body", F.lit("")), "name": F.col("call.name")}
    json = (
        F.when(
            call_id.isNull(), _fields_to_json(content=F.col("text"), role=F.col("role"))
        )
        .when(
            is_call, _fields_to_json(role=F.lit("assistant"), tool_calls=F.array(call))
        )
        .otherwise(
            _fields_to_json(**result_fields, role=F.col("role"), tool_call_id=call_id)
        )
    )
    return _render_messages(
        linked,
        sort_key.otherwise(_message_sort_key(F.col("turn"), F.lit(0), place)),
        json,
        malformed=call_id.isNull(),
        repeated_id=~is_first,
        unknown_tool=is_call & call_id.isNotNull() & F.col("conforms").isNull(),
        invalid_arguments=call_id.isNotNull() & ~F.col("conforms"),
        no_result=is_first & F.col("result").isNull(),
        no_call=is_first & F.col("call").isNull(),
        unknown_dependency=F.col("unknown_dependency"),
        cyclic_dependency=F.col("cyclic_dependency"),
        long_number=has_oversized_number(F.col("text"))
        | is_call & has_oversized_number(F.col("body")),
    )


def _message_sort_key(slot: Column, depth: Column, place: Column) -> Column:
    fields = {
        "slot": slot,
        "depth": depth,
        "place": place,
        "is_result": F.col("role") == RESULT,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _fields_to_json(**fields: Column) -> Column:
    sorted_fields = (fields[name].alias(name) for name in sorted(fields))
    return F.to_json(F.struct(*sorted_fields), {"ignoreNullFields": "true"})


def _render_messages(
    rows: DataFrame, sort_key: Column, json: Column, **problems: Column
) -> DataFrame:
    problem_names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in problems.items()))
    )
    is_call = (F.col("role") == CALL).alias("is_call")
    message = F.struct(
        sort_key.alias("order"),
        json.alias("json"),
        is_call,
        problem_names.alias("problems"),
    )
    return rows.select("conversation", message.alias("message"))


def _split_into_parts(
    rendered: DataFrame, oversized_keys: DataFrame, max_messages: int
) -> DataFrame:
    """Add ``part`` and ``n_parts``, using a distributed sort to number oversized conversations."""
    single_part = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if oversized_keys.isEmpty():
        return rendered.withColumns(single_part)
    oversized = rendered.join(oversized_keys, "conversation", "left_semi").distinct()
    oversized = assign_sequential_ids(
        oversized.orderBy("conversation", "message.order")
    )
    # Give a result the position of the preceding message, its call, to keep them in the same part.
    oversized = oversized.withColumn(
        "at", F.expr("row_no - int(message.order.is_result)")
    )
    bound_aggs = F.min("row_no").alias("first"), F.max("at").alias("last")
    bounds = checkpoint(oversized.groupBy("conversation").agg(*bound_aggs))
    oversized = oversized.join(bounds, "conversation").selectExpr(
        *("conversation", "message", f"greatest(at - first, 0) DIV {max_messages}"),
        f"greatest(last - first, 0) DIV {max_messages} + 1",
    )
    return (
        rendered.join(oversized_keys, "conversation", "left_anti")
        .withColumns(single_part)
        .union(oversized)
    )
