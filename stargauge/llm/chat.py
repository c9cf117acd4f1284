"""Convert chat logs with tool calls to canonical JSON training records.

A log has one row per event: `conv_id`, `turn`, `role` and `text`. An event with role 'tool_call'
has its JSON arguments in `text`, a `call_id`, the `tool` name, and the ids of the calls it depends
on in `depends_on`. An event with role 'tool' is the result for its `call_id`.

Events are indexed with a range sort, after which turn values no longer affect ordering. A result
may be logged at any turn before or after its call; a hash join on the call id places it directly
after the call. A call that depends on a later call is moved after it (see `topological`). Python
validates and serializes one event at a time, and Spark aggregates the messages into records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import build_struct_array
from stargauge.llm.frames import SHUFFLE_CLEANUP_CONF, with_arrow_columns, to_valid_utf8
from stargauge.llm.tool_json import (
    Schema,
    to_canonical_json,
    check_schema,
    parse_strict_json,
    iter_violations,
)
from stargauge.llm.topological import compute_topological_ranks
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.ordering import number_in_groups, number_rows
from stargauge.session import use_default_settings
from stargauge.sources.scratch import materialize, workspace

CALL, RESULT = "tool_call", "tool"
MESSAGE_ROLES = ("system", "user", "assistant")
TOOL_COLUMNS = {"call_id": "string", "tool": "string", "depends_on": "array<string>"}
# Columns joined onto each call or result that describe related events in its conversation.
CALL_METADATA_COLUMNS = ("name", "n_calls", "n_results", "unknown", "is_held_up")

MAX_RECORD_BYTES = 2**28
# Approximate per-event overhead in a record, excluding the event's text.
EVENT_BYTES = 128

Event = dict[str, Any]
RenderedMessage = tuple[dict[str, Any], list[str]]


def format_chats(
    events: DataFrame,
    tools: Mapping[str, Schema],
    piece_events: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Build one record per conversation, validating calls against the JSON schemas in `tools`.

    Each record has `conv_id`, the JSON in `chat`, `n_messages`, `n_calls`, sorted `issues`, and
    `valid` (true if there are no issues). Invalid events are never dropped: null fields, orphan
    results, missing results, duplicate ids, cycles and invalid arguments are reported as issues.
    Calls blocked by a dependency cycle keep their logged position.

    Identical events are deduplicated, and ties within a turn are ordered by content. Events with a
    null turn sort first, and those with a null `conv_id` are grouped into one conversation. The
    tool columns are optional, and extra columns are ignored. An empty log produces no records.

    Texts are never truncated, but each record is a single row, so one that exceeds
    `max_record_bytes` raises ValueError. Set `piece_events` to split conversations into chunks of
    that many events, plus one if needed to keep a result with its call. Chunks of a split
    conversation are numbered by `piece` and have `whole` set to false.
    """
    for schema in tools.values():
        check_schema(schema)
    if piece_events is not None and piece_events < 1:
        raise ValueError("a piece needs room for an event")
    with use_default_settings(
        events.sparkSession, SHUFFLE_CLEANUP_CONF
    ), workspace() as keep:
        indexed_df = _deduplicate_and_index_events(events)
        chunked_df = _assign_chunks(_add_sort_key(indexed_df), piece_events)
        # Estimate unsplit conversation sizes before the joins, which might shuffle the text.
        conversation_text_df = indexed_df.selectExpr("conv_id", "0L AS piece", "text")
        chunk_text_df = chunked_df.select("conv_id", "piece", "event.text")
        _check_sizes(
            chunk_text_df if piece_events else conversation_text_df, max_record_bytes
        )
        return keep(materialize(_build_records(chunked_df, dict(tools))))


def _deduplicate_and_index_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and add the row index `place`. Within a turn, messages sort first."""

    def get_optional_column(name: str, data_type: str) -> Column:
        is_compatible = dict(events.dtypes).get(name, "void").startswith("array") == (
            "array" in data_type
        )
        source = (
            F.col(name) if name in events.columns and is_compatible else F.lit(None)
        )
        return source.cast(data_type).alias(name)

    text_columns = (to_valid_utf8(name).alias(name) for name in ("role", "text"))
    tool_columns = (
        get_optional_column(name, data_type) for name, data_type in TOOL_COLUMNS.items()
    )
    normalized_df = events.select(
        "conv_id", F.col("turn").cast("bigint"), *text_columns, *tool_columns
    )
    role_rank = (
        F.when(F.col("role") == CALL, 1).when(F.col("role") == RESULT, 2).otherwise(0)
    )
    tiebreakers = map(F.col, ("call_id", "role", "text", "tool", "depends_on"))
    sort_columns = [F.col("conv_id"), F.col("turn"), role_rank, *tiebreakers]
    return number_rows(normalized_df.distinct(), sort_columns, "place")


def _add_sort_key(events: DataFrame) -> DataFrame:
    """Add `CALL_METADATA_COLUMNS` and the final sort key, `order`, to each event."""
    is_tool_event = F.coalesce(F.col("role").isin(CALL, RESULT), F.lit(False))
    metadata_lookup = Lookup.materialize(
        _link_tool_calls(events.filter(is_tool_event).drop("text")), "place"
    )
    enriched_df = attach(events.filter(is_tool_event), metadata_lookup)
    all_events_df = enriched_df.unionByName(
        events.filter(~is_tool_event), allowMissingColumns=True
    )
    sort_key = F.struct(
        F.coalesce("anchor", "node", "place").alias("anchor"),
        F.zeroifnull("depth").alias("depth"),
        "node",
        F.coalesce(F.col("node") != F.col("place"), F.lit(False)).alias("is_answer"),
        "place",
    )
    event = F.struct("turn", "role", "text", "call_id", "tool", *CALL_METADATA_COLUMNS)
    return all_events_df.select(
        "conv_id", sort_key.alias("order"), event.alias("event")
    )


def _link_tool_calls(events: DataFrame) -> DataFrame:
    """Return `CALL_METADATA_COLUMNS` and the ranked call `node` per tool event, keyed by `place`.

    If several calls share an id, results and dependencies resolve to the first one.
    """

    def build_join_key(id_column: str) -> Column:
        composite_key = F.struct("conv_id", F.col(id_column).alias("id"))
        return F.when(F.isnotnull(id_column), F.to_json(composite_key)).alias("link")

    is_call = F.col("role") == CALL
    keyed_df = events.select("*", build_join_key("call_id"))
    grouped_by_call = keyed_df.filter("link IS NOT NULL").groupBy("link")
    first_call = F.min(F.when(is_call, F.struct("place", "tool"))).alias("first_call")
    counts = F.count_if(is_call).alias("n_calls"), F.count_if(~is_call).alias(
        "n_results"
    )
    call_lookup = Lookup.materialize(grouped_by_call.agg(first_call, *counts), "link")

    dependencies_df = events.filter(is_call).select(
        "conv_id", "place", F.explode("depends_on").alias("id")
    )
    with_parent_df = attach(
        dependencies_df.select("*", build_join_key("id")),
        call_lookup.narrow("first_call.place AS parent"),
    )
    edges_df = materialize(
        with_parent_df.selectExpr("conv_id AS graph", "place AS node", "parent", "id")
    )
    ranks_df = compute_topological_ranks(edges_df.filter("parent IS NOT NULL"))
    unresolved_ids = F.collect_list(F.struct("id"))["id"].alias("unknown")
    unresolved_df = (
        edges_df.filter("parent IS NULL").groupBy("node").agg(unresolved_ids)
    )
    dependency_status_df = ranks_df.withColumn("is_held_up", F.isnull("anchor")).join(
        unresolved_df, "node", "full"
    )

    node = F.coalesce(F.when(~is_call, F.col("first_call.place")), "place")
    nodes_df = attach(keyed_df, call_lookup).withColumns(
        {"node": node, "name": F.col("first_call.tool")}
    )
    ranked_df = attach(nodes_df, Lookup.materialize(dependency_status_df, "node"))
    return ranked_df.select("place", "node", "anchor", "depth", *CALL_METADATA_COLUMNS)


def _assign_chunks(events: DataFrame, piece_events: int | None) -> DataFrame:
    """Add the chunk index `piece` and, when chunking, the conversation's event count `n_events`."""
    if piece_events is None:
        return events.selectExpr("*", "0L AS piece", "CAST(NULL AS long) AS n_events")
    indexed_df = number_in_groups(events, "conv_id", [F.col("order")])
    is_only_result = "order.is_answer AND event.n_results <=> 1"
    chunk_expr = f"(position - int({is_only_result})) div {piece_events} AS piece"
    return indexed_df.selectExpr(*events.columns, chunk_expr, "group_size AS n_events")


def _check_sizes(events: DataFrame, max_record_bytes: int) -> None:
    n_bytes = F.sum(F.zeroifnull(F.octet_length("text")) + EVENT_BYTES).alias("n_bytes")
    sizes_df = events.groupBy("conv_id", "piece").agg(n_bytes)
    if oversized := sizes_df.filter(F.col("n_bytes") > max_record_bytes).first():
        raise ValueError(
            f"a record of conversation {oversized.conv_id} would take about {oversized.n_bytes} bytes; "
            "cut it with piece_events, or raise max_record_bytes"
        )


def _build_records(events: DataFrame, tools: dict[str, Schema]) -> DataFrame:
    render = partial(_render_batch, tools)
    is_call = F.col("event.role") == CALL
    rendered_df = with_arrow_columns(
        events, F.col("event"), render, "message string, issues array<string>"
    )
    known_tool = F.when(
        is_call & F.col("event.tool").isin(list(tools)), F.col("event.tool")
    )
    records_df = rendered_df.groupBy("conv_id", "piece").agg(
        F.sort_array(F.collect_list(F.struct("order.*", "message")))["message"].alias(
            "messages"
        ),
        F.sort_array(F.collect_set(known_tool)).alias("called"),
        F.count("*").alias("n_messages"),
        F.count_if(is_call).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("issues")))).alias(
            "issues"
        ),
        F.coalesce(F.max("n_events") == F.count("*"), F.lit(True)).alias("whole"),
    )
    entries = (
        (name, to_canonical_json({"name": name, "parameters": tools[name]}))
        for name in tools
    )
    definitions = F.create_map(*map(F.lit, chain(*entries))).cast("map<string, string>")
    tools_json = F.array_join(
        F.transform("called", lambda name: definitions[name]), ","
    )
    json_parts = (
        F.lit('{"messages":['),
        F.array_join("messages", ","),
        F.lit('],"tools":['),
        tools_json,
    )
    chat = F.concat(*json_parts, F.lit("]}")).alias("chat")
    valid = F.expr("size(issues) = 0 AS valid")
    summary_columns = "n_messages", "n_calls", "issues"
    return records_df.select("conv_id", "piece", "whole", chat, *summary_columns, valid)


def _render_batch(tools: dict[str, Schema], events: pa.Array) -> pa.StructArray:
    renderers = {CALL: partial(_render_tool_call, tools), RESULT: _render_tool_result}
    rendered = [
        renderers.get(event["role"], _render_message)(event)
        for event in _as_dicts(events)
    ]
    return build_struct_array(
        message=pa.array(
            [to_canonical_json(message) for message, _ in rendered], pa.string()
        ),
        issues=pa.array(
            [issues or None for _, issues in rendered], pa.list_(pa.string())
        ),
    )


def _as_dicts(events: pa.StructArray) -> Iterator[Event]:
    """Convert events to dicts column by column, which is faster than Arrow's row conversion."""
    names = events.type.names
    columns = (column.to_pylist() for column in events.flatten())
    return (dict(zip(names, values)) for values in zip(*columns))


def _render_message(event: Event) -> RenderedMessage:
    issue_flags = {
        "missing_turn": event["turn"] is None,
        "missing_text": event["text"] is None,
        f"unknown_role {event['role']}": event["role"] not in MESSAGE_ROLES,
    }
    return {"role": event["role"], "content": event["text"] or ""}, _collect_issues(
        issue_flags
    )


def _render_tool_call(tools: dict[str, Schema], event: Event) -> RenderedMessage:
    call_id = event["call_id"]
    name = event["tool"]
    arguments = event["text"] or "{}"
    issues = [
        f"unknown_dependency {call_id}: {dependency_id}"
        for dependency_id in event["unknown"] or ()
    ]
    try:
        arguments = parse_strict_json(arguments)
    except ValueError:
        issues.append(f"malformed_arguments {call_id}")
    else:
        violations = iter_violations(arguments, tools.get(name, True))
        issues += (
            f"invalid_arguments {call_id}: {violation}" for violation in violations
        )
    issue_flags = {
        "missing_turn": event["turn"] is None,
        "dependency_cycle": event["is_held_up"],
        f"unknown_tool {call_id}: {name}": name not in tools,
        f"repeated_call {call_id}": (event["n_calls"] or 0) > 1,
        f"missing_result {call_id}": not event["n_results"],
    }
    call = {"id": call_id, "name": name, "arguments": arguments}
    return {"role": "assistant", "tool_calls": [call]}, issues + _collect_issues(
        issue_flags
    )


def _render_tool_result(event: Event) -> RenderedMessage:
    call_id = event["call_id"]
    content = event["text"] or ""
    issue_flags = {
        "missing_turn": event["turn"] is None and not event["n_calls"],
        f"orphan_result {call_id}": not event["n_calls"],
        f"repeated_result {call_id}": (event["n_results"] or 0) > 1,
    }
    message = {
        "role": RESULT,
        "tool_call_id": call_id,
        "name": event["name"],
        "content": content,
    }
    return message, _collect_issues(issue_flags)


def _collect_issues(issue_flags: Mapping[str, object]) -> list[str]:
    return [issue for issue, is_flagged in issue_flags.items() if is_flagged]
