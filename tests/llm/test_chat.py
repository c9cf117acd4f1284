"""Tests for chat formatting. All conversations, tools and results are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from stargauge.llm import chat, topological
from stargauge.llm.chat import format_chats
from stargauge.llm.queries import chat_records, read_text_table
from stargauge.llm.tool_json import (
    to_canonical_json,
    check_schema,
    parse_strict_json,
    iter_violations,
)
from stargauge.session import use_default_settings
from tests.llm import plain
from tests.llm.texts import with_conflicting_columns
from tests.measures import capture_stages
from tests.support import assert_same_rows, get_physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EVENT_SCHEMA = f"{TURN_SCHEMA}, call_id string, tool string, depends_on array<string>"
ADD_TOOL_SCHEMA = {"properties": {"a": {"type": "integer"}}, "required": ["a"]}


def make_tool_call(
    conv_id, turn, call_id, arguments='{"a": 1}', tool="add", needs=None
) -> tuple:
    return conv_id, turn, "tool_call", arguments, call_id, tool, needs


def result(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, call_id, None, None


def summarize_messages(record: str) -> list[str]:
    def summarize(message: dict) -> str:
        if "tool_calls" in message:
            return f"call {message['tool_calls'][0]['id']}"
        return (
            f"result {message['tool_call_id']}"
            if message["role"] == "tool"
            else message["role"]
        )

    return [summarize(message) for message in json.loads(record)["messages"]]


@pytest.fixture(scope="module")
def records(frame) -> dict:
    events = [
        *2
        * [
            (1, 0, "user", 'Sum "é"?\n'),
            make_tool_call(1, 1, "x", '{ "b": 2.0, "a": 1 }'),
        ],
        *[result(1, 5000, "x", "3"), (1, 2, "assistant", "3.")],
        *[
            make_tool_call(2, 0, "a", needs=["c"]),
            make_tool_call(2, 0, "b"),
            make_tool_call(2, 1, "c", needs=["b"]),
        ],
        *[result(2, None, call_id) for call_id in "abc"],
        (2, 2, "assistant", "x" * 300_000),
        *[
            make_tool_call(3, 0, "a", needs=["b"]),
            make_tool_call(3, 0, "b", needs=["a", "gone", None]),
        ],
        *[result(3, 1, "a"), result(3, 1, "b"), result(3, 1, "x")],
        *[
            make_tool_call(4, 0, "a", '{"a": "1"}'),
            make_tool_call(4, 0, "b", "{"),
            make_tool_call(4, 0, "c", None, None),
        ],
        *[
            make_tool_call(4, 1, "a"),
            result(4, 2, "a"),
            result(4, 2, "a", None),
            result(4, 2, "b"),
        ],
        *[make_tool_call(4, 3, None), result(4, 3, None)],
        *[(None, None, None, None), (None, None, "user", "")],
    ]
    formatted = format_chats(
        with_conflicting_columns(frame(events, EVENT_SCHEMA)), {"add": ADD_TOOL_SCHEMA}
    ).collect()
    assert len(formatted) == 5
    return {row.conv_id: row for row in formatted}


def test_late_result_follows_its_call_in_canonical_json(records):
    assert records[1].chat == (
        '{"messages":[{"content":"Sum \\"é\\"?\\n","role":"user"},'
        '{"role":"assistant","tool_calls":[{"arguments":{"a":1,"b":2},"id":"x","name":"add"}]},'
        '{"content":"3","name":"add","role":"tool","tool_call_id":"x"},'
        '{"content":"3.","role":"assistant"}],'
        '"tools":[{"name":"add",'
        '"parameters":{"properties":{"a":{"type":"integer"}},"required":["a"]}}]}'
    )
    assert (records[1].n_messages, records[1].n_calls, records[1].valid) == (4, 1, True)


def test_tool_calls_are_ordered_after_their_dependencies(records):
    steps = [f"{kind} {call_id}" for call_id in "bca" for kind in ("call", "result")]
    assert summarize_messages(records[2].chat) == [*steps, "assistant"]
    assert records[2].valid and len(records[2].chat) > 300_000


def test_invalid_events_are_retained_and_reported(records):
    assert [records[conv_id].n_messages for conv_id in (3, 4, None)] == [5, 9, 2]
    assert records[3].issues == [
        "dependency_cycle",
        "orphan_result x",
        "unknown_dependency b: None",
        "unknown_dependency b: gone",
    ]
    assert records[4].issues == [
        "invalid_arguments a: $.a type",
        "malformed_arguments b",
        "missing_result None",
        "missing_result c",
        "orphan_result None",
        "repeated_call a",
        "repeated_result a",
        "unknown_tool c: None",
    ]
    assert records[None].issues == ["missing_text", "missing_turn", "unknown_role None"]


def test_any_turn_numbering_produces_one_record(frame):
    numberings = [
        range(1022, 1026),
        range(-1, 3),
        range(1_700_000_000_000, 1_700_000_020_000, 5000),
        [-(2**63), -1, 0, 2**63 - 1],
        [None, 0, 5000, 5001],
    ]
    messages = list(zip(["user", "assistant"] * 2, "dcba"))
    events = [
        (n, turn, *message)
        for n, turns in enumerate(numberings)
        for turn, message in zip(turns, messages)
    ]
    expected = to_canonical_json(
        {"messages": [{"role": r, "content": t} for r, t in messages], "tools": []}
    )
    formatted = format_chats(frame(events, TURN_SCHEMA), {}).select(
        "conv_id", "chat", "whole", "valid"
    )
    assert_same_rows(formatted, [(n, expected, True, n < 4) for n in range(5)])


def split_into_chunks(events, piece_events: int | None = None) -> dict:
    chunks = {}
    for row in (
        format_chats(events, {"add": ADD_TOOL_SCHEMA}, piece_events)
        .sort("piece")
        .collect()
    ):
        chunks.setdefault(row.conv_id, []).append(row)
    return chunks


@pytest.mark.parametrize(
    "piece_events, task_edges", [(None, 0), (4, 100)], ids=["whole", "cut"]
)
def test_random_logs_match_reference_formatter(
    frame, monkeypatch, piece_events, task_edges
):
    monkeypatch.setattr(topological, "TASK_EDGES", task_edges)
    rng = random.Random(0)
    call_ids = [*"abcdefgh", None]
    events = []
    for conv_id in 20 * [*range(60), None]:
        turn = rng.choice([*range(-2, 9), 1024, 2**40, None])
        call_id = rng.choice(call_ids)
        depends_on = tuple(rng.sample(call_ids, rng.randrange(3)))
        text = str(rng.randrange(20))
        tool_events = make_tool_call(conv_id, turn, call_id, needs=depends_on), result(
            conv_id, turn, call_id, text
        )
        events.append(
            rng.choice([*tool_events, (conv_id, turn, "user", text, None, None, None)])
        )
    chunks = split_into_chunks(frame(events + events[::7], EVENT_SCHEMA), piece_events)
    assert len(chunks) == 61
    for conv_id, rows in chunks.items():
        messages = [
            message for row in rows for message in json.loads(row.chat)["messages"]
        ]
        issues = sorted({issue for row in rows for issue in row.issues})
        assert (messages, issues) == plain.chat(
            e[1:] for e in events if e[0] == conv_id
        )
        assert all(
            row.whole == (len(rows) == 1) == (piece_events is None) for row in rows
        )
        assert all(row.chat == to_canonical_json(json.loads(row.chat)) for row in rows)


@pytest.mark.usefixtures("no_broadcast")
def test_chunking_preserves_events_and_tool_call_links(frame):
    long_chat = [(1, 1000 * turn, "user", "again") for turn in range(25)]
    chain = [
        make_tool_call(2, 0, str(n), needs=[str(n + 1)] * (n < 4999))
        for n in range(5000)
    ]
    cycle = [
        make_tool_call(3, 1023, "a", needs=["b"]),
        make_tool_call(3, 1024, "b", needs=["a"]),
    ]
    tool_results = [result(event[0], 7, event[4]) for event in chain + cycle]
    same_id_events = [
        make_tool_call(4, 0, "same"),
        *(result(4, 0, "same", str(n)) for n in range(199)),
    ]
    events = [
        *long_chat,
        (2, 0, "user", "Go."),
        *chain,
        *cycle,
        *tool_results,
        *same_id_events,
    ]
    chunks = split_into_chunks(frame(events, EVENT_SCHEMA), 10)
    assert [(row.piece, row.n_messages) for row in chunks[1]] == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    steps = [
        f"{kind} {n}" for n in reversed(range(5000)) for kind in ("call", "result")
    ]
    assert [step for row in chunks[2] for step in summarize_messages(row.chat)] == [
        "user",
        *steps,
    ]
    assert all(
        row.valid and summarize_messages(row.chat)[-1].startswith("result")
        for row in chunks[2]
    )
    assert {row.n_messages for row in chunks[2]} == {10, 11}
    assert [(row.whole, row.issues) for row in chunks[3]] == [
        (True, ["dependency_cycle"])
    ]
    assert [row.n_messages for row in chunks[4]] == 20 * [10]


def test_tool_call_linking_uses_shuffled_hash_join(spark, frame):
    events = frame(
        [make_tool_call(1, 0, "a"), result(1, 1, "a")], EVENT_SCHEMA
    ).selectExpr("*", "turn AS place")
    with use_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "ShuffledHashJoin" in get_physical_plan(chat._link_tool_calls(events))


def test_large_null_id_conversation_is_sorted_without_skew(spark, tmp_path):
    events = spark.range(1_000_000).selectExpr(
        "CAST(NULL AS long) AS conv_id",
        "-id AS turn",
        "CASE id % 100 WHEN 0 THEN 'tool_call' WHEN 50 THEN 'tool' ELSE 'user' END AS role",
        "string(id) AS text",
        "string(id div 100) AS call_id",
        "'echo' AS tool",
    )
    with capture_stages(spark, tmp_path, spread=True) as stages:
        chunks = format_chats(events, {"echo": True}, piece_events=1000)
    assert max(stage.most_rows_received for stage in stages) < 200_000
    assert chunks.filter("valid AND n_messages = 1000 AND n_calls = 10").count() == 1000
    last_messages = json.loads(chunks.filter("piece = 999").first().chat)["messages"]
    assert [message.get("content") for message in last_messages[-4:]] == [
        "2",
        "1",
        None,
        "50",
    ]


def test_rejects_oversized_conversation_unless_chunked(frame):
    events = frame([(7, turn, "user", "x" * 1000) for turn in range(10)], TURN_SCHEMA)
    with pytest.raises(ValueError, match="conversation 7 .* piece_events"):
        format_chats(events, {}, max_record_bytes=5000)
    assert format_chats(events, {}, piece_events=4, max_record_bytes=5000).count() == 3


def test_sample_conversations_produce_one_record_each(spark, corpus_dir):
    events = read_text_table(spark, corpus_dir, "conversations")
    message_counts = chat_records(events, {}).select("conv_id", "n_messages")
    assert_same_rows(message_counts, events.distinct().groupBy("conv_id").count())


def test_deduplicates_repeated_events(spark, frame):
    calls = [
        make_tool_call(1, 1, "a", needs=["b"]),
        make_tool_call(1, 2, "b"),
        result(1, 3, "a"),
        result(1, 3, "b"),
    ]
    unique_df = frame(
        [(1, 0, "user", "Sum?"), *calls, (1, 4, "assistant", "3.")], EVENT_SCHEMA
    )
    duplicated_df = spark.range(10_000).crossJoin(unique_df).drop("id")
    (record,) = format_chats(unique_df, {"add": ADD_TOOL_SCHEMA}).collect()
    assert record.valid and format_chats(
        duplicated_df, {"add": ADD_TOOL_SCHEMA}
    ).collect() == [record]


def test_handles_missing_tool_columns_and_empty_input(frame):
    turns = frame([(1, 0, "user", "b"), (1, 0, "user", "a")], TURN_SCHEMA)
    (record,) = format_chats(turns, {}).collect()
    assert [message["content"] for message in json.loads(record.chat)["messages"]] == [
        "a",
        "b",
    ]
    assert format_chats(frame([], EVENT_SCHEMA), {}).collect() == []


@pytest.mark.parametrize(
    "text",
    [
        "",
        "NaN",
        "1e999",
        '{"a":1,"a":2}',
        '"\\ud800"',
        "[" * 200 + "]" * 200,
        "[" * 10**5,
    ],
    ids=["empty", "nan", "overflow", "repeated key", "surrogate", "deep", "endless"],
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


def test_equivalent_json_serializes_identically():
    variants = ['{"b": [1.0, 2.50], "a": "\\u00e9"}', '{"a":"é","b":[1e0,25e-1]}']
    assert {to_canonical_json(parse_strict_json(text)) for text in variants} == {
        '{"a":"é","b":[1,2.5]}'
    }


@pytest.mark.parametrize(
    "schema, good, bad, broken",
    [
        ({"type": "integer"}, 1, True, "$ type"),
        ({"type": ["string", "null"]}, None, 1.5, "$ type"),
        ({"enum": [1.0, "a"]}, 1, True, "$ enum"),
        ({"const": [1]}, [1], [2], "$ const"),
        ({"minimum": 1, "exclusiveMaximum": 3}, 1, 3, "$ exclusiveMaximum"),
        ({"maxLength": 2, "pattern": "^a"}, "ab", "b", "$ pattern"),
        ({"minItems": 1}, "not a list", [], "$ minItems"),
        ({"items": {"required": ["a"]}}, [{"a": 1}], [{"a": 1}, {}], "$[1].a required"),
        ({"additionalProperties": False}, {}, {"b": 1}, "$.b unexpected"),
        ({"anyOf": [{"type": "null"}, {"minimum": 2}]}, 2, 1, "$ anyOf"),
    ],
)
def test_schema_validation_reports_violations(schema, good, bad, broken):
    check_schema(schema)
    assert (
        list(iter_violations(good, schema)),
        list(iter_violations(bad, schema)),
    ) == ([], [broken])


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"oneOf": []}}})
