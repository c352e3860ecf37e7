"""All chats and tools in these tests are synthetic."""

import json
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from natledger.llm import chat
from natledger.llm.chat import format_chats
from natledger.llm.tool_schemas import canonicalize_json, conforms_to_schema
from tests.llm.corpus import assert_no_python_udfs, with_colliding_columns

SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "exclusiveMaximum": 8},
        "unit": {"enum": ["C", 1, None]},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": ["boolean", "null"]},
        },
        "area": {
            "anyOf": [{"type": "number"}, {"type": "object", "required": ["a.b"]}]
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": SCHEMA, "any": {}}


def make_tool_call(call_id, *dependencies, name="any", arguments=None):
    fields = {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": dependencies,
    }
    return "tool_call", json.dumps(fields)


def result(call_id, content="ok"):
    return "tool", json.dumps({"id": call_id, "content": content})


def collect_formatted_chats(spark, rows, **kwargs):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    chats_df = format_chats(
        with_colliding_columns(turns_df.coalesce(2)), TOOLS, **kwargs
    )
    assert_no_python_udfs(chats_df)
    return sorted(chats_df.collect(), key=lambda row: (row.conv_id or 0, row.part))


def tangled(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    calls = [
        make_tool_call(f"c{n}", *(f"c{m}" for m in range(n) if rng.random() < 0.3))
        for n in range(6)
    ]
    return rng.sample(calls + [result(f"c{n}") for n in range(6)], 12)


INVALID_CONVERSATIONS = {
    ("unknown_role",): [("narrator", "x")],
    ("malformed",): [("tool_call", "{"), ("tool_call", '{"id":"a"}'), ("tool", None)],
    ("repeated_id",): [
        make_tool_call("a"),
        make_tool_call("a"),
        result("a"),
        result("a", "again"),
    ],
    ("unknown_tool",): [make_tool_call("a", name="other"), result("a")],
    ("invalid_arguments",): [make_tool_call("a", name="weather"), result("a")],
    ("invalid_arguments", "no_result"): [make_tool_call("a", arguments="{cut")],
    ("no_call",): [result("a", "1e400 " + "7" * 50)],
    ("long_number",): [make_tool_call("a", arguments="[1e400]"), result("a")],
    ("long_number", "no_result"): [make_tool_call("a", arguments={"n": 10**41 + 1})],
    ("unknown_dependency",): [make_tool_call("a", "b"), result("a")],
    ("cyclic_dependency", "no_result"): [
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("c", "c"),
    ],
}
EXAMPLE_CONVERSATION = [
    ("user", 'Rain in "Oslo"?'),
    make_tool_call(
        "b", "a", arguments='{ "z": [1.50, {"y": null, "x": "\\u00e9"}], "k": true }'
    ),
    make_tool_call("a", name="weather", arguments={"days": 2, "city": "Oslo"}),
    ("assistant", "One moment."),
    result("b", {"n": 1, "m": 2}),
    result("a"),
]


@pytest.fixture(scope="module")
def chats(spark):
    conversations = [
        EXAMPLE_CONVERSATION,
        *INVALID_CONVERSATIONS.values(),
        *map(tangled, range(20)),
    ]
    rows = [
        (n, turn, *message)
        for n, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    return collect_formatted_chats(spark, rows * 2)


def test_example_conversation_is_linked_ordered_and_canonicalized(chats):
    first_call = {
        "id": "a",
        "name": "weather",
        "arguments": {"days": 2, "city": "Oslo"},
    }
    arguments = {"z": [1.5, {"y": None, "x": "é"}], "k": True}
    second_call = {
        "id": "b",
        "name": "any",
        "arguments": arguments,
        "depends_on": ["a"],
    }
    messages = [
        {"role": "user", "content": 'Rain in "Oslo"?'},
        {"role": "assistant", "tool_calls": [first_call]},
        {"role": "tool", "tool_call_id": "a", "name": "weather", "content": "ok"},
        {"role": "assistant", "tool_calls": [second_call]},
        {
            "role": "tool",
            "tool_call_id": "b",
            "name": "any",
            "content": '{"m":2,"n":1}',
        },
        {"role": "assistant", "content": "One moment."},
    ]
    json_options = {"sort_keys": True, "separators": ",:", "ensure_ascii": False}
    assert tuple(chats[0]) == (
        0,
        0,
        6,
        2,
        [],
        json.dumps({"messages": messages}, **json_options),
        1,
    )


def test_reports_problems_without_dropping_messages(chats):
    actual = [
        (tuple(row.problems), len(json.loads(row.chat)["messages"]))
        for row in chats[1:]
    ]
    assert actual[: len(INVALID_CONVERSATIONS)] == [
        (problems, len(conv)) for problems, conv in INVALID_CONVERSATIONS.items()
    ]


def test_shuffled_calls_are_ordered_after_their_dependencies(chats):
    for row in chats[-20:]:
        messages = json.loads(row.chat)["messages"]
        completed_ids = set()
        for request, response in zip(messages[::2], messages[1::2]):
            [call] = request["tool_calls"]
            assert completed_ids >= set(call.get("depends_on", []))
            assert response["tool_call_id"] == call["id"]
            completed_ids.add(call["id"])
        assert (len(completed_ids), row.problems) == (6, [])


def reference_call_order(conversation: list[tuple]) -> list[str]:
    """Sort call IDs by latest turn (own or any dependency's), dependency depth at that turn, then own turn."""
    calls = {
        (call := json.loads(text))["id"]: (turn, call["depends_on"])
        for turn, (role, text) in enumerate(conversation)
        if role == "tool_call"
    }

    @cache
    def sort_key(call_id: str) -> tuple[int, int, int]:
        turn = calls[call_id][0]
        dependency_keys = list(map(sort_key, calls[call_id][1]))
        latest_turn = max([turn, *(key[0] for key in dependency_keys)])
        return (
            latest_turn,
            max(
                (key[1] + 1 for key in dependency_keys if key[0] == latest_turn),
                default=0,
            ),
            turn,
        )

    return sorted(calls, key=sort_key)


def test_shuffled_calls_match_reference_order(chats):
    for seed, row in enumerate(chats[-20:]):
        responses = json.loads(row.chat)["messages"][1::2]
        assert [
            response["tool_call_id"] for response in responses
        ] == reference_call_order(tangled(seed))


def test_long_dependency_chains_resolve_in_logarithmic_rounds(spark, monkeypatch):
    round_increments, propagate = [], chat._passed_on

    def propagate_spy(calls, edges, increment):
        round_increments.append(increment)
        assert_no_python_udfs(propagated_df := propagate(calls, edges, increment))
        return propagated_df

    monkeypatch.setattr(chat, "_passed_on", propagate_spy)
    ids = [f"c{n}" for n in random.Random(0).sample(range(60), 60)]
    chain = [make_tool_call(call_id, *ids[:n][-1:]) for n, call_id in enumerate(ids)]
    cumulative = [make_tool_call(call_id, *ids[:n]) for n, call_id in enumerate(ids)]
    cycle = [make_tool_call(call_id, ids[n - 1]) for n, call_id in enumerate(ids)]
    outside_cycle = [
        make_tool_call("behind", ids[0]),
        make_tool_call("z"),
        make_tool_call("y", "z"),
        make_tool_call("x", "y"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(reversed(chain))]
    for conv_id, conv in enumerate([chain, cumulative, cycle + outside_cycle], 2):
        rows += [(conv_id, 0, *message) for message in conv]

    actual = collect_formatted_chats(spark, rows)
    call_orders = [
        [m["tool_calls"][0]["id"] for m in json.loads(row.chat)["messages"]]
        for row in actual
    ]
    assert call_orders[:3] == [ids] * 3
    assert call_orders[3][:3] == ["z", "y", "x"] and sorted(
        call_orders[3][3:]
    ) == sorted(["behind", *ids])
    assert ["cyclic_dependency" in row.problems for row in actual] == [
        False,
        False,
        False,
        True,
    ]
    assert round_increments.count(0) <= 7 and round_increments.count(1) <= 7


def test_splitting_keeps_each_call_with_its_result(spark):
    rows = [(1, turn, *message) for turn, message in enumerate(EXAMPLE_CONVERSATION)]
    for limit, expected in ((2, [(3, 3), (2, 3), (1, 3)]), (None, [(6, 1)])):
        actual = collect_formatted_chats(spark, rows, max_messages=limit)
        assert [(row.n_messages, row.n_parts) for row in actual] == expected


def test_handles_edge_case_rows_and_long_conversations(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, None, None),
        (2, 0, "user", "x" * 10**6),
    ]
    rows += [(1, turn, "user", str(turn)) for turn in range(25)] * 2 + [
        (2, 0, "user", "tie")
    ]
    actual = collect_formatted_chats(spark, rows, max_messages=10)
    texts = [
        [message["content"] for message in json.loads(row.chat)["messages"]]
        for row in actual
    ]
    expected_parts = [(None, 0, 2), (1, 0, 10), (1, 1, 10), (1, 2, 5), (2, 0, 2)]
    assert [row[:3] for row in actual] == expected_parts
    assert sum(texts[:4], []) == ["", "last", *map(str, range(25))]
    assert sorted(texts[4]) == ["tie", "x" * 10**6]
    assert collect_formatted_chats(spark, []) == []


def test_validates_nested_arguments_against_schema(spark):
    valid = [
        {},
        {"days": 7.0},
        {"unit": None},
        {"tags": [True, None]},
        {"area": {"a.b": 1}},
    ]
    invalid = [
        {"city": 12},
        {"city": "O"},
        {"city": "oslo"},
        {"days": 8},
        {"days": 1.5},
        {"days": "2"},
    ]
    invalid += [
        {"unit": "1"},
        {"tags": [1]},
        {"tags": [True] * 3},
        {"area": {}},
        {"more": 1},
    ]
    texts = [
        json.dumps({"city": "Oslo"} | overrides) for overrides in valid + invalid
    ] + ["{}", "[]", "{", None]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = df.select(
        conforms_to_schema(canonicalize_json(F.col("text")), SCHEMA)
    ).collect()
    assert [row[0] for row in actual] == [n < len(valid) for n in range(len(texts))]
    with pytest.raises(ValueError, match="ref"):
        conforms_to_schema(F.col("text"), {"$ref": "#"})
