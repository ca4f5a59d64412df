"""Tests for linking, ordering, validating and serialising chats. All messages are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.llm.chat import CALL, RESULT, format_messages, build_transcripts
from ordermart.llm.json_schema import find_violations
from tests.support import assert_rows_equal, get_physical_plan

COLUMNS = "conv_id long, turn long, role string, text string"
SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 8},
        "unit": {"enum": ["c", 1, {"b": 1, "a": 2}]},
        "stops": {"type": "array", "maxItems": 2, "items": {"required": ["at"]}},
        "tags": {"additionalProperties": {"type": "boolean"}},
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": SCHEMA, "step": {"type": "object"}}


def make_tool_call(call_id, *depends_on, name="step", **fields):
    return CALL, json.dumps(
        {"name": name, "id": call_id, "depends_on": depends_on, **fields}
    )


def result(call_id, content="done"):
    return RESULT, json.dumps({"id": call_id, "content": content})


def random_plan():
    rng = random.Random(4)
    return {
        f"c{n}": [f"c{m}" for m in rng.sample(range(n), min(n, n % 3))]
        for n in range(25)
    }


def shuffled_log(plan):
    log = [
        message
        for call_id, dependencies in plan.items()
        for message in (make_tool_call(call_id, *dependencies), result(call_id))
    ]
    return random.Random(5).sample(log, len(log))


LOGS = {
    1: [
        ("user", 'Rain in "Ørn"?\n'),
        result("w", {"z": [1.50, {"b": None, "a": True}], "a": "é"}),
        make_tool_call("w", name="weather", arguments='{ "days": 2,\n "city": "Orn" }'),
        ("assistant", None),
    ],
    2: [
        make_tool_call("b", "a"),
        result("b"),
        ("user", "wait"),
        make_tool_call("a"),
        ("user", "and?"),
        result("a"),
    ],
    3: [
        make_tool_call("w", name="weather", arguments={"days": 0}),
        make_tool_call("w"),
        make_tool_call("x", "absent", name="fly"),
        result("x"),
        result("x", "again"),
        result("y"),
        (CALL, '{"id": '),
        (RESULT, None),
    ],
    4: [
        make_tool_call("a", "b"),
        make_tool_call("b", "a"),
        make_tool_call("c", "c"),
        make_tool_call("d", "b"),
        *map(result, "abcd"),
    ],
    5: shuffled_log(random_plan()),
    6: [("user", "long " * 400_000), *(("user", str(n)) for n in range(2_500))],
    None: [result("a"), make_tool_call("a"), (None, "")],
}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [
        (conv_id, turn, *message)
        for conv_id, log in LOGS.items()
        for turn, message in enumerate(log)
    ]
    rows += [
        *rows[:12],
        (7, None, "user", "last"),
        (7, 1, "user", "tie"),
        (7, 1, "user", "tied"),
    ]
    conflicting_columns = (
        F.lit(0).alias(name) for name in ("message", "position", "name", "ROLE")
    )
    return format_messages(
        spark.createDataFrame(rows, COLUMNS).select("*", *conflicting_columns), TOOLS
    )


@pytest.fixture(scope="module")
def chats(formatted):
    rows_by_conv_id = defaultdict(list)
    for row in sorted(formatted.collect(), key=lambda row: row.position):
        rows_by_conv_id[row.conv_id].append(row)
    return rows_by_conv_id


def test_assigns_consecutive_positions_to_distinct_rows_without_python_udfs(
    formatted, chats
):
    assert {conv_id: len(chats[conv_id]) for conv_id in LOGS} == {
        conv_id: len(log) for conv_id, log in LOGS.items()
    }
    assert all(
        row.position == index
        for rows in chats.values()
        for index, row in enumerate(rows)
    )
    assert [row.turn for row in chats[6]] == list(range(2_501))
    assert [row.turn for row in chats[7]] == [1, 1, None]
    assert [row.turn for row in chats[None]] == [1, 0, 2]
    assert not any(
        operator in get_physical_plan(formatted)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_json_is_compact_with_sorted_keys(chats):
    assert [row.json for row in chats[1]] == [
        r'{"content":"Rain in \"Ørn\"?\n","role":"user"}',
        '{"arguments":{"city":"Orn","days":2},"id":"w","name":"weather","role":"tool_call"}',
        '{"content":{"a":"é","z":[1.5,{"a":true,"b":null}]},"id":"w","name":"weather",'
        '"role":"tool_result"}',
        '{"role":"assistant"}',
    ]
    assert not any(
        row.problems for conv_id in (1, 2, 5, 6, 7, None) for row in chats[conv_id]
    )


def test_tool_calls_are_topologically_sorted_and_followed_by_their_results(chats):
    assert [row.turn for row in chats[2]] == [2, 3, 5, 0, 1, 4]
    positions = {(row.role, row.call_id): row.position for row in chats[5]}
    for call_id, dependencies in random_plan().items():
        assert positions[RESULT, call_id] == positions[CALL, call_id] + 1
        assert all(
            positions[RESULT, dependency] < positions[CALL, call_id]
            for dependency in dependencies
        )


def test_reports_validation_errors_without_dropping_rows(chats):
    assert [row.problems for row in chats[3]] == [
        ["$.city: required", "$.days: minimum", "unanswered"],
        ["repeated_id"],
        ["unknown_tool", "unknown_dependency"],
        [],
        ["repeated_id"],
        ["orphan_result"],
        ["malformed"],
        ["malformed"],
    ]
    assert json.loads(chats[3][6].json) == {"content": '{"id": ', "role": CALL}


def test_reports_each_circular_dependency_only_on_calls_in_the_cycle(chats):
    circular_call_ids = {
        row.call_id for row in chats[4] if row.problems == ["circular_dependency"]
    }
    assert (
        "c" in circular_call_ids
        and circular_call_ids & {"a", "b"}
        and "d" not in circular_call_ids
    )


def test_splits_long_transcripts_into_parts(formatted):
    parts = build_transcripts(formatted).where("conv_id = 6").orderBy("part").collect()
    messages_by_part = [json.loads(part.json)["messages"] for part in parts]
    assert [len(messages) for messages in messages_by_part] == [1_000, 1_000, 501]
    assert [
        (message["role"], message["content"])
        for messages in messages_by_part
        for message in messages
    ] == LOGS[6]


def test_validates_nested_arguments_against_schema(spark):
    cases = {
        '{"city": "Orn", "days": 7.0, "unit": {"a": 2, "b": 1}, "stops": [{"at": 1}, 5]}': [],
        '{"city": "Orn", "days": null, "unit": 1.0, "tags": {"wet": true}}': [],
        '{"city": "o", "days": 8}': [
            "$.city: minLength",
            "$.city: pattern",
            "$.days: exclusiveMaximum",
        ],
        '{"city": 12, "days": "0", "unit": "1"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": null, "days": 1.5}': ["$.city: type", "$.days: type"],
        '{"city": "Orn", "stops": [{}, {}, {}]}': [
            "$.stops: maxItems",
            "$.stops[*].at: required",
        ],
        '{"city": "Orn", "tags": {"wet": 1}}': ["$.tags.*: type"],
        '{"City": "Orn"}': ["$: additionalProperties", "$.city: required"],
        "[1]": ["$: type"],
    }
    arguments_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert_rows_equal(
        arguments_df.select("text", find_violations(F.parse_json("text"), SCHEMA)),
        cases.items(),
    )
    with pytest.raises(ValueError, match="anyOf"):
        find_violations(F.col("text"), {"items": {"anyOf": []}})


def test_empty_messages_and_tools_return_no_rows(spark):
    assert_rows_equal(format_messages(spark.createDataFrame([], COLUMNS), {}), [])
