"""Tool arguments against JSON schemas, and conversations with long, odd and no messages. All messages are made up."""

import json

import pytest

from emberlens.llm.tool_calls import format_conversations, violations

MESSAGES = "conv_id bigint, turn int, role string, text string, tool_calls string, tool_call_id string, problems int"


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"type": ["string", "null"]}, ["a", None], [1, True, []]),
        ({"type": "integer", "minimum": 1, "exclusiveMaximum": 5}, [1, 4, 2.0], [0, 5, 1.5, True]),
        ({"type": "number", "multipleOf": 0.1}, [0.3, 2], [0.35]),
        ({"enum": [1, "x"]}, [1, "x"], [True, "y"]),
        ({"const": {"a": [1]}}, [{"a": [1]}], [{"a": [2]}]),
        ({"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^a"}, ["ab", "a字c"], ["a", "abcd", "bc"]),
        ({"type": "array", "items": {"type": "integer"}, "minItems": 1, "uniqueItems": True}, [[1, 2]], [[], [1, 1], ["a"]]),
        ({"anyOf": [{"type": "string"}, {"minimum": 3, "type": "integer"}]}, ["a", 3], [2, None]),
        ({"oneOf": [{"minimum": 1}, {"maximum": 5}]}, [0, 6], [3]),
        ({"allOf": [{"minimum": 1}, {"maximum": 5}], "not": {"const": 2}}, [1, 5], [0, 6, 2]),
        ({"properties": {"a": {"type": "string"}}, "required": ["a"], "additionalProperties": {"type": "integer"}}, [{"a": "x", "b": 1}], [{"b": 1}, {"a": "x", "b": "y"}]),
        ({"properties": {"a": True, "b": False}, "additionalProperties": False}, [{"a": 1}, {}], [{"b": 1}, {"c": 1}]),
        ({"title": "t", "description": "d", "format": "uri"}, [1], []),
        ({"dependentRequired": {}}, [], [1]),
    ],
)
def test_schema_keywords(schema, good, bad):
    assert [v for v in good if violations(v, schema)] == []
    assert [v for v in bad if not violations(v, schema)] == []
    assert violations({"$result": "c1"}, {"type": "string"}) == []


def test_long_texts_stay_whole(spark):
    long = 'say "é" \\ ' * 50_000
    calls = json.dumps([{"id": "1", "name": "find", "arguments": {"query": long}}])
    rows = [(1, 1, "assistant", long, calls, None, 0), (1, 2, "tool", long, None, "1", 0), (1, 3, "tool", "", None, None, 0), (None, 1, "tool", None, None, "1", 0)]
    schemas = {"find": {"type": "object", "properties": {"query": {"type": ["string", "null"], "minLength": 1}}}}
    found = format_conversations(spark.createDataFrame(rows, MESSAGES), schemas).orderBy("conv_id", "turn", "step").collect()
    parts = [json.loads(r["json"]) for r in found]
    assert [r.problems for r in found] == [["no call"], [], [], [], ["no call"]]
    assert parts[1]["text"] == parts[3]["text"] == long and json.loads(parts[2]["arguments"]) == {"query": long}
    assert format_conversations(spark.createDataFrame([], MESSAGES), schemas).collect() == []
