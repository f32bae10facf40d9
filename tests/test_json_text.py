"""Test the JSON functions against Python's json module. The malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from skyledger.functions.json_text import (
    explode_members,
    is_object,
    key_count,
    parse_object,
    decode_utf8,
)

TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
JSON_EDGE_CASES = [
    *[
        "{}",
        " {}\n",
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
        "{'a': 1}",
    ],
    *[
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": NaN}',
        '{"a": -NaN}',
        '{"a": Infinity}',
        '{"a": -INF}',
        '{"a": 1e999}',
    ],
    *[
        '{"s": "\\q, "a": 2}',
        '{"s": "tab\there"}',
        '{"s": [1 2], "a": 2}',
        '{"a": 1}],"b":[{"a": 2}',
    ],
    *[
        '{"a": 1, "a": "last"}',
        '{"\\u0061": null, "A": [], "a.b": {}, "": true}',
        '{"s": "{\\"quoted\\": 1}"}',
    ],
    *[
        '{"}": "{", "{[": ",\\"k\\":", "e": { }, "l": ["a", "b", {"c": {}}] , "z" : "" }',
        '{},{"end":true}] x',
    ],
    f'{{"long": {"9" * 2000}, "deep": {"[" * 1000}{"]" * 1000}}}',
    f'{{"{"k" * 60_000}": 1, "{"k" * 60_001}": "{"v" * 60_000}", "a": 0.{"9" * 120_000}}}',
    *[f'{{"{"k" * 60_000}{suffix}": 1}}' for suffix in ("\\q", "\t", "\\u00e9\\n")],
    *[f'{{"s": {"[" * 1200}{inner}{"]" * 1200}, "a": 1}}' for inner in ("", "1 2")],
]
DEEPLY_NESTED_JSON = f'{{"\\u0073": {"[" * 120_000}{"]" * 120_000}, "a": 1}}'


def generate_mutated_json(count: int) -> list[str]:
    rng = random.Random(3)
    template = '{"a": -1.5e2, "s": "é\\n\\"x", "n": {"k": [true, null, NaN]}, "a": 7}'
    texts = []
    for _ in range(count):
        text = template.replace("NaN", rng.choice(["NaN", "0"]))
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(['"', "\\", ",", ":", "{", "}", "[", "]", "0", " ", ""])
                + text[pos + 1 :]
            )
        texts.append(text)
    return texts


def load_object(text: str, allow_nan: bool = False) -> dict | None:
    def parse_constant(name: str) -> float:
        return float(name if allow_nan and name == "NaN" else "not allowed")

    try:
        value = json.loads(text, parse_constant=parse_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(
        [(text,) for text in {*JSON_EDGE_CASES, *generate_mutated_json(3000)}],
        "text string",
    )


@pytest.mark.parametrize("allow_nan", [False, True])
def test_accepts_only_a_single_well_formed_object(texts, allow_nan):
    text = F.col("text")
    parsed = parse_object(
        text, "a double, s string, n struct<k: array<boolean>>", allow_nan
    )
    for value, is_valid, was_parsed in texts.select(
        text, is_object(text, allow_nan), parsed.isNotNull()
    ).collect():
        assert (
            is_valid == was_parsed == (load_object(value, allow_nan) is not None)
        ), value


def test_explode_members_returns_names_and_types(texts):
    expected = [
        (text, name, TYPE_NAMES.get(type(value), "number"))
        for (text,) in texts.collect()
        for name, value in (load_object(text) or {}).items()
    ]
    assert sorted(explode_members(texts, F.col("text")).collect()) == sorted(expected)


def test_duplicate_keys_are_counted_once(texts):
    for text, num_keys in (
        texts.filter(is_object(F.col("text")))
        .select("text", key_count(F.col("text")))
        .collect()
    ):
        assert num_keys == len(json.loads(text)), text


@pytest.mark.parametrize(
    "schema", ["a int", "a int, s string", "a int, s variant", "a int, s double"]
)
def test_parse_object_handles_deeply_nested_sibling_field(spark, schema):
    assert spark.range(1).select(
        parse_object(F.lit(DEEPLY_NESTED_JSON), schema)["a"].alias("a")
    ).first() == (1,)


def test_explode_members_handles_deeply_nested_value(spark):
    members = explode_members(spark.range(1), F.lit(DEEPLY_NESTED_JSON))
    assert sorted(members.collect()) == [(0, "a", "number"), (0, "s", "array")]


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    df = spark.createDataFrame(
        [("é".encode(),), ("é".encode("latin-1"),), (None,)], "payload binary"
    )
    assert [text for (text,) in df.select(decode_utf8("payload")).collect()] == [
        "é",
        None,
        None,
    ]
