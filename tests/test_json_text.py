"""Test the JSON functions against Python's strict parser. All inputs, including malformed ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from tests.support import make_df, collect_tuples
from tradetally.functions.json_text import (
    is_json,
    is_string_or_null,
    get_json_member,
    get_member_name,
    get_member_type,
    parse_object,
    skeleton,
    parse_tagged_members,
)
from tradetally.schemas import DOUBLE, schema

INVALID = object()
EDGE_CASE_JSON = [
    '{"a":1.50}',
    '{"a":1e3}',
    '{"a":-0}',
    '{"a":123456789012345678901234567890.123456789012345678901}',
    '{"a":""}',
    '{"a":"|"}',
    '{"a":"null"}',
    '{"a":"{\\"b\\":1}"}',
    '{"a":"line\\nbreak \\ud83c\\udfb2"}',
    '{"\\u0061":"escaped name"}',
    '{"b":"\\"a\\":5"}',
    '{"b":{"a":1},"a":false}',
    '{"b":{"a":1}}',
    '{"A":1}',
    ' {\n"a"\t:\r2 } ',
    '{"a":1} trailing',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1}],"items":[{"a":1}',
    '{"a":1,}',
    '{"a":01}',
    '{"a":NaN}',
    '{"a":"NaN"}',
    '{"a":"tab\there"}',
    '{"a":"\\\'"}',
    "{'a':1}",
    "{a:1}",
    '[{"a":1}]',
    "1,2",
    "1] [",
    "null",
    '"text"',
    "",
    " ",
    '{"b":"' + "long \\n" * 20_000 + '","a":7}',
    '{"a":7,"b":"' + 'cut \\" 🎲 ' * 50_000,
    '{"b":' + "[" * 200 + "]" * 200 + ',"a":7}',
]


class NumberLiteral(str):
    """A JSON number stored as its original source text."""


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=reject_constant,
            object_pairs_hook=tuple,
        )
    except ValueError:
        return INVALID


def random_texts(count):
    rng = random.Random(1)
    scalars = [
        "1",
        "-2.50",
        "3E+2",
        "true",
        "false",
        "null",
        '""',
        '"x"',
        '"\\"a\\":"',
        '"é\\\\"',
        '"[1]"',
    ]

    def make_value(depth):
        if depth and rng.random() < 0.25:
            return (
                make_object(depth - 1)
                if rng.random() < 0.5
                else f"[{make_value(depth - 1)},{make_value(depth - 1)}]"
            )
        return rng.choice(scalars)

    def make_object(depth):
        whitespace = rng.choice(["", "", " ", "\n"])
        keys = rng.sample(["a", "b", "ab", "A"], rng.randrange(4))
        return (
            "{"
            + f",{whitespace}".join(
                f'"{key}":{whitespace}{make_value(depth)}' for key in keys
            )
            + "}"
        )

    for _ in range(count):
        text = make_object(2)
        if rng.random() < 0.4:
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"\"'\\,:{}[]0.e \t"])
                + text[pos + rng.randrange(2) :]
            )
        yield text


@pytest.fixture(scope="module")
def texts(spark):
    def has_no_duplicate_keys(text):
        parsed = parse_strict_json(text)
        return not isinstance(parsed, tuple) or len(dict(parsed)) == len(parsed)

    return make_df(
        spark,
        "text string",
        zip(filter(has_no_duplicate_keys, [*EDGE_CASE_JSON, *random_texts(6000)])),
    )


def test_is_json_matches_strict_parser(texts):
    for text, is_valid in collect_tuples(texts.select("text", is_json(F.col("text")))):
        assert is_valid == (parse_strict_json(text) is not INVALID), text


def test_get_json_member_returns_scalars_verbatim(texts):
    for text, actual in collect_tuples(
        texts.select("text", get_json_member(F.col("text"), "a"))
    ):
        parsed = parse_strict_json(text)
        value = dict(parsed).get("a") if isinstance(parsed, tuple) else None
        literal = json.dumps(value) if isinstance(value, bool) else value
        assert actual == (literal if isinstance(literal, str) else None), text


@pytest.mark.parametrize(
    "view", [skeleton, lambda text: text], ids=["skeleton", "whole text"]
)
def test_members_are_listed_with_their_types(texts, view):
    type_names = {
        NumberLiteral: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
        tuple: "object",
        list: "array",
    }
    members_col = F.transform(
        F.map_entries(parse_tagged_members(view(F.col("text")))),
        lambda entry: F.array(
            get_member_name(entry["key"]), get_member_type(entry["value"])
        ),
    )
    for text, actual in collect_tuples(texts.select("text", members_col)):
        parsed = parse_strict_json(text)
        expected = (
            [[name, type_names[type(value)]] for name, value in parsed]
            if isinstance(parsed, tuple)
            else None
        )
        assert actual == expected, text


def test_parse_object_requires_single_object_matching_schema(texts):
    parsed_df = texts.withColumn(
        "row", parse_object(F.col("text"), schema(a=DOUBLE, b=VariantType()))
    )
    matches_schema = F.col("row").isNotNull() & is_string_or_null(F.col("row.b"))
    for text, is_valid, actual_a in collect_tuples(
        parsed_df.select("text", matches_schema, "row.a")
    ):
        document = parse_strict_json(text)
        members = dict(document) if isinstance(document, tuple) else {"a": INVALID}
        a, b = members.get("a"), members.get("b")
        assert is_valid == (
            type(a) in (NumberLiteral, type(None)) and type(b) in (str, type(None))
        ), text
        if is_valid:
            assert actual_a == (None if a is None else float(a)), text


def test_null_propagates_and_duplicate_keys_do_not_affect_other_members(spark):
    df = make_df(spark, "text string", [(None,), ('{"b":1,"b":[2],"a":3}',)])
    text = F.col("text")
    assert collect_tuples(df.select(is_json(text), get_json_member(text, "a"))) == [
        (None, None),
        (True, "3"),
    ]


def test_get_json_member_rejects_names_with_regex_metacharacters(spark):
    with pytest.raises(ValueError, match="member names"):
        get_json_member(F.col("text"), "a|b")
