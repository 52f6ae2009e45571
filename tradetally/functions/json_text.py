"""Strict JSON parsing that runs in the JVM.

Spark's JSON functions are too lenient for monetary data: they ignore content after the first value, some
accept single quotes, and all reformat numbers, often via a double. These wrappers guard against those cases.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tradetally.schemas import STRING, schema

# RFC 8259 tokens. Groups use possessive quantifiers, so matching takes linear time and does not grow the stack.
_UNESCAPED = r'[^"\\\x00-\x1f]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING = rf'"{_UNESCAPED}(?:"|(?:{_ESCAPE}{_UNESCAPED})++")'
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_SCALAR_MEMBER = rf"{_STRING}: *(?:{_STRING}|{_NUMBER}|true|false|null)"
_STRICT_QUOTING = rf"""\A(?:{_STRING}|[^"']++)*+\z"""


def _flat_object_pattern(member_pattern: str) -> str:
    """Build a regex that fully matches a single-line object of scalars, the shape of nearly all event JSON."""
    return rf'\A\{{(?:(?:{member_pattern})(?:, *(?=")|\}}\z))++\z'


def _end_sentinel(text: Column) -> Column:
    """Return a sentinel to append to `text`. It parses at the expected position only if `text` is a single value."""
    return F.xxhash64(text).cast("string")


def _tag_scalars(text: Column) -> Column:
    """Rewrite "abc" as "|abc" and 1.50 as "1.50|", so parsing preserves each scalar's type and formatting."""
    return F.regexp_replace(
        text, r'"((?:[^"\\]++|\\.)*+)"|([^\s,:\[\]{}"]++)', '"$2|$1"'
    )


def _parses_strictly(text: Column) -> Column:
    sentinel = _end_sentinel(text)
    second_element = F.get_json_object(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "$[1]"
    )
    return text.rlike(_STRICT_QUOTING) & F.equal_null(second_element, sentinel)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value. Return null for null input."""
    return text.rlike(_flat_object_pattern(_SCALAR_MEMBER)) | _parses_strictly(text)


def get_json_member(text: Column, name: str) -> Column:
    """Extract the top-level member `name` as text, unescaping strings and keeping numbers and booleans verbatim.

    Return null if the member is missing, null, an object or an array, or if the text is not a strict JSON object.
    A regex fast path validates flat objects and captures the member; other values fall back to the JSON parser.
    """
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(
            f"member names may hold letters, digits, _ and -, not {name!r}"
        )
    member_pattern = rf'"{name}": *("?+)((?<="){_UNESCAPED}|{_NUMBER}|true|false)\1'
    fast_match = F.regexp_extract(
        text, _flat_object_pattern(f"{member_pattern}|{_SCALAR_MEMBER}"), 2
    )

    tagged = F.get_json_object(_tag_scalars(text), f"$['|{name}']")
    untagged = F.get(
        F.regexp_extract_all(tagged, F.lit(r"(?s)(?<=\A\|).*|\A(?!null)[^|\[{]++"), 0),
        0,
    )
    may_have_member = text.contains(f'"{name}"') | text.contains("\\u")
    return F.coalesce(
        F.nullif(fast_match, F.lit("")),
        F.when(may_have_member & _parses_strictly(text), untagged),
    )


def skeleton(text: Column) -> Column:
    """Normalize JSON by emptying plain string values and truncating digit runs, so most values in a column are equal.

    The result is strict JSON if and only if the input is, and has the same members with the same types.
    """
    # The closing quote is optional to avoid rescanning an unterminated string from each of its escaped quotes.
    string_pattern = r'"[^"\\]*(?:\\.[^"\\]*)*+"?'
    return F.regexp_replace(
        text, rf'("){_UNESCAPED}"(?!\s*:)|({string_pattern})|([1-9])\d+', "$1$1$2$3"
    )


def parse_tagged_members(text: Column) -> Column:
    """Parse the top-level members into a map for use with `get_member_name` and `get_member_type`.

    Return null unless the text is a strict JSON object.
    """
    is_object = text.rlike(r"\A\s*+\{") & is_json(text)
    return F.from_json(F.when(is_object, _tag_scalars(text)), "map<string,string>")


def get_member_name(key: Column) -> Column:
    """Return the unescaped member name for a key from `parse_tagged_members`."""
    return F.substr(key, F.lit(2))


def get_member_type(value: Column) -> Column:
    """Return the JSON type of a value from `parse_tagged_members`."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char == "|", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isNotNull(), "number")
    )


def parse_object(text: Column, object_schema: StructType) -> Column:
    """Parse the text into a struct. Return null unless it is a single strict JSON object matching the schema.

    Missing and null members become null, and undeclared members are ignored. Spark reads any value into a string
    field, so declare a member that must be a string as a variant and validate it with `is_string_or_null`.
    """
    sentinel = F.concat(F.lit('{"_seal":"'), _end_sentinel(text), F.lit('"}'))
    envelope = F.from_json(
        F.concat(
            F.lit('{"items":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        ),
        schema(items=ArrayType(schema(object_schema, _seal=STRING)), misfit=STRING),
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "misfit",
        },
    )

    def extract_payload(parsed: Column) -> Column:
        leading, payload, trailing = (
            F.get(parsed["items"], index) for index in range(3)
        )
        sentinels_match = (leading["_seal"] == _end_sentinel(text)) & (
            trailing["_seal"] == leading["_seal"]
        )
        return F.when(parsed["misfit"].isNull() & sentinels_match, payload)

    # Transforming a one-element array binds the envelope to a lambda variable, so it is parsed only once.
    return F.transform(F.array(envelope), extract_payload)[0]


def is_string_or_null(value: Column) -> Column:
    """Check whether a variant is a SQL null, a JSON null or a JSON string."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
