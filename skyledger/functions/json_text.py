"""Strictly validate and parse JSON strings of any size and depth using Spark's built-in parser.

`from_json` is lenient: it accepts single quotes and infinities, and ignores anything after the first value.
To detect trailing content, the input is parsed as the first of two array elements. The parser reaches the second,
an end sentinel, only if the input is a single complete value.

The parser also has limits. Most are raised through options. Input long enough to hit either of the remaining
two is first rewritten to an equivalent form that stays within them.
"""

import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

# Randomise these field names so they cannot collide with payload content.
_MARK, _FAULT = (f"{name}_{secrets.token_hex(8)}" for name in ("end", "fault"))
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _FAULT,
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# Shorter input cannot reach a nesting depth of 1000.
_LONG_TEXT_BYTES = 2000
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_KEY_PATTERN = (
    r'(")(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){10000,}+("\s*+:)'
)


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def is_object(text: Column, allow_nan: bool = False) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null."""
    elements = parse_fields(
        _with_end_sentinel(text), f"array<struct<{_MARK} boolean>>", allow_nan
    )
    return elements.eqNullSafe(
        F.expr(f"array(struct(NULL AS {_MARK}), struct(true AS {_MARK}))")
    )


def parse_fields(text: Column, schema: str, allow_nan: bool = False) -> Column:
    """Parse valid JSON into typed fields. A missing or mistyped field is null and does not affect the others.

    A `string` or `variant` field is non-null for a value of any type, but may not preserve array or object contents.
    """
    if allow_nan:
        # The parser option that allows NaN also accepts these infinity tokens, but rejects them in lower case.
        for token in ("Infinity", "INF"):
            text = F.replace(text, F.lit(token), F.lit(token.lower()))
    options = {**_PARSER_OPTIONS, "allowNonNumericNumbers": str(allow_nan).lower()}
    return F.from_json(_sanitise_for_parser(text, schema), schema, options)


def parse_object(text: Column, schema: str, allow_nan: bool = False) -> Column:
    """Parse the text into a typed struct, or return null if it is not exactly one complete JSON object.

    Typical input is parsed once. An error in that pass may mean invalid syntax or just a type mismatch, and only
    then is the syntax validated separately.
    """
    full_schema = f"{schema}, {_MARK} boolean"
    strict_result = F.transform(
        F.array(_parse_strict(text, f"struct<{full_schema}>")), _valid_object_or_null
    )[0]
    return F.coalesce(
        strict_result,
        F.when(is_object(text, allow_nan), parse_fields(text, full_schema, allow_nan)),
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into each pushed filter, but the optimizer cannot push
    those filters through a generator.
    """
    return F.explode(F.array(value))


def text_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def has_key(text: Column, *path: str) -> Column:
    """Check whether a JSON object contains the given key path, even if its value is null."""
    schema = " struct<".join(path) + " string" + ">" * (len(path) - 1)
    value = parse_fields(F.replace(text, F.lit("null"), F.lit("true")), schema)
    for key in path:
        value = value[key]
    return value.isNotNull()


def key_count(text: Column) -> Column:
    """Count a JSON object's distinct top-level keys, using `_members` if it exceeds the `json_object_keys` limits."""
    return F.array_size(
        F.array_distinct(F.coalesce(F.json_object_keys(text), _members(text)["key"]))
    )


def explode_members(df: DataFrame, text: Column) -> DataFrame:
    """Explode each strict JSON object into one row per top-level key, with `field_name` and `json_type`.

    For duplicate keys, the last value is used.
    """
    keys = F.col("_backwards.key")
    value_prefix = F.col("_member.initial")
    json_type = (
        F.when(value_prefix == "n", "null")
        .when(value_prefix == "", "string")
        .when(value_prefix == "[{", "object")
        .when(value_prefix == "[", "array")
        .when(value_prefix.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        df.withColumn(
            "_backwards",
            evaluate_once(F.when(is_object(text), F.reverse(_members(text)))),
        )
        .withColumn(
            "_keys_if_repeated",
            F.when(F.array_size(F.array_distinct(keys)) < F.array_size(keys), keys),
        )
        .select("*", F.posexplode("_backwards").alias("_index", "_member"))
        .filter(
            "_keys_if_repeated IS NULL OR array_position(_keys_if_repeated, _member.key) = _index + 1"
        )
        .select(
            *df.columns,
            F.col("_member.key").alias("field_name"),
            json_type.alias("json_type"),
        )
    )


def _members(text: Column) -> Column:
    """Return the `key` and value prefix (`initial`, empty for strings) of each top-level member of a JSON object.

    Objects are rewritten as arrays of members: `{"a":1}` becomes `[{},{"key":"a","initial":"1","value":1}]`. The
    parser then reads each key as a string value of any length, and skips the original value regardless of its depth.
    """
    before_key_pattern = rf'((?:{_STRING_PATTERN}(?!\s*+:)|[^",]++|,(?!\s*+{_STRING_PATTERN}\s*+:))*+),?\s*+'
    rewrites = [
        (rf'\G((?:{_STRING_PATTERN}|[^"{{]++)*+)\{{', "$1[{"),
        (rf'\G((?:{_STRING_PATTERN}|[^"}}]++)*+)\}}', "$1}]"),
        (
            rf'\G{before_key_pattern}({_STRING_PATTERN})\s*+:\s*+(?=(\[\{{|[^"]?))',
            '$1},{"key":$2,"initial":"$3","value":',
        ),
    ]
    for pattern, replacement in rewrites:
        text = F.regexp_replace(text, pattern, replacement)
    parsed = F.from_json(
        text, "array<struct<key string, initial string>>", _PARSER_OPTIONS
    )
    return F.filter(parsed, lambda member: member["key"].isNotNull())


def _sanitise_for_parser(text: Column, schema: str) -> Column:
    """Rewrite JSON to avoid the parser's key length limit and its nesting limit of 1000 for values read as strings.

    Oversized keys never match a schema field, so they become empty keys. Arrays and objects in `string` or `variant`
    fields are replaced with `[]` and moved under an empty key, where the parser skips them.
    """
    sanitised = F.regexp_replace(
        text, f"{_LONG_KEY_PATTERN}|({_STRING_PATTERN})", "$1$2$3"
    )
    if field_names := re.findall(r"(\w+):? (?:string|variant)\b", schema):
        key_patterns = [
            "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
            for name in field_names
        ]
        sanitised = F.regexp_replace(
            sanitised, rf'"(?:{"|".join(key_patterns)})"\s*+:(?=\s*+[\[{{])', '$0[],"":'
        )
    return F.when(F.octet_length(text) < _LONG_TEXT_BYTES, text).otherwise(sanitised)


def _with_end_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":true}}]'))


def _parse_strict(text: Column, object_type: str) -> Column:
    envelope = F.concat(F.lit(f'{{"{_MARK}":'), _with_end_sentinel(text), F.lit("}"))
    return parse_fields(envelope, f"{_MARK} array<{object_type}>, {_FAULT} string")


def _valid_object_or_null(parsed: Column) -> Column:
    """Return the object from `_parse_strict` if parsing reached the end sentinel without errors, otherwise null."""
    elements = parsed[_MARK]
    is_complete = (F.array_size(elements) == 2) & F.get(elements, 1)[_MARK].isNotNull()
    return F.when(parsed[_FAULT].isNull() & is_complete, F.get(elements, 0))
