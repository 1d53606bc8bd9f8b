"""JSON parsing expressions that preserve data lost by Spark's JSON reader.

The reader keeps only the first object on a line, ignores trailing text, converts numbers through
a double (``59.50`` becomes ``59.5``) and parses ``"1,5"`` as 15. This module still uses
``from_json`` for parsing and unescaping. Regular expressions detect when that alone is safe and
otherwise extract the raw text of each object and value. The patterns have a maximum nesting depth,
so the rare input that exceeds it falls back to splitting by bracket counting.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_values,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from playmart.functions.binding import let

_MAX_PATTERN_DEPTH = 64
_PATH_STEP = re.compile(r"\.([^.\[\]]+)|\['([^']+)'\]|\[(\d+)\]")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# Possessive quantifiers keep matching linear in time and avoid stack growth on long input.
_SPACE = r"[ \t\r\n]*+"
# Control characters are enumerated because Java matches a list faster than a range.
_CHARACTER = r'[^"\\' + "".join(rf"\x{code:02x}" for code in range(32)) + "]"
_UNESCAPED = f"{_CHARACTER}*+"
_STRING = rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"

# Patterns for numbers that cannot overflow each type.
_PLAIN_NUMBERS = {
    "int": r"-?(?:0|[1-9][0-9]{0,8}+)(?:\.0)?+",
    "bigint": r"-?(?:0|[1-9][0-9]{0,17}+)(?:\.0)?+",
    "decimal(18,0)": r"-?(?:0|[1-9][0-9]{0,16}+)(?:\.[0-9]{1,30}+)?+",
}
# Values that the parser converts to strings losslessly.
_PLAIN_TEXT = rf"(?:{_STRING}|null|true|false|0|-?[1-9][0-9]{{0,30}}+)"


def _build_nested_pattern(depth: int) -> str:
    """Build a regex for an object or array with balanced brackets, up to ``depth`` levels deep."""
    inner_pattern = f"|{_build_nested_pattern(depth - 1)}" if depth > 1 else ""
    return (
        r'[\[{](?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"\[\]{}]++'
        + inner_pattern
        + r")*+[\]}]"
    )


_NESTED = _build_nested_pattern(_MAX_PATTERN_DEPTH)
_MANY_BRACKETS = rf"\A(?:[^\[{{]*+[\[{{]){{{_MAX_PATTERN_DEPTH + 1}}}"
_BRACKET_TOKEN = r'(?s)[\[\]{}]|(?:"[^"\\]*+(?:\\.?[^"\\]*+)*+"?|[^"\[\]{}]++)++'
_FLAT_OBJECT = r"\A\{[^{}\[]*+\}\z"
_NEXT_OBJECT = rf"(?s)\G{_SPACE}(?:(?=\{{)({_NESTED})|.++)"
_NEXT_MEMBER = (
    rf"\G[{{,]{_SPACE}{_STRING}{_SPACE}:{_SPACE}"
    rf"(?:{_STRING}|null|([-+.\w]++|{_NESTED})){_SPACE}"
)


def is_plain_object(json_col: str, field_types: Mapping[str, str]) -> Column:
    """Check for the common case: a single flat object whose values safely fit their types.

    ``field_types`` maps each key to be read to its Spark SQL type.
    """
    colon = f"{_SPACE}:{_SPACE}"
    numeric_types = {
        rf'"\Q{key}\E"': dtype
        for key, dtype in field_types.items()
        if dtype != "string"
    }
    numeric_patterns = [
        f'{key}{colon}(?:{_PLAIN_NUMBERS[dtype]}|null|"{_PLAIN_NUMBERS[dtype]}")'
        for key, dtype in numeric_types.items()
        if dtype in _PLAIN_NUMBERS
    ]
    non_numeric_key = (
        "".join(f"(?!{key})" for key in numeric_types) + f'"{_CHARACTER}{{0,999}}+"'
    )
    member = "|".join([non_numeric_key + colon + _PLAIN_TEXT, *numeric_patterns])
    separator = rf'{_SPACE}(?:,{_SPACE}(?=")|(?=\}}))'
    return col(json_col).rlike(
        rf"\A{_SPACE}\{{{_SPACE}(?:(?:{member}){separator})*+\}}{_SPACE}\z"
    )


def parse_plain_object(json_col: str, field_types: Mapping[str, str]) -> Column:
    """Parse JSON that passes ``is_plain_object`` into a struct of strings and rounded decimals."""
    fields = [
        StructField(key, StringType() if dtype == "string" else DecimalType(18, 0))
        for key, dtype in field_types.items()
    ]
    return from_json(json_col, StructType(fields), {"mode": "FAILFAST"})


def split_json_objects(json_text: Column) -> Column:
    """Split text into an array of top-level objects. Other content yields an empty string."""

    def apply_depth_fallback(objects: Column) -> Column:
        segments = F.filter(
            _split_top_level(json_text),
            lambda segment: ~segment.rlike(rf"\A{_SPACE}\z"),
        )
        fallback = transform(
            segments, lambda text: when(text.startswith("{"), text).otherwise("")
        )
        is_too_deep = array_contains(objects, "") & json_text.rlike(_MANY_BRACKETS)
        return when(is_too_deep, fallback).otherwise(objects)

    objects = let(
        regexp_extract_all(json_text, lit(_NEXT_OBJECT), 1), apply_depth_fallback
    )
    return when(json_text.rlike(_FLAT_OBJECT), array(json_text)).when(
        json_text.isNotNull(), objects
    )


def flattened(object_text: Column) -> Column:
    """Flatten an object to fit the regex depth limit while preserving the text of its members.

    If the object has more than ``_MAX_PATTERN_DEPTH`` opening brackets, each nested value is
    replaced with its raw text as a JSON string. Such an object is validated first and yields an
    empty string if it is malformed.
    """

    def quote_if_nested(segment: Column) -> Column:
        quoted = regexp_extract(to_json(array(segment)), '(?s)".*"', 0)
        return when(segment.rlike(r"\A[\[{]"), quoted).otherwise(segment)

    parsed = from_json(
        object_text,
        "bad string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "bad"},
    )
    segments = transform(_split_top_level(substr(object_text, lit(2))), quote_if_nested)
    return (
        when(~object_text.rlike(_MANY_BRACKETS), object_text)
        .when(parsed["bad"].isNull(), concat(lit("{"), array_join(segments, "")))
        .otherwise("")
    )


def _split_top_level(text: Column) -> Column:
    """Split text into top-level bracketed values and the text between them by tracking depth."""

    def scan_token(state: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        starts = when(state.depth <= 0, array_append(state.starts, state.place))
        return _make_scan_state(
            state.depth + depth_delta, state.place + 1, starts.otherwise(state.starts)
        )

    def split_tokens(tokens: Column) -> Column:
        def build_segments(starts: Column) -> Column:
            def extract_segment(start: Column, index: Column) -> Column:
                end = coalesce(get(starts, index + 1), size(tokens) + 1)
                return array_join(F.slice(tokens, start, end - start), "")

            return transform(starts, extract_segment)

        initial_state = _make_scan_state(lit(0), lit(1), array().cast("array<int>"))
        return aggregate(
            tokens,
            initial_state,
            scan_token,
            lambda state: build_segments(state.starts),
        )

    return let(regexp_extract_all(text, lit(_BRACKET_TOKEN), 0), split_tokens)


def _make_scan_state(depth: Column, position: Column, starts: Column) -> Column:
    return struct(depth.alias("depth"), position.alias("place"), starts.alias("starts"))


def parse_object(object_text: Column) -> Column:
    """Parse a ``flattened`` object into a map in source order, or null if it is not strict JSON."""
    return from_json(object_text, "map<string,string>", _STRICT_JSON_OPTIONS)


def extract_member_values(object_text: Column, members: Column) -> Column:
    """Return a parsed object's values: strings unescaped, nulls as null and others as raw text."""
    raw_values = regexp_extract_all(object_text, lit(_NEXT_MEMBER), 1)
    return zip_with(
        map_values(members),
        raw_values,
        lambda parsed, raw: when(raw == "", parsed).otherwise(raw),
    )


def extract_deeply_nested_value(json_text: Column, relative_path: str) -> Column:
    """Extract the value at a relative path such as ``.ids[1]`` from deeply nested JSON.

    This is a fallback for ``get_json_object``, which cannot parse input if any part is too deeply
    nested. Returns null unless the text has more than ``_MAX_PATTERN_DEPTH`` opening brackets.
    """
    steps = [
        int(index) if index else name or quoted
        for name, quoted, index in _PATH_STEP.findall(relative_path)
    ]
    schema = StringType()
    for step in reversed(steps):
        schema = (
            ArrayType(schema)
            if isinstance(step, int)
            else StructType().add(step, schema)
        )
    # Wrap the input, since the parser would coerce a top-level object to a single-element array.
    wrapped = concat(lit('{"value":'), json_text, lit("}"))
    value = from_json(wrapped, StructType().add("value", schema), _STRICT_JSON_OPTIONS)[
        "value"
    ]
    for step in steps:
        value = get(value, step) if isinstance(step, int) else value[step]
    return when(json_text.rlike(_MANY_BRACKETS), value)


def build_number_cast_sql(value_sql: str, data_type: str) -> str:
    """Build SQL that casts a JSON number string, yielding null if it is invalid or does not fit.

    Decimal types round half away from zero. Integer types accept only whole numbers, in any
    notation: a number is whole if rounding preserves all its significant digits.
    """
    is_number = rf"{value_sql} RLIKE r'^{_NUMBER}\z'"
    # An exponent such as e-999999999 must not reach the decimal parser, which would expand it.
    bounded = f"if(abs(double({value_sql})) < 1e-40, '0', {value_sql})"
    if data_type.startswith("decimal"):
        return f"CASE WHEN {is_number} THEN try_cast({bounded} AS {data_type}) END"
    rounded = f"try_cast({bounded} AS decimal(19,0))"
    is_integer = f"{_significant_digits_sql(value_sql)} = {_significant_digits_sql(f'string({rounded})')}"
    return f"CASE WHEN {is_number} AND {is_integer} THEN try_cast({rounded} AS {data_type}) END"


def _significant_digits_sql(value_sql: str) -> str:
    return f"btrim(regexp_replace({value_sql}, '[eE].*|[-.]', ''), '0')"
