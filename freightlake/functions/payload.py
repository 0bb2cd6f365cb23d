"""Parse, serialize and inspect the JSON payloads of shipment events."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    create_map,
    from_json,
    get,
    lit,
    map_keys,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType

from freightlake.schema import PAYLOAD, extend

# Patterns for a JSON string body (without its quotes) and a JSON number.
_JSON_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?![\d.eE+-])"

_TEXT_FIELDS = [field.name for field in PAYLOAD if field.dataType == StringType()]
_NUMBER_IN_TEXT_FIELD = rf'("(?:{"|".join(_TEXT_FIELDS)})"\s*+:\s*+)({_JSON_NUMBER})'

# The column in which Spark's JSON parser stores malformed records.
_CORRUPT_RECORD_COLUMN = "_faulty_text"
_CORRUPT_RECORD_FIELDS = {_CORRUPT_RECORD_COLUMN: StringType()}
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
_STRICT_QUOTE_OPTIONS = {"allowSingleQuotes": "false"}

_END_SENTINEL = f"end_{uuid4().hex}"
_STRING_MARKER = "s"

# Once strings are prefixed with the marker, a value's first character identifies its JSON type.
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def is_single_json_object(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    parsed as the first element of an array that must end with a sentinel no producer can guess.
    """
    json_array = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    parsed = from_json(
        json_array, f"array<struct<{_END_SENTINEL}: boolean>>", _STRICT_QUOTE_OPTIONS
    )
    expected = (
        struct(lit(flag).cast("boolean").alias(_END_SENTINEL)) for flag in (None, True)
    )
    return parsed.eqNullSafe(array(*expected))


def decode_payload(text: Column) -> Column:
    """Parse the leading JSON object into a payload struct, or null if it is missing or malformed.

    A missing field or type mismatch nulls only that field, except that string fields accept any
    value verbatim. Single quotes, non-finite numbers and trailing text are accepted.
    """

    def validate(parsed: Column) -> Column:
        # Spark can keep parsing past a syntax error in a schema field, and it reformats decimals.
        strings = concat_ws("\n", lit(""), *(parsed[name] for name in _TEXT_FIELDS))
        is_clean = parsed[_CORRUPT_RECORD_COLUMN].isNull() & ~strings.rlike(
            r"\n-?\d++\.\d"
        )
        is_well_formed = from_json(
            text, extend(**_CORRUPT_RECORD_FIELDS), _CORRUPT_RECORD_OPTIONS
        )[_CORRUPT_RECORD_COLUMN].isNull()
        with_quoted_numbers = regexp_replace(text, _NUMBER_IN_TEXT_FIELD, '$1"$2"')
        fast_path = when(is_clean, parsed.dropFields(_CORRUPT_RECORD_COLUMN))
        return fast_path.when(is_well_formed, from_json(with_quoted_numbers, PAYLOAD))

    return _evaluate_once(
        from_json(
            text, extend(PAYLOAD, **_CORRUPT_RECORD_FIELDS), _CORRUPT_RECORD_OPTIONS
        ),
        validate,
    )


def extract_quoted_integer(text: Column, field_name: str) -> Column:
    """Extract a top-level JSON field as an integer if it is a string of up to nine digits."""
    marked_name = _STRING_MARKER + field_name
    value = _parse_with_string_markers(text, extend(**{marked_name: StringType()}))[
        marked_name
    ]
    return regexp_extract(value, rf"^{_STRING_MARKER}([0-9]{{1,9}})\z", 1).try_cast(
        "int"
    )


def encode_payload() -> Column:
    """Serialize the row's payload columns to a JSON object, including null fields."""
    return to_json(struct(*PAYLOAD.names), {"ignoreNullFields": "false"})


def mask_json_values(text: Column) -> Column:
    """Replace each JSON string value with ``"0"`` and each number with ``0``.

    Field names, value types and syntax errors are preserved, so messages with the same structure
    produce the same text.
    """
    prefix_pattern = rf'\G((?:[^"\d-]++|"{_JSON_STRING_BODY}"\s*+:)*+)'
    value_pattern = f'(?:("){_JSON_STRING_BODY}"|{_JSON_NUMBER})'
    # Group 2 captures a quote only for strings. The 0 is escaped so that $2 is not read as $20.
    return regexp_replace(text, prefix_pattern + value_pattern, r"$1$2\0$2")


def infer_field_types(text: Column) -> Column:
    """Return the top-level fields of a JSON object as an array of ``(field_name, json_kind)``.

    Field names are deduplicated. Returns null if the text is not a single JSON object.
    """

    def describe_fields(fields: Column) -> Column:
        return transform(
            array_distinct(map_keys(fields)),
            lambda name: struct(
                substr(name, lit(len(_STRING_MARKER) + 1)).alias("field_name"),
                _infer_json_type(fields[name]).alias("json_kind"),
            ),
        )

    return _evaluate_once(
        _parse_with_string_markers(text, MapType(StringType(), StringType())),
        describe_fields,
    )


def _parse_with_string_markers(text: Column, schema: StructType | MapType) -> Column:
    """Parse one JSON object, prefixing every string with a marker to distinguish "12" from 12."""
    marked = regexp_replace(
        text, rf'\G([^"]*+")({_JSON_STRING_BODY}")', f"$1{_STRING_MARKER}$2"
    )
    return when(is_single_json_object(text), from_json(marked, schema))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` as a Spark lambda, so ``value`` is evaluated once however often it is used."""
    return get(transform(array(value), func), 0)


def _infer_json_type(marked_value: Column) -> Column:
    type_map = create_map(
        *(lit(text) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for text in pair)
    )
    json_type = type_map[substring(marked_value, 1, 1)]
    return when(marked_value.isNull(), "null").otherwise(
        coalesce(json_type, lit("number"))
    )
