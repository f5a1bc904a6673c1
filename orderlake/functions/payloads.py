"""Parse and serialize JSON payloads. Unquoted ``NaN`` is the only non-standard syntax accepted."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    isnotnull,
    left,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType, VariantType

from orderlake.functions.money import is_finite
from orderlake.operators.frames import all_of
from orderlake.schemas import make_schema

_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Allowing NaN in the parser also allows INF and Infinity, the only bare tokens with a capital I.
_NO_BARE_INFINITY = rf'\A(?:[^"I]++|"{_STRING_CONTENT}")*+\z'

# Maps a value's first character to its JSON type, once strings have been prefixed with "s".
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def payload_text(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def decode_json(text: Column, schema: StructType) -> Column:
    """Parse text as exactly one JSON object, returning null for anything else.

    A type mismatch nulls only the affected field. Complete messages are parsed once. Only those
    with a null field or a non-finite number are revalidated, since the parser treats some syntax
    errors as type mismatches and reads the string ``"NaN"`` as a number.
    """
    double_fields = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]

    def decode(text: Column) -> Column:
        return _evaluate_once(
            _parse_single_object(text, schema), lambda parsed: validate(text, parsed)
        )

    def validate(text: Column, parsed: Column) -> Column:
        field_checks = (
            (is_finite if n in double_fields else isnotnull)(parsed[n])
            for n in schema.names
        )
        use_fast_path = (
            all_of(field_checks) & ~text.contains("INF") & ~text.contains("Infinity")
        )
        fields = corrected = parsed.dropFields("_seal")
        for name in double_fields:
            token = from_json(text, make_schema(**{name: VariantType()}), _OPTIONS)[
                name
            ]
            is_unquoted = is_finite(parsed[name]) | (
                schema_of_variant(token) != "STRING"
            )
            corrected = corrected.withField(name, when(is_unquoted, parsed[name]))
        return when(use_fast_path, fields).when(is_json_object(text), corrected)

    return _evaluate_once(text, decode)


def is_json_object(text: Column) -> Column:
    """Return whether text is exactly one JSON object. An empty schema exposes all syntax errors."""
    return _parse_single_object(text, make_schema()).isNotNull() & text.rlike(
        _NO_BARE_INFINITY
    )


def encode_json(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def json_fields(text: Column) -> Column:
    """Return each top-level ``key`` and ``value`` as strings; null if text is not a JSON object."""
    return when(is_json_object(text), _parse_json_entries(text))


def json_shape(text: Column) -> Column:
    """Return the ``name`` and ``kind`` of each top-level JSON field, including duplicate keys.

    ``kind`` is the JSON type: string, number, boolean, null, object or array.
    """
    type_map = create_map(*(lit(part) for pair in _JSON_TYPES.items() for part in pair))

    def describe_field(entry: Column) -> Column:
        mapped_type = try_element_at(type_map, left(entry["value"], lit(1)))
        json_type = when(entry["value"].isNull(), "null").otherwise(
            coalesce(mapped_type, lit("number"))
        )
        return struct(
            substr(entry["key"], lit(2)).alias("name"), json_type.alias("kind")
        )

    prefixed_text = regexp_replace(text, f'"({_STRING_CONTENT})"', '"s$1"')
    return when(
        is_json_object(text),
        transform(_parse_json_entries(prefixed_text), describe_field),
    )


def _parse_json_entries(text: Column) -> Column:
    return map_entries(from_json(text, "map<string, string>", _OPTIONS))


def _parse_single_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object and reject trailing content, which the parser does not check for.

    The text is wrapped in an array, followed by a sentinel containing its hash. Input that closes
    the array early or adds elements displaces the sentinel from the second and final position.
    """
    sentinel = xxhash64(text)
    envelope = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )

    def unwrap(values: Column) -> Column:
        return when(
            (size(values) == 2) & (get(values, 1)["_seal"] == sentinel), get(values, 0)
        )

    envelope_schema = ArrayType(make_schema(schema, _seal=LongType()))
    return _evaluate_once(from_json(envelope, envelope_schema, _OPTIONS), unwrap)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
