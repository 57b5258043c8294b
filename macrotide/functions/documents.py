"""Column expressions for parsing JSON documents and cleaning their string records."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from macrotide.functions.text import strip_white_space

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NESTED_TYPES = (StructType, ArrayType, MapType)

# Randomized so that a document cannot spoof the end-of-input sentinel.
_END_SENTINEL = f"end_{uuid4().hex}"

# When read as a string, the JSON string "[]" is indistinguishable from the array []. Before
# recursive decoding, every string is therefore prefixed with a letter that cannot start valid JSON.
_STRING_PREFIX = "s"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'


def parse_document(text: Column, schema: StructType) -> Column:
    """Parse one complete JSON object; return null for other input, such as HTML or truncated JSON.

    A value of the wrong type becomes null without affecting other values. ``from_json`` alone would
    discard the entire enclosing array, so documents that do not match ``schema`` on the first pass
    fall back to recursive decoding, one nesting level at a time.
    """
    prefixed_json = F.regexp_replace(
        text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_PREFIX}$1'
    )
    fallback = _evaluate_once(
        _parse_strict(prefixed_json, _top_level_schema(schema)),
        lambda top_level: _decode_fields(top_level, schema),
    )
    return F.coalesce(_parse_strict(text, schema), fallback)


def _parse_strict(text: Column, schema: StructType) -> Column:
    # from_json stops after the first value. Wrapping the text in an array that ends with a sentinel
    # forces it to consume the whole input, so trailing content is also treated as an error.
    element_schema = StructType(list(schema)).add(_END_SENTINEL, "boolean")
    wrapper_schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(element_schema))
        .add("error", "string")
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped_json,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )

    def unwrap_document(wrapper: Column) -> Column:
        is_valid = (
            F.get(wrapper[_END_SENTINEL], 1)[_END_SENTINEL] & wrapper["error"].isNull()
        )
        return F.when(
            is_valid, F.get(wrapper[_END_SENTINEL], 0).dropFields(_END_SENTINEL)
        )

    return _evaluate_once(parsed, unwrap_document)


def _top_level_schema(schema: StructType) -> StructType:
    """Return ``schema`` with prefixed field names and nested fields typed as JSON strings."""
    shallow_schema = StructType()
    for field in schema:
        is_nested = isinstance(field.dataType, _NESTED_TYPES)
        shallow_schema.add(
            _STRING_PREFIX + field.name, StringType() if is_nested else field.dataType
        )
    return shallow_schema


def _decode_fields(top_level: Column, schema: StructType) -> Column:
    fields = [
        _decode_value(top_level[_STRING_PREFIX + field.name], field.dataType).alias(
            field.name
        )
        for field in schema
    ]
    return F.when(top_level.isNotNull(), F.struct(*fields))


def _decode_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        top_level = F.from_json(
            value, _top_level_schema(data_type), _STRICT_JSON_OPTIONS
        )
        return _evaluate_once(
            top_level, lambda parsed: _decode_fields(parsed, data_type)
        )
    if isinstance(data_type, ArrayType):
        elements = F.from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
        return F.transform(
            elements, lambda element: _decode_value(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entries = F.from_json(value, "map<string, string>", _STRICT_JSON_OPTIONS)
        return _evaluate_once(
            entries, lambda parsed: _decode_map_entries(parsed, data_type.valueType)
        )
    return (
        _strip_string_prefix(value)
        if isinstance(data_type, StringType)
        else value.try_cast(data_type)
    )


def _decode_map_entries(entries: Column, value_type: DataType) -> Column:
    values = F.transform(
        F.map_values(entries), lambda value: _decode_value(value, value_type)
    )
    return build_map_keep_last(
        F.transform(F.map_keys(entries), _strip_string_prefix), values
    )


def _strip_string_prefix(text: Column) -> Column:
    """Return the original string, or the unprefixed JSON text for a non-string value."""
    unprefixed_json = F.regexp_replace(
        text, f'"{_STRING_PREFIX}{_STRING_TAIL_PATTERN}', '"$1'
    )
    return F.when(text.startswith(_STRING_PREFIX), F.substr(text, F.lit(2))).otherwise(
        unprefixed_json
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def build_map_keep_last(keys: Column, values: Column) -> Column:
    """Build a map from two parallel arrays, keeping the last value for duplicate keys."""

    def deduplicate_entries(reversed_keys: Column) -> Column:
        entries = F.arrays_zip(
            reversed_keys.alias("key"), F.reverse(values).alias("value")
        )
        return F.filter(
            entries,
            lambda entry, index: F.array_position(reversed_keys, entry["key"])
            == index + 1,
        )

    return F.map_from_entries(
        F.reverse(_evaluate_once(F.reverse(keys), deduplicate_entries))
    )


def trim_record(record: Column) -> Column:
    """Trim whitespace from a map's keys and values, keeping the last value if keys collide."""
    return build_map_keep_last(
        F.transform(F.map_keys(record), strip_white_space),
        F.transform(F.map_values(record), strip_white_space),
    )


def add_provenance(sources: Column, today: date, since: date) -> Column:
    """Set the collection date and covered date range on the first (primary) source in an array."""

    def update_primary_source(source: Column, index: Column) -> Column:
        updated_source = F.struct(
            source["name"].alias("name"),
            source["url"].alias("url"),
            F.lit(today.isoformat()).alias("date_collected"),
            F.lit(f"Data from {since} to {today}").alias("notes"),
        )
        return F.when(index == 0, updated_source).otherwise(source)

    return F.transform(sources, update_primary_source)
