"""Strict parsing and lossless editing of JSON records whose fields can be of any type."""

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bargain_radar.functions.evaluation import bind_once
from bargain_radar.functions.prices import is_finite
from bargain_radar.schemas import FieldMapping

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}

# Markers injected into the JSON during parsing. They are random so that input cannot spoof them.
_SENTINEL_FIELD = f"_end_{secrets.token_hex(8)}"
_SENTINEL_JSON = f'{{"{_SENTINEL_FIELD}":true}}'
_NUMBER_MARKER = f"_number_{secrets.token_hex(8)}"

_INTEGER_REGEX = r"\A[+-]?[0-9]++\z"
_NUMBER_REGEX = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_STRING_TAIL_REGEX = r'((?:[^"\\]++|\\.)*+")'
_FLOAT_REGEX = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,\]}])"
)

# A float literal round-trips through a double unless it is long, zero-padded or has an exponent.
_LOSSY_NUMBER_REGEX = (
    r"[:,\[]\s*+-?(?:\d++[eE]|\d{8,}+\.|\d++\.(?:\d++[eE]|\d{4}|\d+0(?!\d)))"
)
_SERIALIZED_FLOAT_REGEX = r'\n(?:[\[{]|-?[0-9]++\.[0-9]|"-?Infinity")'


def _parse_with_sentinel(text: Column, value_type: str) -> Column:
    """Parse `[text, sentinel]`, returning null unless it yields two values and no error.

    `from_json` stops after the first value and ignores trailing content. Input that is not
    exactly one value either makes this array malformed or shifts the sentinel from index 1.
    """
    wrapped = F.concat(F.lit('{"_values":['), text, F.lit(f",{_SENTINEL_JSON}]}}"))
    return bind_once(
        F.from_json(
            wrapped, f"_values array<{value_type}>, _error string", _STRICT_JSON_OPTIONS
        ),
        lambda doc: F.when(
            doc["_error"].isNull() & (F.size(doc["_values"]) == 2), doc["_values"]
        ),
    )


def is_json_value(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value of any type."""
    return _parse_with_sentinel(text, "string")[1].eqNullSafe(_SENTINEL_JSON)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    return text.rlike(r"\A\s*\{") & is_json_value(text)


def parse_object(text: Column, schema: str) -> Column:
    """Parse the text into a struct, or null unless it is exactly one object matching `schema`.

    String fields accept any value; non-string values are returned as compact JSON.
    """
    return bind_once(
        _parse_with_sentinel(text, f"struct<{schema}, {_SENTINEL_FIELD}: string>"),
        lambda values: F.when(
            values[1][_SENTINEL_FIELD].isNotNull(),
            values[0].dropFields(_SENTINEL_FIELD),
        ),
    )


def parse_string_fields(text: Column, mapping: FieldMapping) -> Column:
    """Parse the mapped fields as strings using `parse_object`, preserving number formatting."""
    string_fields = [
        field for field, data_type in mapping.values() if data_type == "string"
    ]

    def reparse_if_lossy(parsed: Column) -> Column:
        lines = F.concat_ws(
            "\n", F.lit(""), *(parsed[field] for field in string_fields)
        )
        reparsed = parse_protected_fields(protect_numbers(text), mapping)
        return F.when(lines.rlike(_SERIALIZED_FLOAT_REGEX), reparsed).otherwise(parsed)

    return bind_once(parse_object(text, build_string_schema(mapping)), reparse_if_lossy)


def may_alter_numbers(text: Column) -> Column:
    """Check whether extracting JSON values as strings could reformat any of their numbers."""
    return text.rlike(_LOSSY_NUMBER_REGEX)


def protect_numbers(text: Column) -> Column:
    """Encode the float literals in well-formed JSON as marked strings to prevent rounding."""
    prefix_regex = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    return F.regexp_replace(
        text, f"{prefix_regex}({_FLOAT_REGEX})", f'$1"{_NUMBER_MARKER}$2"'
    )


def restore_numbers(text: Column) -> Column:
    """Undo `protect_numbers` in a JSON document or in a string value extracted from one."""
    return F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]*+)"?', "$1")


def parse_protected_fields(protected_text: Column, mapping: FieldMapping) -> Column:
    """Parse the mapped fields as strings and restore their numbers. Null input returns null.

    Expects a well-formed object that has been passed through `protect_numbers`.
    """

    def restore_fields(parsed: Column) -> Column:
        restored_cols = (
            restore_numbers(parsed[field]).alias(field) for field, _ in mapping.values()
        )
        return F.when(parsed.isNotNull(), F.struct(*restored_cols))

    return bind_once(
        F.from_json(protected_text, f"struct<{build_string_schema(mapping)}>"),
        restore_fields,
    )


def build_string_schema(mapping: FieldMapping) -> str:
    """Build an all-string schema for the mapping, so one bad value cannot affect other fields."""
    return ", ".join(f"{field}: string" for field, _ in mapping.values())


def cast_fields(parsed: Column, mapping: FieldMapping) -> list[Column]:
    """Convert a struct of string fields to the mapping's column names and types."""
    return [
        _cast_field(parsed[field], data_type).alias(name)
        for name, (field, data_type) in mapping.items()
    ]


def _cast_field(text: Column, data_type: str) -> Column:
    """Cast to `data_type`. Numbers may be quoted; invalid or non-finite numbers become null."""
    if data_type == "string":
        return text
    if data_type == "double":
        number = F.when(text.rlike(_NUMBER_REGEX), text).cast(data_type)
        return F.when(is_finite(number), number)
    return F.when(text.rlike(_INTEGER_REGEX), text).try_cast(data_type)


def map_to_json_fields(
    mapping: FieldMapping, columns: Iterable[str]
) -> dict[str, Column]:
    """Return the given columns keyed by their JSON field names in the mapping."""
    return {mapping[name][0]: F.col(name) for name in columns}


def encode_object(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as a single-line JSON object, omitting nulls."""
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "true"})


def set_fields(object_text: Column, fields: Mapping[str, Column]) -> Column:
    """Add or replace fields of a well-formed object, preserving the others and their JSON types.

    New fields are appended to the raw text. The object is only parsed and re-serialized if it
    already contains one of the fields.
    """
    names = list(fields)
    other_fields = F.map_filter(
        F.from_json(protect_numbers(object_text), "map<string, variant>"),
        lambda name, _: ~name.isin(names),
    )
    has_overlap = F.arrays_overlap(F.json_object_keys(object_text), F.lit(names))
    base_json = F.coalesce(
        F.when(has_overlap, restore_numbers(F.to_json(other_fields))), object_text
    )
    members = F.array(_strip_braces(base_json), _strip_braces(encode_object(fields)))
    return F.concat(
        F.lit("{"), F.array_join(F.array_remove(members, ""), ","), F.lit("}")
    )


def _strip_braces(object_text: Column) -> Column:
    return F.regexp_extract(object_text, r"(?s)\{\s*+(.*)\}", 1)


def _mark_strings(text: Column) -> Column:
    """Prefix all keys and string values with `s`.

    When a value is later extracted as a string, its first character identifies its JSON type,
    distinguishing `"12"` from `12` and `"[]"` from `[]`.
    """
    return F.regexp_replace(text, '"' + _STRING_TAIL_REGEX, '"s$1')


def _unmark_strings(marked_text: Column) -> Column:
    return F.regexp_replace(marked_text, '"s' + _STRING_TAIL_REGEX, '"$1')


def _get_marked_field(object_text: Column, name: str, type_prefix: str) -> Column:
    value = F.from_json(_mark_strings(object_text), f"s{name} string")[f"s{name}"]
    return bind_once(value, lambda text: F.when(text.startswith(type_prefix), text))


def get_string_field(object_text: Column, name: str) -> Column:
    """Extract a field from a well-formed object, or null if it is not a JSON string."""
    return F.substr(_get_marked_field(object_text, name, "s"), F.lit(2))


def get_object_array(object_text: Column, name: str) -> Column:
    """Extract the objects in an array field as JSON strings; non-object elements become null.

    Returns null if the field is not a JSON array.
    """
    elements = F.from_json(_get_marked_field(object_text, name, "["), "array<string>")
    return F.transform(
        elements, lambda x: F.when(x.startswith("{"), _unmark_strings(x))
    )


def get_field_types(object_text: Column) -> Column:
    """Return an array of (`field_name`, `json_type`) for a well-formed object's top-level fields.

    For duplicate keys, the last value is used.
    """
    entries = bind_once(
        F.from_json(_mark_strings(object_text), "map<string, string>"),
        _deduplicate_entries,
    )
    return F.transform(
        entries,
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field_name"),
            _infer_json_type(entry["value"]).alias("json_type"),
        ),
    )


def field_count(object_text: Column) -> Column:
    """Count the non-null top-level fields of a well-formed object."""
    entries = bind_once(
        F.from_json(object_text, "map<string, string>"), _deduplicate_entries
    )
    return F.size(F.array_compact(entries["value"]))


def _deduplicate_entries(parsed: Column) -> Column:
    keys = F.map_keys(parsed)
    entries = F.map_entries(parsed)
    last_entry_per_key = F.filter(
        F.reverse(entries),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == index + 1,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        last_entry_per_key
    )


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
