"""Strict validation and lenient parsing of JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalake.functions.text import map_by_name

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_of_checked_text"

# Maps a value's first character to its JSON type, after string values have been emptied.
_JSON_TYPES = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}

_KEY_PATTERN = r'"(?:[^"\\]|\\.)*+"'
_EMPTY_VALUE_PATTERN = (
    r'(?:null|false|""|\[\s*\]|\{\s*\}|-?0(?:\.0+)?(?:[eE][+-]?\d+)?)'
)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete, valid JSON object, without materializing its values.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped
    in an array with a sentinel, which must parse as the second and final element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    elements = F.from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: boolean>>", _STRICT_JSON_OPTIONS
    )
    expected = F.array(
        *(
            F.struct(F.lit(flag).cast("boolean").alias(_END_SENTINEL))
            for flag in (None, True)
        )
    )
    return elements.eqNullSafe(expected)


def get_parse_type(data_type: str) -> str:
    """Return the type used to parse a value before casting it to ``data_type``.

    Scalars are parsed as strings, so a quoted ``"12"`` is accepted and ``"n/a"`` is handled by the cast.
    """
    return "string" if data_type in ("bigint", "boolean") else data_type


def infer_field_types(text: Column) -> Column:
    """Return ``field`` and ``json_type`` for each top-level key of valid JSON, or null if it is not an object.

    The type is 'null', 'boolean', 'number', 'string', 'array' or 'object'. Duplicate keys use the last value.
    """
    # Values are parsed as strings, making "12" and 12 indistinguishable, so first empty all strings except keys.
    masked_json = F.regexp_replace(
        text, rf'({_KEY_PATTERN}\s*+:)|(?=(")){_KEY_PATTERN}', "$1$2$2"
    )

    def infer_entry_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = F.when(value.isNull(), "null").otherwise(
            map_by_name(F.substring(value, 1, 1), _JSON_TYPES, "number")
        )
        return F.struct(entry["key"].alias("field"), json_type.alias("json_type"))

    def deduplicate_entries(json_map: Column) -> Column:
        keys = F.map_keys(json_map)
        entries = F.map_entries(json_map)
        deduped = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(keys), entry["key"])
            == F.size(keys) - i,
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduped)

    parsed_once = F.array(F.from_json(masked_json, "map<string, string>"))
    return F.transform(
        F.transform(parsed_once, deduplicate_entries)[0], infer_entry_type
    )


def has_content(text: Column) -> Column:
    """Check whether valid JSON is an object with a value other than null, zero, false, ``""``, ``[]`` or ``{}``.

    Scanning stops at the first such value.
    """
    all_empty = text.rlike(
        rf"\A\{{(?:\s*{_KEY_PATTERN}\s*:\s*{_EMPTY_VALUE_PATTERN}\s*,?)*+\s*\}}"
    )
    return text.isNotNull() & text.startswith("{") & ~all_empty
