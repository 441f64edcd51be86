"""Strict parsing of JSON objects whose keys are not known in advance."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.numeric import parse_number

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_OPENING = secrets.token_hex(8)
_CLOSING = secrets.token_hex(8)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, binding it in a one-element array so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def parse_object(text: Column, schema: str) -> Column:
    """Parse exactly one JSON object into a struct or map, returning null for any other input.

    On its own, ``from_json`` ignores trailing content, unwraps one-element arrays and returns partial results on
    a schema mismatch. To detect these cases, the text is parsed as the only element of a wrapper array, with a
    corrupt record column. The wrapper array and a trailing sentinel array use random keys to prevent injection:
    input that closes the wrapper early loses the second key, and input that injects members has an extra key.
    """
    ends_with_brace = F.btrim(text, F.lit(" \t\r\n")).endswith("}")
    wrapped = F.concat(
        F.lit(f'{{"wrapper": {{"{_OPENING}": ['),
        text,
        F.lit(f'], "{_CLOSING}": []}}}}'),
    )
    wrapper_schema = f"wrapper map<string, array<{schema}>>, corrupt string"

    def unwrap(result: Column) -> Column:
        values = result["wrapper"][_OPENING]
        has_expected_keys = F.map_keys(result["wrapper"]) == F.lit([_OPENING, _CLOSING])
        return F.when(
            result["corrupt"].isNull() & has_expected_keys & (F.size(values) == 1),
            F.get(values, 0),
        )

    return _bind_once(
        F.from_json(F.when(ends_with_brace, wrapped), wrapper_schema, _STRICT), unwrap
    )


def _keep_last_per_key(entries: Column) -> Column:
    return F.reverse(keep_first_per_key(F.reverse(entries)))


def parse_raw_members(text: Column) -> Column:
    """Parse a JSON object's top-level members into ``array<struct<key, value>>``, keeping the last per key.

    String values are returned unquoted with an ``s`` prefix; other values are JSON text. Spark's string map does
    not record whether a value was quoted, so all strings, including nested ones, are prefixed before parsing.
    """
    prefixed = F.regexp_replace(text, _STRING_TOKEN, '"s$1"')
    return _to_member_entries(parse_object(prefixed, "map<string,string>"), F.lit(""))


def _to_member_entries(member_map: Column, prefix: Column) -> Column:
    def rewrite_key(entry: Column) -> Column:
        return F.struct(
            F.concat(prefix, F.substr(entry["key"], F.lit(2))).alias("key"),
            entry["value"].alias("value"),
        )

    return F.transform(_keep_last_per_key(F.map_entries(member_map)), rewrite_key)


def is_nested(entry: Column) -> Column:
    """Return whether an entry from ``parse_raw_members`` holds a non-empty JSON object."""
    return F.coalesce(entry["value"].rlike(r'^\{\s*"'), F.lit(False))


def flatten_members(entries: Column) -> Column:
    """Flatten one level of nested objects in ``parse_raw_members`` output, using ``parent.child`` keys."""

    def flatten_entry(entry: Column) -> Column:
        nested = _to_member_entries(
            F.from_json(entry["value"], "map<string,string>"),
            F.concat(entry["key"], F.lit(".")),
        )
        return F.when(is_nested(entry), nested).otherwise(F.array(entry))

    return _keep_last_per_key(F.flatten(F.transform(entries, flatten_entry)))


def to_plain_text(value: Column) -> Column:
    """Convert a ``parse_raw_members`` value to plain text. Strings are quoted only if they parse as numbers."""
    content = F.substr(value, F.lit(2))
    string = F.when(parse_number(content).isNull(), content).otherwise(
        F.concat(F.lit('"'), content, F.lit('"'))
    )
    unprefixed = F.regexp_replace(value, f'"s{_STRING_TOKEN[1:]}', '"$1"')
    return F.when(value.startswith("s"), string).otherwise(
        F.coalesce(parse_number(value).cast("string"), unprefixed)
    )


def parse_members(text: Column) -> Column:
    """Parse a JSON object's top-level members into ``array<struct<key, text, number, filled>>``.

    ``text`` is set for JSON strings, ``number`` for JSON numbers, and ``filled`` is false for JSON null. Duplicate
    keys keep their last value. Returns null if the input is not a valid JSON object.
    """

    def to_typed_entry(entry: Column) -> Column:
        value = entry["value"]
        return F.struct(
            entry["key"].alias("key"),
            F.when(value.startswith("s"), F.substr(value, F.lit(2))).alias("text"),
            F.when(~value.startswith("s"), parse_number(value)).alias("number"),
            value.isNotNull().alias("filled"),
        )

    return F.transform(parse_raw_members(text), to_typed_entry)


def keep_first_per_key(entries: Column) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the first occurrence."""

    def deduplicate(items: Column) -> Column:
        return F.filter(
            items,
            lambda entry, index: F.array_position(items["key"], entry["key"])
            == index + 1,
        )

    return _bind_once(entries, deduplicate)


def find_member(entries: Column, key: str) -> Column:
    """Return the first struct in the array with the given ``key``, or null if there is none."""
    return F.get(F.filter(entries, lambda entry: entry["key"] == key), 0)
