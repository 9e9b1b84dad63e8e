"""Strict JSON parsing that preserves member order, duplicate keys and the JSON type of each value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    md5,
    regexp_replace,
    rtrim,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
)

from marketloom.functions.arrays import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def parse_json_strict(text: Column, fields: str) -> Column:
    """Parse text into a struct of ``fields``, returning null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array between
    two sentinel objects containing its MD5 digest. The input cannot forge the sentinels, so it cannot pass validation
    by closing the array and opening another.
    """

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
        wrapped = concat(
            lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
        )

        def extract_valid_item(parsed: Column) -> Column:
            first, item, last = (get(parsed["items"], index) for index in range(3))
            sentinels_match = (first["_seal"] == digest) & (last["_seal"] == digest)
            return when(
                sentinels_match & parsed["corrupt"].isNull(), item.dropFields("_seal")
            )

        schema = f"items array<struct<_seal:string,{fields}>>, corrupt string"
        return bind_once(
            from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_valid_item
        )

    return bind_once(md5(text), parse_with_sentinels)


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null."""
    return parse_json_strict(text, "unused:string").isNotNull()


def quote_json_numbers(text: Column) -> Column:
    """Quote every number in valid JSON to preserve its exact text, which Spark would otherwise parse as a double."""
    return regexp_replace(
        text, f'"({_STRING_CONTENT_PATTERN})"|({_NUMBER_PATTERN})', '"$1$2"'
    )


def _add_type_markers(text: Column) -> Column:
    """Quote numbers like ``quote_json_numbers``, marking strings with a ``|`` prefix and numbers with a ``|`` suffix."""
    return regexp_replace(
        text, f'"({_STRING_CONTENT_PATTERN})"|({_NUMBER_PATTERN})', '"$2|$1"'
    )


def _decode_marked_value(value: Column) -> list[Column]:
    """Decode a type-marked JSON value, parsed as a string, into ``kind`` and ``text`` columns."""
    is_string = value.startswith("|")
    is_number = value.endswith("|")
    kind = (
        when(value.isNull(), "null")
        .when(is_string, "string")
        .when(is_number, "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )
    unmarked_json = regexp_replace(
        value, rf'(")\|({_STRING_CONTENT_PATTERN}")|"({_NUMBER_PATTERN})\|"', "$1$2$3"
    )
    text = (
        when(is_string, substr(value, lit(2)))
        .when(is_number, rtrim(value, lit("|")))
        .otherwise(unmarked_json)
    )
    return [kind.alias("kind"), text.alias("text")]


def members(text: Column) -> Column:
    """Return the members of a valid JSON object in order, as structs of ``key``, ``kind`` and ``text``.

    The ``text`` field holds the decoded value for strings and compact JSON for other types. Numbers keep their
    original formatting.
    """
    return transform(
        map_entries(from_json(_add_type_markers(text), "map<string,string>")),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("key"),
            *_decode_marked_value(entry["value"]),
        ),
    )


def elements(text: Column) -> Column:
    """Return the elements of a valid JSON array in order, as structs of ``kind`` and ``text``."""
    return transform(
        from_json(_add_type_markers(text), "array<string>"),
        lambda element: struct(*_decode_marked_value(element)),
    )


def get_last_member(object_members: Column, key: str) -> Column:
    """Return the last object member whose key matches exactly, or null if there is none."""
    return try_element_at(
        F.filter(object_members, lambda member: member["key"] == key), lit(-1)
    )


def get_text(value: Column, kind: str) -> Column:
    """Return the text of a member or element if its JSON type is ``kind``, otherwise null."""
    return when(value["kind"] == kind, value["text"])


def get_integer(value: Column) -> Column:
    """Return a member as a long if it is a JSON number with no decimal point or exponent, otherwise null."""
    return get_text(value, "number").try_cast("long")


def get_number(value: Column) -> Column:
    """Return a member as a double if it is a JSON number, otherwise null. Numeric strings are not coerced."""
    return get_text(value, "number").try_cast("double")


def document(**fields: Column) -> Column:
    """Serialize the fields as a JSON object, including null values."""
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
