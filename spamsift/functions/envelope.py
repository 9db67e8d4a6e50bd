"""Column expressions that validate and flatten JSON envelope lines.

An envelope is one JSON object per line; each member value is a message record
``{"feature0": subject, "feature1": text, "feature2": class}``.  Member names are
carried as ``msg_key``.

Validity is decided with a single JSON parse per line in the common case: the
line is wrapped as ``[<line>, {"<hash of line>": {}}]`` and parsed as an array of
envelope maps.  The parse succeeds with exactly two elements whose second is the
sentinel only when the line is one complete JSON text whose root is an object (or
``null``) of object members; trailing text, a second root, a stray bracket or a
byte-order mark break the array.  Only lines that fail this parse get a second,
cheaper classification to name the reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = ("feature0", "feature1", "feature2")

RECORD = T.StructType([T.StructField(name, T.StringType()) for name in FIELDS])
ENVELOPE = T.MapType(T.StringType(), RECORD)
WRAPPED = T.ArrayType(ENVELOPE)

# Strict JSON: no single quotes, no NaN/Infinity, no comments or unquoted names.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Stored text for a member field that is JSON null or absent.
MISSING = "None"

# Reject reasons, in the order they are tested.
BLANK, NOT_JSON, NOT_OBJECT, BAD_MEMBER = "blank", "not_json", "not_object", "bad_member"


def _sentinel(value: Column) -> Column:
    return F.xxhash64(value).cast("string")


def parse_wrapped(value: Column) -> Column:
    """``array<map<string, record>>`` of ``[value, {sentinel: {}}]``; null on any parse error."""
    wrapped = F.concat(F.lit("["), value, F.lit(',{"'), _sentinel(value), F.lit('":{}}]'))
    return F.from_json(wrapped, WRAPPED, JSON_OPTIONS)


def _is_complete(parsed: Column, value: Column) -> Column:
    """True when the wrapped parse holds exactly the line's root and the sentinel."""
    return (
        parsed.isNotNull()
        & (F.size(parsed) == 2)
        & (F.map_keys(F.try_element_at(parsed, F.lit(2))) == F.array(_sentinel(value)))
    )


def _is_complete_json_text(value: Column) -> Column:
    """Slow path: is the line one complete JSON text of any type?"""
    wrapped = F.concat(F.lit("["), value, F.lit(',"'), _sentinel(value), F.lit('"]'))
    parsed = F.from_json(wrapped, T.ArrayType(T.StringType()), JSON_OPTIONS)
    return F.coalesce(
        (F.size(parsed) == 2) & (F.try_element_at(parsed, F.lit(2)) == _sentinel(value)), F.lit(False)
    )


def envelope_map(parsed: Column) -> Column:
    return F.try_element_at(parsed, F.lit(1))


def reject_reason(value: Column, parsed: Column) -> Column:
    """Null for a valid envelope, else blank / not_json / not_object / bad_member."""
    envelope = envelope_map(parsed)
    complete = _is_complete(parsed, value)
    has_null_member = F.exists(F.map_values(envelope), lambda record: record.isNull())
    slow = (
        F.when(value.isNull() | value.rlike(r"\A\s*\z"), F.lit(BLANK))
        .when(~_is_complete_json_text(value), F.lit(NOT_JSON))
        .when(~value.rlike(r"\A[ \t\n\r]*\{"), F.lit(NOT_OBJECT))
        .otherwise(F.lit(BAD_MEMBER))
    )
    return (
        F.when(~complete, slow)
        .when(envelope.isNull(), F.lit(NOT_OBJECT))
        .when(has_null_member, F.lit(BAD_MEMBER))
    )


def members(parsed: Column) -> Column:
    """``array<struct<key, value>>`` of envelope members, keeping the last of repeated names.

    Repeated names are rare, so the quadratic de-duplication only runs on lines
    that have them.
    """
    envelope = envelope_map(parsed)
    entries = F.map_entries(envelope)
    keys = F.map_keys(envelope)
    last_only = F.filter(
        entries,
        lambda entry, i: (F.size(keys) - F.array_position(F.reverse(keys), entry["key"])) == i,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last_only)


def field_text(record: Column, name: str) -> Column:
    """A record field as stored text: JSON strings verbatim, other JSON as compact text, null as 'None'."""
    return F.coalesce(record[name], F.lit(MISSING))
