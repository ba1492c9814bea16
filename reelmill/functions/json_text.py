"""Strict JSON parsing for string columns.

``from_json`` alone cannot validate JSON: it ignores anything after the first value, and it reports
type mismatches and syntax errors in the same way. Each string is therefore parsed inside an envelope,

    {"box": {"values": [TEXT], "SENTINEL_KEY": []}, "closed": true}

whose structure is preserved only if the string is exactly one complete value. Valid records are parsed once;
those that ``from_json`` flags as corrupt are parsed again to check only their syntax.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reelmill.functions.evaluation import let, with_column_no_inline

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Spark's parser accepts +INF, -INF and +Infinity as numbers, but other JSON parsers reject them.
_NONSTANDARD_INFINITY_PATTERN = (
    rf'\A(?:[^"+-]++|{_STRING_PATTERN}|\+(?!I)|-(?!INF))*+[+-]I'
)
_ENVELOPE_COLUMN = "_envelope"
# Randomised so that the input cannot forge the end of the envelope.
_SENTINEL_KEY = uuid.uuid4().hex[:12]


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add a column with ``text`` parsed as a struct, or null unless it is exactly one JSON object.

    Fields that are missing or do not match their declared type are null; fields not in the schema are ignored.
    """
    parsed = when(_is_well_formed(), _unwrap_envelope(col(_ENVELOPE_COLUMN)))
    return (
        _with_envelope(df, text, schema).withColumn(name, parsed).drop(_ENVELOPE_COLUMN)
    )


def with_json_array(
    df: DataFrame, name: str, text: Column, element_schema: StructType
) -> DataFrame:
    """Add a column with ``text`` parsed as an array of structs, or null unless it is exactly one JSON array.

    Non-object elements keep their position, with all fields null.
    """
    raw_elements = _unwrap_envelope(
        _parse_envelope(col(f"{_ENVELOPE_COLUMN}.flawed"), ArrayType(StringType()))
    )
    parsed_elements = transform(
        raw_elements, lambda item: from_json(item, element_schema, STRICT_JSON_OPTIONS)
    )
    parsed = when(
        _is_well_formed(),
        coalesce(_unwrap_envelope(col(_ENVELOPE_COLUMN)), parsed_elements),
    )
    return (
        _with_envelope(df, text, ArrayType(element_schema))
        .withColumn(name, parsed)
        .drop(_ENVELOPE_COLUMN)
    )


def strip_trailing_comma(line: Column) -> Column:
    """Remove a single trailing comma. Slicing by bytes avoids counting the characters of a long line."""
    truncated = (
        line.cast("binary").substr(lit(1), octet_length(line) - 1).cast("string")
    )
    return when(line.endswith(","), truncated).otherwise(line)


def parse_object_members(text: Column) -> Column:
    """Parse a well-formed JSON object into ``(name, text)`` structs, where ``text`` is the value as single-line JSON.

    Parsing values as strings makes ``1`` and ``"1"`` indistinguishable, so a copy with every string
    prefixed by ``#`` is also parsed to identify the values that need re-quoting.
    """
    entries = map_entries(from_json(text, "map<string,string>"))
    prefixed_values = map_values(
        from_json(regexp_replace(text, _STRING_PATTERN, '"#$1"'), "map<string,string>")
    )

    def build_member(entry: Column, prefixed_value: Column) -> Column:
        value = when(
            prefixed_value.startswith("#"), _to_json_string(entry["value"])
        ).otherwise(entry["value"])
        return struct(
            entry["key"].alias("name"), coalesce(value, lit("null")).alias("text")
        )

    return zip_with(entries, prefixed_values, build_member)


def update_json_object(
    text: Column, updates: Mapping[str, Column], drop: Sequence[str] = ()
) -> Column:
    """Set the members in ``updates`` to the given JSON strings, remove those in ``drop`` and keep the rest."""
    unchanged_members = F.filter(
        parse_object_members(text), lambda member: ~member["name"].isin(*updates, *drop)
    )
    unchanged_json = transform(
        unchanged_members,
        lambda member: concat(
            _to_json_string(member["name"]), lit(":"), member["text"]
        ),
    )
    updated_json = [
        concat(lit(f"{json.dumps(name)}:"), value) for name, value in updates.items()
    ]
    return concat(lit("{"), concat_ws(",", *updated_json, unchanged_json), lit("}"))


def drop_json_member(text: Column, name: str) -> Column:
    """Remove a top-level member from a JSON object.

    The other members are preserved verbatim if it is absent, or comes first and is a scalar or flat object.
    """
    flat_value_pattern = (
        rf'{_STRING_PATTERN}|[\w.+-]++|\{{(?:[^{{}}"]++|{_STRING_PATTERN})*+\}}'
    )
    leading_member_pattern = rf"\A\s*+\{{\s*+\Q{json.dumps(name)}\E\s*+:\s*+(?:{flat_value_pattern})\s*+,?+\s*+"

    def drop_if_present(remaining_json: Column) -> Column:
        may_have_member = remaining_json.contains(
            json.dumps(name)
        ) | remaining_json.contains("\\u00")
        has_member = may_have_member & map_contains_key(
            from_json(remaining_json, "map<string,string>"), name
        )
        return when(
            has_member, update_json_object(remaining_json, {}, drop=[name])
        ).otherwise(remaining_json)

    return let(regexp_replace(text, leading_member_pattern, "{"), drop_if_present)


def prepend_json_member(text: Column, name: str, value: Column) -> Column:
    """Prepend a string member to a JSON object, preserving the existing members verbatim."""
    remaining_json = regexp_replace(text, r"\A\s*+\{\s*+", "")
    separator = when(text.rlike(r"\A\s*+\{\s*+\}"), "").otherwise(",")
    return concat(
        lit(f"{{{json.dumps(name)}:"), _to_json_string(value), separator, remaining_json
    )


def _to_json_string(value: Column) -> Column:
    return btrim(to_json(array(value)), lit("[]"))


def _with_envelope(df: DataFrame, text: Column, value_type: DataType) -> DataFrame:
    has_nonstandard_infinity = (
        text.contains("+I") | text.contains("-INF")
    ) & text.rlike(_NONSTANDARD_INFINITY_PATTERN)
    envelope_json = concat(
        lit('{"box":{"values":['),
        text,
        lit(f'],"{_SENTINEL_KEY}":[]}},"closed":true}}'),
    )
    return with_column_no_inline(
        df,
        _ENVELOPE_COLUMN,
        _parse_envelope(when(~has_nonstandard_infinity, envelope_json), value_type),
    )


def _parse_envelope(envelope_json: Column, value_type: DataType) -> Column:
    payload_type = MapType(StringType(), ArrayType(value_type))
    schema = (
        StructType()
        .add("box", payload_type)
        .add("closed", BooleanType())
        .add("flawed", StringType())
    )
    return from_json(
        envelope_json,
        schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed"},
    )


def _is_well_formed() -> Column:
    corrupt_record = col(f"{_ENVELOPE_COLUMN}.flawed")
    syntax_check = from_json(corrupt_record, "closed boolean", STRICT_JSON_OPTIONS)
    return when(corrupt_record.isNull(), col(f"{_ENVELOPE_COLUMN}.closed")).otherwise(
        syntax_check["closed"]
    )


def _unwrap_envelope(envelope: Column) -> Column:
    payload = envelope["box"]
    values = try_element_at(payload, lit("values"))
    return when(
        (map_keys(payload) == lit(["values", _SENTINEL_KEY]))
        & (array_size(values) == 1),
        get(values, 0),
    )
