"""Infer schemas for schemaless documents and override the types of selected nested fields.

Overrides must be applied before the documents are parsed: a box office gross that overflows a 32-bit
integer is read as null, and a later cast cannot recover it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import schema_of_variant_agg, try_parse_json
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

TypeOverrides = Mapping[str, DataType | str]

# Map variant schema type names to their JSON reader equivalents. Backtick-quoted field names are skipped.
_VARIANT_TYPE_PATTERN = re.compile(
    r"`[^`]*`|\b(OBJECT(?=<)|VOID(?=[,>])|DECIMAL(?=\())(?:\([0-9,]+\))?"
)
_VARIANT_TO_JSON_TYPES = {"OBJECT": "STRUCT", "VOID": "STRING", "DECIMAL": "DOUBLE"}


def override_types(schema: StructType, overrides: TypeOverrides) -> StructType:
    """Return ``schema`` with the type at each dotted path overridden and all other fields unchanged.

    Paths can traverse arrays. A missing field is added, along with its parent structs.
    """
    for path, data_type in overrides.items():
        target_type = (
            DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
        )
        schema = _set_field_type(schema, path.split("."), target_type)
    return schema


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the fields at the dotted ``paths``, which can traverse structs only.

    Parsing then skips the other fields, including any whose name differs only in case and would make a
    column ambiguous. A missing field defaults to string.
    """

    def get_field_type(parent: DataType, name: str) -> DataType:
        return (
            parent[name].dataType
            if isinstance(parent, StructType) and name in parent.names
            else StringType()
        )

    return override_types(
        StructType(),
        {path: reduce(get_field_type, path.split("."), schema) for path in paths},
    )


def merge_schemas(declared: DataType, inferred: DataType | None) -> DataType:
    """Recursively extend the ``declared`` type with the fields that appear only in the ``inferred`` type."""
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(merge_schemas(declared.elementType, inferred.elementType))
    if not (isinstance(declared, StructType) and isinstance(inferred, StructType)):
        return declared
    inferred_types = {field.name: field.dataType for field in inferred}
    merged_fields = [
        StructField(
            field.name, merge_schemas(field.dataType, inferred_types.get(field.name))
        )
        for field in declared
    ]
    return StructType(
        merged_fields
        + [field for field in inferred if field.name not in declared.names]
    )


def infer_schema(df: DataFrame, json_col: Column | str) -> StructType:
    """Infer the schema of a column of JSON objects from all rows. Fields with conflicting types become variants."""
    variant_ddl = df.agg(schema_of_variant_agg(try_parse_json(json_col))).first()[0]
    if not variant_ddl.startswith("OBJECT"):
        return StructType()
    return DataType.fromDDL(
        _VARIANT_TYPE_PATTERN.sub(
            lambda match: _VARIANT_TO_JSON_TYPES.get(match[1], match[0]), variant_ddl
        )
    )


def _set_field_type(
    current_type: DataType | None, path: Sequence[str], target_type: DataType
) -> DataType:
    if not path:
        return target_type
    if isinstance(current_type, ArrayType):
        return ArrayType(_set_field_type(current_type.elementType, path, target_type))
    field_types = (
        {field.name: field.dataType for field in current_type}
        if isinstance(current_type, StructType)
        else {}
    )
    field_types[path[0]] = _set_field_type(
        field_types.get(path[0]), path[1:], target_type
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )
