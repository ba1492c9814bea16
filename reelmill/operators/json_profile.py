"""Profile a column of JSON documents by counting the types at each path, without a predefined schema."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    float: "double",
}


def profile_json(df: DataFrame, column: str) -> DataFrame:
    """Return ``(path, json_type, occurrences, records)`` for a column of well-formed JSON objects.

    Paths have the form ``data.countries[].country``. Integers are ``int`` if they fit in 32 bits and
    ``long`` otherwise. Documents can be arbitrarily nested, so they are traversed in Python; each task emits
    only its partial counts.
    """
    schema = "path string, json_type string, occurrences bigint, records bigint"
    partial_counts = df.select(column).mapInArrow(_count_types, schema)
    return partial_counts.groupBy("path", "json_type").agg(
        *[F.sum(name).alias(name) for name in ("occurrences", "records")]
    )


def _count_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrence_counts, record_counts = Counter(), Counter()
        for json_text in batch.column(0).to_pylist():
            typed_paths = _extract_typed_paths(json_text)
            occurrence_counts.update(typed_paths)
            record_counts.update(set(typed_paths))
        if occurrence_counts:
            yield pa.RecordBatch.from_pydict(
                {
                    # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
                    "path": [
                        path.encode(errors="replace").decode()
                        for path, _ in occurrence_counts
                    ],
                    "json_type": [json_type for _, json_type in occurrence_counts],
                    "occurrences": list(occurrence_counts.values()),
                    "records": [record_counts[key] for key in occurrence_counts],
                }
            )


def _extract_typed_paths(json_text: str) -> list[tuple[str, str]]:
    typed_paths = []
    stack = list(json.loads(json_text).items())
    while stack:
        path, value = stack.pop()
        json_type = _TYPE_NAMES.get(type(value)) or (
            "int" if -(2**31) <= value < 2**31 else "long"
        )
        typed_paths.append((path, json_type))
        if json_type == "object":
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif json_type == "array":
            stack += [(f"{path}[]", element) for element in value]
    return typed_paths
