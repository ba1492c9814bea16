"""Test strict JSON parsing against Python's json module. The malformed inputs are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelmill.functions.json_text import (
    with_json_array,
    with_json_object,
    strip_trailing_comma,
)
from reelmill.sources import schemas
from tests.support.build import create_df_from_columns
from tests.support.compare import collect_rows

FIELD_NAMES = st.sampled_from(
    [
        "data",
        "filmId",
        "countries",
        "country",
        "persons",
        "rating",
        "nameRu",
        "closed",
        "values",
    ]
)
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.sampled_from([7, 1.5, "", "7", "я\n"])
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(FIELD_NAMES, children),
    max_leaves=8,
)
JSON_OBJECTS = st.dictionaries(FIELD_NAMES, JSON_VALUES, max_size=3)
DOCUMENTS = st.builds(
    lambda a, b, c, d: {**a, "data": {**b, "filmId": 5, **c}, **d}, *[JSON_OBJECTS] * 4
)


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def extract_film_id(document):
    data = document.get("data")
    film_id = data.get("filmId") if isinstance(data, dict) else None
    return film_id if type(film_id) is int and -(2**63) <= film_id < 2**63 else None


def assert_decoded_like_python(spark, texts):
    parsed_df = with_json_object(
        create_df_from_columns(spark, text=texts),
        "object",
        col("text"),
        schemas.DOCUMENT_SCHEMA,
    )
    for row in collect_rows(
        with_json_array(parsed_df, "array", col("text"), schemas.DATA_SCHEMA)
    ):
        expected = try_parse_json(row["text"])
        assert (row["object"] is not None) == isinstance(expected, dict), row
        assert (row["array"] is not None) == isinstance(expected, list), row
        if isinstance(expected, dict):
            assert (row["object"]["data"] is not None) == isinstance(
                expected.get("data"), dict
            ), row
            assert extract_film_id(row["object"]) == extract_film_id(expected), row
        if isinstance(expected, list):
            assert len(row["array"]) == len(expected), row


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(values=st.lists(DOCUMENTS | JSON_VALUES, min_size=20, max_size=40))
def test_film_id_is_parsed_regardless_of_other_field_types(spark, values):
    assert_decoded_like_python(spark, [json.dumps(value) for value in values])


def test_mutated_inputs_are_rejected_only_when_invalid_json(spark):
    valid_texts = [
        '{"rating": {"rating": 7.5}, "data": {"countries": [{"country": "я"}, null], "filmId": 12}, "x": [1, {}]}',
        '[{"filmId": 1, "genres": []}, null, {"nameRu": "a\\"b"}]',
    ]
    rng, mutated_texts = random.Random(1), []
    for _ in range(4000):
        characters = list(rng.choice(valid_texts))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.choice([0, 1, 1, 5, 200])] = rng.choice(
                ["", *"{}[],:\"'0x \\"]
            )
        mutated_texts.append("".join(characters))
    assert_decoded_like_python(spark, mutated_texts)


@pytest.mark.parametrize(
    "tail",
    [
        " x",
        ",",
        "{}",
        ",{}",
        "]",
        "}",
        '],"more":[',
        '],"values":[{}',
        '],"closed":true}',
    ],
)
def test_rejects_trailing_content(spark, tail):
    assert_decoded_like_python(spark, ['{"data": {"filmId": 1}}' + tail, "[]" + tail])


def test_strips_only_one_trailing_comma(spark):
    lines_df = create_df_from_columns(spark, line=["я,", "я,,", "я", ",", "", "я, "])
    stripped_df = lines_df.select(strip_trailing_comma(col("line")))
    assert [row[0] for row in stripped_df.collect()] == ["я", "я,", "я", "", "", "я, "]
