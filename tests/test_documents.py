"""Compare the JSON reader's fast and slow paths with Python's parser. All documents are synthetic, many malformed."""

import json
import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dockwatch.functions.documents import build_nested_struct, with_parsed_document
from dockwatch.schemas import DOUBLE, INT, TEXT, struct_of
from tests.support.rows import make_df, collect_tuples

RECORD_SCHEMA = struct_of(
    id=TEXT, geo=struct_of(lat=DOUBLE), bikes=INT, last_reported=TEXT
)
SCHEMA = struct_of(items=ArrayType(RECORD_SCHEMA), city=TEXT)
VALUES = [
    7,
    -1,
    7.5,
    1705437000.5,
    2**31,
    10**20,
    "7",
    "1.5",
    "true",
    "[a]",
    "",
    "NaN",
    "é\n",
    True,
    None,
    [7],
    {},
]


def coerce_to_type(value, data_type, field_name=""):
    if isinstance(data_type, StructType):
        if isinstance(value, dict):
            return {
                field.name: coerce_to_type(
                    value.get(field.name), field.dataType, field.name
                )
                for field in data_type
            }
    elif isinstance(data_type, ArrayType):
        if isinstance(value, list):
            return [coerce_to_type(item, data_type.elementType) for item in value]
    elif data_type == TEXT:
        if type(value) in (str, int) or (
            type(value) is float and field_name == "last_reported"
        ):
            return str(value)
    elif (
        type(value) is int
        and -(2**31) <= value < 2**31
        or (data_type == DOUBLE and type(value) in (int, float))
    ):
        return value
    return None


def parse_with_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return coerce_to_type(json.loads(text, parse_constant=reject_constant), SCHEMA)
    except (TypeError, ValueError):
        return None


def assert_matches_python_parser(spark, texts):
    df = make_df(spark, struct_of(index=INT, text=TEXT), enumerate(texts))
    for _, text, document in collect_tuples(
        with_parsed_document(df, F.col("text"), SCHEMA)
    ):
        assert document == parse_with_python(text), text


def test_type_mismatch_nulls_only_the_affected_value(spark):
    valid_record = {"id": "a", "geo": {"lat": 1.25}, "bikes": 3, "last_reported": "5.0"}
    records = [
        valid_record | {field: value} for field, value in product(valid_record, VALUES)
    ]
    records += [valid_record | {"geo": {"lat": value}} for value in VALUES] + VALUES
    documents = [
        {"items": [valid_record, record, valid_record], "city": "a"}
        for record in records
    ]
    documents += [
        {"items": [valid_record], "city": "a", field: value}
        for field, value in product(SCHEMA.names, VALUES)
    ]
    assert_matches_python_parser(spark, map(json.dumps, documents + VALUES))


def test_document_must_be_a_single_well_formed_object(spark):
    valid = '{"items": [], "city": "a"}'
    wrapped = [
        f" {valid}\n",
        f"{valid} x",
        f"{valid}]",
        f"{valid},{valid}",
        f"{valid},{valid}]",
        f"[{valid}]",
    ]
    altered = [
        valid.replace('"', "'"),
        valid.replace("}", ', "city": "b"}'),
        valid.replace("}", ', "a": NaN}'),
    ]
    assert_matches_python_parser(spark, [None, "", "]", *wrapped, *altered])


def test_preserves_numeric_epoch_value_and_quoted_epoch_text(spark):
    text = '{"items": [{"last_reported": 1705437000.0}, {"last_reported": "1705437000.0"}]}'
    parsed_df = with_parsed_document(spark.range(1), F.lit(text), SCHEMA)
    assert collect_tuples(parsed_df.select("document.items.last_reported")) == [
        (["1705437000", "1705437000.0"],)
    ]


def test_truncated_or_corrupted_document_is_never_partially_parsed(spark):
    record = {
        "id": "a",
        "geo": {"lat": 1.25, "lon": 2},
        "other": [{"x": None}],
        "bikes": "n/a",
        "last_reported": 17,
    }
    text = json.dumps(
        {"city": "a", "items": [record, {"bikes": 3, "geo": {"lat": 5}}], "end": True}
    )
    rng = random.Random(1)
    positions = range(len(text))
    truncated = [text[:pos] for pos in positions]
    corrupted = [
        text[:pos] + char + text[pos + 1 :]
        for pos, char in product(positions, ["", *'x,:"{}[]\\\n'])
    ]
    with_deletions = [
        text[:start] + text[start + rng.randint(2, 40) :]
        for start in rng.choices(positions, k=1500)
    ]
    assert_matches_python_parser(spark, truncated + corrupted + with_deletions)


def test_nested_struct_rejects_conflicting_field_types():
    with pytest.raises(ValueError, match="two types"):
        build_nested_struct([("geo.lat", DOUBLE), ("geo.lat", TEXT)])
