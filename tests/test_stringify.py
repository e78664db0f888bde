import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Row
from pyspark.sql.functions import col, struct
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sinkready import (
    NotFlatError,
    Settings,
    flat_schema,
    flatten_value,
    stringify,
    stringify_key,
    stringify_value,
)
from sinkready.operators.flatten import require_flat
from tests.helpers import physical_plan

PRIMITIVE_SCHEMA = "boolean BOOLEAN, i8 BYTE, i16 SHORT, i32 INT, i64 LONG, f32 FLOAT, f64 DOUBLE, text STRING, raw BINARY"
PRIMITIVE_ROW = (True, 8, 2, 3, 4, 1.0, 2.0, "TestString", b"TestBytes")
NESTED_SCHEMA = "array ARRAY<BOOLEAN>, map MAP<STRING, STRING>, record STRUCT<name: STRING, age: TINYINT>"
NESTED_ROW = ([True, False], {"key": "value"}, ("John", 42))


@pytest.fixture(params=["table", "key", "value"])
def convert(request, spark):
    """Return a function that converts one record as a table row, message key or message value."""

    def convert_record(row, schema, **options):
        if request.param == "table":
            return stringify(spark.createDataFrame([row], schema), **options).first()
        target_col, other_col = (
            ("key", "value") if request.param == "key" else ("value", "key")
        )
        messages = spark.createDataFrame(
            [(row, row, 7)], f"key STRUCT<{schema}>, value STRUCT<{schema}>, offset INT"
        )
        converted_df = (stringify_key if target_col == "key" else stringify_value)(
            messages, **options
        )
        assert (
            converted_df.columns == messages.columns
            and converted_df.schema[other_col] == messages.schema[other_col]
        )
        message = converted_df.first()
        assert (message[other_col], message.offset) == (row, 7)
        return message[target_col]

    return convert_record


def test_primitives_are_unchanged(convert):
    assert convert(PRIMITIVE_ROW, PRIMITIVE_SCHEMA) == PRIMITIVE_ROW


def test_nested_fields_serialize_to_wrapped_json_by_default(convert):
    assert convert(NESTED_ROW, NESTED_SCHEMA).asDict() == {
        "array": '{"array": [true, false]}',
        "map": '{"map": {"key": "value"}}',
        "record": '{"record": {"name": "John", "age": 42}}',
    }


def test_plain_writer_ignores_mode_and_wrapper(convert):
    converted = convert(
        NESTED_ROW, NESTED_SCHEMA, writer="MJSON", mode="EXTENDED", wrapper="value"
    )
    assert converted == ("[true,false]", '{"key":"value"}', '{"name":"John","age":42}')


def test_included_primitives_are_stringified(convert):
    converted = convert(
        PRIMITIVE_ROW,
        PRIMITIVE_SCHEMA,
        writer="mjson",
        include="boolean,i8,i16,i32,i64,f32,f64,raw,unknown",
    )
    assert converted == (
        "true",
        "8",
        "2",
        "3",
        "4",
        "1.0",
        "2.0",
        "TestString",
        '"VGVzdEJ5dGVz"',
    )


def test_exclude_takes_precedence_over_include(convert):
    assert (
        convert(NESTED_ROW, NESTED_SCHEMA, include=["map"], exclude="array,map,record")
        == NESTED_ROW
    )


def test_include_and_exclude_match_exact_field_names(convert):
    schema = 'a INT, A INT, b INT, `c.d` INT, c STRUCT<d: STRING, D: INT>, `q"``z` ARRAY<INT>'
    converted = convert(
        (1, 2, 3, 4, ("x", 5), [6]), schema, include="a, b,c.d", exclude="C,d"
    )
    assert converted.__fields__ == ["a", "A", "b", "c.d", "c", 'q"`z']
    assert converted == (
        '{"a": 1}',
        2,
        3,
        '{"c.d": 4}',
        '{"c": {"d": "x", "D": 5}}',
        '{"q\\"`z": [6]}',
    )


def test_supports_record_with_1000_nested_fields(convert):
    schema = ", ".join(f"c{i} ARRAY<INT>" for i in range(1000))
    assert convert(tuple([i] for i in range(1000)), schema) == tuple(
        f'{{"c{i}": [{i}]}}' for i in range(1000)
    )


def test_null_fields_are_stringified(convert):
    assert convert((None, None, None), NESTED_SCHEMA) == (
        '{"array": null}',
        '{"map": null}',
        '{"record": null}',
    )


@pytest.mark.parametrize("second", ["note", "ID"], ids=["distinct names", "twins"])
def test_converted_fields_are_non_nullable_and_others_keep_their_schema(spark, second):
    schema = StructType(
        [
            StructField("id", LongType(), False, {"comment": "primary key"}),
            StructField(second, StringType(), True),
            StructField("tags", ArrayType(StringType()), True, {"comment": "nested"}),
        ]
    )
    expected = StructType(
        [schema["id"], schema[second], StructField("tags", StringType(), False)]
    )
    messages = spark.createDataFrame([], StructType([StructField("value", schema)]))
    assert flat_schema(schema) == expected
    assert stringify(spark.createDataFrame([], schema)).schema == expected
    assert stringify_value(messages).schema["value"].dataType == expected


def test_tombstone_differs_from_struct_of_nulls(spark):
    messages = spark.createDataFrame(
        [(None,), ((None, None),)], "msg_value STRUCT<id: INT, tags: ARRAY<INT>>"
    )
    assert stringify_value(messages, "msg_value").collect() == [
        (None,),
        ((None, '{"tags": null}'),),
    ]
    assert flatten_value(messages, mark_tombstones=True).collect() == [
        (True, None, None),
        (False, None, '{"tags": null}'),
    ]


def test_non_struct_payload_fails_unless_null(spark):
    messages = spark.createDataFrame([("test", None)], "key STRING, value STRING")
    assert stringify_value(messages).collect() == [Row(key="test", value=None)]
    assert stringify_value(messages).schema == messages.schema
    with pytest.raises(
        SparkRuntimeException,
        match="only structs can be converted, but key is of type string",
    ):
        stringify_key(messages).collect()


def test_schemaless_payloads_pass_through_unchanged(spark):
    messages = spark.sql(
        """SELECT ' {"a" : [1]} ' AS key, parse_json('{"a": [1]}') AS value"""
    )
    assert stringify_key(messages, schemaless=True, include="a") is messages
    assert stringify_value(messages) is messages


def test_stringify_is_idempotent_except_for_included_fields(spark):
    converted_df = stringify(
        spark.createDataFrame([NESTED_ROW], NESTED_SCHEMA), writer="mjson"
    )
    assert stringify(converted_df).collect() == converted_df.collect()
    assert (
        stringify(converted_df, include="map").first()["map"]
        == '{"map": "{\\"key\\":\\"value\\"}"}'
    )


def test_require_flat_rejects_excluded_nested_column(spark):
    with pytest.raises(NotFlatError, match="record"):
        require_flat(
            stringify(
                spark.createDataFrame([], NESTED_SCHEMA), Settings(exclude="record")
            )
        )


def test_preserves_predicate_pushdown_and_column_pruning_without_shuffle_or_python_udfs(
    spark, folder
):
    spark.createDataFrame(
        [(1, ("a", ["x"], [2.0]))],
        "n INT, value STRUCT<id: STRING, a: ARRAY<STRING>, b: ARRAY<DOUBLE>>",
    ).write.parquet(folder)
    converted_df = stringify_value(spark.read.parquet(folder), mode="EXTENDED")
    plan = physical_plan(converted_df.filter("n = 1").select("value.a"))
    assert "EqualTo(n,1)" in plan
    assert not any(token in plan for token in ("Exchange", "Python", "numberDouble"))
    flat_df = (
        stringify(spark.read.parquet(folder).select("value.*"))
        .filter("id = 'a'")
        .select("a")
    )
    assert "EqualTo(value.id,a)" in physical_plan(flat_df)
    assert (
        "ReadSchema: struct<value:struct<id:string,a:array<string>>>"
        in physical_plan(flat_df)
    )


def test_variable_substitution_is_not_applied_to_field_names(spark):
    df = spark.range(1).select(
        struct(col("id").alias("${y}")).alias("${x}"), col("id").alias("${env:HOME}")
    )
    expected = {"${x}": '{"${x}": {"${y}": 0}}', "${env:HOME}": 0}
    assert stringify(df).first().asDict() == expected
    assert (
        stringify_value(df.select(struct("*").alias("${v}")), "${v}")
        .first()["${v}"]
        .asDict()
        == expected
    )
