import datetime as dt
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import IntegerType, StructField, StructType

from sinkready import Dialect, NoJsonFormError, declare_times, to_text
from sinkready.functions.temporal import TIME_OF_DAY
from tests import model
from tests.helpers import physical_plan, collect_dicts


def text(df, dialect, wrapper=""):
    return df.select(to_text(df.schema[0], dialect, wrapper)).first()[0]


def render_unwrapped_values(df):
    """Render a single value in all four dialects and strip the wrapper object."""
    texts = df.select(
        *(to_text(df.schema[0], dialect, "v") for dialect in Dialect)
    ).first()
    return [texts[0], *(wrapped.removeprefix('{"v": ')[:-1] for wrapped in texts[1:])]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("CAST(NULL AS BOOLEAN)", "null"),
        ("NULL", "null"),
        ("true", "true"),
        ("array(42Y)", "[42]"),
        ("42S", "42"),
        ("-9223372036854775808L", "-9223372036854775808"),
        ("3.14F", "3.14"),
        (
            "array(3.14D, -0.0D, 1e7D, 2.5e-4D, double('NaN'), double('-inf'))",
            '[3.14,-0.0,1.0E7,2.5E-4,"NaN","-Infinity"]',
        ),
        ("map('1234567E', array(2e23D, 1.5D))", '{"1234567E":[2.0E23,1.5]}'),
        ("array(float(33554448), float(8.41e9))", "[3.355445E7,8.41E9]"),
        ("'foobar'", '"foobar"'),
        ("''", '""'),
        ("'[a]'", '"[a]"'),
        ("'A' COLLATE UTF8_LCASE", '"A"'),
        ("X'0402'", '"BAI="'),
        ("unhex(repeat('FF', 60))", '"' + "/" * 80 + '"'),
        ("CAST(4.2 AS DECIMAL(9, 2))", "4.20"),
        ("CAST(0.0000001 AS DECIMAL(38, 10))", "1.000E-7"),
        ("DATE'2022-08-22'", '"2022-08-22"'),
        (
            "array(DATE'1000-01-01', DATE'1582-10-10', DATE'9999-12-31')",
            '["1000-01-01","1582-10-10","9999-12-31"]',
        ),
        ("timestamp_millis(1661138055000)", '"2022-08-22T03:14:15Z"'),
        ("timestamp_micros(-1)", '"1969-12-31T23:59:59.999Z"'),
        ("TIMESTAMP_NTZ'2024-03-10 02:30:00.120999'", '"2024-03-10T02:30:00.120Z"'),
        ("TIMESTAMP_NTZ'1000-01-01 00:00:00.0009'", '"1000-01-01T00:00:00Z"'),
        (
            "named_struct('s', 'x.000Z', 't', timestamp_millis(0))",
            '{"s":"x.000Z","t":"1970-01-01T00:00:00Z"}',
        ),
        ("array('foo', 'bar')", '["foo","bar"]'),
        ("array(array(1, 1), array(), NULL, array(NULL))", "[[1,1],[],null,[null]]"),
        ("array(struct())", "[{}]"),
        ("map('foo', 'bar', 'baz', 'bat')", '{"foo":"bar","baz":"bat"}'),
        ("map()", "{}"),
        ("map(X'01', 1)", '{"AQ==":1}'),
        ("map(1.5D, 1, double('NaN'), 2)", '{"1.5":1,"NaN":2}'),
        ("map(timestamp_millis(5), 1.50)", '{"1970-01-01T00:00:00.005Z":1.50}'),
        ("""array(parse_json('{"a": [1]}'))""", '[{"a":[1]}]'),
        (
            "named_struct('string', 'foobar', 'inner', named_struct('array', array(4, 2), 'bytes', binary('test')),"
            " 'map', map(1, named_struct('int', 3), 2, named_struct('int', NULL)))",
            '{"string":"foobar","inner":{"array":[4,2],"bytes":"dGVzdA=="},"map":{"1":{"int":3},"2":{"int":null}}}',
        ),
    ],
)
def test_plain_text(spark, value, expected):
    assert text(spark.range(1).selectExpr(f"{value} AS v"), Dialect.PLAIN) == expected


@pytest.mark.parametrize(
    "value, relaxed, extended, shell",
    [
        ("42Y", "42", '{"$numberInt": "42"}', "42"),
        (
            "-2147483648L",
            "-2147483648",
            '{"$numberLong": "-2147483648"}',
            "NumberLong(-2147483648)",
        ),
        (
            "2147483648L",
            "2147483648",
            '{"$numberLong": "2147483648"}',
            'NumberLong("2147483648")',
        ),
        (
            "0.1F",
            "0.10000000149011612",
            '{"$numberDouble": "0.10000000149011612"}',
            "0.10000000149011612",
        ),
        (
            "double('NaN')",
            '{"$numberDouble": "NaN"}',
            '{"$numberDouble": "NaN"}',
            "NaN",
        ),
        (
            "4.20",
            '{"$numberDecimal": "4.20"}',
            '{"$numberDecimal": "4.20"}',
            'NumberDecimal("4.20")',
        ),
        (
            "X'0402'",
            *['{"$binary": {"base64": "BAI=", "subType": "00"}}'] * 2,
            'new BinData(0, "BAI=")',
        ),
        (
            "timestamp_millis(-1)",
            *['{"$date": {"$numberLong": "-1"}}'] * 2,
            'ISODate("1969-12-31T23:59:59.999Z")',
        ),
        (
            "DATE'0099-12-31'",
            *['{"$date": {"$numberLong": "-59011545600000"}}'] * 2,
            "new Date(-59011545600000)",
        ),
        (
            "DATE'1970-01-01'",
            '{"$date": "1970-01-01T00:00:00Z"}',
            '{"$date": {"$numberLong": "0"}}',
            'ISODate("1970-01-01T00:00:00.000Z")',
        ),
        ("map('a,b', array('c:d', NULL))", *['{"a,b": ["c:d", null]}'] * 3),
        ("named_struct('a,b:', true, 'c', false)", *['{"a,b:": true, "c": false}'] * 3),
        ("CAST(NULL AS STRUCT<a: STRING>)", *["null"] * 3),
    ],
)
def test_wrapped_text(spark, value, relaxed, extended, shell):
    assert render_unwrapped_values(spark.range(1).selectExpr(f"{value} AS v"))[1:] == [
        relaxed,
        extended,
        shell,
    ]


def test_wrapper_defaults_to_field_name(spark):
    df = spark.sql("SELECT 'bar' AS foo")
    assert text(df, Dialect.RELAXED) == '{"foo": "bar"}'
    assert text(df, Dialect.RELAXED, "value") == '{"value": "bar"}'
    assert text(df, Dialect.PLAIN, "value") == '"bar"'


@pytest.mark.parametrize(
    "name",
    [
        "it's",
        'a "doc"',
        "back\\slash",
        "\\u001b",
        "\x1b\n",
        "${env:HOME}",
        "größe 😀",
        "@",
    ],
)
def test_names_are_escaped_as_json_strings(spark, name):
    assert (
        text(spark.sql("SELECT 1 AS v"), Dialect.RELAXED, name)
        == f"{{{model.quote_json_string(name)}: 1}}"
    )


def test_array_of_structs_preserves_numeric_types(spark):
    df = spark.createDataFrame(
        [([("baz", 1), ("qux", 2)],)], "parts ARRAY<STRUCT<id: STRING, value: INT>>"
    )
    assert text(df, Dialect.EXTENDED) == (
        '{"parts": [{"id": "baz", "value": {"$numberInt": "1"}}, {"id": "qux", "value": {"$numberInt": "2"}}]}'
    )


def test_declared_times_of_day(spark):
    df = declare_times(
        spark.sql("SELECT array(0, 11640000, 11655000, 11640120, 86399999, NULL) AS v"),
        "v",
    )
    assert (
        text(df, Dialect.PLAIN)
        == '["00:00","03:14","03:14:15","03:14:00.120","23:59:59.999",null]'
    )
    inner_schema = StructType(
        [
            StructField("at", IntegerType(), metadata=TIME_OF_DAY),
            StructField("n", IntegerType()),
        ]
    )
    nested_df = spark.createDataFrame(
        [((60000, 60000),)], StructType([StructField("v", inner_schema)])
    )
    assert render_unwrapped_values(nested_df)[:2] == [
        '{"at":"00:01","n":60000}',
        '{"at": {"$date": "1970-01-01T00:01:00Z"}, "n": 60000}',
    ]


def test_time_type(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.timeType.enabled", "true")
    assert (
        text(
            session.sql("SELECT array(TIME'03:14:15.120999', TIME'08:05:00') AS v"),
            Dialect.PLAIN,
        )
        == '["03:14:15.120","08:05"]'
    )


@pytest.mark.parametrize("width", [np.float32, np.float64])
def test_floats_use_shortest_round_trip_representation(spark, width):
    info = np.finfo(width)
    rng = np.random.default_rng(7)
    full_range_exponents = rng.uniform(info.minexp, info.maxexp, 20_000)
    exponents = [
        np.arange(info.minexp, info.maxexp),
        rng.uniform(20, 90, 20_000),
        full_range_exponents,
    ]
    values = np.concatenate(
        [*(2.0**powers for powers in exponents), [2e23, -1e23, info.max]]
    ).astype(width)
    df = spark.createDataFrame(pa.table({"v": values}))
    for value, row in zip(
        values, collect_dicts(df.select(to_text(df.schema[0], Dialect.PLAIN)))
    ):
        assert width(row["v"]) == value
        assert row["v"] == model.float_digits(value, single=width is np.float32)


def test_float_shortening_leaves_other_struct_fields_unchanged(spark):
    float_string = "1.9999999999999998E23"
    fields = {
        "x": pa.array([[2e23, -1e23, 1.5, -0.0, float("nan"), float("-inf"), None]]),
        "X": pa.array([[2.0**30, 1e-10, 0.1]], pa.list_(pa.float32())),
        float_string: pa.array(
            [f'"{float_string}\\",[{float_string}]\n\u2028😀' * 5_000]
        ),
        "by_name": pa.array(
            [[(float_string, {"v": 2e23})]],
            pa.map_(pa.string(), pa.struct({"v": pa.float64()})),
        ),
        "absent": pa.array([None], pa.struct({"v": pa.float64()})),
        "bytes": pa.array([b"\xfb\xff"]),
        "price": pa.array([Decimal("-12.50")]),
    }
    table = pa.table(
        {"v": pa.StructArray.from_arrays(list(fields.values()), list(fields))}
    )
    expected = model.serialize_value(
        table["v"][0].as_py(), table["v"].type, Dialect.PLAIN.value
    )
    assert text(spark.createDataFrame(table), Dialect.PLAIN) == expected


def test_every_control_character_is_escaped(spark):
    value = "".join(map(chr, range(0x30))) + "\\\x7f 😀"
    df = spark.createDataFrame([({value: [value]},)], "v MAP<STRING, ARRAY<STRING>>")
    quoted = model.quote_json_string(value)
    assert render_unwrapped_values(df)[:2] == [
        f"{{{quoted}:[{quoted}]}}",
        f"{{{quoted}: [{quoted}]}}",
    ]


def test_large_values_are_not_truncated(spark):
    row = {
        "note": "é😀" * 60_000,
        "days": [dt.date(2024, 3, 1)] * 5_000,
        "price": Decimal("1" * 28 + "." + "2" * 10),
    }
    table = pa.table({"v": [row]})
    assert render_unwrapped_values(spark.createDataFrame(table)) == [
        model.serialize_value(row, table["v"].type, d.value) for d in Dialect
    ]


def test_plan_size_grows_linearly_with_nesting_depth(spark):
    def get_plan_size(depth):
        data_type = "STRUCT<v: ARRAY<" * depth + "BIGINT" + ">>" * depth
        df = spark.createDataFrame([], f"v {data_type}")
        return len(physical_plan(df.select(to_text(df.schema[0], Dialect.EXTENDED))))

    assert get_plan_size(20) < 2.2 * get_plan_size(10)


@pytest.mark.parametrize(
    "value, message",
    [
        (
            "named_struct('waits', array(INTERVAL 1 DAY))",
            r"v.waits\[\] has type interval day",
        ),
        ("map(array(1), 1)", "v has keys of type array<int>"),
        ("array(parse_json('1'))", "no relaxed JSON form"),
    ],
)
def test_unsupported_types_fail_at_planning_time(spark, value, message):
    with pytest.raises(NoJsonFormError, match=message):
        to_text(spark.sql(f"SELECT {value} AS v").schema[0])
